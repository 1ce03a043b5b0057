"""Test generic operators against brute-force references, using skewed and edge-case inputs."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from casetally.operators.baskets import (
    count_pairs,
    find_frequent_itemsets,
    build_baskets,
)
from casetally.operators.components import connected_components
from casetally.operators.joins import fits_broadcast, join_as_of, join_spread
from casetally.operators.near_names import find_similar_name_pairs
from casetally.operators.ranking import (
    lower_median,
    flag_first_per_key,
    percentile,
    rank_distinct_values,
    add_running_totals,
)
from casetally.operators.skew import SALT_COLUMN, HotKeys
from casetally.plans.customers import match_duplicate_customers
from casetally.sources.workspace import materialize
from tests.builders import read_rows
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def skewed(large_spark):
    """Return 1,200 rows with many duplicates: a third have key 0 and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 50 + 1)
    return large_spark.range(0, 1200, numPartitions=8).select(
        key.alias("key"), (row_id % 7).alias("value")
    )


def test_salting_splits_hot_and_null_keys_evenly(skewed):
    salted_df = HotKeys(skewed, ["key"], rows_per_split=50).salted(skewed)
    split_sizes = Counter(collect_sorted_rows(salted_df.select("key", SALT_COLUMN)))
    assert max(split_sizes.values()) == 50
    assert {key for key, salt in split_sizes if salt > 0} == {0, None}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(large_spark, skewed, how):
    rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (999, "e")]
    lookup_df = large_spark.createDataFrame(rows, "key long, label string")
    joined_df = join_spread(skewed, lookup_df, ["key"], how, rows_per_split=50)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_accepts_mixed_int_and_long_keys(large_spark, skewed):
    lookup_df = large_spark.createDataFrame(
        [(0, "a"), (2, "c")], "key int, label string"
    )
    joined_df = join_spread(skewed, lookup_df, ["key"], rows_per_split=50)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left"))


def test_fits_broadcast_respects_session_threshold(spark, large_spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**12))
    assert not fits_broadcast(large_spark.range(10))


def test_flags_exactly_one_first_row_per_key(skewed):
    flagged_df = flag_first_per_key(skewed, ["key"], [desc("value")], rows_per_split=50)
    assert_rows_equal(flagged_df.select("key", "value"), skewed)
    first_rows_df = flagged_df.filter("is_first").select("key", "value", "key_rows")
    assert_rows_equal(
        first_rows_df, skewed.groupBy("key").agg(F.max("value"), F.count("*"))
    )


def test_running_totals_match_window_sums(large_spark):
    row_id = col("id")
    df = large_spark.range(500).withColumn("key", when(row_id % 10 == 0, row_id % 3))
    window = Window.partitionBy("key")
    assert_rows_equal(
        add_running_totals(df, ["key"], [row_id.desc()], {"sum": row_id}),
        df.select(
            "*",
            F.sum("id").over(window.orderBy(row_id.desc())),
            F.sum("id").over(window),
        ),
    )


@pytest.mark.parametrize("rows_per_split", [5, 1000])
def test_percentiles_match_numpy(large_spark, rows_per_split):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(40) / 4 for _ in range(size)]
        for size in (1, 2, 3, 11, 300)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = large_spark.createDataFrame(rows, "k int, x double")
    ranked_df = rank_distinct_values(df, ["k"], col("x"), rows_per_split)
    percents = (0, 10, 50, 90, 100)
    assert_rows_equal(
        ranked_df.groupBy("k").agg(*map(percentile, percents), lower_median()),
        [
            (
                key,
                *np.percentile(values, percents).tolist(),
                sorted(values)[(key - 1) // 2],
            )
            for key, values in groups.items()
        ],
    )


def test_as_of_join_takes_all_columns_from_latest_version(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 9), (1, None), (None, 9)], "k int, day int"
    )
    versions_df = spark.createDataFrame(
        [(1, 2, "a", "b"), (1, 5, None, "c"), (1, None, "x", "x"), (None, 1, "x", "x")],
        "k int, day int, one string, other string",
    )
    unmatched = [(1, 1, None, None), (1, None, None, None), (None, 9, None, None)]
    expected = [(1, 2, "a", "b"), (1, 9, None, "c"), *unmatched]
    assert_rows_equal(join_as_of(df, versions_df, ["k"], "day"), expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -3)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (5000, 5000)], "a long, b long"
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-3, -2, -1],
        [*range(401)],
        [*range(1000, 1200)],
    ]


@pytest.fixture
def baskets() -> list[list[int]]:
    rng = random.Random(4)
    sampled = [rng.sample(range(-3, 9), rng.randint(0, 5)) for _ in range(150)]
    return [
        sorted(basket)
        for basket in [*sampled, *[[2, 10, 11, 100, 2**40]] * 6, range(200, 212)]
    ]


@pytest.mark.parametrize("width", [4, 1024])
def test_pair_counts(spark, baskets, width):
    expected = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a <= b
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<long>")
    assert_rows_equal(
        count_pairs(df, width), [(*pair, count) for pair, count in expected.items()]
    )


def test_finds_frequent_itemsets_of_any_size(spark, baskets):
    support = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    baskets_df = build_baskets(
        spark.createDataFrame(rows, "id int, item long"), "id", "item", 6
    )
    itemsets_df = find_frequent_itemsets(materialize(baskets_df, "baskets"), 6)
    assert sorted(collect_sorted_rows(itemsets_df)) == sorted(
        (list(s), n) for s, n in support.items() if n >= 6
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def reference_fuzzy_pairs(records: list[tuple]) -> list[tuple]:
    valid_records = sorted(
        record for record in records if record[1] is not None and record[2]
    )
    return [
        (a, b, area, distance)
        for (a, area, name), (b, other_area, other_name) in combinations(
            valid_records, 2
        )
        if area == other_area and (distance := edit_distance(name, other_name)) <= 1
    ]


def test_fuzzy_matching_handles_skewed_names(large_spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices("ab\N{BEER MUG}", k=rng.randint(0, 4))) for _ in range(150)
    ]
    records = [
        (record_id, rng.choice(["x", "x", "y", None]), name)
        for record_id, name in enumerate([*names, *["aab"] * 75, None])
    ]
    df = large_spark.createDataFrame(records, "id long, area string, name string")
    assert_rows_equal(
        find_similar_name_pairs(df, "id", "area", "name", bundle_size=8),
        reference_fuzzy_pairs(records),
    )


@pytest.mark.parametrize("length", [64, 129])
def test_fuzzy_matching_finds_single_edit_anywhere_in_long_name(spark, length):
    name = "".join(chr(ord("\N{CYRILLIC CAPITAL LETTER A}") + i) for i in range(length))
    one_edit = [
        name[:i] + inserted + name[i + num_removed :]
        for i in range(length)
        for inserted, num_removed in (("x", 0), ("x", 1), ("", 1))
    ]
    two_edits = [name[:i] + "xx" + name[i + 2 :] for i in range(length - 1)]
    records = [
        record
        for area, variant in enumerate([name + "x", *one_edit, *two_edits])
        for record in ((2 * area, area, name), (2 * area + 1, area, variant))
    ]
    df = spark.createDataFrame(records, "id long, area int, name string")
    expected = [(2 * area, 2 * area + 1, area, 1) for area in range(len(one_edit) + 1)]
    assert_rows_equal(find_similar_name_pairs(df, "id", "area", "name"), expected)


def test_duplicate_customers(session, folder):
    latest = {}
    for row in sorted(read_rows(folder, "dm_cliente"), key=lambda row: row["mes"]):
        name = unicodedata.normalize("NFC", row["nombre"] or "").lower()
        latest[row["cliente_id"]] = (
            row["distrito"],
            re.sub(" +", " ", name).strip(" "),
        )
    expected = reference_fuzzy_pairs(
        [(customer, *rest) for customer, rest in latest.items()]
    )
    assert expected
    assert_rows_equal(match_duplicate_customers(session, folder), expected)


def test_salted_join_preserves_columns_that_collide_with_internal_names(large_spark):
    df = large_spark.range(30).selectExpr(
        "int(id > 9) AS k", "id AS _key", "'a' AS _SALT"
    )
    lookup_df = large_spark.range(2).selectExpr(
        "int(id) AS k", "'b' AS _splits", "'c' AS _salt_"
    )
    assert_rows_equal(
        join_spread(df, lookup_df, ["k"], rows_per_split=5),
        [(int(row_id > 9), row_id, "a", "b", "c") for row_id in range(30)],
    )
