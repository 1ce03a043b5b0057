"""Tests for candidate key and foreign key discovery, checked against brute-force search."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from casetally.operators import joins, unique_keys
from casetally.operators.foreign_keys import foreign_keys
from casetally.operators.inclusion import find_inclusion_dependencies
from casetally.operators.unique_keys import (
    ApproximateKey,
    find_key_violations,
    minimal_keys,
)
from casetally.plans.audits import discover_foreign_keys, discover_join_keys
from tests.plans import (
    collect_scan_metrics,
    collect_operator_metrics,
    get_physical_plan,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir

COLUMNS = ["a", "b.c", "count", "rows", "hash"]
ERROR_TOLERANCES = [0, 200, 3000]


def brute_force_candidate_keys(rows: list[tuple]) -> set[ApproximateKey]:
    rows, keys = set(rows), set()
    for size in range(1, len(COLUMNS) + 1):
        for indices in combinations(range(len(COLUMNS)), size):
            names = tuple(COLUMNS[index] for index in indices)
            counts = Counter(tuple(row[index] for index in indices) for row in rows)
            excess_rows, duplicate_keys = len(rows) - len(counts), sum(
                n > 1 for n in counts.values()
            )
            keys |= {
                ApproximateKey(
                    tolerance_bp, names, len(rows), excess_rows, duplicate_keys
                )
                for tolerance_bp in ERROR_TOLERANCES
                if 10_000 * excess_rows <= tolerance_bp * len(rows)
                and not any(
                    k.allowed_bp == tolerance_bp and set(k.columns) < set(names)
                    for k in keys
                )
            }
    return keys


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    random_rows = [
        (
            *(rng.choice([None, *range(size)]) for size in (1, 4, 30, 60, 400)),
            rng.randrange(9),
        )
        for _ in range(300)
    ]
    return random_rows + random_rows[:1] * 150


def test_minimal_keys_match_brute_force(spark, rows):
    keys = minimal_keys(
        spark.createDataFrame(rows, [*COLUMNS, "other"]), COLUMNS, ERROR_TOLERANCES
    )
    assert Counter(keys) == Counter(brute_force_candidate_keys(rows))
    assert {key.allowed_bp for key in keys} == set(ERROR_TOLERANCES)


def test_inaccurate_sketch_estimates_do_not_affect_results(spark, rows, monkeypatch):
    def overestimate(lattice, candidates):
        lattice._estimates.update(dict.fromkeys(candidates, 10**9))

    monkeypatch.setattr(unique_keys._KeyLattice, "_estimate", overestimate)
    keys = minimal_keys(
        spark.createDataFrame(rows, [*COLUMNS, "other"]), COLUMNS, [200]
    )
    assert set(keys) == {
        key for key in brute_force_candidate_keys(rows) if key.allowed_bp == 200
    }


def test_small_sketches_and_saturated_bloom_filter_do_not_affect_results(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(unique_keys, "_SKETCH_BITS", 5)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    keys = minimal_keys(
        spark.createDataFrame(rows, [*COLUMNS, "other"]), COLUMNS, ERROR_TOLERANCES
    )
    assert Counter(keys) == Counter(brute_force_candidate_keys(rows))


def test_candidates_just_over_tolerance_skip_exact_count(spark):
    # Every column set without `id` has 2% duplicate rows, against a tolerance of 1%.
    near_unique_exprs = [
        f"id % 98000 + {offset} AS near{offset}" for offset in range(3)
    ]
    df = spark.range(100_000).selectExpr("id", *near_unique_exprs)
    lattice = unique_keys._KeyLattice(unique_keys._deduplicate_rows(df, df.columns))
    assert lattice.keys_within(1000) == [{0}]
    assert lattice.counts.keys() == {frozenset([0]), frozenset(range(4))}


def test_duplicates_skewed_to_one_value_are_counted_exactly(spark):
    df = spark.range(100_000).selectExpr(
        "id",
        "if(id > 1000, id, NULL) AS within",
        "if(id > 1001, id, NULL) AS beyond",
        "0 AS same",
    )
    keys = minimal_keys(df, ["within", "beyond", "same"], [100])
    assert keys == [ApproximateKey(100, ("within",), 100_000, 1000, 1)]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    large_spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    df = large_spark.range(50_000).selectExpr("nullif(id, 0) AS word", "id AS bits")
    filtered_df = joins.bloom_prefilter(df, df.filter("bits < 500"), ["word"])
    assert (
        sum(
            metrics["shuffleRecordsWritten"]
            for metrics in collect_operator_metrics(filtered_df, "Exchange")
        )
        <= 500
    )
    assert filtered_df.columns == df.columns
    assert filtered_df.filter("bits < 500").count() == 500 <= filtered_df.count() < 650


def test_no_exact_key_when_rows_differ_only_in_non_candidate_columns(spark):
    rows = [(1, [[1], [2]]), (1, [[1, 2]]), (1, [[1, 2]]), (None, None), (2, None)]
    df = spark.createDataFrame(rows, "id int, parts array<array<int>>")
    assert minimal_keys(df, ["id"], [0, 2499, 2500]) == [
        ApproximateKey(2500, ("id",), 4, 1, 1)
    ]


def test_exact_key_satisfies_every_tolerance(spark):
    keys = minimal_keys(
        spark.range(9).selectExpr("id", "id % 2 AS odd"), ["odd", "id"], [0, 25]
    )
    assert keys == [
        ApproximateKey(25, ("id",), 9, 0, 0),
        ApproximateKey(0, ("id",), 9, 0, 0),
    ]


@pytest.mark.parametrize(
    ("columns", "allowances"), [([], [0]), (["id"], [-1]), (["absent"], [0])]
)
def test_minimal_keys_rejects_invalid_arguments(spark, columns, allowances):
    with pytest.raises(ValueError):
        minimal_keys(spark.range(1), columns, allowances)


@pytest.mark.parametrize("small_bytes", [2**23, -1])
def test_key_violations_match_hand_computed_values(
    large_spark, monkeypatch, small_bytes
):
    monkeypatch.setattr("casetally.operators.joins.MAX_SMALL_BYTES", small_bytes)
    rows = [(1, "a", 1), (1, "a", 2), (1, None, 3), (None, "a", 1), (None, "a", 2)]
    df = large_spark.createDataFrame(
        rows * 2 + [(2, "b", 9)] * 50, ["key", "b.c", "row"]
    )
    assert_rows_equal(
        find_key_violations(df, [["key"], ["b.c", "row"], ["key", "row"]]),
        [
            ("key", "b.c", 2, 1, 3, 2),
            ("key", "row", 2, 2, 3, 0),
            ("b.c,row", "key", 2, 2, 2, 0),
        ],
    )


def test_key_violations_match_brute_force(spark, rows):
    names, expected = [*COLUMNS, "other"], []
    for key_idx, key_name in enumerate(COLUMNS):
        row_counts = Counter(row[key_idx] for row in set(rows))
        for col_idx, name in enumerate(names):
            distinct_counts = Counter(
                value for value, _ in {(row[key_idx], row[col_idx]) for row in rows}
            )
            duplicate_keys, conflicting_keys = (
                sum(n > 1 for n in counts.values())
                for counts in (row_counts, distinct_counts)
            )
            excess_counts = (
                row_counts.total() - len(row_counts),
                row_counts.total() - distinct_counts.total(),
            )
            if conflicting_keys:
                expected.append(
                    (key_name, name, duplicate_keys, conflicting_keys, *excess_counts)
                )
    df = spark.createDataFrame(rows, names)
    assert_rows_equal(find_key_violations(df, [[name] for name in COLUMNS]), expected)
    assert_rows_equal(find_key_violations(df, []), [])


def test_column_values_of_rows_with_unique_keys_are_not_shuffled(
    large_spark, monkeypatch
):
    queries, materialize = [], unique_keys.materialize

    def materialize_spy(query, label):
        queries.append(query)
        return materialize(query, label)

    monkeypatch.setattr(joins, "MAX_SMALL_BYTES", -1)
    monkeypatch.setattr(unique_keys, "materialize", materialize_spy)
    correlated_exprs = [
        f"id % 19990 + {offset} AS same{offset}" for offset in range(40)
    ]
    violations = find_key_violations(
        large_spark.range(20_000).selectExpr("id", *correlated_exprs), [["same0"]]
    )
    shuffles = [
        metrics
        for query in (*queries, violations)
        for metrics in collect_operator_metrics(query, "Exchange")
    ]
    assert_rows_equal(violations, [("same0", "id", 10, 10, 10, 0)])
    assert sum(metrics["dataSize"] for metrics in shuffles) < 20_000 * 100


def test_inclusion_dependencies_match_hand_computed_values(spark):
    long_text = "x" * 100
    orders = [
        (1, "1"),
        (1, long_text),
        (2, ""),
        (9, long_text + "y"),
        (None, "A"),
        (9, None),
    ]
    people = [(1, long_text), (1, ""), (2, "a"), (3, "2"), (4, "2"), (5, None)]
    tables = {
        "orders": spark.createDataFrame(orders, "buyer int, `the.note` string"),
        "people": spark.createDataFrame(people, "id long, buyer string"),
        "rates": spark.createDataFrame([(1.0,)], "id double"),
    }
    assert_rows_equal(
        find_inclusion_dependencies(tables),
        [
            ("orders", "buyer", "people", "id", 3, 5, 2, 2 / 3, 2, 2),
            ("people", "buyer", "orders", "the.note", 4, 5, 2, 0.5, 3, 0),
        ],
    )


def test_discovers_star_schema_join_keys_in_one_scan_per_table(spark):
    pairs = discover_join_keys(spark, get_data_dir("sf0.01"))
    assert len(collect_scan_metrics(pairs)) == 4
    assert "Join" not in get_physical_plan(pairs)
    join_keys = collect_by_key(
        pairs, "child_table", "child_column", "parent_table", "parent_column"
    )
    customers = join_keys["dm_venta", "cliente_id", "dm_cliente", "cliente_id"]
    products = join_keys["dm_venta", "material_id", "dm_material", "material_id"]
    sku_classes = join_keys["dm_venta", "material_id", "revenue_maestro_sku", "sku"]
    assert min(pair.containment for pair in (customers, products, sku_classes)) > 0.8
    assert (
        products.multiplied_rows
        == 0
        < min(customers.multiplied_rows, sku_classes.multiplied_rows)
    )


def brute_force_foreign_keys(child: list[dict], parent: list[dict]) -> list[tuple]:
    def count_non_null(rows: list[dict], columns) -> Counter:
        values = (tuple(map(row.get, columns)) for row in rows)
        return Counter(value for value in values if None not in value)

    def is_contained(columns, key) -> bool:
        child_counts = count_non_null(child, columns)
        return 2 * len(child_counts.keys() & count_non_null(parent, key).keys()) >= len(
            child_counts
        )

    def is_key(columns) -> bool:
        distinct_rows = {tuple(row.values()) for row in parent}
        return len({tuple(map(row.get, columns)) for row in parent}) == len(
            distinct_rows
        )

    results = []
    for size in range(1, len(parent[0]) + 1):
        for key in filter(is_key, combinations(sorted(parent[0]), size)):
            if any(map(is_key, combinations(key, size - 1))):
                continue
            for columns in permutations(child[0], size):
                if is_contained(columns, key) and all(
                    map(is_contained, zip(columns), zip(key))
                ):
                    child_counts, parent_counts = count_non_null(
                        child, columns
                    ), count_non_null(parent, key)
                    overlap = len(child_counts.keys() & parent_counts.keys())
                    results.append(
                        (",".join(columns), "parent", ",".join(key), 0)
                        + (
                            len(child_counts),
                            len(parent_counts),
                            overlap,
                            overlap / len(child_counts),
                        )
                        + (
                            sum(
                                count
                                for value, count in child_counts.items()
                                if not parent_counts[value]
                            ),
                        )
                        + (
                            sum(
                                count
                                for value, count in child_counts.items()
                                if parent_counts[value] > 1
                            ),
                        )
                    )
    return results


def test_foreign_keys_match_brute_force(large_spark):
    rng = random.Random(3)
    parent = [
        {"id": key, "the.month": month, "zone": key % 3}
        for key in range(12)
        for month in ("a", "a,b", '"')[: 1 + key % 3]
    ]
    # `other` overlaps the parent ids, but pairs them with months they lack in the parent table.
    child = [
        {"buyer": row["id"], "when": row["the.month"], "other": rng.randrange(18)}
        for row in rng.choices(parent, k=200)
    ]
    child += [
        {"buyer": 0, "when": '"', "other": None},
        {"buyer": None, "when": "a", "other": 1},
    ]
    parent += parent[:2]
    child_df, parent_df = (
        large_spark.createDataFrame(rows) for rows in (child, parent)
    )
    expected = brute_force_foreign_keys(child, parent)
    assert [row[:3] for row in expected] == [("buyer,when", "parent", "id,the.month")]
    unrelated_df = large_spark.range(100, 110)
    assert_rows_equal(
        foreign_keys(child_df, {"parent": parent_df, "child": unrelated_df}), expected
    )


def test_discovers_composite_foreign_key_to_monthly_customer_master(spark):
    relationships = discover_foreign_keys(spark, get_data_dir("sf0.01"))
    assert collect_by_key(
        relationships, "child_columns", "parent_table", "parent_columns"
    ).keys() >= {
        ("cliente_id", "dm_cliente", "cliente_id"),
        ("cliente_id,mes", "dm_cliente_mensual", "cliente_id,mes"),
        ("material_id", "dm_material", "material_id"),
        ("material_id", "revenue_maestro_sku", "sku"),
    }
