"""Tests for benchmark contamination detection, checked against a brute-force reference."""

import re

import pytest
from pyspark.sql.functions import concat, inline

from casetally.llm.containment import count_item_matches, decontaminate, match_benchmark
from casetally.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    documents,
    prose,
    read_shared_table,
    shingle_set,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, get_data_dir


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def reference_containment(docs, items, threshold: float = 0.8) -> list[tuple]:
    def to_shingle_sets(rows):
        return [
            (key, shingle_set(re.findall(r"[^\W_]+", text.lower())))
            for key, text in rows
        ]

    item_sets = to_shingle_sets(items)
    return [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in to_shingle_sets(docs)
        for item_id, item_shingles in item_sets
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    ]


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 10**7), (0.5, 5000)])
def test_matches_complete_truncated_and_split_items_of_any_size(
    spark, threshold, index_bytes
):
    items = {size: words(size, size) for size in (5, 6, 14, 30, 104, 600)}
    docs = []
    for size, item in items.items():
        noise = [words(700, 1000 * size + i) for i in range(3)]
        for prefix_length in (
            size,
            size * 9 // 10,
            size * 8 // 10 + 1,
            size * 8 // 10,
            size // 2,
        ):
            docs.append(" ".join(noise[0] + item[:prefix_length] + noise[1]))
        docs.append("!! ".join(item).upper())
        docs.append(" ".join(item[size // 2 :] + noise[2] + item[: size // 2]))
    docs, items = list(enumerate(docs)), [
        (size, " ".join(item)) for size, item in items.items()
    ]
    matched = match_benchmark(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        threshold,
        index_bytes=index_bytes,
    )
    expected = reference_containment(docs, items, threshold)
    assert 0.8 in {containment for _, _, containment in expected}
    assert_rows_equal(matched.select("doc_id", inline("matches")), expected)


@pytest.mark.parametrize(
    ("index_bytes", "small_bytes"), [(10**7, 0), (1000, 10**7), (1000, 0)]
)
def test_handles_edge_case_rows(
    spark, large_spark, monkeypatch, index_bytes, small_bytes
):
    monkeypatch.setattr("casetally.operators.joins.MAX_SMALL_BYTES", small_bytes)
    spark = spark if small_bytes else large_spark
    item = prose(15, 1)
    items = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "short too"),
        (3, "short too"),
        (None, prose(40, 2)),
    ]
    contaminated = [
        (4, f"{prose(300_000, 3)} {item}"),
        (None, item),
        (5, "too short"),
        (5, "too short"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + contaminated), "matches", "item_id"
    )
    matched = match_benchmark(docs, items, index_bytes=index_bytes)
    actual = matched.select(
        "doc_id", "matches.item_id", "short_matches.item_id"
    ).collect()
    expected_matches = [(doc_id, [], []) for doc_id, _ in clean]
    expected_matches += [
        (4, [1, None], []),
        (None, [1, None], []),
        (5, [], [4]),
        (5, [], [4]),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected_matches, key=str)
    expected = with_conflicting_columns(documents(spark, clean), "matches", "item_id")
    assert_rows_equal(
        decontaminate(docs, items, short_items=True, index_bytes=index_bytes), expected
    )


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    items = [(size, prose(size, size)) for size in range(1, 6)] + [
        (6, prose(2, 2)),
        (7, "?!"),
    ]
    docs = {key: f"{prose(9, 10)} {item.upper()}, {item}." for key, item in items[:5]}
    docs |= {
        6: prose(3, 4),
        7: words(4, 4)[-1],
        8: f"un{prose(1, 1)} ?!",
        9: prose(3, 3),
    }
    matched = match_benchmark(documents(spark, docs), make_benchmark_df(spark, items))
    expected = [(key, key, 1.0) for key in range(1, 6)] + [(2, 6, 1.0), (9, 3, 1.0)]
    assert_rows_equal(
        matched.select("doc_id", inline(concat("matches", "short_matches"))), expected
    )


def test_short_items_are_counted_but_only_drop_documents_when_enabled(spark):
    docs = documents(
        spark, {1: "Once upon a time", 2: "Plan A", 3: "Nothing", 4: prose(9, 1)}
    )
    items = make_benchmark_df(spark, [(1, "A."), (2, prose(9, 1))])
    assert_rows_equal(
        count_item_matches(match_benchmark(docs, items)), [(1, True, 2), (2, False, 1)]
    )
    assert_rows_equal(decontaminate(docs, items).select("doc_id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        decontaminate(docs, items, short_items=True).select("doc_id"), [(3,)]
    )


def test_matches_items_in_text_without_spaces(spark):
    # These questions and texts are synthetic test data.
    items = [
        (1, "小明有三个苹果，他还剩下几个呢？"),
        (2, "コーヒーは一杯いくらですか"),
        (3, "北极熊"),
    ]
    docs = {
        1: "老师说小明有三个苹果他还剩下几个呢请回答",
        2: "老师说小明有三个苹果，他还剩下几只梨",
        3: "あの店のホットコーヒーは一杯いくらですかと聞いた",
        4: "我看见了北极熊和海豹",
        5: "小明有三个朋友，北极没有熊猫",
    }
    matched = match_benchmark(documents(spark, docs), make_benchmark_df(spark, items))
    expected = [(1, 1, 1.0), (2, 1, 0.8), (3, 2, 1.0), (4, 3, 1.0)]
    assert_rows_equal(
        matched.select("doc_id", inline(concat("matches", "short_matches"))), expected
    )


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, {1: prose(20, 1)}), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert decontaminate(
        documents(spark, {}), make_benchmark_df(spark, [(1, prose(20, 1))])
    ).isEmpty()


def test_matches_reference_on_shared_dataset(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_shared_table("documents")]
    expected = reference_containment(
        docs, [(row["item_id"], row["text"]) for row in read_shared_table("benchmark")]
    )
    actual = benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert expected
    assert actual.count() == len(docs)
    assert_rows_equal(
        actual.filter("contaminated").selectExpr("doc_id", "int(items)", "containment"),
        expected,
    )
