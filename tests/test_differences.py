"""Tests for diffing two versions of a table with a hash tree."""

import pytest
from pyspark.sql.functions import col, expr, lit

from casetally.operators.differences import compare_versions
from casetally.sources.schemas import SchemaError
from tests.plans import collect_operator_metrics
from tests.support import assert_rows_equal

SCHEMA = "id long, line int, `a.b` string, Side string"


@pytest.mark.parametrize("keys", [["id", "line"], ["code", "id", "line"]])
def test_detects_extra_missing_and_changed_rows(spark, keys):
    common_rows = [
        (1, 1, "x", None),
        (1, 1, "x", None),
        (None, 2, None, None),
        (2**63 - 1, 1, "", ""),
    ]
    replica = [
        (-(2**63), 1, "gone", "x"),
        (3, 1, "é", "x"),
        (None, 1, None, "x"),
        *[(5, 1, "thrice", "x")] * 3,
        *[(6, 1, "p", "q"), (6, 1, "r", "s")],
    ]
    source = [
        (1, 2, "new", "x"),
        (3, 1, "e\N{COMBINING ACUTE ACCENT}", "x"),
        (None, 1, "x", None),
        (5, 1, "thrice", "x"),
        *[(6, 1, "p", "s"), (6, 1, "r", "q")],
    ]
    replica, source = (
        spark.createDataFrame(rows, SCHEMA).coalesce(2).withColumn("code", lit("k"))
        for rows in (common_rows + replica, source + common_rows[::-1])
    )
    reordered = source.select("code", "Side", "`a.b`", "line", "id")
    assert_rows_equal(
        compare_versions(replica, reordered, keys, fanout_bits=22).drop("code"),
        [
            (-(2**63), 1, "extra", 1, 0, None),
            (1, 2, "missing", 0, 1, None),
            (3, 1, "different", 1, 1, "a.b"),
            (None, 1, "different", 1, 1, "Side,a.b"),
            (5, 1, "different", 3, 1, ""),
            (6, 1, "different", 2, 2, ""),
        ],
    )


def test_shuffles_only_mismatched_ranges(large_spark, monkeypatch):
    monkeypatch.setattr("casetally.operators.joins.MAX_SMALL_BYTES", -1)
    source = large_spark.range(200_000, numPartitions=4).withColumn(
        "amount", col("id") % 7
    )
    replica = source.filter("id != 5").withColumn(
        "amount", expr("if(id = 150000, 9, amount)")
    )
    differences = compare_versions(replica, source, ["id"], fanout_bits=6)
    assert_rows_equal(
        differences,
        [(5, "missing", 0, 1, None), (150_000, "different", 1, 1, "amount")],
    )
    shuffles = collect_operator_metrics(differences, "Exchange")
    assert 0 < sum(metrics["shuffleRecordsWritten"] for metrics in shuffles) < 1000


def test_tree_traversal_stops_early_when_all_rows_differ(spark, monkeypatch):
    monkeypatch.setattr("casetally.operators.differences.MAX_SCREEN_NODES", 10)
    source = spark.range(500).withColumn("amount", lit(1))
    differences = compare_versions(
        source.withColumn("amount", lit(2)), source, ["id"], 3
    )
    assert_rows_equal(
        differences, [(key, "different", 1, 1, "amount") for key in range(500)]
    )


@pytest.mark.parametrize(
    "other", ["id long", "id long, n long", "id long, n int, more int"]
)
def test_rejects_mismatched_schemas(spark, other):
    replica, source = (
        spark.createDataFrame([], schema) for schema in ("id long, n int", other)
    )
    with pytest.raises(SchemaError):
        compare_versions(replica, source, ["id"])
