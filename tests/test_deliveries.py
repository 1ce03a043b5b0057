"""Tests for schema evolution across deliveries and control totals computed on write."""

from datetime import date
from decimal import Decimal

import pytest

from casetally import Period, Scope, Tables
from casetally.plans.reports import monthly_brand_pack_report
from casetally.plans.upkeep import store_sales_by_month
from casetally.plans.upkeep.deliveries import (
    ControlCheckError,
    SchemaEvolvingFact,
    TypeConflictError,
)
from casetally.sources.controls import (
    ControlExpectations,
    open_control_log,
    control_aggregates,
)
from casetally.sources.partitioned import PartitionedTable, open_monthly_table
from casetally.sources.schemas import SchemaError
from tests.builders import make_dataframe, make_sale, source
from tests.plans import collect_scan_metrics
from tests.stops import stopped_after
from tests.support import assert_rows_equal, get_data_dir


def lines(spark, *columns: str, **overrides):
    return make_dataframe(spark, "dm_venta", [make_sale(**overrides)]).selectExpr(
        *columns
    )


def test_schema_evolves_without_rewriting_files(spark, tmp_path):
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    assert fact.read().isEmpty()
    fact.offer(1, lines(spark, "mes", "nr", "hl"))
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    fact.offer(
        2, lines(spark, "'new' AS `Tipo 2.0`", "nr AS NR", "mes", "NULL AS hl", mes="")
    )
    fact.offer(7, lines(spark, "hl"))

    reopened = SchemaEvolvingFact(spark, str(tmp_path))
    assert reopened.read().columns == ["mes", "nr", "hl", "Tipo 2.0", "delivery"]
    assert_rows_equal(
        reopened.read(),
        [
            ("202601", 100, 1, None, 1),
            ("", 100, None, "new", 2),
            (None, None, 1, None, 7),
        ],
    )
    assert reopened.read(["202601"]).count() == 1
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )


def test_type_conflict_is_recorded_once_and_can_be_corrected(spark, tmp_path):
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    fact.offer(1, lines(spark, "mes", "nr"))
    for _ in range(2):
        with pytest.raises(
            TypeConflictError, match=r"nr is string, not decimal\(18,4\)"
        ):
            fact.offer(2, lines(spark, "mes", "string(nr) AS nr", "hl"))
    conflict = {"column": "nr", "stored": "decimal(18,4)", "delivered": "string"}
    assert fact.receipts[1:] == [{"delivery": 2, "conflicts": [conflict]}]
    assert fact.schema.names == ["mes", "nr"]
    assert not (tmp_path / "lines" / "delivery=2").exists()
    with pytest.raises(SchemaError, match="reserved"):
        fact.offer(2, lines(spark, "1 AS Delivery"))

    fact.offer(2, lines(spark, "mes", "nr"))
    assert fact.read().count() == 2


def test_interrupted_delivery_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    with stopped_after(PartitionedTable, "replace"):
        SchemaEvolvingFact(spark, str(tmp_path)).offer(
            1, lines(spark, "mes", "nr", mes="202512")
        )
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    assert fact.read().isEmpty()
    receipt = fact.offer(1, lines(spark, "mes", "nr"))
    assert receipt["controls"] == {
        "line_count": 1,
        "nr": "100.0000",
        "mismatched_lines": 0,
        "revenue_gap": None,
    }
    assert (
        SchemaEvolvingFact(spark, str(tmp_path)).offer(1, lines(spark, "mes", "nr"))
        == receipt
    )
    assert_rows_equal(fact.read(), [("202601", 100, 1)])


def test_control_totals_require_no_extra_scan(spark, tmp_path):
    revenues = ["100.01", "100.02", "95", None]
    sales = make_dataframe(
        spark,
        "dm_venta",
        [make_sale(excise=0, nr=nr) for nr in revenues] + [make_sale(nr=1)],
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    table = open_monthly_table(spark, str(tmp_path), sales.schema)
    controls = table.replace(
        sales.mapInArrow(count_rows, sales.schema), *control_aggregates(sales.columns)
    )
    assert list(map(str, controls.values())) == ["5", "296.0300", "2", "-4.9800"]
    assert rows_scanned.value == table.read().count() == 5


def test_initial_load_and_refresh_each_log_control_totals(spark, tmp_path):
    late_sale = make_sale(
        fecha_venta="2026-12-30", fecha_carga="2026-12-31", excise=-10
    )
    store_sales_by_month(
        spark,
        source(spark, dm_venta=[make_sale(), make_sale(), late_sale]),
        store=str(tmp_path),
    )
    assert [
        list(record.values())
        for record in open_control_log(spark, str(tmp_path)).records
    ] == [
        [2, "200.0000", 0, None],
        [1, "100.0000", 1, "10.0000"],
    ]


def test_reusing_delivery_id_with_different_rows_raises(spark, tmp_path):
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    rows = [make_sale(mes=""), make_sale(mes="m" * 99), make_sale()]
    receipt = fact.offer(1, make_dataframe(spark, "dm_venta", rows))
    reordered_df = make_dataframe(spark, "dm_venta", rows[::-1])
    assert (
        fact.offer(
            1, reordered_df.select(*map(str.upper, reversed(reordered_df.columns)))
        )
        == receipt
    )

    # The first two cases have the same control totals as the accepted delivery.
    for changed_rows in (
        [*rows[:2], make_sale(cliente_id=2)],
        [make_sale(mes=None), *rows[1:]],
        rows * 3,
        [],
    ):
        with pytest.raises(ControlCheckError, match="other lines were accepted"):
            fact.offer(1, make_dataframe(spark, "dm_venta", changed_rows))
    assert len(fact.receipts) == 2
    assert_rows_equal(fact.read().select(reordered_df.columns), reordered_df)


def test_delivery_failing_control_checks_is_not_visible(spark, tmp_path):
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    expectations = ControlExpectations(2, Decimal(200), max_mismatched_lines=0)
    truncated_df = make_dataframe(
        spark, "dm_venta", [make_sale(fecha_venta="2025-12-01", excise=-10)]
    )
    with pytest.raises(ControlCheckError):
        fact.offer(1, truncated_df, expectations)
    assert fact.receipts[0]["failures"] == [
        "line_count is 1, not 2",
        "nr is 100.0000, not 200",
        "mismatched_lines is 1, over 0",
    ]
    assert SchemaEvolvingFact(spark, str(tmp_path)).read().isEmpty()

    for _ in range(2):
        fact.offer(
            1,
            make_dataframe(spark, "dm_venta", [make_sale(excise=0)] * 2),
            expectations,
        )
        fact.offer(
            2, make_dataframe(spark, "dm_venta", []), ControlExpectations(0, Decimal(0))
        )
    assert_rows_equal(fact.read().select("mes"), [("202601",)] * 2)


def test_period_filter_prunes_partitions(spark, tmp_path):
    deliveries = [
        [
            make_sale(nr=1, fecha_venta="2026-02-28"),
            make_sale(nr=2, fecha_venta="2026-03-01"),
        ],
        [
            make_sale(nr=3, fecha_venta="2026-04-01"),
            make_sale(nr=4, fecha_venta="2026-02-10", mes="202604"),
        ],
        [
            make_sale(nr=5, fecha_venta="2026-03-31", mes=month)
            for month in ("202604", "", "m" * 99)
        ],
        [make_sale(nr=6, fecha_venta=None)],
    ]
    for delivery_id, rows in enumerate(deliveries):
        SchemaEvolvingFact(spark, str(tmp_path)).offer(
            delivery_id, make_dataframe(spark, "dm_venta", rows)
        )
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    march_df = fact.read(period=Period(date(2026, 3, 1), date(2026, 3, 31))).select(
        "nr"
    )
    assert [scan["numPartitions"] for scan in collect_scan_metrics(march_df)] == [4]
    assert_rows_equal(march_df, [(2,), (5,), (5,), (5,)])
    assert_rows_equal(
        fact.read(period=Period(end=date(2026, 2, 28))).select("nr"), [(1,), (4,)]
    )
    assert fact.read(period=Period(start=date(2030, 1, 1))).isEmpty()


def test_brand_pack_report_runs_on_deliveries_with_different_schemas(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    fact = SchemaEvolvingFact(spark, str(tmp_path))
    sales = Tables(spark, data_dir).sales
    quarter = (date(2026, 7, 1), date(2026, 9, 30))
    fact.offer(1, sales.filter("fecha_carga < '2026-08-01'").drop("porte"))
    fact.offer(2, sales.filter("fecha_carga >= '2026-08-01'").drop("glosa"))
    actual, expected = (
        monthly_brand_pack_report(spark, tables, scope=Scope(*quarter))
        for tables in (fact.in_place_of(data_dir, Period(*quarter)), data_dir)
    )
    assert not expected.isEmpty()
    assert_rows_equal(actual, expected)
