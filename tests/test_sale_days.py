"""Test that sale date filters scan only the month partitions containing those dates."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from casetally import Period, Scope, Tables
from casetally.plans import reports, upkeep
from casetally.sources.partitioned import write_sales_by_month
from casetally.sources.tables import index_sale_days, resolve_locations
from tests.builders import make_dataframe, make_sale
from tests.plans import collect_scan_metrics, get_physical_plan
from tests.support import assert_rows_equal, get_data_dir

MARCH = Period(date(2026, 3, 1), date(2026, 3, 31))
LINES = [
    make_sale(nr=1, fecha_venta="2026-02-28"),
    make_sale(nr=2, fecha_venta="2026-03-01"),
    # The April partition has dates before and after March, so min/max statistics can't prune it.
    make_sale(nr=3, fecha_venta="2026-04-02"),
    make_sale(nr=4, fecha_venta="2026-02-10", mes="202604"),
    make_sale(nr=5, fecha_venta="2026-03-31", mes="202605"),
    make_sale(nr=6, fecha_venta="2026-03-09", mes=None),
    make_sale(nr=7, fecha_venta="2026-03-09", mes="a/mes=%41 +ñ"),
    make_sale(nr=8, fecha_venta=None, mes="202606"),
]


@pytest.fixture
def fact(large_spark, tmp_path) -> str:
    path = str(tmp_path / "the fact")
    write_sales_by_month(make_dataframe(large_spark, "dm_venta", LINES), path)
    assert len(index_sale_days(large_spark, path)) == 7
    return path


def read_revenues(spark, fact: str, period: Period = MARCH) -> DataFrame:
    return Tables(spark, {"dm_venta": fact}, period).sales.select("nr")


def count_scanned_partitions(df: DataFrame) -> int:
    return sum(
        scan["numPartitions"]
        for scan in collect_scan_metrics(df)
        if "numPartitions" in scan
    )


def test_scans_only_partitions_with_dates_in_period(large_spark, fact):
    for month in ("202604", "202606"):
        for file in Path(fact, f"mes={month}").glob("*.parquet"):
            # Corrupt the files so that the query fails if it scans either partition.
            file.write_bytes(b"not Parquet")
    march_df = read_revenues(large_spark, fact)
    assert "dynamicpruningexpression" in get_physical_plan(march_df)
    assert count_scanned_partitions(march_df) == 4
    assert_rows_equal(march_df, [(2,), (5,), (6,), (7,)])
    assert (
        read_revenues(large_spark, fact, Period(start=date(2030, 1, 1))).collect() == []
    )


def test_partitions_written_after_indexing_are_scanned_until_reindexed(
    large_spark, fact
):
    new_sales = [
        make_sale(nr=9, fecha_venta="2026-03-15", mes="202604"),
        make_sale(nr=10, fecha_venta="2026-05-15"),
        make_sale(nr=11, fecha_venta="2026-07-15"),
    ]
    write_sales_by_month(make_dataframe(large_spark, "dm_venta", new_sales), fact)
    expected = [(2,), (6,), (7,), (9,)]
    assert_rows_equal(read_revenues(large_spark, fact), expected)
    assert count_scanned_partitions(read_revenues(large_spark, fact)) == 6

    assert index_sale_days(large_spark, fact) == ["202604", "202605", "202607"]
    assert index_sale_days(large_spark, fact) == []
    assert_rows_equal(read_revenues(large_spark, fact), expected)
    assert count_scanned_partitions(read_revenues(large_spark, fact)) == 4


def test_brand_pack_reports_prune_partitions_without_changing_results(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    store = str(tmp_path / "fact")
    scope = Scope(date(2026, 7, 1), date(2026, 9, 30))
    matching_months = upkeep.locate_sales_by_date(
        spark, data_dir, store=store
    ).collect()
    assert any(
        month.mes not in ("202607", "202608", "202609") for month in matching_months
    )
    partitioned_source = {**resolve_locations(data_dir), "dm_venta": store}
    for job in (
        reports.monthly_brand_pack_report,
        reports.monthly_grain_count,
        reports.daily_grain_count,
    ):
        report_df = job(spark, partitioned_source, scope=scope)
        assert count_scanned_partitions(report_df) == len(matching_months)
        assert_rows_equal(report_df, job(spark, data_dir, scope=scope))


@pytest.fixture
def table_name(large_spark):
    name = f"sales_{uuid.uuid4().hex}"
    yield name
    large_spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("layout", [["mes"], ["direccion", "mes"]])
def test_catalog_table_is_indexed_in_place(large_spark, tmp_path, table_name, layout):
    table_dir = tmp_path / "the 100% fact"
    fact = f"table:{table_name}"
    sales_df = make_dataframe(large_spark, "dm_venta", LINES).withColumnRenamed(
        "glosa", "Location"
    )
    sales_df.write.saveAsTable(table_name, partitionBy=layout, path=str(table_dir))
    assert count_scanned_partitions(read_revenues(large_spark, fact)) == 7

    unused_store = tmp_path / "copy"
    upkeep.locate_sales_by_date(
        large_spark, {"dm_venta": fact}, store=str(unused_store)
    )
    assert list(tmp_path.iterdir()) == [table_dir]
    assert count_scanned_partitions(read_revenues(large_spark, fact)) == 4
    assert_rows_equal(read_revenues(large_spark, fact), [(2,), (5,), (6,), (7,)])


def test_appending_to_or_relocating_catalog_partition_loses_no_rows(
    large_spark, tmp_path, table_name
):
    def make_late_sale_df(nr: int, month: str) -> DataFrame:
        return make_dataframe(
            large_spark,
            "dm_venta",
            [make_sale(nr=nr, fecha_venta="2026-03-15", mes=month)],
        )

    fact = f"table:{table_name}"
    make_dataframe(large_spark, "dm_venta", LINES[:5]).write.saveAsTable(
        table_name, partitionBy="mes"
    )
    assert len(index_sale_days(large_spark, fact)) == 4
    make_late_sale_df(9, "202604").write.saveAsTable(
        table_name, mode="append", partitionBy="mes"
    )
    # The month in the directory name differs from the catalog partition that will point to it.
    new_location = tmp_path / "mes=202605"
    make_late_sale_df(10, "202602").drop("mes").write.parquet(str(new_location))
    large_spark.sql(
        f"ALTER TABLE {table_name} PARTITION (mes = '202602') SET LOCATION '{new_location}'"
    )

    expected = [(2,), (5,), (9,), (10,)]
    assert_rows_equal(read_revenues(large_spark, fact), expected)
    assert index_sale_days(large_spark, fact) == ["202602", "202604"]
    assert_rows_equal(read_revenues(large_spark, fact), expected)
    assert (
        count_scanned_partitions(
            read_revenues(large_spark, fact, Period(end=date(2026, 2, 28)))
        )
        == 1
    )


def test_views_and_tables_without_month_partitions_are_read_without_index(
    large_spark, table_name
):
    sales_df = make_dataframe(large_spark, "dm_venta", LINES)
    sales_df.write.saveAsTable(table_name, partitionBy="direccion")
    sales_df.createTempView(f"{table_name}_view")
    for fact in (f"table:{table_name}", f"table:{table_name}_view"):
        assert index_sale_days(large_spark, fact) == []
        assert_rows_equal(read_revenues(large_spark, fact), [(2,), (5,), (6,), (7,)])
    large_spark.catalog.dropTempView(f"{table_name}_view")
