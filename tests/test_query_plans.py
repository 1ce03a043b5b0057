"""Test physical plan properties that matter on a large cluster."""

import re
from collections import Counter
from datetime import date
from functools import partial
from inspect import signature

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from casetally import Period, Scope, Tables
from casetally.catalog import JOBS
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.plans import audits, customers, extracts, reports, territory
from casetally.plans.audits.sampling import sample_documents
from casetally.plans.reports.brand_pack import ReportView
from casetally.sources.partitioned import write_sales_by_month
from casetally.sources.tables import resolve_locations
from tests.plans import get_physical_plan
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def small():
    return get_data_dir("sf0.001")


def get_fact_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "dm_venta.parquet" in node]


def get_broadcast_join_keys(plan: str) -> set[str]:
    return set(re.findall(r"\) BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)", plan))


def test_report_scans_fact_once_with_filter_pushdown_and_column_pruning(spark, small):
    (scan,) = get_fact_scans(
        get_physical_plan(reports.monthly_brand_pack_report(spark, small))
    )
    pushed_filters = re.search("PushedFilters: .*", scan)[0]
    assert "GreaterThanOrEqual(fecha_venta,2025-01-01)" in pushed_filters
    assert "LessThanOrEqual(fecha_venta,2026-12-31)" in pushed_filters
    assert "EqualTo(direccion,PE Dir Centro Orient)" in pushed_filters
    assert "EqualTo(indicadores_comerciales,1)" in pushed_filters
    assert "In(estratificacion" in pushed_filters
    assert "Output [16]" in scan


def test_period_filter_prunes_month_partitions(spark, small, tmp_path):
    write_sales_by_month(Tables(spark, small).sales, f"{tmp_path}/dm_venta.parquet")
    lines_df = extracts.lines_in_months(spark, tmp_path)
    assert re.search(
        r"PartitionFilters: .*>= 202607.*<= 202609", get_physical_plan(lines_df)
    )
    period = Period(first_month="202501", last_month="202503")
    report_df = reports.discount_breakdown(spark, tmp_path, period=period)
    assert re.search(
        r"PartitionFilters: .*>= 202501.*<= 202503", get_physical_plan(report_df)
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "period" in signature(job).parameters],
)
def test_period_filter_is_pushed_down_to_every_fact_scan(
    large_spark, small, monkeypatch, name
):
    class PlanCaptured(Exception):
        pass

    def capture_plan_on_save(df, path):
        raise PlanCaptured(get_physical_plan(df))

    monkeypatch.setattr("casetally.sources.workspace.save", capture_plan_on_save)
    try:
        plan = get_physical_plan(
            JOBS[name](large_spark, small, period=Period(start=date(2026, 3, 1)))
        )
    except PlanCaptured as exc:
        plan = str(exc)
    assert get_fact_scans(plan)
    assert all(
        "GreaterThanOrEqual(fecha_venta,2026-03-01)" in scan
        for scan in get_fact_scans(plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_brand_pack_report,
        extracts.lines_with_masters,
        extracts.lines_with_customers,
    ],
)
def test_planning_with_large_dimension_reads_no_fact_rows_and_writes_nothing(
    large_spark, small, monkeypatch, job
):
    monkeypatch.delattr("casetally.sources.workspace.shared_folder")
    sales_df = Tables(large_spark, small).sales
    unreadable_df = sales_df.withColumn(
        "cliente_id", raise_error("read too early").cast("long")
    )
    job(large_spark, {**resolve_locations(small), "dm_venta": unreadable_df})
    assert len(get_fact_scans(get_physical_plan(job(large_spark, small)))) == 1


@pytest.fixture(scope="module")
def one_customer(large_spark, small, tmp_path_factory):
    """Return a session with a low skew threshold and a source whose sales share one customer."""
    path = tmp_path_factory.mktemp("crowded") / "fact"
    session = large_spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = Tables(session, small).sales.withColumn(
        "cliente_id", lit(4_100_000_000)
    )
    skewed_df.withColumn("mes", lit("202601")).repartition(4).write.parquet(str(path))
    return session, {**resolve_locations(small), "dm_venta": path}


@pytest.mark.parametrize("attribution", ["at_sale", "current"])
@pytest.mark.parametrize("master", ["master", "newest", "monthly"])
def test_hot_customer_rows_are_distributed_across_partitions_in_every_report_view(
    one_customer, monkeypatch, attribution, master
):
    join_with_small_splits = partial(join_spread, rows_per_split=50)
    monkeypatch.setattr("casetally.operators.star.join_spread", join_with_small_splits)
    lines_df = reports.brand_pack_lines(
        *one_customer, scope=Scope(division=()), view=ReportView(attribution, master)
    )
    rows_per_task = Counter(
        row.task for row in lines_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_hot_customer_uses_skew_join_without_blocking_filter_pushdown(one_customer):
    joined_df = extracts.lines_with_masters(*one_customer)
    recent_df = joined_df.where(col("fecha_venta") >= date(2025, 1, 1))
    recent_df.collect()
    (scan,) = (
        node
        for node in get_physical_plan(recent_df).split("\n\n")
        if "ReadSchema" in node and "fecha_venta" in node
    )
    assert "GreaterThanOrEqual(fecha_venta,2025-01-01)" in scan
    assert "skew=true" in get_physical_plan(recent_df)


def test_small_dimensions_are_broadcast_without_shuffling_fact(spark, small):
    plan = get_physical_plan(extracts.lines_with_masters(spark, small))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 3
    assert "hashpartitioning" not in plan


def test_large_dimension_uses_salted_join_instead_of_broadcast(large_spark, small):
    tables = Tables(large_spark, small)
    joined_df = join_spread(
        tables.sales, tables.customers, ["cliente_id"], rows_per_split=100
    )
    plan = get_physical_plan(joined_df.where("nr > 5").select("nr", "canal"))
    main_scan, *key_scans = get_fact_scans(plan)
    assert "Output [4]" in main_scan
    assert "GreaterThan(nr,5.0000)" in main_scan
    assert all("Output [1]" in scan for scan in key_scans)
    assert re.search(r"hashpartitioning\(cliente_id#\w+, _salt", plan)
    assert get_broadcast_join_keys(plan) == {"_key"}


@pytest.mark.parametrize(("products", "broadcast"), [(1000, True), (10**9, False)])
def test_small_lookup_join_broadcasts_only_when_lookup_fits(
    large_spark, products, broadcast
):
    joined_df = join_small_lookup(
        large_spark.range(10), large_spark.range(products), ["id"]
    )
    assert get_broadcast_join_keys(get_physical_plan(joined_df)) == {
        "id" if broadcast else "_key"
    }


def test_top_n_uses_partial_window_limit_and_reuses_exchange(spark, small):
    top_customers_df = customers.top_customers_per_area(spark, small)
    for result_df in (
        top_customers_df,
        sample_documents(Tables(spark, small).sales, 5),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(result_df))
        result_df.collect()
        assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("subject", [reports, extracts, audits, territory])
def test_plans_have_no_python_udfs_or_cross_joins(spark, small, subject):
    for name in subject.__all__:
        plan = get_physical_plan(getattr(subject, name)(spark, small))
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoop", plan
        ), name
