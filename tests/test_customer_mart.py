"""Tests for the bucketed customer mart: query plans, skew handling and versioning."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from casetally import Tables
from casetally.operators.masters import get_current_customers, get_latest_per_key
from casetally.plans.extracts import lines_with_masters
from casetally.plans.upkeep.mart import (
    CustomerMart,
    customer_profiles,
    publish_customer_mart,
)
from casetally.sources.tables import resolve_locations
from tests.builders import make_sale, source
from tests.plans import collect_operator_metrics, get_physical_plan
from tests.stops import stopped_after
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tables(large_spark, awkward_folder):
    return Tables(large_spark, awkward_folder)


@pytest.fixture(scope="module")
def mart(large_spark, tables, tmp_path_factory):
    """Publish a mart and reopen it by path without catalog entries, as another application would."""
    store_path = str(tmp_path_factory.mktemp("mart") / "it's here")
    existing_tables = {table.name for table in large_spark.catalog.listTables()}
    CustomerMart.publish(
        tables.sales, tables.customers, store_path, buckets=16, rows_per_split=10
    )
    for name in {
        table.name for table in large_spark.catalog.listTables()
    } - existing_tables:
        large_spark.sql(f"DROP TABLE {name}")
    return CustomerMart.open(large_spark, store_path)


def test_customer_join_avoids_shuffle_and_preserves_all_lines(mart, tables):
    joined_df = mart.lines.join(
        mart.customers.select("cliente_id", "canal"), "cliente_id", "left"
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert "Exchange" not in get_physical_plan(joined_df)
    customers_df = get_current_customers(tables.customers, "canal")
    assert_rows_equal(joined_df, tables.sales.join(customers_df, "cliente_id", "left"))
    assert set(mart.customers.columns) == set(tables.customers.columns)


def test_star_join_on_mart_avoids_shuffle(mart, tables, awkward_folder):
    joined_df = lines_with_masters(tables.spark, mart.in_place_of(awkward_folder))
    assert collect_operator_metrics(joined_df, "Exchange") == []
    latest_customers_df = get_latest_per_key(tables.customers, ["cliente_id"], "mes")
    unbucketed_source = {
        **resolve_locations(awkward_folder),
        "dm_cliente": latest_customers_df,
    }
    assert_rows_equal(joined_df, lines_with_masters(tables.spark, unbucketed_source))


def test_skewed_customer_is_split_across_tasks_without_shuffle(mart, tables):
    def join_with_partition_id(lines_df, customers_df):
        joined_df = lines_df.join(
            customers_df.select("cliente_id", "canal"), "cliente_id", "left"
        )
        return joined_df.select(
            "cliente_id", "canal", spark_partition_id().alias("task")
        )

    result_df = mart.per_customer(join_with_partition_id)
    assert not re.search(r"\bExchange", get_physical_plan(result_df))
    rows = result_df.collect()
    assert len(rows) == tables.sales.count()
    assert len({row.task for row in rows if row.cliente_id == 7}) > 2
    assert len({row.task for row in rows if row.cliente_id == 8}) == 1


def test_profiles_shuffle_only_skewed_customer_aggregates(mart):
    expected_df = customer_profiles(mart.lines, mart.customers)
    assert collect_operator_metrics(expected_df, "Exchange") == []
    assert_rows_equal(mart.profiles, expected_df)


def test_rerun_replaces_mart_and_failed_run_leaves_no_partial_version(spark, tmp_path):
    customers = [
        {"cliente_id": 1, "mes": "202512", "gerencia": "G0"},
        *[{"cliente_id": 1, "mes": "202601", "gerencia": "G1"}] * 2,
        {"cliente_id": 2, "mes": "202601", "nombre": "Idle"},
    ]
    sales = [
        make_sale(material_id=5, nr=30),
        make_sale(material_id=4, nr=30, gerencia="G1", numero_documento_venta=2),
        make_sale(material_id=None, nr=99, gerencia=None, fecha_venta=None),
        make_sale(cliente_id=3, indicadores_comerciales=0),
        make_sale(cliente_id=None),
    ]

    def publish(sales_rows):
        tables = source(spark, dm_venta=sales_rows, dm_cliente=customers)
        return publish_customer_mart(spark, tables, store=str(tmp_path), buckets=2)

    publish(sales[:1])
    with stopped_after(CustomerMart, "_write"):
        publish(sales)
    assert len(list(tmp_path.glob("edition-*"))) == 1
    assert CustomerMart.open(spark, str(tmp_path)).lines.count() == 1

    sale_date = date(2026, 1, 15)
    assert_rows_equal(
        publish(sales),
        [
            (1, True, None, "G1", None, 2, sale_date, sale_date, 3, 159, 30, 4),
            (2, True, "Idle", None, None, 0, None, None, 0, 0, 0, None),
            (3, False, None, None, None, 0, None, None, 0, 0, 0, None),
        ],
    )
    assert CustomerMart.open(spark, str(tmp_path)).lines.count() == 5
