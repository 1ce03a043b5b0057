"""Sales by territory under different attribution rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetally.domain import TERRITORY_COLUMNS
from casetally.functions.columns import explode_rows, is_distinct_from
from casetally.operators.aggregates import (
    customer_count,
    roll_up,
    aggregate_lines,
    aggregate_by_territories,
    aggregate_by_year,
)
from casetally.operators.filters import filter_official_lines
from casetally.operators.masters import get_current_customers
from casetally.operators.star import (
    join_current_territory,
    join_customer_snapshot,
    territory_columns,
)
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

AMOUNTS = ("hl", "nr")


def sales_by_territory_basis(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate monthly sales by division and area under each of the four attribution bases.

    Each line is counted once per `basis`, so all four have the same monthly totals.
    """
    tables = Tables(spark, source, period)
    pre_aggregated = aggregate_by_territories(
        filter_official_lines(tables.sales), AMOUNTS
    )
    basis_rows = (
        {"basis": lit(basis), **territory_columns(basis)} for basis in TERRITORY_COLUMNS
    )
    attributed = join_current_territory(pre_aggregated, tables.customers).select(
        explode_rows(*basis_rows), "mes", "line_count", *AMOUNTS
    )
    return roll_up(attributed, ["basis", "mes", "direccion", "gerencia"], AMOUNTS)


def sales_by_snapshot_of_month(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate monthly sales by the area, depot and channel in that month's customer snapshot."""
    tables = Tables(spark, source, period)
    attributes = ("gerencia", "centro", "canal")
    customer_totals = aggregate_lines(
        filter_official_lines(tables.sales), ["cliente_id", "mes"], AMOUNTS
    )
    enriched = join_customer_snapshot(
        customer_totals, tables.customer_snapshots, attributes, spread=False
    )
    keys = [
        "mes",
        "matched",
        *(col(f"cliente_{name}").alias(name) for name in attributes),
    ]
    return roll_up(enriched, keys, AMOUNTS, customer_count())


def sales_under_fixed_structure(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    month: str = "202606",
) -> DataFrame:
    """Restate yearly sales using one month's territory snapshot for like-for-like comparison."""
    tables = Tables(spark, source, period)
    levels = ("direccion", "gerencia", "zona_venta")
    customer_totals = aggregate_by_year(
        filter_official_lines(tables.sales), ["cliente_id"], AMOUNTS
    )
    enriched = join_customer_snapshot(
        customer_totals, tables.customer_snapshots, levels, month, spread=False
    )
    keys = ["ano", "matched", *(col(f"cliente_{name}").alias(name) for name in levels)]
    return roll_up(enriched, keys, AMOUNTS)


def territory_transfer_matrix(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate the sales that move between areas when restated to the customer's current area.

    Customers missing from the master have no current area and are excluded.
    """
    tables = Tables(spark, source, period)
    from_area = col("gerencia").alias("from_gerencia")
    customer_totals = aggregate_by_year(
        filter_official_lines(tables.sales), ["cliente_id", from_area], AMOUNTS
    )
    current_areas = get_current_customers(tables.customers, "gerencia").toDF(
        "cliente_id", "to_gerencia"
    )
    reassigned = customer_totals.join(current_areas, "cliente_id").filter(
        is_distinct_from("from_gerencia", "to_gerencia")
    )
    keys = ["ano", "from_gerencia", "to_gerencia"]
    transfers = roll_up(reassigned, keys, AMOUNTS, customer_count())
    return transfers.select(*keys, "customers", "line_count", *AMOUNTS)
