"""Audits of the fact table's territory columns, whose differences are undocumented."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, max_by, min_by, struct

from casetally.domain import STORED_TERRITORY_COLUMNS, TERRITORY_COLUMNS
from casetally.functions.amounts import count_lines_where, safe_divide, sum_or_zero
from casetally.functions.columns import (
    explode_rows,
    is_distinct_from,
    build_struct_array,
)
from casetally.operators.aggregates import roll_up, aggregate_by_territories
from casetally.operators.masters import get_monthly_customers
from casetally.operators.star import join_current_territory, territory_columns
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def _territory_struct(basis: str) -> Column:
    """Combine division and area into a struct, whose null fields compare as equal."""
    return struct(
        *(value.alias(name) for name, value in territory_columns(basis).items())
    )


def audit_territory_variants(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compare territory bases pairwise on all lines, totalling differing lines and volume by month."""
    tables = Tables(spark, source, period)
    subtotals = join_current_territory(
        aggregate_by_territories(tables.sales, ["hl"]), tables.customers
    )
    territories = (_territory_struct(basis).alias(basis) for basis in TERRITORY_COLUMNS)
    basis_pairs = (
        {"basis_a": lit(a), "basis_b": lit(b), "a": col(a), "b": col(b)}
        for a, b in combinations(sorted(TERRITORY_COLUMNS), 2)
    )
    comparisons = roll_up(subtotals, ["mes", *territories], ["hl"]).select(
        "*", explode_rows(*basis_pairs)
    )
    return roll_up(
        comparisons,
        ["mes", "basis_a", "basis_b"],
        [],
        count_lines_where(is_distinct_from("a", "b")).alias("differing_lines"),
        count_lines_where(
            is_distinct_from(col("a.direccion"), col("b.direccion"))
        ).alias("differing_division_lines"),
        sum_or_zero("hl", is_distinct_from("a", "b")).alias("differing_hl"),
    )


def audit_territory_against_snapshots(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Infer the meaning of each stored division/area pair from its snapshot match rates.

    Each line's three pairs are compared with the customer's snapshot for the line's month, its
    first snapshot and its latest snapshot.
    """
    tables = Tables(spark, source, period)
    territory = struct("direccion", "gerencia")
    snapshots = get_monthly_customers(
        tables.customer_snapshots, "direccion", "gerencia"
    ).select("cliente_id", "mes", territory.alias("own_month"))
    first_and_latest = tables.customer_snapshots.groupBy("cliente_id").agg(
        min_by(territory, "mes").alias("first"),
        max_by(territory, "mes").alias("latest"),
    )
    match_counts = (
        {
            "basis": lit(basis),
            "snapshot": lit(snapshot),
            "compared_lines": count_lines_where(col(snapshot).isNotNull()),
            "matching_lines": count_lines_where(
                col(snapshot) == _territory_struct(basis)
            ),
        }
        for basis, snapshot in product(
            STORED_TERRITORY_COLUMNS, ("own_month", "first", "latest")
        )
    )
    return (
        aggregate_by_territories(tables.sales, [])
        .join(snapshots, ["cliente_id", "mes"], "left")
        .join(first_and_latest, "cliente_id")
        .agg(build_struct_array(*match_counts).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("match_rate", safe_divide("matching_lines", "compared_lines"))
    )
