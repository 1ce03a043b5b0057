"""Customers ranked by net revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from casetally.functions.amounts import safe_divide, share_of_total, total
from casetally.operators.aggregates import aggregate_by_year
from casetally.operators.filters import filter_official_lines
from casetally.operators.joins import join_null_safe
from casetally.operators.ranking import add_running_totals, top_n_per_group
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def _aggregate_yearly_revenue(
    spark: SparkSession, source: Source, period: Period, *keys: str
) -> DataFrame:
    lines = filter_official_lines(
        Tables(spark, source, period).sales, "cliente_id", "fecha_venta", "nr"
    )
    return aggregate_by_year(lines, [*keys, "cliente_id"], ["nr"]).drop("line_count")


def top_customers_per_area(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME, count: int = 10
) -> DataFrame:
    """Return the top customers by net revenue per area and year, with their share of the area."""
    area_keys = ["ano", "gerencia"]
    revenue = _aggregate_yearly_revenue(spark, source, period, "gerencia")
    top_customers = top_n_per_group(
        revenue, area_keys, [desc("nr"), "cliente_id"], count
    )
    area_totals = revenue.groupBy(*area_keys).agg(total("nr").alias("area_nr"))
    return join_null_safe(top_customers, area_totals, area_keys).select(
        *area_keys,
        "cliente_id",
        "place",
        "nr",
        share_of_total("nr", "area_nr").alias("area_share"),
    )


def customer_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify customers with positive yearly net revenue as A, B or C by cumulative share.

    A customer is A if higher-ranked customers hold less than `a_percent` of the year's revenue,
    and B if less than `b_percent`. The customer that crosses a threshold stays in the higher class.
    """
    ranked = add_running_totals(
        _aggregate_yearly_revenue(spark, source, period).filter(col("nr") > 0),
        ["ano"],
        [desc("nr"), "cliente_id"],
        {"customers": lit(1), "revenue": col("nr")},
    )
    preceding_nr_x100 = (col("revenue_so_far") - col("nr")) * 100
    total_nr = col("revenue_in_group")
    abc_class = (
        when(preceding_nr_x100 < total_nr * a_percent, "A")
        .when(preceding_nr_x100 < total_nr * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "ano",
        "cliente_id",
        "nr",
        col("customers_so_far").alias("place"),
        safe_divide("revenue_so_far", total_nr).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
