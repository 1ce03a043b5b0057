"""Price and discount variation across lines and over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, rint, struct, when

from casetally.domain import LINE_KEY
from casetally.functions.amounts import billed_value, safe_divide
from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.operators.ranking import lower_median, percentile, rank_distinct_values
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

PRODUCT_MONTH_KEYS = ("material_id", "mes")


def price_corridor(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the min, max and exact percentiles of the final price per case, by product and month.

    Lines are weighted equally, so the largest customers' volumes don't dominate the
    distribution.
    """
    lines = filter_official_sales(Tables(spark, source, period).sales).filter(
        col("caja_fisica") > 0
    )
    prices = rank_distinct_values(
        lines, PRODUCT_MONTH_KEYS, safe_divide(billed_value(), "caja_fisica")
    )
    return prices.groupBy(*PRODUCT_MONTH_KEYS).agg(
        F.max("rows_in_group").alias("line_count"),
        F.min("value").alias("min_price"),
        *(percentile(percent).alias(f"p{percent}") for percent in (10, 50, 90)),
        F.max("value").alias("max_price"),
    )


def _discount_basis_points() -> Column:
    """Return the discount in whole basis points of a positive gross, rounding half away from zero.

    Double precision is enough for almost every line. Exact decimal division is several times
    slower, so it is used only where floating-point error could change the rounded result.
    """
    approx_bp = -10_000 * safe_divide("descuento", "gsi")
    is_safe_to_round = F.abs(approx_bp - rint(approx_bp)) < 0.5 - 1e-12 * F.abs(
        approx_bp
    )
    exact_abs_bp = expr("(20000 * abs(descuento) + gsi) div nullif(2 * gsi, 0)")
    return (
        when(is_safe_to_round, rint(approx_bp).cast("long"))
        .when(approx_bp < 0, -exact_abs_bp)
        .otherwise(exact_abs_bp)
    )


def discount_outliers(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    margin_bp: int = 2000,
) -> DataFrame:
    """Return sale lines discounted more than `margin_bp` above their product's monthly median."""
    lines = (
        filter_official_sales(
            Tables(spark, source, period).sales, "descuento", *PRODUCT_MONTH_KEYS
        )
        .filter(col("gsi") > 0)
        .select(*LINE_KEY, "cliente_id", *PRODUCT_MONTH_KEYS, "gsi", "descuento")
        .withColumn("discount_bp", _discount_basis_points())
    )
    medians = (
        rank_distinct_values(lines, PRODUCT_MONTH_KEYS, col("discount_bp"))
        .groupBy(*PRODUCT_MONTH_KEYS)
        .agg(lower_median().alias("median_bp"))
    )
    return (
        join_small_lookup(
            lines, materialize(medians, "median-discounts"), PRODUCT_MONTH_KEYS, "inner"
        )
        .filter(col("discount_bp") > col("median_bp") + margin_bp)
        .select(*lines.columns, "median_bp")
    )


def list_price_changes(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the dates on which a product's price to retailers changed in a division.

    The daily price is the mode across that day's lines, with ties broken by the highest price, so
    that a few manual overrides aren't mistaken for a list price change.
    """
    series_keys = ["material_id", "direccion"]
    lines = filter_official_sales(
        Tables(spark, source, period).sales, *series_keys, "fecha_venta"
    )
    date_window = Window.partitionBy(*series_keys).orderBy("fecha_venta")
    return (
        lines.filter(col("ptr") > 0)
        .groupBy(*series_keys, "fecha_venta", "ptr")
        .count()
        .groupBy(*series_keys, "fecha_venta")
        .agg(F.max(struct("count", "ptr"))["ptr"].alias("new_ptr"))
        .select(
            *series_keys,
            "fecha_venta",
            lag("fecha_venta").over(date_window).alias("previous_date"),
            lag("new_ptr").over(date_window).alias("old_ptr"),
            "new_ptr",
        )
        .filter(col("new_ptr") != col("old_ptr"))
        .withColumn(
            "change_rate", safe_divide(col("new_ptr") - col("old_ptr"), "old_ptr")
        )
    )
