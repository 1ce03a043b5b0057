"""Prices and discounts per case. Each is a ratio of sums, so it is weighted by volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.amounts import discount_per_case, ptr_base, ptr_final
from casetally.operators import aggregates
from casetally.operators.aggregates import aggregate_lines, aggregate_by_year
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def gross_price_by_product(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the gross price per case by product and month."""
    lines = filter_official_sales(Tables(spark, source, period).sales)
    sums = aggregate_lines(lines, ["mes", "material_id"], ["caja_fisica", "gsi"])
    return sums.withColumn("ptr_base", ptr_base("gsi", "caja_fisica"))


def discount_per_case_by_area(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the discount per case by area, product and year."""
    lines = filter_official_sales(Tables(spark, source, period).sales)
    sums = aggregate_by_year(
        lines, ["gerencia", "material_id"], ["caja_fisica", "descuento"]
    )
    return sums.withColumn(
        "discount_per_case", discount_per_case("descuento", "caja_fisica")
    )


def final_price_by_customer(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the price per case after discounts by customer, category and year."""
    lines = filter_official_sales(Tables(spark, source, period).sales)
    keys = ["cliente_id", "estratificacion"]
    sums = aggregate_by_year(lines, keys, ["caja_fisica", "gsi", "descuento"])
    return sums.withColumn("ptr_final", ptr_final("gsi", "descuento", "caja_fisica"))


def compare_porte_to_price(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = ("mes", "direccion", "material_id"),
) -> DataFrame:
    """Compare the undocumented `porte` amount, total and per case, to the final price per case."""
    return aggregates.compare_porte_to_price(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )
