"""Aggregations that read only the billing fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from casetally.functions.amounts import ptr_final
from casetally.functions.codes import classify_document_type
from casetally.operators import aggregates
from casetally.operators.aggregates import document_count, aggregate_lines
from casetally.operators.filters import (
    filter_commercial,
    filter_document_class,
    filter_official_lines,
    filter_official_sales,
)
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

CATEGORY_KEYS = ("mes", "direccion", "estratificacion")
PRODUCT_KEYS = ("mes", "direccion", "material_id")


def volume_totals(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Sum hectolitres, physical cases and equivalent cases by the given fact table columns."""
    return aggregates.sum_volume(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )


def revenue_totals(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Sum gross sales, excise, discounts and net revenue by the given fact table columns."""
    return aggregates.sum_revenue(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )


def sum_extended_measures(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Sum the cost, margin, tax and invoice measures omitted from the brand and pack report."""
    return aggregates.sum_extended_measures(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )


def customer_material_month(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate billing to the standard business grain: customer, product and stored month."""
    return aggregates.customer_material_month(
        filter_official_lines(Tables(spark, source, period).sales)
    )


def discount_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = ("mes", "gerencia", "estratificacion"),
) -> DataFrame:
    """Break discounts down into channel, promotion, combo and an unexplained remainder."""
    return aggregates.discount_breakdown(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )


def net_of_credit_notes(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Return volume and revenue for sales, credit notes and sales net of credit notes."""
    return aggregates.net_of_credit_notes(
        filter_official_lines(Tables(spark, source, period).sales), keys
    )


def plain_sales_summary(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    keys: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Return volume, revenue and final case price, excluding credit notes, gifts and exchanges."""
    lines = filter_official_sales(Tables(spark, source, period).sales)
    summary = aggregate_lines(
        lines, keys, ["hl", "caja_fisica", "gsi", "descuento", "nr"]
    )
    return summary.withColumn("ptr_final", ptr_final("gsi", "descuento", "caja_fisica"))


def excluded_lines_summary(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Sum the volume and revenue excluded from official figures, by flag, movement and status."""
    return aggregate_lines(
        filter_commercial(Tables(spark, source, period).sales, "excluded"),
        ["mes", "indicadores_comerciales", "agrupador", "estado_venta"],
        ["hl", "gsi", "nr"],
        count_distinct("cliente_id").alias("customers"),
    )


def sales_by_document_class(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate sales by month, document class and movement type."""
    lines = filter_official_lines(Tables(spark, source, period).sales)
    keys = ["mes", classify_document_type().alias("document_class"), "agrupador"]
    return aggregate_lines(lines, keys, ["hl", "nr"], document_count())


def customer_totals_in_classes(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    classes: Sequence[str] = ("gift", "presale_exchange", "sale_exchange"),
) -> DataFrame:
    """Return monthly totals per customer for the given document classes, such as gifts."""
    lines = filter_document_class(
        filter_official_lines(Tables(spark, source, period).sales), classes
    )
    keys = [classify_document_type().alias("document_class"), "cliente_id", "mes"]
    return aggregate_lines(
        lines, keys, ["hl", "caja_fisica", "gsi", "nr"], document_count()
    )
