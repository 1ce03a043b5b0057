"""Validate a new SKU classification upload before it replaces the current one."""

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.columns import is_distinct_from
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.operators.masters import get_sku_classes
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.sku_upload import get_latest_valid_upload
from casetally.sources.tables import Source, Tables


def _aggregate_billed_products(tables: Tables) -> DataFrame:
    return aggregate_lines(
        filter_official_lines(tables.sales, "material_id"),
        ["material_id"],
        ["hl", "nr"],
    )


def check_sku_upload(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return each line of the latest valid upload with its validation status and matching sales."""
    tables = Tables(spark, source, period)
    sku_sales = _aggregate_billed_products(tables).withColumnRenamed(
        "material_id", "sku"
    )
    return (
        get_latest_valid_upload(tables.sku_uploads)
        .join(sku_sales, "sku", "left")
        .select(
            "carga_id",
            "numero_linea",
            "status",
            "sku",
            "marca",
            "pack",
            "line_count",
            "hl",
        )
        .fillna({"line_count": 0})
    )


def sku_reclassification_impact(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return billed products whose brand the latest valid upload would change, add or remove."""
    tables = Tables(spark, source, period)
    old_brands = get_sku_classes(tables.sku_master, "marca").toDF(
        "material_id", "old_marca"
    )
    upload = get_latest_valid_upload(tables.sku_uploads)
    new_brands = get_sku_classes(upload, "marca").toDF("material_id", "new_marca")
    return (
        _aggregate_billed_products(tables)
        .join(old_brands, "material_id", "left")
        .join(new_brands, "material_id", "left")
        .filter(is_distinct_from("old_marca", "new_marca"))
        .select("material_id", "old_marca", "new_marca", "line_count", "hl", "nr")
    )
