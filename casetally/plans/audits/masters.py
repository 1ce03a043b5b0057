"""Consistency checks between billing lines and master data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from casetally.functions.columns import all_not_null
from casetally.operators.aggregates import roll_up, aggregate_lines
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def _sale_date_bounds() -> list[Column]:
    return [
        F.min("fecha_venta").alias("first_sale"),
        F.max("fecha_venta").alias("last_sale"),
    ]


def audit_unclassified_skus(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Find products on any line, official or not, missing from the hand-maintained SKU master."""
    tables = Tables(spark, source, period)
    lines = tables.sales.filter(all_not_null("material_id"))
    sku_names = tables.materials.select(
        "material_id", col("nombre").alias("nombre_sku")
    )
    return (
        aggregate_lines(lines, ["material_id"], ["hl", "nr"], *_sale_date_bounds())
        .join(tables.sku_master, col("material_id") == col("sku"), "anti")
        .join(sku_names, "material_id", "left")
        .select(
            "material_id",
            "nombre_sku",
            "line_count",
            "hl",
            "nr",
            "first_sale",
            "last_sale",
        )
    )


def audit_product_masters(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Report billed volume with inconsistent categories across the fact and both product masters.

    `problem` is 'conflict' if two non-null categories differ, otherwise 'missing' if any is null.
    All lines are checked, official or not.
    """
    tables = Tables(spark, source, period)
    lines = tables.sales.filter(all_not_null("material_id"))
    line_category = col("estratificacion").alias("line_category")
    material_categories = tables.materials.select(
        "material_id", col("estratificacion").alias("material_category")
    )
    sku_categories = get_sku_classes(tables.sku_master, "categoria").toDF(
        "material_id", "sku_category"
    )
    category_cols = ("line_category", "material_category", "sku_category")
    has_conflict = least(*category_cols) != greatest(*category_cols)
    problem = when(has_conflict, "conflict").when(
        ~all_not_null(*category_cols), "missing"
    )
    return (
        aggregate_lines(lines, ["material_id", line_category], ["hl", "nr"])
        .join(material_categories, "material_id", "left")
        .join(sku_categories, "material_id", "left")
        .select(
            "material_id",
            *category_cols,
            problem.alias("problem"),
            "line_count",
            "hl",
            "nr"
        )
        .filter(all_not_null("problem"))
    )


def audit_sales_outside_validity(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Find customers with any line dated before account opening, or on or after account closure."""
    tables = Tables(spark, source, period)
    daily_sales = aggregate_lines(tables.sales, ["cliente_id", "fecha_venta"], ["nr"])
    accounts = get_current_customers(tables.customers, "fecha_alta", "fecha_baja")
    sale_date = col("fecha_venta")
    problem = when(sale_date < col("fecha_alta"), "before_opening").when(
        sale_date >= col("fecha_baja"), "after_closing"
    )
    invalid_sales = daily_sales.join(accounts, "cliente_id").filter(problem.isNotNull())
    return roll_up(
        invalid_sales,
        ["cliente_id", problem.alias("problem")],
        ["nr"],
        *_sale_date_bounds()
    )
