"""Sales by master data attribute. Each line is counted once, even with duplicate master keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id

from casetally.functions.amounts import totals
from casetally.operators import aggregates
from casetally.operators.aggregates import (
    customer_count,
    group_by_all,
    aggregate_lines,
    aggregate_by_year,
)
from casetally.operators.filters import filter_official_lines
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.operators.star import project_quoted_columns
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.sku_upload import HEADERS
from casetally.sources.tables import Source, Tables, plain_name

CUSTOMER_ATTRIBUTES = (
    "supervisor",
    "canal",
    "segmento",
    "departamento",
    "estado",
    "club_b",
    "kkaa_cadena",
)
MATERIAL_ATTRIBUTES = ("familia", "tipo_envase")
SKU_ATTRIBUTES = (
    "ms_ss",
    "price_segment_obppc",
    "innovacion",
    "agrupador_c_nc",
    "premium_inno",
)
HIERARCHY = ("direccion", "gerencia", "supervisor", "vendedor")


def sales_by_customer_attribute(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
) -> DataFrame:
    """Aggregate monthly sales and customer counts by each current customer attribute separately."""
    tables = Tables(spark, source, period)
    lines = filter_official_lines(tables.sales)
    return aggregates.sales_by_customer_attribute(lines, tables.customers, attributes)


def sales_by_product_attribute(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    material_attributes: Sequence[str] = MATERIAL_ATTRIBUTES,
    sku_attributes: Sequence[str] = SKU_ATTRIBUTES,
) -> DataFrame:
    """Aggregate monthly sales by each product master and SKU classification attribute."""
    tables = Tables(spark, source, period)
    return aggregates.sales_by_product_attribute(
        filter_official_lines(tables.sales),
        tables.materials,
        tables.sku_master,
        material_attributes,
        sku_attributes,
    )


def sales_hierarchy_rollup(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    levels: Sequence[str] = HIERARCHY,
) -> DataFrame:
    """Roll up yearly sales and customer counts at every level of the current sales hierarchy.

    `depth` is the number of levels a row is grouped by. It distinguishes subtotal nulls from
    missing values.
    """
    tables = Tables(spark, source, period)
    customer_totals = aggregate_by_year(
        filter_official_lines(tables.sales), ["cliente_id"], ["hl", "nr"]
    )
    enriched = customer_totals.join(
        get_current_customers(tables.customers, *levels), "cliente_id", "left"
    )
    grouping_sets = [["ano", *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    return (
        enriched.groupingSets(grouping_sets, "ano", *levels)
        .agg(
            depth,
            F.sum("line_count").alias("line_count"),
            customer_count(),
            *totals("hl", "nr"),
        )
        .select("ano", "depth", *levels, "line_count", "customers", "hl", "nr")
    )


def brand_pack_totals(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate company-wide monthly volume and revenue by brand and pack."""
    tables = Tables(spark, source, period)
    agg_exprs = totals("hl", "caja_fisica", "gsi", "nr")
    product_totals = group_by_all(
        filter_official_lines(tables.sales), ["mes", "material_id"], agg_exprs
    )
    sku_classes = get_sku_classes(tables.sku_master, "marca", "pack")
    enriched = product_totals.join(sku_classes, "material_id", "left")
    return group_by_all(enriched, ["mes", "marca", "pack"], agg_exprs)


def sku_worksheet(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return every billed product with its classification and sales totals.

    The result uses the SKU upload headers and is the template for the next classification upload.
    """
    tables = Tables(spark, source, period)
    header_map = {plain_name(header): header for header in HEADERS if header != "sku"}
    product_totals = aggregate_lines(
        filter_official_lines(tables.sales, "material_id"),
        ["material_id"],
        ["hl", "nr"],
    )
    worksheet = product_totals.join(
        get_sku_classes(tables.sku_master, *header_map), "material_id", "left"
    )
    worksheet = worksheet.withColumnsRenamed({"material_id": "sku", **header_map})
    return project_quoted_columns(worksheet, [*HEADERS, "line_count", "hl", "nr"])
