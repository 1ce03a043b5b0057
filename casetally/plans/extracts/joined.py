"""Billing lines joined to the master tables on ID only.

The joins can fan out: a line appears once per matching master row, exactly as in the brand and pack
report. Use `enrich_sales_lines` to get exactly one row per line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.domain import LINE_KEY
from casetally.operators.star import (
    join_customers,
    join_materials,
    join_sku_master,
    star_join,
)
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

LINE_COLUMNS = (*LINE_KEY, "cliente_id", "material_id", "fecha_venta", "hl", "nr")
STAR_COLUMNS = (
    *LINE_COLUMNS,
    "cliente_centro",
    "material_nombre",
    "sku_marca",
    "sku_pack",
)


def lines_with_materials(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    attributes: Sequence[str] = ("nombre", "familia", "unidades_caja"),
) -> DataFrame:
    """Join each line to the selected product master attributes."""
    tables = Tables(spark, source, period)
    joined = join_materials(tables.sales, tables.materials, attributes)
    return joined.select(*LINE_COLUMNS, *(f"material_{name}" for name in attributes))


def lines_with_customers(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    attributes: Sequence[str] = ("mes", "gerencia", "centro"),
) -> DataFrame:
    """Join each line to the selected attributes of every matching customer master row."""
    tables = Tables(spark, source, period)
    joined = join_customers(tables.sales, tables.customers, attributes)
    return joined.select(*LINE_COLUMNS, *(f"cliente_{name}" for name in attributes))


def lines_with_sku_classes(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    attributes: Sequence[str] = ("marca", "pack", "kpi_premium"),
) -> DataFrame:
    """Join each line to the selected attributes of every matching SKU classification row."""
    tables = Tables(spark, source, period)
    joined = join_sku_master(tables.sales, tables.sku_master, attributes)
    return joined.select(*LINE_COLUMNS, *(f"sku_{name}" for name in attributes))


def lines_with_masters(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    columns: Sequence[str] = STAR_COLUMNS,
) -> DataFrame:
    """Select star join columns. Master columns are prefixed `cliente_`, `material_` or `sku_`."""
    return star_join(Tables(spark, source, period)).select(*columns)
