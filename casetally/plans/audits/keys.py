"""Audits of table profiles, key uniqueness and fact-to-master join coverage."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.functions.amounts import total
from casetally.operators import audits
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.operators.joins import join_small_lookup
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import (
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    MATERIALS,
    SALES,
    SKU_MASTER,
    Source,
    Tables,
)


def _union_with_label(
    label_col: str, results: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Union the named DataFrames, adding each one's name as a leading label column."""
    labeled_dfs = (df.select(lit(name).alias(label_col), "*") for name, df in results)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def profile_tables(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    names: Sequence[str] = (SALES, CUSTOMERS, MATERIALS, SKU_MASTER),
) -> DataFrame:
    """Return each column's declared type and row, null and exact distinct counts, per table."""
    tables = Tables(spark, source, period)
    profiles = ((name, audits.profile_table(tables.stored(name))) for name in names)
    return _union_with_label("table_name", profiles)


def audit_customer_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Report each customer master's grain: one snapshot, monthly history or duplicates in a month.

    A master is safe to join on customer ID alone only if every customer is 'single'.
    """
    tables = Tables(spark, source)
    masters = {
        CUSTOMERS: tables.customers,
        CUSTOMER_SNAPSHOTS: tables.customer_snapshots,
    }
    grains = (
        (name, audits.audit_customer_grain(master)) for name, master in masters.items()
    )
    return _union_with_label("table_name", grains)


def audit_duplicate_keys(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Find duplicate line keys and SKUs. One version means exact duplicates; more, a conflict."""
    tables = Tables(spark, source, period)
    duplicate_lines = audits.audit_duplicate_keys(tables.sales, LINE_KEY)
    duplicate_skus = audits.audit_duplicate_keys(tables.sku_master, ["sku"])
    duplicates = [
        (SALES, duplicate_lines.withColumnRenamed(DOCUMENT_KEY, "key_id")),
        (SKU_MASTER, duplicate_skus.withColumnRenamed("sku", "key_id")),
    ]
    return _union_with_label("table_name", duplicates)


def audit_join_coverage(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count all lines per master by join result: null key, no match, one match or several."""
    tables = Tables(spark, source, period)
    masters = {
        CUSTOMERS: tables.customers.select("cliente_id"),
        MATERIALS: tables.materials.select("material_id"),
        SKU_MASTER: tables.sku_master.select(col("sku").alias("material_id")),
    }
    return audits.audit_join_coverage(tables.sales, masters)


def audit_report_inflation(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compare true totals with totals inflated by fan-out from joining masters on ID alone.

    The inflated figures are computed as weighted sums, so no rows are actually duplicated.
    """
    tables = Tables(spark, source, period)

    def count_duplicates(master: DataFrame, key: str) -> DataFrame:
        return master.groupBy(key).count().filter(col("count") > 1)

    skus = count_duplicates(tables.sku_master, "sku").toDF("material_id", "sku_rows")
    customers = count_duplicates(tables.customers, "cliente_id").toDF(
        "cliente_id", "customer_rows"
    )
    lines = join_small_lookup(
        filter_official_lines(tables.sales), skus, ["material_id"]
    )
    subtotals = aggregate_lines(
        lines, ["mes", "direccion", "cliente_id", "sku_rows"], ["hl", "nr"]
    )
    fan_out = coalesce("sku_rows", lit(1)) * coalesce("customer_rows", lit(1))
    return (
        subtotals.join(customers, "cliente_id", "left")
        .groupBy("mes", "direccion")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(col("line_count") * fan_out).alias("joined_lines"),
            total("hl").alias("hl"),
            total(col("hl") * fan_out).alias("joined_hl"),
            total("nr").alias("nr"),
            total(col("nr") * fan_out).alias("joined_nr"),
        )
    )
