"""Unfiltered extracts of the product master tables."""

from pyspark.sql import DataFrame, SparkSession

from casetally.sources.tables import Source, Tables


def all_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full product master, including discontinued and unsold products."""
    return Tables(spark, source).materials


def all_sku_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SKU master with normalized column names, including duplicates and conflicts."""
    return Tables(spark, source).sku_master
