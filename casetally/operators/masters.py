"""Deduplicate master tables in preparation for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from casetally.functions.columns import all_not_null
from casetally.sources.schemas import require_columns


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return one complete row per key, with the highest value of `version_column`.

    This uses an aggregation instead of a ranking window, so rows are partially aggregated before
    the shuffle and a key with many versions or duplicates does not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), version_column).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def get_current_customers(customers: DataFrame, *attributes: str) -> DataFrame:
    """Return each customer's attributes from its latest month in the master table."""
    columns = ("cliente_id", "mes", *attributes)
    df = require_columns(customers, columns, "the customer master").select(*columns)
    return get_latest_per_key(df, ["cliente_id"], "mes").drop("mes")


def get_monthly_customers(snapshots: DataFrame, *attributes: str) -> DataFrame:
    """Return each customer's attributes per month, treating same-month rows as duplicates."""
    keys = ["cliente_id", "mes"]
    df = require_columns(snapshots, [*keys, *attributes], "the customer snapshots")
    return (
        df.select(*keys, *attributes).filter(all_not_null(*keys)).dropDuplicates(keys)
    )


def get_customer_versions(customers: DataFrame, *attributes: str) -> DataFrame:
    """Return each customer's distinct attribute combinations, with the row count in `copies`."""
    columns = ("cliente_id", *attributes)
    df = require_columns(customers, columns, "the customer master")
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def get_sku_classes(sku_master: DataFrame, *attributes: str) -> DataFrame:
    """Return each product's classification attributes, keyed by `material_id`.

    The manually maintained master has duplicate SKUs with conflicting values and no version column,
    so each attribute takes its minimum value per SKU. This is arbitrary but deterministic.
    """
    return (
        require_columns(sku_master, attributes, "the SKU classification")
        .filter(col("sku").isNotNull())
        .groupBy(col("sku").alias("material_id"))
        .agg(*(F.min(name).alias(name) for name in attributes))
    )
