"""A deduplicated customer table that is safe to join on customer id alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from casetally.sources.ranged import RangedTable
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path


def _deduplicate_customers(rows: DataFrame) -> DataFrame:
    attributes = [
        name for name in rows.columns if name not in ("cliente_id", "mes", "first_mes")
    ]
    return (
        rows.groupBy("cliente_id")
        .agg(
            F.max("mes").alias("mes"),
            F.min("first_mes").alias("first_mes"),
            max_by(struct(*attributes), "mes").alias("newest"),
        )
        .select("cliente_id", "mes", "first_mes", "newest.*")
    )


def upsert_customers(snapshots: DataFrame, store: str) -> DataFrame:
    """Upsert snapshot rows into the table in `store` and return the updated table.

    All attributes come from the customer's latest month, so loads are idempotent and can be
    applied in any order.
    """
    updates = _deduplicate_customers(snapshots.withColumn("first_mes", col("mes")))
    table = RangedTable(snapshots.sparkSession, store, updates.schema, "cliente_id")
    table.absorb(updates, _deduplicate_customers)
    return table.read()


def upsert_customer_master(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    first_load_start: str = "202501",
    first_load_end: str = "202512",
) -> DataFrame:
    """Build a one-row-per-customer table in `store` from the monthly snapshots.

    The table is loaded in three batches and is usable after each: the initial month range, later
    months, then a backfill of earlier months. `first_mes` is the customer's earliest month.
    """
    store = store or new_scratch_path(spark, "customers")
    snapshots = Tables(spark, source).customer_snapshots
    month = col("mes")
    upsert_customers(
        snapshots.filter(month.between(first_load_start, first_load_end)), store
    )
    upsert_customers(snapshots.filter(month > first_load_end), store)
    return upsert_customers(snapshots.filter(month < first_load_start), store)
