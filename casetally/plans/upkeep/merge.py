"""Merge incoming inserts, updates and deletes into the stored fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.operators.changes import is_delete, latest_changes, filter_changed_lines
from casetally.operators.joins import join_spread, filter_to_batch_range
from casetally.sources.folders import Folder
from casetally.sources.partitioned import Ledger, PartitionValues, open_monthly_table
from casetally.sources.schemas import declared_schema, require_schema
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables


class MergedFact:
    """A stored copy of the fact table that tracks the last change ID applied to each line.

    Lines are partitioned by month in `<store>/lines`. A separate ledger records every applied
    change, including deletes, so that a late-arriving older change can't overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, store: str, fact_schema: StructType):
        self._store = Folder(spark, store)
        self._change_schema = StructType(
            [*declared_schema(["cambio_id", "operacion"]), *fact_schema]
        )
        line_schema = StructType([*fact_schema, *declared_schema(["cambio_id"])])
        self.lines = open_monthly_table(spark, f"{store}/lines", line_schema)
        self._applied = Ledger(
            spark, f"{store}/applied", declared_schema([*LINE_KEY, "cambio_id"])
        )

    def open_with(self, sales: DataFrame) -> None:
        """Run the initial load from `sales`, unless a previous run completed it."""
        if not self._store.has("opened.json"):
            self.lines.copy_in(sales.withColumn("cambio_id", lit(None).cast("long")))
            self._store.write_json("opened.json", {})

    @scratch_tables()
    def merge(self, changes: DataFrame) -> PartitionValues:
        """Apply changes newer than those already merged and return the affected month partitions."""
        require_schema(changes, self._change_schema, "the changes")
        applied = filter_to_batch_range(self._applied.read(), changes, DOCUMENT_KEY)
        applied = applied.groupBy(*LINE_KEY).agg(F.max("cambio_id").alias("applied"))
        is_newer = col("applied").isNull() | (col("cambio_id") > col("applied"))
        pending = (
            latest_changes(changes)
            .join(applied, list(LINE_KEY), "left")
            .filter(is_newer)
        )
        pending = materialize(pending, "due-changes")

        upserts = pending.filter(~is_delete()).select(*self.lines.schema.names)
        superseded = filter_changed_lines(self.lines.read(), pending)
        months = self.lines.partitions_of(
            superseded.select("mes").union(upserts.select("mes"))
        )
        unchanged = join_spread(
            self.lines.read(months), pending.select(*LINE_KEY), LINE_KEY, "anti"
        )
        self.lines.rewrite(unchanged.unionByName(upserts), months)
        # Update the ledger last: if the run fails earlier, a retry safely reapplies the changes.
        self._applied.append(pending)
        return months


def merge_billing_changes(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Merge incoming changes into a copy of the fact table in `store` and return the merged lines.

    Only the latest change per line key is applied. A delete removes every row with that key; any
    other operation is an upsert that leaves exactly one. Only affected months are rewritten.
    """
    tables = Tables(spark, source)
    require_schema(tables.changes, tables.sales.schema, "the changes")
    fact = MergedFact(
        spark, store or new_scratch_path(spark, "merged-sales"), tables.sales.schema
    )
    fact.open_with(tables.sales)
    fact.merge(tables.changes)
    attribute_columns = ("cliente_id", "material_id", "fecha_venta", "mes", "agrupador")
    amount_columns = ("hl", "caja_fisica", "gsi", "descuento", "nr")
    return fact.lines.read().select(
        *LINE_KEY, *attribute_columns, *amount_columns, "cambio_id"
    )
