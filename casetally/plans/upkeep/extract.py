"""Incrementally load the raw daily billing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casetally.domain import DOCUMENT_KEY
from casetally.functions.dates import month_key
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.joins import join_small_lookup, filter_to_batch_range
from casetally.sources.billing_extract import EXTRACT_SCHEMA, parse_billing_lines
from casetally.sources.partitioned import Ledger, PartitionedTable, open_monthly_table
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables

LINE_ID, LINE_COUNT = (
    StructField(name, LongType()) for name in ("linea_id", "line_count")
)
FILE, TEXT, STATUS, MONTH = (
    StructField(name, StringType()) for name in ("archivo", "texto", "status", "mes")
)


class BillingLoadStore:
    """Load target with `accepted` lines by month, a `quarantine` and a ledger of loaded `files`."""

    def __init__(self, spark: SparkSession, store: str):
        self.accepted = open_monthly_table(
            spark,
            f"{store}/accepted",
            StructType([LINE_ID, FILE, *EXTRACT_SCHEMA, MONTH]),
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{store}/quarantine",
            StructType([LINE_ID, FILE, TEXT, STATUS]),
            "status",
        )
        self.files = Ledger(spark, f"{store}/files", StructType([FILE, LINE_COUNT]))

    @scratch_tables()
    def load(self, raw: DataFrame) -> None:
        """Load files that are new or whose line count has changed since the last load.

        The load is idempotent: each step appends only missing rows and the files are recorded
        last, so a load interrupted at any point can be completed by rerunning it.
        """
        pending_files = aggregate_lines(raw, ["archivo"], []).join(
            self.files.read(), ["archivo", "line_count"], "anti"
        )
        pending_files = materialize(pending_files, "pending-files")
        if pending_files.isEmpty():
            return
        pending_lines = join_small_lookup(raw, pending_files, ["archivo"], "semi")
        parsed = parse_billing_lines(pending_lines).withColumn(
            "mes", month_key("fecha_venta")
        )
        parsed = materialize(parsed, "parsed-lines")
        valid_lines = parsed.filter(col("problem").isNull()).select(
            *self.accepted.schema.names
        )
        months = self.accepted.partitions_of(valid_lines)
        existing_lines = filter_to_batch_range(
            self.accepted.read(months), valid_lines, DOCUMENT_KEY
        )
        self.accepted.append(_deduplicate_new_lines(valid_lines, existing_lines))

        loaded_ids = self.accepted.read(months).select("linea_id")
        loaded_ids = loaded_ids.union(self.quarantine.read().select("linea_id"))
        rejected = parsed.join(
            filter_to_batch_range(loaded_ids, parsed, "linea_id"), "linea_id", "anti"
        )
        self.quarantine.append(
            rejected.withColumn("status", ifnull("problem", lit("repeat")))
        )
        self.files.append(pending_files)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its `status`. Only 'ok' lines have typed fields."""
        accepted = self.accepted.read().withColumn("status", lit("ok"))
        all_lines = accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select(
            "linea_id", "archivo", "status", *EXTRACT_SCHEMA.names, "mes"
        )


def _deduplicate_new_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming lines that don't duplicate an existing or earlier incoming line."""
    combined = existing.withColumn("new", lit(False)).union(
        incoming.withColumn("new", lit(True))
    )
    first_occurrence = F.min(struct("new", "linea_id", "archivo")).alias("first")
    deduplicated = combined.groupBy(*EXTRACT_SCHEMA.names, "mes").agg(first_occurrence)
    return deduplicated.filter("first.new").select(
        "*", "first.linea_id", "first.archivo"
    )


def load_billing_extract(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Load raw billing files into typed lines in `store` and return each raw line's status.

    Malformed and duplicate lines are quarantined with their file, raw text and reason. Files
    already loaded are skipped, and partially delivered files are completed on later runs. Among
    duplicates, the first line loaded is accepted.
    """
    load_store = BillingLoadStore(
        spark, store or new_scratch_path(spark, "billing-loads")
    )
    load_store.load(Tables(spark, source).billing_extract)
    return load_store.outcomes()
