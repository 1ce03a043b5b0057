"""Streaming jobs for a CDC feed whose records may arrive out of order or be duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.functions.amounts import sum_or_zero
from casetally.functions.codes import is_official
from casetally.operators.changes import is_delete, latest_changes, filter_changed_lines
from casetally.operators.joins import filter_to_batch_id_ranges, filter_to_batch_range
from casetally.sources.editions import JsonLog
from casetally.sources.partitioned import Ledger, PartitionedTable
from casetally.sources.ranged import RangedTable
from casetally.sources.schemas import declared_schema
from casetally.sources.tables import CHANGES, SALES, Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables
from casetally.streaming.feed import (
    process_available_batches,
    read_as_stream,
    get_source_fingerprint,
)

CHANGE_METADATA_COLUMNS = (*LINE_KEY, "cambio_id", "operacion")
LINE_VALUE_COLUMNS = (
    "cliente_id",
    "material_id",
    "fecha_venta",
    "hl",
    "caja_fisica",
    "nr",
)
DAILY_KEYS = ("fecha_venta", "direccion")
AMOUNTS = ("hl", "nr")
# The initial totals are written under a batch id that precedes the stream's first batch.
INITIAL_BATCH_ID = -1


def _changes_to_states(changes_df: DataFrame) -> DataFrame:
    value_columns = (
        when(~is_delete(), col(name)).alias(name) for name in LINE_VALUE_COLUMNS
    )
    change_count = lit(1).cast("long").alias("change_count")
    return changes_df.select(
        *LINE_KEY,
        "cambio_id",
        is_delete().alias("deleted"),
        *value_columns,
        change_count,
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct("cambio_id", "deleted", *LINE_VALUE_COLUMNS), "cambio_id"
    )
    return (
        states.groupBy(*LINE_KEY)
        .agg(latest_state.alias("newest"), F.sum("change_count").alias("change_count"))
        .select(*LINE_KEY, "newest.*", "change_count")
    )


def stream_billing_changes(
    spark: SparkSession, source: Source, *, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Return the latest state and distinct change count of every changed billing line.

    Deleted lines are kept as tombstones so that an older change can't restore them. A persisted log
    of change ids deduplicates redeliveries, however late, without holding the ids in memory.
    """
    store = store or new_scratch_path(spark, "line-states")
    columns = (*CHANGE_METADATA_COLUMNS, *LINE_VALUE_COLUMNS)
    changes_df = read_as_stream(Tables(spark, source), CHANGES, columns, store, batches)
    state_table = RangedTable(
        spark, f"{store}/states", _changes_to_states(changes_df).schema, DOCUMENT_KEY
    )
    seen_ids_log = Ledger(
        spark, f"{store}/seen", declared_schema(["cambio_id"]).add("batch_id", "long")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_ids_log.read().filter(col("batch_id") < batch_id)
        seen_df = filter_to_batch_range(seen_df, batch_df, "cambio_id")
        new_changes_df = batch_df.distinct().join(seen_df, "cambio_id", "anti")
        state_table.absorb(
            _changes_to_states(new_changes_df), _get_latest_states, batch_id
        )
        seen_ids_log.append(batch_df.withColumn("batch_id", lit(batch_id).cast("long")))

    process_available_batches(changes_df, store, upsert_batch)
    return state_table.read()


def _entries(lines_df: DataFrame, sign: int) -> DataFrame:
    """Convert official lines to daily total deltas: additions (sign 1) or retractions (sign -1)."""
    signed_amounts = ((col(name) * sign).alias(name) for name in AMOUNTS)
    return lines_df.filter(is_official()).select(
        *DAILY_KEYS, lit(sign).alias("line_count"), *signed_amounts
    )


def _sum_by_day(entries: DataFrame) -> DataFrame:
    amount_sums = (sum_or_zero(name).alias(name) for name in AMOUNTS)
    return entries.groupBy(*DAILY_KEYS).agg(
        F.sum("line_count").alias("line_count"), *amount_sums
    )


def _get_nonempty_daily_totals(entries: DataFrame) -> DataFrame:
    return _sum_by_day(entries).filter(col("line_count") > 0)


class CorrectedTotals:
    """Persisted daily `totals` of the fact table, updated incrementally with each change's delta.

    Retracting a line requires its previous amounts. These are looked up in the fact table the first
    time the line changes, and afterwards in a log of applied changes. Each batch writes only its
    own log partition and the small totals table.

    This is correct only if the totals were initialized from the same fact data. The store therefore
    records the fact table's `version`. If that is unknown or has changed, the totals are first
    recomputed from the current fact table and the log.
    """

    COLUMNS = (*LINE_KEY, "cambio_id", "indicadores_comerciales", *DAILY_KEYS, *AMOUNTS)

    def __init__(self, sales_df: DataFrame, store: str, version: str | None = None):
        spark = sales_df.sparkSession
        change_schema = declared_schema(self.COLUMNS)
        log_schema = (
            declared_schema(self.COLUMNS)
            .add("before", change_schema)
            .add("batch", "string")
        )
        self._opening = sales_df
        self._applied = PartitionedTable(spark, f"{store}/applied", log_schema, "batch")
        totals_schema = _sum_by_day(_entries(sales_df, 1)).schema
        year = F.year("fecha_venta").cast("string")
        self.totals = PartitionedTable(
            spark, f"{store}/totals", totals_schema, "year", year
        )
        version_log = JsonLog(spark, f"{store}/fact_versions")
        if version is None or version_log.latest != {"version": version}:
            version_log.add({"version": None})
            self._restate()
            version_log.add({"version": version})

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of changes. Idempotent, and safe to retry after an interruption."""
        if self.totals.holds(batch_id):
            return
        self._applied.replace(self._news(changes_df, batch_id))
        new_changes_df = self._applied.read([str(batch_id)])
        original_lines_df = filter_changed_lines(
            self._opening, new_changes_df.filter(col("before").isNull())
        )
        deltas_df = (
            _entries(new_changes_df, 1)
            .union(_entries(new_changes_df.select("before.*"), -1))
            .union(_entries(original_lines_df, -1))
        )
        self.totals.absorb(_sum_by_day(deltas_df), _get_nonempty_daily_totals, batch_id)

    def _restate(self) -> None:
        """Recompute the totals from the fact table and the changes in already committed batches."""
        entries = _entries(self._opening, 1)
        batch_id = INITIAL_BATCH_ID
        with scratch_tables():
            if self.totals.holds(INITIAL_BATCH_ID + 1):
                batch_id = self.totals.last_batch
                applied_df = self._applied.read().filter(
                    col("batch").cast("long") <= batch_id
                )
                latest_df = materialize(
                    latest_changes(applied_df.select(*self.COLUMNS)), "standing"
                )
                replaced_df = filter_changed_lines(self._opening, latest_df)
                entries = entries.union(_entries(replaced_df, -1)).union(
                    _entries(latest_df, 1)
                )
            daily_totals_df = materialize(
                _get_nonempty_daily_totals(entries), "daily-totals"
            )
            years = self.totals.partitions().union(
                self.totals.partitions_of(daily_totals_df)
            )
            self.totals.rewrite(daily_totals_df, years, batch_id)

    def _news(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each line's latest change if newer than the last applied one, added as `before`."""
        commercial_flag = when(~is_delete(), col("indicadores_comerciales"))
        latest_df = latest_changes(changes_df).withColumns(
            {"indicadores_comerciales": commercial_flag, "batch": lit(str(batch_id))}
        )
        applied_df = self._applied.read().filter(col("batch").cast("long") < batch_id)
        previous_df = latest_changes(
            filter_to_batch_id_ranges(
                applied_df.select(*self.COLUMNS), changes_df, DOCUMENT_KEY
            )
        )
        before_df = previous_df.select(*LINE_KEY, struct("*").alias("before"))
        is_newer = col("before").isNull() | (col("cambio_id") > col("before.cambio_id"))
        return latest_df.join(before_df, list(LINE_KEY), "left").filter(is_newer)


def stream_corrected_daily_totals(
    spark: SparkSession, source: Source, *, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain daily totals per division, retracting earlier amounts on corrections and deletes.

    A line's latest change replaces all fact rows with the same key. Days with no remaining lines
    are dropped. If the fact table grows or is refreshed between runs, the totals are recomputed.
    """
    store = store or new_scratch_path(spark, "daily-totals")
    tables = Tables(spark, source)
    columns = (*CorrectedTotals.COLUMNS, "operacion")
    changes_df = read_as_stream(tables, CHANGES, columns, store, batches)
    version = get_source_fingerprint(tables.sales, tables.location(SALES))
    corrected_totals = CorrectedTotals(tables.sales, store, version)
    process_available_batches(changes_df, store, corrected_totals.apply)
    return corrected_totals.totals.read()
