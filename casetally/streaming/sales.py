"""Streaming sales aggregates, updated incrementally as billing lines arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
)

from casetally.operators.aggregates import roll_up, aggregate_lines
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.tables import SALES, Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize
from casetally.streaming.feed import (
    process_available_batches,
    read_as_stream,
    create_aggregation_session,
)

AMOUNTS = ("hl", "nr")
WINDOW_DAYS = 7
SERIES_KEYS = ("direccion", "estratificacion")


def _aggregate_sliding_windows(daily_totals: DataFrame) -> DataFrame:
    window_starts = sequence(
        date_sub("fecha_venta", WINDOW_DAYS - 1), col("fecha_venta")
    )
    last_day = date_add("first_day", WINDOW_DAYS - 1).alias("last_day")
    exploded = daily_totals.withColumn("first_day", explode(window_starts))
    return roll_up(exploded, ["first_day", *SERIES_KEYS, last_day], AMOUNTS)


def stream_weekly_volume(
    spark: SparkSession, source: Source, *, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Compute volume and revenue per division and category over seven-day windows sliding daily.

    The streaming state holds one total per day and series. It is bounded by the number of dates,
    so it needs no watermark, and each line is aggregated once rather than into seven windows. The
    stored windows are recomputed from the state after each micro-batch.
    """
    store = store or new_scratch_path(spark, "weekly-volume")
    columns = ("indicadores_comerciales", "fecha_venta", *SERIES_KEYS, *AMOUNTS)
    tables = Tables(create_aggregation_session(spark), source)
    lines = read_as_stream(tables, SALES, columns, store, batches)
    daily_totals = aggregate_lines(
        filter_official_lines(lines, "fecha_venta"),
        ["fecha_venta", *SERIES_KEYS],
        AMOUNTS,
    )
    schema = _aggregate_sliding_windows(daily_totals).schema
    year = F.year("first_day").cast("string")
    window_table = PartitionedTable(spark, f"{store}/windows", schema, "year", year)
    process_available_batches(
        daily_totals,
        store,
        lambda state, _: window_table.replace(_aggregate_sliding_windows(state)),
        "complete",
    )
    return window_table.read()


def _build_daily_sessions(lines: DataFrame) -> DataFrame:
    sale_date = col("fecha_venta")
    return aggregate_lines(
        lines,
        ["cliente_id", sale_date.alias("first_day"), sale_date.alias("last_day")],
        AMOUNTS,
    )


def merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `max_gap_days` apart."""
    customer_window = Window.partitionBy("cliente_id").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = sessions.withColumn(
        "after_break", datediff("first_day", max_previous_end) > max_gap_days
    ).withColumn("spell", count_if("after_break").over(customer_window))
    bounds = (
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return roll_up(sessionized, ["cliente_id", "spell"], AMOUNTS, *bounds).select(
        *sessions.columns
    )


def compute_session_changes(
    sessions: DataFrame, daily_sessions: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the sessions to insert (`edit` 1) and delete (-1) to merge in new daily sessions."""
    lower_bound = daily_sessions.agg(
        date_sub(F.min("first_day"), max_gap_days)
    ).scalar()
    upper_bound = daily_sessions.agg(date_add(F.max("last_day"), max_gap_days)).scalar()
    in_range = sessions.filter(
        (col("last_day") >= lower_bound) & (col("first_day") <= upper_bound)
    )
    existing = in_range.join(daily_sessions.select("cliente_id"), "cliente_id", "semi")
    merged = merge_sessions(existing.union(daily_sessions), max_gap_days)
    return (
        merged.withColumn("edit", lit(1))
        .union(existing.withColumn("edit", lit(-1)))
        .groupBy(*sessions.columns)
        .agg(F.sum("edit").alias("edit"))
        .filter(col("edit") != 0)
    )


def stream_buying_spells(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    batches: int = 3,
    max_gap_days: int = 30,
) -> DataFrame:
    """Sessionize each customer's purchases, including sessions that are still open.

    A late-arriving line can merge two old sessions, so no session is ever final. Sessions are
    therefore stored in a table rather than as session windows, which would drop late data or hold
    every session in memory. The table is partitioned by the quarter in which a session ends. Each
    micro-batch merges only its own customers' sessions and rewrites only the changed partitions.
    """
    store = store or new_scratch_path(spark, "buying-spells")
    columns = (
        "indicadores_comerciales",
        "agrupador",
        "cliente_id",
        "fecha_venta",
        *AMOUNTS,
    )
    lines = read_as_stream(Tables(spark, source), SALES, columns, store, batches)
    lines = filter_official_sales(lines, "cliente_id", "fecha_venta")
    schema = _build_daily_sessions(lines).schema
    quarter = trunc("last_day", "quarter").cast("string")
    session_table = PartitionedTable(
        spark, f"{store}/spells", schema, "quarter", quarter
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if session_table.holds(batch_id):
            return
        daily_sessions = materialize(_build_daily_sessions(batch), "customer-days")
        changes = materialize(
            compute_session_changes(session_table.read(), daily_sessions, max_gap_days),
            "spell-edits",
        )
        affected_partitions = session_table.partitions_of(changes)
        unchanged = session_table.read(affected_partitions).join(
            changes.filter("edit < 0"), ["cliente_id", "first_day"], "anti"
        )
        session_table.rewrite(
            unchanged.union(changes.filter("edit > 0").drop("edit")),
            affected_partitions,
            batch_id,
        )

    process_available_batches(lines, store, upsert_batch)
    return session_table.read()
