"""Incrementally refresh a stored monthly summary from daily and late-arriving loads."""

import operator
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, max_by

from casetally.domain import REVENUE_COLUMNS, VOLUME_COLUMNS
from casetally.functions.dates import month_key, month_start, to_local_timestamp
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.sources.folders import Folder
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path


def _summarize_lines(lines: DataFrame, refreshed: bool) -> DataFrame:
    month = month_start("fecha_venta").alias("sale_month")
    keys = [month, "direccion", "gerencia", "agrupador", "material_id"]
    labels = {"sale_month": month_key("sale_month"), "refreshed": lit(refreshed)}
    return aggregate_lines(
        lines, keys, [*VOLUME_COLUMNS, *REVENUE_COLUMNS]
    ).withColumns(labels)


def _in_sale_months(months: Iterable[date]) -> Column:
    """Match sales in the months starting on these dates, using ranges for predicate pushdown."""
    start_dates = (lit(month.isoformat()).cast("date") for month in months)
    ranges = (
        col("fecha_venta").between(start, last_day(start)) for start in start_dates
    )
    return reduce(operator.or_, ranges)


def _get_load_watermarks(lines: DataFrame) -> dict[date, tuple[datetime, int]]:
    """Return each sale month's latest load time and the number of lines loaded at that time."""
    loads = aggregate_lines(
        lines, [month_start("fecha_venta").alias("month"), "fecha_carga"], []
    )
    latest = loads.groupBy("month").agg(
        F.max("fecha_carga"), max_by("line_count", "fecha_carga")
    )
    return {month: (load_time, count) for month, load_time, count in latest.collect()}


class MonthlySummary:
    """Totals by sale month, stored with a load-time watermark up to which they are complete."""

    def __init__(self, sales: DataFrame, store: str):
        spark = sales.sparkSession
        self._lines = filter_official_lines(sales, "fecha_venta")
        self._progress = Folder(spark, f"{store}/_progress")
        schema = _summarize_lines(self._lines, refreshed=False).schema
        self.table = PartitionedTable(spark, store, schema, "sale_month")

    def exists(self) -> bool:
        """Return whether the initial update has completed."""
        return bool(self._progress.names("*.json"))

    def complete_through(self) -> datetime | None:
        """Return the latest load time of the processed lines, or None if there are none."""
        watermark = self._last_mark().get("complete_through")
        return watermark and datetime.fromisoformat(watermark)

    def update(self, through: datetime | None = None) -> None:
        """Process the lines loaded up to and including `through`, or all lines if it is None.

        Many lines share a load time, and an update may run while they are still arriving. The
        checkpoint therefore also stores each month's line count at the watermark, and a month is
        recomputed if that count changes.

        Months with new lines are recomputed in full, and the checkpoint is written last, so a
        failed update can be retried without double counting.
        """
        watermark = self.complete_through()
        loaded_at = col("fecha_carga")
        lines = (
            self._lines.filter(loaded_at <= to_local_timestamp(through))
            if through
            else self._lines
        )
        latest_loads = _get_load_watermarks(
            lines.filter(loaded_at >= to_local_timestamp(watermark))
            if watermark
            else lines
        )
        previous_counts = self._last_mark().get("lines_then", {})
        stale_months = [
            month
            for month, load in latest_loads.items()
            if load != (watermark, previous_counts.get(month.isoformat()))
        ]
        if not self.exists():
            self.table.replace(_summarize_lines(lines, refreshed=False))
        elif stale_months:
            self.table.replace(
                _summarize_lines(
                    lines.filter(_in_sale_months(stale_months)), refreshed=True
                )
            )
        else:
            return

        new_watermark = max(
            (load_time for load_time, _ in latest_loads.values()), default=None
        )
        checkpoint = {
            "complete_through": new_watermark and new_watermark.isoformat(),
            "lines_then": {
                month.isoformat(): count
                for month, (load_time, count) in latest_loads.items()
                if load_time == new_watermark
            },
        }
        self._progress.write_json(
            f"{len(self._progress.names('*.json')):012d}.json", checkpoint
        )

    def _last_mark(self) -> dict:
        checkpoint_files = self._progress.names("*.json")
        return (
            self._progress.read_json(checkpoint_files[-1]) if checkpoint_files else {}
        )


def refresh_monthly_summary(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    refresh_from: datetime = datetime(2026, 12, 1),
) -> DataFrame:
    """Refresh the monthly summary in `store`, recomputing only the months with new lines.

    A new store is initialized from the lines loaded before `refresh_from`. The `refreshed` column
    flags the months recomputed since then.
    """
    store = store or new_scratch_path(spark, "monthly-summary")
    summary = MonthlySummary(Tables(spark, source).sales, store)
    if not summary.exists():
        summary.update(through=refresh_from - timedelta(microseconds=1))
    summary.update()
    return summary.table.read()
