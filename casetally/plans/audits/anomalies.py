"""Detection of missing days and outliers in daily billing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    size,
    transform,
    unix_date,
    weekday,
    when,
)

from casetally.functions.amounts import or_zero
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import (
    validate_period,
    filter_date_range,
    filter_official_lines,
)
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables

# Weeks in the same-weekday baseline, and the minimum number that must have positive volume.
BASELINE_WEEKS = 8
MIN_SELLING_WEEKS = 7


def _median(values: Column) -> Column:
    sorted_values = array_sort(values)
    return (
        (sorted_values[BASELINE_WEEKS // 2 - 1] + sorted_values[BASELINE_WEEKS // 2])
        / 2
    ).cast("decimal(28,6)")


def _fill_missing_days(daily_df: DataFrame, start: date, end: date) -> DataFrame:
    """Fill date gaps in each area's daily totals with zeros."""
    day = col("fecha_venta")
    area_window = Window.partitionBy("gerencia").orderBy("fecha_venta")
    # Each row expands to cover the gap after it; an area's first row also covers the gap before it.
    fill_start = when(lag(day).over(area_window).isNull(), start).otherwise(day)
    fill_end = coalesce(date_sub(lead(day).over(area_window), 1), lit(end))
    is_observed = col("covered") == unix_date(day)
    return (
        daily_df.withColumn(
            "covered", sequence(unix_date(fill_start), unix_date(fill_end))
        )
        .withColumn("covered", explode("covered"))
        .select(
            "gerencia",
            date_from_unix_date("covered").alias("fecha_venta"),
            *(
                or_zero(when(is_observed, col(name))).alias(name)
                for name in ("line_count", "hl")
            ),
        )
    )


def daily_billing_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    start: PerRun[date] = date(2025, 1, 1),
    end: PerRun[date] = date(2026, 12, 31),
    spreads: int = 5,
) -> DataFrame:
    """Classify each area's daily billing against its baseline for the same weekday.

    `usual_hl` is the median official volume on that weekday over the previous eight weeks, and
    `spread` is the median absolute deviation (MAD). A day is 'low' or 'high' if it is more than
    `spreads` MADs from the median, and 'missing' if it has no lines. It is 'sparse', and not
    evaluated, if the area often has no sales on that weekday.
    """
    validate_period(start, end)
    baseline_start = start - timedelta(weeks=BASELINE_WEEKS)
    lines_df = filter_official_lines(
        filter_date_range(Tables(spark, source).sales, baseline_start, end), "gerencia"
    )
    daily_df = _fill_missing_days(
        aggregate_lines(lines_df, ["gerencia", "fecha_venta"], ["hl"]),
        baseline_start,
        end,
    )
    weekday_window = Window.partitionBy("gerencia", weekday("fecha_venta")).orderBy(
        "fecha_venta"
    )
    volume = col("hl")
    baseline = col("usual_hl")
    threshold = col("spread") * spreads
    status = (
        when(size(F.filter("past", lambda x: x > 0)) < MIN_SELLING_WEEKS, "sparse")
        .when(col("line_count") == 0, "missing")
        .when(volume < baseline - threshold, "low")
        .when(volume > baseline + threshold, "high")
        .otherwise("normal")
    )
    return (
        daily_df.withColumn(
            "past",
            collect_list("hl").over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1)),
        )
        .filter(col("fecha_venta") >= start)
        .withColumn("usual_hl", _median(col("past")))
        .withColumn("spread", _median(transform("past", lambda x: F.abs(x - baseline))))
        .withColumn("status", status)
        .drop("past")
    )
