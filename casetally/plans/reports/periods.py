"""Sales aggregated by calendar period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, last_day, lit

from casetally.functions.amounts import share_of_total, sum_or_zero
from casetally.functions.dates import day_label, month_label, month_start, year_label
from casetally.operators import aggregates
from casetally.operators.aggregates import roll_up, aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.sources.period import ALL_TIME, Period, PerRun
from casetally.sources.tables import Source, Tables

AMOUNTS = ("hl", "caja_fisica", "nr")


def _aggregate_sales_by_period(
    spark: SparkSession, source: Source, period: Period, period_key: Column
) -> DataFrame:
    lines = filter_official_lines(Tables(spark, source, period).sales)
    daily_totals = aggregate_lines(
        lines, ["fecha_venta", "direccion", "estratificacion"], AMOUNTS
    )
    return roll_up(daily_totals, [period_key, "direccion", "estratificacion"], AMOUNTS)


def sales_by_year(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate sales by year, division and category."""
    return _aggregate_sales_by_period(
        spark, source, period, year_label("fecha_venta").alias("ano")
    )


def sales_by_month_of_year(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate sales by calendar month across all years to show each category's seasonality."""
    return _aggregate_sales_by_period(
        spark, source, period, month_label("fecha_venta").alias("month_of_year")
    )


def sales_by_day_of_month(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate sales by day of month to show whether billing spikes before month-end close."""
    return _aggregate_sales_by_period(
        spark, source, period, day_label("fecha_venta").alias("dia")
    )


def sales_by_week(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate sales by year, stored week, weekday and category."""
    lines = filter_official_lines(Tables(spark, source, period).sales)
    return aggregates.sales_by_week(lines, ["estratificacion"])


def month_to_date_pace(
    spark: SparkSession, source: Source, *, through: PerRun[date] = date(2027, 1, 15)
) -> DataFrame:
    """Compare month-to-date volume by area and category with the same days of the prior year.

    `projected_hl` is the prior year's full-month volume scaled by the year-over-year ratio to date.
    """
    sale_date = col("fecha_venta")
    as_of_date = lit(through)
    prior_year_date = add_months(as_of_date, -12)
    in_month_to_date = sale_date.between(month_start(as_of_date), as_of_date)
    in_prior_year_month = sale_date.between(
        month_start(prior_year_date), last_day(prior_year_date)
    )
    yoy_ratio = share_of_total("hl_to_date", "last_year_to_date")
    return (
        filter_official_lines(Tables(spark, source).sales)
        .filter(in_month_to_date | in_prior_year_month)
        .groupBy("direccion", "gerencia", "estratificacion")
        .agg(
            sum_or_zero("hl", in_month_to_date).alias("hl_to_date"),
            sum_or_zero("hl", sale_date <= prior_year_date).alias("last_year_to_date"),
            sum_or_zero("hl", in_prior_year_month).alias("last_year_month"),
        )
        .withColumns(
            {
                "growth": yoy_ratio - 1,
                "projected_hl": yoy_ratio * col("last_year_month"),
            }
        )
    )
