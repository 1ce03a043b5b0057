"""Audit of late-arriving lines loaded after month-end close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, datediff, last_day

from casetally.functions.amounts import sum_or_zero
from casetally.functions.dates import month_key, month_start
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def late_billing_restatement(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Measure how much late-arriving lines changed each month's net revenue after close.

    Data lags by one day, so a month closes with the load on the first day of the next month.
    """
    load_date = col("fecha_carga").cast("date")
    is_late = load_date > date_add(last_day("fecha_venta"), 1)
    monthly_totals = aggregate_lines(
        filter_official_lines(Tables(spark, source, period).sales, "fecha_venta"),
        [month_start("fecha_venta").alias("sale_month"), "direccion"],
        [],
        count_if(is_late).alias("late_lines"),
        sum_or_zero("nr", ~is_late).alias("nr_at_close"),
        sum_or_zero("nr", is_late).alias("late_nr"),
        sum_or_zero("nr").alias("nr"),
        F.max(datediff(load_date, "fecha_venta")).alias("max_delay_days"),
    )
    return monthly_totals.withColumn("sale_month", month_key("sale_month"))
