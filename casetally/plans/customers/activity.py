"""Customer purchase activity over time.

Each job first reduces lines to distinct days or months per customer, so window partition sizes
are bounded by the date range rather than by the customer's line count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
    least,
    lit,
    median,
    months_between,
    when,
)

from casetally.functions.amounts import safe_divide, totals
from casetally.functions.columns import explode_rows, is_distinct_from
from casetally.functions.dates import month_key, month_start
from casetally.operators.aggregates import select_distinct_keys, aggregate_lines
from casetally.operators.filters import filter_official_sales
from casetally.operators.masters import get_current_customers
from casetally.sources.tables import Source, Tables


def _get_purchases(tables: Tables) -> DataFrame:
    return filter_official_sales(tables.sales, "cliente_id", "fecha_venta")


def _latest_sale_date(lines: DataFrame) -> Column:
    return lines.agg(F.max("fecha_venta")).scalar()


def rolling_buyers(
    spark: SparkSession, source: Source, *, spans: Sequence[int] = (30, 90)
) -> DataFrame:
    """Count exact distinct buyers per division for each sales day and its trailing windows.

    Each purchase emits +1 on its date and -1 when the window expires or the customer buys again,
    whichever comes first. A running sum of these events avoids exploding each purchase into every
    day of every window.
    """
    window_days = {"buyers_day": 1, **{f"buyers_{days}d": days for days in spans}}
    day = col("fecha_venta")
    purchase_days = select_distinct_keys(
        _get_purchases(Tables(spark, source)), ["direccion", "cliente_id", day]
    )
    next_purchase = lead(day).over(
        Window.partitionBy("direccion", "cliente_id").orderBy(day)
    )

    entry_event = {"fecha_venta": day, **{name: lit(1) for name in window_days}}
    exit_events = (
        {
            "fecha_venta": least(date_add(day, length), "next_visit"),
            **{name: lit(-1 if name == expiring_col else 0) for name in window_days},
        }
        for expiring_col, length in window_days.items()
    )
    cumulative_window = Window.partitionBy("direccion").orderBy(day)
    return (
        purchase_days.withColumn("next_visit", next_purchase)
        .select("direccion", explode_rows(entry_event, *exit_events))
        .groupBy("direccion", day)
        .agg(*(F.sum(name).alias(name) for name in window_days))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in window_days}
        )
        .filter(col("buyers_day") > 0)
    )


def customer_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per calendar month and current channel.

    A buyer is new in its first purchase month, retained if it also bought in the previous month,
    and returning otherwise. It is lapsed in the first subsequent month without a purchase.
    """
    tables = Tables(spark, source)
    lines = _get_purchases(tables)
    month = col("month")
    customer_window = Window.partitionBy("cliente_id").orderBy(month)
    purchase_months = (
        select_distinct_keys(
            lines, ["cliente_id", month_start("fecha_venta").alias("month")]
        )
        .withColumns(
            {
                "before": lag(month).over(customer_window),
                "after": lead(month).over(customer_window),
            }
        )
        .join(get_current_customers(tables.customers, "canal"), "cliente_id", "left")
    )
    state = (
        when(col("before").isNull(), "new")
        .when(col("before") == add_months(month, -1), "retained")
        .otherwise("returning")
    )
    next_month = add_months(month, 1)
    events = explode_rows(
        {"month": month, "state": state},
        {
            "month": next_month,
            "state": when(is_distinct_from("after", next_month), "lapsed"),
        },
    )
    states = ("new", "retained", "returning", "lapsed")
    return (
        purchase_months.select("canal", events)
        .filter(col("state").isNotNull() & (month <= _latest_sale_date(lines)))
        .groupBy(month.alias("sale_month"), "canal")
        .agg(
            *(
                count_if(col("state") == name).alias(f"{name}_customers")
                for name in states
            )
        )
        .withColumn("sale_month", month_key("sale_month"))
    )


def purchase_cadence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute purchase frequency per customer and flag inactivity over twice the median gap.

    Inactivity is measured up to the latest sale date in the data, not the current date.
    """
    lines = _get_purchases(Tables(spark, source))
    day = col("fecha_venta")
    gap_days = datediff(
        day, lag(day).over(Window.partitionBy("cliente_id").orderBy(day))
    )
    is_overdue = col("days_silent") > 2 * col("median_gap")
    return (
        select_distinct_keys(lines, ["cliente_id", day])
        .withColumn("gap", gap_days)
        .groupBy("cliente_id")
        .agg(
            count("*").alias("purchase_days"),
            F.min(day).alias("first_purchase"),
            F.max(day).alias("last_purchase"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
        .withColumn("days_silent", datediff(_latest_sale_date(lines), "last_purchase"))
        .withColumn("overdue", coalesce(is_overdue, lit(False)))
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    The earliest cohorts also include existing customers whose first purchase predates the data.
    """
    month = month_start("fecha_venta").alias("month")
    monthly_sales = aggregate_lines(
        _get_purchases(Tables(spark, source)), ["cliente_id", month], ["nr"]
    )
    cohort_age = (
        months_between("month", "cohort").cast("int").alias("months_since_first")
    )
    return (
        monthly_sales.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("cliente_id"))
        )
        .groupBy("cohort", cohort_age)
        .agg(count("*").alias("buyers"), *totals("nr"))
        # Every member buys in the cohort's first month, so the maximum equals the cohort size.
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
        .withColumns(
            {
                "cohort": month_key("cohort"),
                "retention": safe_divide("buyers", "cohort_size"),
            }
        )
    )
