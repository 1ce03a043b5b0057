"""Customer extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.operators.aggregates import select_distinct_keys
from casetally.operators.filters import filter_active_customers, filter_official_sales
from casetally.operators.masters import get_current_customers
from casetally.sources.period import ALL_TIME, Period, PerRun
from casetally.sources.tables import Source, Tables


def all_customer_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full customer master, including older monthly snapshots and duplicates."""
    return Tables(spark, source).customers


def open_accounts(
    spark: SparkSession, source: Source, *, on: PerRun[date] = date(2026, 12, 31)
) -> DataFrame:
    """Return customers whose account is open on the given date, based on their latest record."""
    attributes = (
        "nombre",
        "gerencia",
        "centro",
        "canal",
        "estado",
        "fecha_alta",
        "fecha_baja",
    )
    customers = get_current_customers(Tables(spark, source).customers, *attributes)
    return filter_active_customers(customers, on)


def customer_portfolios(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the distinct products each customer bought in the period (all time by default)."""
    keys = ("cliente_id", "material_id")
    return select_distinct_keys(
        filter_official_sales(Tables(spark, source, period).sales, *keys), keys
    )
