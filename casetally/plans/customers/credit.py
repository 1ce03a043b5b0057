"""Credit notes, credit lines and receivables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, unix_date

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.functions.amounts import (
    TOTAL_TYPE,
    or_zero,
    safe_divide,
    share_of_total,
    total,
    sum_or_zero,
)
from casetally.functions.codes import is_credit_note
from casetally.functions.columns import all_not_null
from casetally.functions.dates import month_key
from casetally.operators.filters import (
    filter_date_range,
    filter_official_lines,
    filter_official_sales,
)
from casetally.operators.joins import join_as_of, join_spread
from casetally.operators.masters import get_current_customers, get_monthly_customers
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize


def credit_note_matching(
    spark: SparkSession, source: Source, *, max_days: int = 90
) -> DataFrame:
    """Match each credit note line to the latest sale for the same customer and product.

    The sale must be on the same day or up to `max_days` earlier. Ties are broken by the highest
    document number. Unmatched credit notes are kept with null sale columns.
    """
    sales = Tables(spark, source).sales
    join_keys = ["cliente_id", "material_id"]
    daily_keys = [*join_keys, "fecha_venta"]
    credit_notes = (
        filter_official_lines(sales)
        .filter(is_credit_note())
        .select(*LINE_KEY, *daily_keys, "nr")
    )
    credit_notes = materialize(credit_notes, "credit-notes")
    daily_sales = (
        filter_official_sales(sales, *daily_keys)
        .groupBy(*daily_keys)
        .agg(F.max(DOCUMENT_KEY).alias("sale_document"))
        .withColumn("sale_date", col("fecha_venta"))
    )
    matches = (
        join_as_of(
            credit_notes.select(*daily_keys).dropna().distinct(),
            daily_sales,
            join_keys,
            "fecha_venta",
        )
        .withColumn("days_after_sale", datediff("fecha_venta", "sale_date"))
        .filter(col("days_after_sale") <= max_days)
    )
    joined = join_spread(credit_notes, matches, daily_keys)
    return joined.select(
        *credit_notes.columns, "sale_document", "sale_date", "days_after_sale"
    )


def credit_line_usage(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Return the dates when a customer's billing over the trailing `days` exceeded its credit limit.

    All invoiced lines are included, official or not. The limit comes from the latest snapshot as
    of the sale month. Cash-only customers, whose limit is 0, are excluded.
    """
    tables = Tables(spark, source)
    billed_col = f"billed_{days}d"
    daily_billing = (
        tables.sales.filter(all_not_null("cliente_id", "fecha_venta", "total"))
        .groupBy("cliente_id", "fecha_venta")
        .agg(total("total").alias("total"))
        .withColumn("mes", month_key("fecha_venta"))
    )
    monthly_limits = get_monthly_customers(
        tables.customer_snapshots, "linea_credito"
    ).withColumn("snapshot_mes", col("mes"))
    trailing_window = (
        Window.partitionBy("cliente_id")
        .orderBy(unix_date("fecha_venta"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    credit_limit = col("linea_credito")
    return (
        join_as_of(daily_billing, monthly_limits, ["cliente_id"], "mes")
        .withColumn(billed_col, F.sum("total").over(trailing_window).cast(TOTAL_TYPE))
        .filter((credit_limit > 0) & (col(billed_col) > credit_limit))
        .select("cliente_id", "fecha_venta", "snapshot_mes", credit_limit, billed_col)
        .withColumn("usage_rate", safe_divide(billed_col, credit_limit))
    )


def receivables_cover(
    spark: SparkSession,
    source: Source,
    *,
    through: PerRun[date] = date(2027, 1, 15),
    days: int = 90,
) -> DataFrame:
    """Compute receivables and days sales outstanding (DSO) per area and channel.

    `idle_receivables`, the hardest to collect, is the balance of customers with no positive net
    billing in the `days` ending on `through`. All invoiced lines are included, official or not.
    """
    tables = Tables(spark, source)
    recent_sales = filter_date_range(
        tables.sales, through - timedelta(days - 1), through
    )
    billing = recent_sales.groupBy("cliente_id").agg(total("total").alias("billed"))
    receivable_cols = ("cxc_liq_perc", "cxc_envase")
    accounts = get_current_customers(
        tables.customers, "gerencia", "canal", *receivable_cols
    )
    balance = sum(map(or_zero, receivable_cols))
    return (
        accounts.join(billing, "cliente_id", "left")
        .groupBy("gerencia", "canal")
        .agg(
            count_if(balance > 0).alias("debtors"),
            total(balance).alias("receivables"),
            sum_or_zero(balance, or_zero("billed") <= 0).alias("idle_receivables"),
            sum_or_zero("billed").alias("billed"),
        )
        .withColumn("days_outstanding", share_of_total("receivables", "billed") * days)
    )
