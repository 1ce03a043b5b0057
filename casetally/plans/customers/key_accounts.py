"""Profitability of the key-account chains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from casetally.functions.amounts import safe_divide
from casetally.operators.aggregates import customer_count, roll_up, aggregate_by_year
from casetally.operators.filters import filter_official_lines
from casetally.operators.joins import fits_broadcast
from casetally.operators.masters import get_current_customers
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

WATERFALL_MEASURES = ("hl", "gsi", "descuento", "excise", "nr", "vic", "vlc", "maco")


def key_account_margin(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute each chain's yearly gross-sales-to-contribution-margin waterfall and margin rank."""
    tables = Tables(spark, source, period)
    outlets = get_current_customers(tables.customers, "kkaa_cadena").dropna()
    lines = filter_official_lines(tables.sales, "fecha_venta")
    if fits_broadcast(outlets):
        # Few customers belong to a chain, so filter out the rest before aggregating.
        lines = lines.join(outlets, "cliente_id", "semi")
    outlet_totals = aggregate_by_year(lines, ["cliente_id"], WATERFALL_MEASURES).join(
        outlets, "cliente_id"
    )
    chain_totals = roll_up(
        outlet_totals, ["ano", "kkaa_cadena"], WATERFALL_MEASURES, customer_count()
    )
    rank = F.rank().over(Window.partitionBy("ano").orderBy(desc_nulls_last("maco")))
    return chain_totals.drop("line_count").withColumns(
        {
            "nr_per_hl": safe_divide("nr", "hl"),
            "margin_rate": safe_divide("maco", "nr"),
            "maco_rank": when(col("maco").isNotNull(), rank),
        }
    )
