"""Assortment gap analysis of customers against their peer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from casetally.functions.dates import in_years
from casetally.operators.aggregates import select_distinct_keys
from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.operators.masters import get_current_customers
from casetally.operators.ranking import top_n_per_group
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

PEER_GROUP_KEYS = ("gerencia", "canal")


def assortment_gaps(
    spark: SparkSession, source: Source, *, year: int = 2026, range_size: int = 10
) -> DataFrame:
    """Return the products in each buyer's peer-group core range that it did not buy in `year`.

    A peer group is the buyers in the same current area and channel. Its core range is the top
    `range_size` products by distinct buyer count.
    """
    tables = Tables(spark, source)
    purchase_keys = ["cliente_id", "material_id"]
    lines = filter_official_sales(tables.sales, *purchase_keys).filter(
        in_years("fecha_venta", year, year)
    )
    customers = get_current_customers(tables.customers, *PEER_GROUP_KEYS).dropna()
    purchases = materialize(
        select_distinct_keys(lines, purchase_keys).join(customers, "cliente_id"),
        "purchases",
    )

    buyers = select_distinct_keys(purchases, ["cliente_id", *PEER_GROUP_KEYS])
    group_sizes = buyers.groupBy(*PEER_GROUP_KEYS).agg(count("*").alias("peers"))
    buyer_counts = purchases.groupBy(*PEER_GROUP_KEYS, "material_id").agg(
        count("*").alias("peer_buyers")
    )
    core_range = top_n_per_group(
        buyer_counts, PEER_GROUP_KEYS, [desc("peer_buyers"), "material_id"], range_size
    )
    core_range = materialize(
        core_range.join(group_sizes, list(PEER_GROUP_KEYS)), "core-ranges"
    )
    return (
        join_small_lookup(buyers, core_range, PEER_GROUP_KEYS, "inner")
        .join(purchases, purchase_keys, "anti")
        .select(*purchase_keys, *PEER_GROUP_KEYS, "place", "peer_buyers", "peers")
    )
