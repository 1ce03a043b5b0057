"""Approximate aggregates using mergeable sketches, whose size is bounded for any input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
)

from casetally.domain import DOCUMENT_KEY
from casetally.functions.amounts import total
from casetally.functions.columns import explode_rows, fingerprint
from casetally.functions.dates import month_key, month_start, year_label, year_start
from casetally.operators.aggregates import (
    count_derived_rows,
    select_distinct_keys,
    roll_up,
    aggregate_lines,
)
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.operators.joins import join_spread
from casetally.operators.masters import get_current_customers
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, save

# A HyperLogLog sketch with 2**14 registers uses at most 16 kB and has about 0.8% relative error.
REGISTER_BITS = 14
# The rank error of a percentile is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 2000
# Number of tasks that partially aggregate frequent-items sketches before the final merge.
MERGE_TASKS = 256

# Columns shared by every candidate report grain.
BASE_GRAIN = (
    "gerencia",
    "unidad_negocio_revenue_1yp",
    "agrupador",
    "estratificacion",
    "material_id",
)


def exact_grain_count(
    spark: SparkSession,
    source: Source,
    *,
    keys: Sequence[str] = ("cliente_id", "material_id", "mes"),
) -> DataFrame:
    """Return the exact row count of a report grouped by the given fact table columns."""
    return count_derived_rows(
        select_distinct_keys(filter_official_lines(Tables(spark, source).sales), keys)
    )


def approx_grain_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the row count of each division's report at four grains in a single scan.

    The grains are monthly and daily, each with and without the customer.
    """
    month_keys = [month_start("fecha_venta")]
    day_keys = ["fecha_venta", "semana"]
    grains = {
        "sku_month": month_keys,
        "sku_day": day_keys,
        "customer_sku_month": [*month_keys, "cliente_id"],
        "customer_sku_day": [*day_keys, "cliente_id"],
    }
    grain_hashes = (
        {"grain": lit(grain), "combination": fingerprint("base", *keys)}
        for grain, keys in grains.items()
    )
    hashed = (
        filter_official_lines(Tables(spark, source).sales)
        .withColumn("base", fingerprint(*BASE_GRAIN))
        .select("direccion", explode_rows(*grain_hashes))
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("combination", REGISTER_BITS))
    return aggregate_lines(
        hashed, ["direccion", "grain"], [], estimate.alias("estimated_rows")
    )


def build_monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute `line_count` and a HyperLogLog sketch of buyers per product and sale month."""
    return aggregate_lines(
        filter_official_sales(sales, "cliente_id", "material_id", "fecha_venta"),
        ["material_id", month_start("fecha_venta").alias("month")],
        [],
        hll_sketch_agg("cliente_id", REGISTER_BITS).alias("buyer_sketch"),
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers by month, by year and overall ('all')."""
    periods = explode(array(month_key("month"), year_label("month"), lit("all")))
    buyers = hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers")
    labelled = sketches.withColumn("period_label", periods)
    return roll_up(labelled, ["material_id", "period_label"], [], buyers)


def approx_buyers_rollup(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Estimate each product's distinct buyers per month, per year and over all time.

    Monthly sketches are written to the new directory `store`. Unlike distinct counts, they are
    mergeable, so longer periods can be queried later without rescanning the fact table.
    """
    sketches = build_monthly_buyer_sketches(Tables(spark, source).sales)
    return roll_up_buyers(
        save(sketches, store or new_scratch_path(spark, "buyer-sketches"))
    )


def approx_order_size_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cases per order, by year and channel."""
    tables = Tables(spark, source)
    percentiles = (50, 90, 99)
    lines = filter_official_sales(tables.sales, "fecha_venta").filter(
        col("caja_fisica") > 0
    )
    orders = (
        join_spread(
            lines, get_current_customers(tables.customers, "canal"), ["cliente_id"]
        )
        .groupBy(year_start("fecha_venta").alias("year"), "canal", DOCUMENT_KEY)
        .agg(total("caja_fisica").cast("double").alias("cases"))
    )
    sizes = percentile_approx(
        "cases", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        orders.groupBy("year", "canal")
        .agg(count("*").alias("documents"), sizes.alias("sizes"))
        .select(
            year_label("year").alias("ano"),
            "canal",
            "documents",
            *(col("sizes")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def approx_heavy_customer_skus(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find customer-product pairs with at least `min_share` of all lines, official or not.

    Uses a frequent-items sketch instead of counting every pair. The sketch never underestimates and
    is sized to overestimate by less than a fifth of `min_share`, so there are no false negatives,
    but a few pairs just below the threshold may be included.
    """
    lines = Tables(spark, source).sales.dropna(subset=["cliente_id", "material_id"])
    max_tracked = lit(math.ceil(20 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    pair_key = concat_ws(":", "cliente_id", "material_id")
    partial_sketches = aggregate_lines(
        lines.withColumn("shard", spark_partition_id() % MERGE_TASKS),
        ["shard"],
        [],
        call_function("approx_top_k_accumulate", pair_key, max_tracked).alias("sketch"),
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would raise an error.
    merged = roll_up(
        partial_sketches,
        [lit("all")],
        [],
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_items = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    ids = split("item", ":").cast("array<long>")
    return (
        merged.select("line_count", top_items)
        .filter(col("count") / col("line_count") >= min_share)
        .select(
            ids[0].alias("cliente_id"),
            ids[1].alias("material_id"),
            col("count").alias("estimated_lines"),
            col("line_count").alias("total_lines"),
        )
    )
