"""Per-customer product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    mode,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.operators.ranking import top_n_per_group
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

# Each product is ranked in two groups (the `shelf` column): its category and this global group.
ALL_PRODUCTS_GROUP = "whole range"
# Weight of the market-wide popularity prior, as an equivalent number of customer purchases.
MARKET_WEIGHT = 5.0


def _rank_products_by_popularity(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (`position`) and share (`appeal`) by buyers in both groups."""
    category = concat(lit("category "), mode("estratificacion", deterministic=True))
    categories = history.groupBy("material_id").agg(category.alias("category"))
    group_window = Window.partitionBy("shelf")
    return (
        purchases.groupBy("material_id")
        .agg(F.count("*").alias("buyers"))
        .join(categories, "material_id")
        .withColumn(
            "shelf", explode(array_compact(array("category", lit(ALL_PRODUCTS_GROUP))))
        )
        .select(
            "shelf",
            "material_id",
            row_number()
            .over(group_window.orderBy(desc("buyers"), "material_id"))
            .alias("position"),
            (col("buyers") / F.sum("buyers").over(group_window)).alias("appeal"),
        )
        .withColumn(
            "market_appeal",
            F.max(when(col("shelf") == ALL_PRODUCTS_GROUP, col("appeal"))).over(
                Window.partitionBy("material_id")
            ),
        )
    )


def _select_top_recommendations(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's highest-scoring unpurchased products.

    The ranking within a group is the same for all customers, so only its top `count` unpurchased
    products are candidates. This avoids a cross join with the catalog without changing the result.
    """
    purchased_ranks = collect_list("position")
    candidate_ranks = array_except(
        sequence(lit(1), size(purchased_ranks) + count), purchased_ranks
    )
    candidates = (
        join_small_lookup(purchases, rankings, ["material_id"], "inner")
        .groupBy("cliente_id", "shelf")
        .agg(
            F.sum("lines").alias("lines"),
            F.slice(candidate_ranks, 1, count).alias("free"),
        )
        .select("cliente_id", "shelf", "lines", explode("free").alias("position"))
    )
    affinity = when(col("shelf") != ALL_PRODUCTS_GROUP, col("lines") * col("appeal"))
    score = zeroifnull(affinity) + MARKET_WEIGHT * col("market_appeal")
    scored = (
        join_small_lookup(candidates, rankings, ["shelf", "position"], "inner")
        .groupBy("cliente_id", "material_id")
        .agg(F.max(score).alias("score"))
    )
    return top_n_per_group(
        scored, ["cliente_id"], [desc("score"), "material_id"], count
    )


def sku_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: PerRun[date] = date(2026, 6, 30),
    count: int = 5
) -> DataFrame:
    """Recommend the products each customer is most likely to buy but had not bought by the cutoff.

    The model assumes a customer picks a category from their historical mix, smoothed towards the
    market mix, then a product by its popularity in that category. No data after the cutoff leaks
    into the recommendations; `bought_later` flags those that were subsequently purchased.
    """
    pair_keys = ["cliente_id", "material_id"]
    lines = filter_official_sales(
        Tables(spark, source).sales, *pair_keys, "fecha_venta"
    )
    is_observed = col("fecha_venta") <= cutoff
    pair_counts = materialize(
        lines.groupBy(*pair_keys).agg(count_if(is_observed).alias("lines")), "purchases"
    )
    purchases = pair_counts.filter(col("lines") > 0)
    rankings = materialize(
        _rank_products_by_popularity(lines.filter(is_observed), purchases), "shelves"
    )
    holdout_purchases = pair_counts.filter(col("lines") == 0)
    return (
        _select_top_recommendations(
            purchases.repartition("cliente_id"), rankings, count
        )
        .join(holdout_purchases, pair_keys, "left")
        .select(
            "cliente_id",
            "place",
            "material_id",
            isnotnull("lines").alias("bought_later"),
        )
    )
