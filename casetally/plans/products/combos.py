"""Market basket analysis. A basket is the set of distinct products sold on one document."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from casetally.domain import DOCUMENT_KEY
from casetally.functions.amounts import safe_divide
from casetally.operators.baskets import (
    count_pairs,
    find_frequent_itemsets,
    build_baskets,
)
from casetally.operators.filters import filter_official_sales
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize


def _load_baskets(
    spark: SparkSession, source: Source, period: Period, min_baskets: int
) -> DataFrame:
    lines = filter_official_sales(Tables(spark, source, period).sales, "material_id")
    return materialize(
        build_baskets(lines, DOCUMENT_KEY, "material_id", min_baskets), "baskets"
    )


def basket_sku_pairs(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    min_baskets: int = 5,
) -> DataFrame:
    """Return pairs of products billed together, with confidence and lift, as combo candidates.

    A lift above 1 means that the two co-occur more often than they would if independent.
    """
    baskets = _load_baskets(spark, source, period, min_baskets)
    pair_counts = materialize(
        count_pairs(baskets).filter(col("baskets") >= min_baskets), "pairs"
    )
    item_counts = pair_counts.filter(col("a") == col("b"))
    confidence = safe_divide("baskets", "baskets_a")
    return (
        pair_counts.filter(col("a") < col("b"))
        .join(item_counts.select("a", col("baskets").alias("baskets_a")), "a")
        .join(item_counts.select("b", col("baskets").alias("baskets_b")), "b")
        .select(
            col("a").alias("material_a"),
            col("b").alias("material_b"),
            "baskets",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence_ab"),
            safe_divide("baskets", "baskets_b").alias("confidence_ba"),
            safe_divide(confidence * baskets.count(), "baskets_b").alias("lift"),
        )
    )


def frequent_sku_combos(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    min_baskets: int = 10,
    min_support: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Return all frequent itemsets of two or more products billed on the same document.

    An itemset must appear in at least `min_baskets` baskets and have at least `min_support`
    support, measured as a fraction of all baskets.
    """
    baskets = _load_baskets(spark, source, period, min_baskets)
    basket_count = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(min_support * basket_count))
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("combo"),
        size("items").alias("products"),
        "baskets",
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )
