"""Separate price changes from changes in volume and product mix."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from casetally.functions.amounts import (
    billed_value,
    or_zero,
    safe_divide,
    total,
    sum_or_zero,
    zero_below,
)
from casetally.functions.dates import in_years, month_key, month_start
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

HALF_CENT = 0.005


def price_volume_mix_bridge(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Split the year-over-year net revenue change per area and category into four additive effects.

    Price, volume and mix are measured on the products with positive cases in both years. The
    portfolio effect is the total change for all others: launched, withdrawn and unknown products.
    """
    lines = filter_official_lines(Tables(spark, source).sales)
    is_current_year = F.year("fecha_venta") == year
    keys = ["gerencia", "estratificacion"]
    products = (
        lines.where(in_years("fecha_venta", year - 1, year))
        .groupBy(*keys, "material_id")
        .agg(
            sum_or_zero("caja_fisica", ~is_current_year).alias("cases_before"),
            sum_or_zero("caja_fisica", is_current_year).alias("cases_now"),
            sum_or_zero("nr", ~is_current_year).alias("nr_before"),
            sum_or_zero("nr", is_current_year).alias("nr_now"),
        )
    )
    is_continuing = (
        col("material_id").isNotNull()
        & (col("cases_before") > 0)
        & (col("cases_now") > 0)
    )
    # Restate the continuing products' revenue one factor at a time: volume, mix, then price.
    baseline = total("nr_before", is_continuing).cast("double")
    at_new_volume = baseline * safe_divide(
        total("cases_now", is_continuing), total("cases_before", is_continuing)
    )
    at_new_mix = F.sum(
        when(is_continuing, col("nr_before") * safe_divide("cases_now", "cases_before"))
    )
    at_new_prices = total("nr_now", is_continuing).cast("double")
    effects = {
        "price_effect": at_new_prices - at_new_mix,
        "volume_effect": at_new_volume - baseline,
        "mix_effect": at_new_mix - at_new_volume,
    }
    return products.groupBy(*keys).agg(
        total("nr_before").alias(f"nr_{year - 1}"),
        total("nr_now").alias(f"nr_{year}"),
        *(
            or_zero(zero_below(effect, HALF_CENT)).alias(name)
            for name, effect in effects.items()
        ),
        sum_or_zero(col("nr_now") - col("nr_before"), ~is_continuing).alias(
            "portfolio_effect"
        ),
    )


def multilateral_price_index(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    iterations: int = 20,
) -> DataFrame:
    """Compute a monthly index of final price per case by category, adjusted for product mix.

    Uses the Geary-Khamis method, which alternates between estimating each product's base price and
    each month's price level. Each category's first month is indexed to 100.

    Spark aggregates the lines to one row per product and month. A category's row count is bounded
    by its products and months, not by sales volume, so each category iterates within a single task,
    which avoids two shuffles per iteration.
    """
    lines = filter_official_sales(
        Tables(spark, source, period).sales,
        "material_id",
        "fecha_venta",
        "estratificacion",
    )
    monthly_totals = (
        lines.where((col("caja_fisica") > 0) & (billed_value() > 0))
        .groupBy(
            "estratificacion",
            "material_id",
            month_start("fecha_venta").alias("sale_month"),
        )
        .agg(
            total("caja_fisica").cast("double").alias("cases"),
            total(billed_value()).cast("double").alias("value"),
        )
        .withColumn("sale_month", month_key("sale_month"))
    )

    def compute_category_index(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sale_month", "material_id"])
        month_idx, months = pd.factorize(pdf["sale_month"])
        product_idx, _ = pd.factorize(pdf["material_id"])
        cases = pdf["cases"].to_numpy()
        value = pdf["value"].to_numpy()
        price_level = np.ones(len(months))
        for _ in range(iterations):
            base_price = np.bincount(
                product_idx, value / price_level[month_idx]
            ) / np.bincount(product_idx, cases)
            price_level = np.bincount(month_idx, value) / np.bincount(
                month_idx, base_price[product_idx] * cases
            )
        return pd.DataFrame(
            {
                "estratificacion": pdf["estratificacion"].iloc[0],
                "sale_month": months,
                "products": np.bincount(month_idx),
                "price_index": 100 * (price_level / price_level[0]),
            }
        )

    return monthly_totals.groupBy("estratificacion").applyInPandas(
        compute_category_index,
        "estratificacion string, sale_month string, products long, price_index double",
    )
