"""Seasonal forecast of monthly sales volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    months_between,
    nvl,
    sequence,
    when,
    zeroifnull,
)

from casetally.functions.amounts import (
    TOTAL_TYPE,
    safe_divide,
    share_of_total,
    total,
    sum_or_zero,
)
from casetally.functions.dates import month_key, month_start
from casetally.operators.filters import filter_official_lines
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables

SERIES_KEYS = ("direccion", "estratificacion")
# Effective sample size (lines per year) at which a series and its parent are weighted equally.
HALF_CREDIBILITY_LINES = 20_000


def _build_monthly_grid(lines: DataFrame, last_month: Column) -> DataFrame:
    """Build twelve rows per series, one for each forecast `step` (months ahead).

    Each row holds the volume of that month and of the same month one and two years earlier.
    """
    monthly_totals = (
        lines.groupBy(*SERIES_KEYS, month_start("fecha_venta").alias("month"))
        .agg(total("hl").alias("hl"), F.sum(col("hl") * col("hl")).alias("squares"))
        .withColumn("offset", months_between("month", last_month).cast("int"))
    )
    step, offset = col("step"), col("offset")
    in_last_year = offset.between(-11, 0)
    last_year_hl = sum_or_zero("hl", in_last_year)
    # Use the effective sample size, as a few large lines are less informative than many small ones.
    sample_size = safe_divide(
        F.pow(last_year_hl, 2), F.sum(when(in_last_year, col("squares")))
    )
    return (
        monthly_totals.withColumn("step", explode(sequence(lit(1), lit(12))))
        .groupBy(*SERIES_KEYS, "step")
        .agg(
            sum_or_zero("hl", offset == step).alias("actual_hl"),
            sum_or_zero("hl", offset == step - 12).alias("month_last_year"),
            sum_or_zero("hl", offset == step - 24).alias("month_year_before"),
            last_year_hl.alias("last_year"),
            zeroifnull(floor(sample_size)).alias("evidence"),
            (1 - F.min(offset)).alias("age_months"),
            bool_or(in_last_year).alias("alive"),
        )
        .filter("alive")
    )


def _shrunk_ratio(
    numerator: Column, denominator: Column, usable: Column, default: float
) -> Column:
    """Shrink a series' ratio towards its category's, which is shrunk towards the company's."""
    company_window = Window.partitionBy("step")
    category_window = Window.partitionBy("step", "estratificacion")
    numerator, denominator, sample_size = (
        when(usable, value) for value in (numerator, denominator, col("evidence"))
    )

    def shrink_to_prior(estimate: Column, n_lines: Column, prior: Column) -> Column:
        weight = when(
            estimate.isNotNull(), n_lines / (n_lines + HALF_CREDIBILITY_LINES)
        )
        return zeroifnull(weight * estimate) + (1 - zeroifnull(weight)) * prior

    company_ratio = share_of_total(
        F.sum(numerator).over(company_window), F.sum(denominator).over(company_window)
    )
    category_ratio = share_of_total(
        F.sum(numerator).over(category_window), F.sum(denominator).over(category_window)
    )
    category_prior = shrink_to_prior(
        category_ratio,
        F.sum(sample_size).over(category_window),
        nvl(company_ratio, lit(default)),
    )
    return shrink_to_prior(
        share_of_total(numerator, denominator), sample_size, category_prior
    )


def volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: PerRun[date] = date(2026, 9, 30),
    horizon: int = 3,
) -> DataFrame:
    """Forecast volume per division and category for the months after the cutoff.

    Each month is projected from the same month of the last two years, scaled by annual growth.
    Growth is the median year-over-year growth of the last twelve months, which is robust to
    outliers. For small series, growth and seasonality are shrunk towards the category and company
    estimates. The output also includes actual volume and the trailing 12-month mean as a baseline.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon is 1 to 12 months")
    if (cutoff + timedelta(days=1)).day != 1:
        raise ValueError("The cutoff must be the last day of a month")
    lines = filter_official_lines(
        Tables(spark, source).sales, *SERIES_KEYS, "fecha_venta", "hl"
    )
    last_month = month_start(lit(cutoff))
    age = col("age_months")
    last_year_hl = col("last_year")
    growth = col("growth")
    lag_12 = col("month_last_year")
    lag_24 = col("month_year_before")

    median_growth = median("month_growth").over(Window.partitionBy(*SERIES_KEYS))
    projected = growth * when(age >= 24, (lag_12 + lag_24 * growth) / 2).otherwise(
        lag_12
    )
    # Cast to decimal so sums are order-independent and the forecast is deterministic.
    projected_decimal = projected.cast(TOTAL_TYPE)
    share_of_year = _shrunk_ratio(
        projected_decimal, last_year_hl, usable=age >= 12, default=1 / 12
    )
    annualized_hl = safe_divide(last_year_hl * 12, least(age, lit(12)))
    return (
        _build_monthly_grid(lines, last_month)
        .withColumn(
            "month_growth", _shrunk_ratio(lag_12, lag_24, usable=age >= 24, default=1.0)
        )
        .withColumn("growth", greatest(median_growth, lit(0.0)))
        .filter(col("step") <= horizon)
        .select(
            *SERIES_KEYS,
            month_key(add_months(last_month, col("step"))).alias("sale_month"),
            "actual_hl",
            safe_divide(last_year_hl, lit(12)).alias("baseline_hl"),
            greatest(annualized_hl * share_of_year, lit(0.0)).alias("forecast_hl"),
        )
    )
