"""Customer lapse (churn) prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from casetally.operators.aggregates import select_distinct_keys
from casetally.operators.filters import filter_official_sales
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

RECENT_BUYER_DAYS = 180
LOOKBACK_DAYS = (90, 180, 365)
DAYS_PER_YEAR = 365


def _build_customer_snapshots(
    lines: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build labelled snapshots of recent buyers as of the cutoff and `shift` days before it.

    Earlier snapshots precede the cutoff by at least one horizon, so their labels are known by then.
    """
    training_shifts = {
        horizon_days,
        2 * horizon_days,
        3 * horizon_days,
        max(DAYS_PER_YEAR, horizon_days),
    }
    age_days = datediff(lit(cutoff), "fecha_venta") - col("shift")
    is_observed = age_days >= 0
    return (
        select_distinct_keys(lines, ["cliente_id", "fecha_venta"])
        .repartition("cliente_id")
        .withColumn("shift", explode(lit([0, *sorted(training_shifts)])))
        .groupBy("cliente_id", "shift")
        .agg(
            F.min(when(is_observed, age_days)).alias("days_silent"),
            (~bool_or(age_days.between(-horizon_days, -1))).alias("lapsed"),
            F.max(age_days).alias("days_known"),
            count_if(is_observed).alias("visits"),
            *(
                count_if(is_observed & (age_days < days)).alias(f"visits_{days}")
                for days in LOOKBACK_DAYS
            ),
        )
        .filter(col("days_silent") < RECENT_BUYER_DAYS)
    )


def _daily_purchase_rate() -> Column:
    """Return purchase days per day of tenure, adding 90 days to smooth new customers' rates."""
    return col("visits") / (col("days_known") + 90)


def _feature_columns() -> list[Column]:
    missed_purchases = col("days_silent") * _daily_purchase_rate()
    is_same_season = col("shift") % DAYS_PER_YEAR == 0
    return [
        log1p("days_silent"),
        log(_daily_purchase_rate()),
        log1p(missed_purchases),
        log1p("days_known"),
        *(log1p(f"visits_{days}") for days in LOOKBACK_DAYS),
        is_same_season.cast("double"),
    ]


def _fit_lapse_score(train_df: DataFrame, horizon_days: int) -> Column:
    if train_df.select("lapsed").distinct().count() < 2:
        # Training needs both classes; fall back to a Poisson process at the observed purchase rate.
        return exp(-_daily_purchase_rate() * horizon_days)
    examples = train_df.select(
        array_to_vector(array(*_feature_columns())).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3).fit(examples)
    # Round to six decimals to remove run-to-run noise from floating-point summation order.
    intercept, *weights = (
        round(float(coef), 6) for coef in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(weights, _feature_columns(), strict=True)
    )
    return 1 / (1 + exp(-(intercept + log_odds)))


def customer_lapse_scores(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: PerRun[date] = date(2026, 9, 30),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each recent buyer's probability of no purchase within `horizon_days` of the cutoff.

    Trains a logistic regression on recency and frequency features from earlier snapshots.
    No data after the cutoff leaks into the score; `lapsed` holds the actual outcome.
    """
    lines = filter_official_sales(
        Tables(spark, source).sales, "cliente_id", "fecha_venta"
    )
    snapshots = materialize(
        _build_customer_snapshots(lines, cutoff, horizon_days), "customer-views"
    )
    score = _fit_lapse_score(snapshots.filter(col("shift") > 0), horizon_days)
    scoring_df = snapshots.filter(col("shift") == 0)
    return scoring_df.select(
        "cliente_id", "days_silent", "lapsed", score.alias("lapse_score")
    )
