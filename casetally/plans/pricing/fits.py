"""Least-squares fits. Each needs only aggregates, so raw lines are read once and never shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    element_at,
    lit,
    log,
    var_pop,
    when,
)

from casetally.functions.amounts import billed_value, safe_divide, zero_below
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.operators.regression import solve_least_squares, cross_product_sums
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables

# With less variation in log price than this, the slope would only amplify noise.
MIN_PRICE_VARIATION = 1e-4
NEGLIGIBLE_SLOPE = 1e-6
# Amounts have four decimal places; scaling them to integers keeps their cross products exact.
AMOUNT_SCALE_FACTOR = 10_000


def price_elasticity(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate each product's elasticity of cases ordered with respect to final price per case.

    The elasticity is the slope of log cases on log price. Large buyers get better prices, which
    would bias the estimate, so only within-customer variation is used (customer fixed effects).
    """
    lines = filter_official_sales(
        Tables(spark, source, period).sales, "cliente_id", "material_id"
    )
    log_price = log(safe_divide(billed_value(), "caja_fisica"))
    log_cases = log("caja_fisica")
    customer_stats = (
        lines.filter((col("caja_fisica") > 0) & (billed_value() > 0))
        .groupBy("material_id", "cliente_id")
        .agg(
            count("*").alias("lines"),
            var_pop(log_price).alias("variance"),
            covar_pop(log_price, log_cases).alias("covariance"),
        )
    )
    price_variation = F.sum(col("lines") * col("variance"))
    slope = safe_divide(F.sum(col("lines") * col("covariance")), price_variation)
    elasticity = when(
        price_variation >= MIN_PRICE_VARIATION, zero_below(slope, NEGLIGIBLE_SLOPE)
    )
    return customer_stats.groupBy("material_id").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("customers"),
        elasticity.alias("elasticity"),
    )


def porte_driver_fit(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    min_lines: int = 100,
) -> DataFrame:
    """Regress the undocumented `porte` amount on cases, hectolitres and billed value, by division.

    The coefficients and `r_squared` are null when the predictors are collinear or `porte` is
    constant.
    """
    required_columns = ("direccion", "porte", "caja_fisica", "hl", "gsi", "descuento")
    terms = {
        "intercept": lit(1),
        "per_case": col("caja_fisica"),
        "per_hl": col("hl"),
        "per_value": billed_value(),
    }
    scaled_variables = [
        (amount * AMOUNT_SCALE_FACTOR).cast("decimal(19,0)")
        for amount in (*terms.values(), col("porte"))
    ]
    division_fits = (
        filter_official_lines(Tables(spark, source, period).sales, *required_columns)
        .groupBy("direccion")
        .agg(
            count("*").alias("line_count"),
            cross_product_sums(scaled_variables).alias("sums"),
        )
        .filter(col("line_count") >= min_lines)
        .withColumn("fit", solve_least_squares(col("sums"), len(terms)))
    )
    ss_total = col("fit.unexplained")[0]
    ss_residual = element_at("fit.unexplained", -1)
    coefficients = when(ss_total > 0, col("fit.coefficients"))
    return division_fits.select(
        "direccion",
        "line_count",
        *(coefficients[index].alias(name) for index, name in enumerate(terms)),
        (1 - safe_divide(ss_residual, ss_total)).alias("r_squared"),
    )
