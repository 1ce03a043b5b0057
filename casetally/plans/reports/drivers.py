"""Revenue driver analysis: business slices whose growth deviates from the company trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_get,
    bool_or,
    coalesce,
    col,
    explode,
    grouping_id,
    lit,
    sequence,
    size,
    try_multiply,
    try_subtract,
    when,
)

from casetally.functions.amounts import safe_divide, sum_or_zero, totals
from casetally.operators.filters import validate_period, filter_official_lines
from casetally.operators.joins import join_small_lookup
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

ATTRIBUTES = ("gerencia", "canal", "estratificacion", "marca", "pack")
REVENUE_COLUMNS = ("before", "after")


def _build_revenue_cube(
    tables: Tables, in_base_period: Column, in_comparison_period: Column
) -> DataFrame:
    """Cube `before` and `after` revenue over all attributes, including the grand total."""
    lines = filter_official_lines(tables.sales, "nr").filter(
        in_base_period | in_comparison_period
    )
    pre_aggregated = lines.groupBy(
        "cliente_id", "material_id", "gerencia", "estratificacion"
    ).agg(
        sum_or_zero("nr", in_base_period).alias("before"),
        sum_or_zero("nr", in_comparison_period).alias("after"),
    )
    depth = len(ATTRIBUTES) - bit_count(grouping_id())
    return (
        join_small_lookup(
            pre_aggregated,
            get_sku_classes(tables.sku_master, "marca", "pack"),
            ["material_id"],
        )
        .join(get_current_customers(tables.customers, "canal"), "cliente_id", "left")
        # The cube expands each row 32 times, so aggregate to its grain first to shrink the input.
        .groupBy(*ATTRIBUTES)
        .agg(*totals(*REVENUE_COLUMNS))
        .cube(*ATTRIBUTES)
        .agg(depth.alias("depth"), *totals(*REVENUE_COLUMNS))
        .filter(size(array_compact(array(*ATTRIBUTES))) == col("depth"))
    )


def _filter_significant_slices(slices: DataFrame, one_in: int) -> DataFrame:
    """Keep slices whose absolute `excess` is at least 1/`one_in` of total `after` revenue."""
    grand_total = slices.filter("depth = 0")
    total_columns = {
        f"all_{name}": grand_total.agg(F.max(name)).scalar() for name in REVENUE_COLUMNS
    }
    # Scale amounts by 10,000 to integers so their products are exact. Ties and the threshold check
    # fall back to floating point only when revenue exceeds fifteen digits.
    before, after, all_before, all_after = (
        (col(name) * 10_000).cast("decimal(38,0)")
        for name in (*REVENUE_COLUMNS, *total_columns)
    )
    excess_numerator = try_subtract(
        try_multiply(after, all_before), try_multiply(before, all_after)
    )
    approx_excess = col("after") - col("before") * safe_divide(
        "all_after", "all_before"
    )
    is_significant = coalesce(
        try_multiply(F.abs(excess_numerator), lit(one_in))
        >= try_multiply(all_before, all_after),
        F.abs(approx_excess) * one_in >= col("all_after"),
    )
    return (
        slices.withColumns(total_columns)
        .filter(
            (all_before > 0) & (all_after > 0) & (col("depth") > 0) & is_significant
        )
        .select(
            *slices.columns,
            coalesce(
                safe_divide(excess_numerator, all_before) / 10_000, approx_excess
            ).alias("excess"),
        )
    )


def _flag_drivers(slices: DataFrame) -> DataFrame:
    """Add `is_driver`, true when no ancestor slice has an equal or larger absolute excess.

    Any such ancestor would also be significant, so only significant slices need to be compared.
    """
    masked_attributes = (
        when(bit_get("subset", lit(bit)) == 1, col(name))
        for bit, name in enumerate(ATTRIBUTES)
    )
    magnitudes = slices.select(
        array(*ATTRIBUTES).alias("values"), F.abs("excess").alias("size")
    )
    is_ancestor = col("values") != array(*ATTRIBUTES)
    return (
        slices.withColumn(
            "subset", explode(sequence(lit(1), lit(2 ** len(ATTRIBUTES) - 1)))
        )
        .withColumn("values", array(*masked_attributes))
        .join(magnitudes, "values")
        .groupBy(*slices.columns)
        .agg(
            (~bool_or(is_ancestor & (col("size") >= F.abs("excess")))).alias(
                "is_driver"
            )
        )
    )


def _revenue_header(start: date, end: date) -> str:
    is_calendar_year = (start, end) == (
        date(start.year, 1, 1),
        date(start.year, 12, 31),
    )
    return f"nr_{start.year}" if is_calendar_year else f"nr_{start:%Y%m%d}_{end:%Y%m%d}"


def revenue_change_drivers(
    spark: SparkSession,
    source: Source,
    *,
    base_start: PerRun[date] = date(2025, 1, 1),
    base_end: PerRun[date] = date(2025, 12, 31),
    start: PerRun[date] = date(2026, 1, 1),
    end: PerRun[date] = date(2026, 12, 31),
    one_in: int = 1000,
) -> DataFrame:
    """Find the area, channel, category, brand and pack slices that deviate most from the trend.

    A slice groups by a subset of these attributes and leaves the rest null. Its `excess` is its
    net revenue in the period minus its base-period revenue scaled by company-wide growth. A slice
    is returned if its absolute excess is at least 1/`one_in` of company revenue in the period.
    `is_driver` is false if an ancestor slice has an equal or larger absolute excess. The result is
    empty unless both periods have positive totals.
    """
    validate_period(base_start, base_end)
    validate_period(start, end)
    if (base_start, base_end) == (start, end):
        raise ValueError("The two periods must differ")
    sale_date = col("fecha_venta")
    slices = _build_revenue_cube(
        Tables(spark, source),
        sale_date.between(base_start, base_end),
        sale_date.between(start, end),
    )
    return _flag_drivers(
        _filter_significant_slices(materialize(slices, "slices"), one_in)
    ).withColumnsRenamed(
        {
            "before": _revenue_header(base_start, base_end),
            "after": _revenue_header(start, end),
        }
    )
