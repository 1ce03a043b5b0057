"""Infer the semantics of undocumented columns by testing candidate definitions on every line."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dayofweek,
    dayofyear,
    expr,
    floor,
    inline,
    lit,
    trunc,
    weekday,
    weekofyear,
)

from casetally.domain import DISCOUNT_COLUMNS
from casetally.functions.amounts import count_lines_where, safe_divide, total
from casetally.functions.columns import all_not_null, build_struct_array
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.star import join_materials
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.schemas import AMOUNT_TYPE
from casetally.sources.tables import Source, Tables

# Candidate SQL expressions for the derived amounts. A column may have several alternatives.
CANDIDATE_FORMULAS = (
    ("descuento", " + ".join(DISCOUNT_COLUMNS)),
    ("gsi", "ptr * caja_fisica"),
    ("maco", "nr + vic + vlc"),
    ("maco", "nr + vic + vlc - porte"),
    ("subtotal", "gsi"),
    ("valor_venta", "gsi + descuento"),
    ("valor_neto", "nr"),
    ("isc", "-excise"),
    ("total", "valor_venta + igv"),
    ("total", "valor_venta + igv + porte"),
)


def _compute_match_rates(
    line_counts: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return the match rate per column and candidate, excluding lines where the check is null."""
    match_counts = (
        {
            "column_name": lit(column),
            "reading": lit(candidate),
            "compared_lines": count_lines_where(is_match.isNotNull()),
            "matching_lines": count_lines_where(is_match),
        }
        for (column, candidate), is_match in checks.items()
    )
    return (
        line_counts.agg(build_struct_array(*match_counts).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("match_rate", safe_divide("matching_lines", "compared_lines"))
    )


def audit_amount_formulas(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Measure how often each margin and invoice amount matches each of its candidate formulas."""
    checks = {
        (column, formula): F.abs(col(column) - expr(formula)) <= lit(tolerance)
        for column, formula in CANDIDATE_FORMULAS
    }
    return _compute_match_rates(
        Tables(spark, source, period).sales.withColumn("line_count", lit(1)), checks
    )


def audit_week_calendar(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Check which calendar the stored week and weekday follow, so weeks can be compared safely."""
    day = col("fecha_venta")
    days_into_year = dayofyear(day) - 1
    year_start = trunc(day, "year")
    candidates = {
        ("semana", "iso"): weekofyear(day),
        ("semana", "from_january_1"): floor(days_into_year / 7) + 1,
        ("semana", "from_monday"): floor((days_into_year + weekday(year_start)) / 7)
        + 1,
        ("semana", "from_sunday"): floor(
            (days_into_year + dayofweek(year_start) - 1) / 7
        )
        + 1,
        ("semana_dia", "monday_is_1"): weekday(day) + 1,
        ("semana_dia", "sunday_is_1"): dayofweek(day),
    }
    daily_counts = aggregate_lines(
        Tables(spark, source, period).sales, [day, "semana", "semana_dia"], []
    )
    return _compute_match_rates(
        daily_counts, {key: col(key[0]) == value for key, value in candidates.items()}
    )


def audit_unit_conversion(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    tolerance_hl: Decimal = Decimal("0.001"),
) -> DataFrame:
    """Reconcile billed hectolitres against case count times master case size, per product.

    If most of a product's lines mismatch, its size is wrong in one system, so every report has the
    wrong volume or price per case for it. Lines with a null in any required input are excluded.
    """
    tables = Tables(spark, source, period)
    lines = join_materials(tables.sales, tables.materials, ["unidades_caja", "volumen"])
    case_litres = (col("material_unidades_caja") * col("material_volumen")).cast(
        AMOUNT_TYPE
    )
    diff_litres = col("caja_fisica") * case_litres - col("hl") * 100
    return aggregate_lines(
        lines.filter(all_not_null("hl", "caja_fisica", case_litres)),
        ["material_id", case_litres.alias("master_case_litres")],
        ["hl"],
        count_if(F.abs(diff_litres) > lit(tolerance_hl * 100)).alias(
            "mismatched_lines"
        ),
        (100 * safe_divide(total("hl"), total("caja_fisica"))).alias(
            "billed_case_litres"
        ),
    )
