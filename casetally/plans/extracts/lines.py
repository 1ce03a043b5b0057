"""Billing line extracts. Lines are returned unchanged, without deduplication or a shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.domain import LINE_KEY
from casetally.operators import filters
from casetally.operators.filters import Scope
from casetally.sources.period import ALL_TIME, Period, PerRun
from casetally.sources.tables import Source, Tables

LINE_COLUMNS = (
    "mes",
    *LINE_KEY,
    "cliente_id",
    "material_id",
    "fecha_venta",
    "indicadores_comerciales",
    "agrupador",
    "hl",
    "caja_fisica",
    "nr",
)


def all_lines(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the fact table with all columns, for example to export a catalog table to files."""
    return Tables(spark, source, period).sales


def lines_in_months(
    spark: SparkSession,
    source: Source,
    *,
    start: PerRun[str] = "202607",
    end: PerRun[str] = "202609",
) -> DataFrame:
    """Return all lines in a required range of month partitions, pruning the other partitions."""
    return filters.scan_period(Tables(spark, source).sales, start, end).select(
        *LINE_COLUMNS
    )


def lines_between_dates(
    spark: SparkSession,
    source: Source,
    *,
    start: date = Scope.start,
    end: date = Scope.end,
) -> DataFrame:
    """Return all lines sold between two dates (inclusive), regardless of their month partition."""
    sales = Tables(spark, source, Period(start, end)).sales
    return filters.filter_date_range(sales, start, end).select(*LINE_COLUMNS)


def lines_of_division(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    division: Sequence[str] | str = Scope.division,
) -> DataFrame:
    """Return all lines that belonged to a division at the time of sale, with their sales area."""
    lines = filters.filter_territory(Tables(spark, source, period).sales, division)
    return lines.select(*LINE_COLUMNS, "gerencia")


def lines_of_categories(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    categories: Sequence[str] = Scope.categories,
) -> DataFrame:
    """Return all lines in the given product categories (beverages by default)."""
    lines = filters.filter_categories(Tables(spark, source, period).sales, categories)
    return lines.select(*LINE_COLUMNS, "estratificacion")


def lines_by_commercial_flag(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    mode: str = "official",
) -> DataFrame:
    """Return the lines included in official figures, or the rest if `mode` is 'excluded'."""
    return filters.filter_commercial(Tables(spark, source, period).sales, mode).select(
        *LINE_COLUMNS
    )


def lines_in_scope(
    spark: SparkSession, source: Source, *, scope: Scope = Scope()
) -> DataFrame:
    """Return the lines matching a report's scope, before any master table is joined."""
    lines = filters.filter_scope(Tables(spark, source, scope.period).sales, scope)
    return lines.select(*LINE_COLUMNS, "gerencia", "estratificacion")


def lines_in_statuses(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    statuses: Sequence[str] = ("Pendiente", "Anulado"),
) -> DataFrame:
    """Return official lines by status; by default, those counted though pending or voided."""
    lines = filters.filter_official_lines(Tables(spark, source, period).sales)
    return filters.filter_line_status(lines, statuses).select(
        *LINE_KEY,
        "estado_venta",
        "cliente_id",
        "material_id",
        "fecha_venta",
        "gerencia",
        "hl",
        "nr",
    )
