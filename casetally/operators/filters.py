"""Business filters. Predicates use stored columns directly, so they are pushed down to the scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casetally.domain import BEVERAGES, DOCUMENT_CLASSES
from casetally.functions.codes import is_official, is_sale
from casetally.functions.columns import all_not_null
from casetally.sources.period import Period, validate_month
from casetally.sources.schemas import require_columns


def validate_period(start: date | str | None, end: date | str | None) -> None:
    """Raise ValueError if either bound is missing or `start` is after `end`."""
    if not start or not end:
        raise ValueError(
            "A period is required: without one, the whole history would be read"
        )
    if start > end:
        raise ValueError(f"The period starts at {start}, after its end at {end}")


def _validate_selection(values: Sequence[str], label: str) -> list[str]:
    if isinstance(values, str) or not values:
        raise ValueError(f"Give a list of at least one {label}")
    return list(values)


@dataclass(frozen=True)
class Scope:
    """Filter criteria for the lines that a report covers.

    Attributes:
        start: First sale date. A period is mandatory.
        end: Last sale date, inclusive.
        division: One or more divisions. An empty list selects all, including null divisions.
        categories: The product categories.
        commercial: 'official', 'excluded' or 'all' lines.
    """

    start: date = date(2025, 1, 1)
    end: date = date(2026, 12, 31)
    division: Sequence[str] | str = "PE Dir Centro Orient"
    categories: Sequence[str] = BEVERAGES
    commercial: str = "official"

    def __post_init__(self):
        validate_period(self.start, self.end)

    @property
    def period(self) -> Period:
        """The sale date range used to read the fact table."""
        return Period(self.start, self.end)


def scan_period(sales: DataFrame, start: str, end: str) -> DataFrame:
    """Keep lines whose `mes` is between `start` and `end` (yyyyMM), inclusive.

    If the fact table is partitioned by month, all other partitions are pruned.
    """
    validate_period(start, end)
    for month in (start, end):
        validate_month(month)
    return sales.filter(col("mes").between(start, end))


def filter_date_range(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Keep lines sold between `start` and `end`, inclusive."""
    validate_period(start, end)
    return sales.filter(col("fecha_venta").between(start, end))


def filter_territory(sales: DataFrame, division: Sequence[str] | str) -> DataFrame:
    """Keep lines whose `direccion` is one of the given divisions. An empty list keeps all lines."""
    divisions = [division] if isinstance(division, str) else list(division)
    return sales.filter(col("direccion").isin(divisions)) if divisions else sales


def filter_categories(
    sales: DataFrame, categories: Sequence[str] = BEVERAGES
) -> DataFrame:
    """Keep lines in the given product categories."""
    return sales.filter(
        col("estratificacion").isin(_validate_selection(categories, "category"))
    )


def filter_commercial(sales: DataFrame, mode: str = "official") -> DataFrame:
    """Filter by commercial flag: 'official', 'excluded' (the rest, including nulls) or 'all'."""
    conditions = {
        "official": is_official(),
        "excluded": ~col("indicadores_comerciales").eqNullSafe(1),
        "all": lit(True),
    }
    if mode not in conditions:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(conditions)}")
    return sales.filter(conditions[mode])


def filter_scope(sales: DataFrame, scope: Scope) -> DataFrame:
    """Keep lines within the scope. Lines with a null date or category are always dropped."""
    required_columns = (
        "fecha_venta",
        "direccion",
        "estratificacion",
        "indicadores_comerciales",
    )
    lines = require_columns(sales, required_columns, "the billing lines")
    lines = filter_date_range(lines, scope.start, scope.end)
    lines = filter_territory(lines, scope.division)
    lines = filter_categories(lines, scope.categories)
    return filter_commercial(lines, scope.commercial)


def filter_movement(sales: DataFrame, include_credit_notes: bool = True) -> DataFrame:
    """Keep all movement types, or only regular sales if `include_credit_notes` is False."""
    return sales if include_credit_notes else sales.filter(is_sale())


def filter_line_status(sales: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Keep lines with the given statuses. There is no default, since the codes are undocumented."""
    return sales.filter(
        col("estado_venta").isin(_validate_selection(statuses, "status"))
    )


def filter_document_class(sales: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Keep lines whose document type is in one of the given business classes, such as 'gift'."""
    unknown = [
        name
        for name in _validate_selection(classes, "document class")
        if name not in DOCUMENT_CLASSES
    ]
    if unknown:
        raise ValueError(
            f"Unknown classes {unknown}; choose from {', '.join(DOCUMENT_CLASSES)}"
        )
    codes = [code for name in classes for code in DOCUMENT_CLASSES[name]]
    return sales.filter(col("clase_venta").isin(codes))


def filter_active_customers(customers: DataFrame, as_of_date: date) -> DataFrame:
    """Keep customers whose account is open on `as_of_date`. The closing date is exclusive."""
    closing_date = col("fecha_baja")
    return customers.filter(
        (col("fecha_alta") <= as_of_date)
        & (closing_date.isNull() | (closing_date > as_of_date))
    )


def filter_official_lines(sales: DataFrame, *non_null_columns: str) -> DataFrame:
    """Keep official lines of any movement type that have no nulls in `non_null_columns`."""
    lines = sales.filter(is_official())
    return lines.filter(all_not_null(*non_null_columns)) if non_null_columns else lines


def filter_official_sales(sales: DataFrame, *non_null_columns: str) -> DataFrame:
    """Keep official regular sales that have no nulls in `non_null_columns`."""
    return filter_movement(
        filter_official_lines(sales, *non_null_columns), include_credit_notes=False
    )
