"""Date helpers. Labels are zero-padded strings, or null for a null date."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, trunc

from casetally.functions.columns import ColumnOrName, as_column


def year_label(day: ColumnOrName) -> Column:
    """Format the year as yyyy."""
    return date_format(day, "yyyy")


def month_label(day: ColumnOrName) -> Column:
    """Format the month of the year as 01 to 12."""
    return date_format(day, "MM")


def day_label(day: ColumnOrName) -> Column:
    """Format the day of the month as 01 to 31."""
    return date_format(day, "dd")


def month_key(day: ColumnOrName) -> Column:
    """Format the month as yyyyMM, matching the stored `mes` column."""
    return date_format(day, "yyyyMM")


def month_start(day: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted label."""
    return trunc(day, "month")


def year_start(day: ColumnOrName) -> Column:
    """Truncate to the first day of the year, a cheaper grouping key than a formatted label."""
    return trunc(day, "year")


def in_years(day: ColumnOrName, start_year: int, end_year: int) -> Column:
    """Test for an inclusive range of years, using date bounds to allow predicate pushdown."""
    return as_column(day).between(date(start_year, 1, 1), date(end_year, 12, 31))


def to_local_timestamp(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, like `fecha_carga`, regardless of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
