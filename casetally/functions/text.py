"""Cleaning and strict type casting of raw text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from casetally.functions.columns import ColumnOrName, as_column

# Required format for each type in an input file. Any number that matches its pattern can be cast
# without overflow or loss of precision.
TYPE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,9}",
    "date": "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "decimal(18,4)": r"-?[0-9]{1,14}(\.[0-9]{1,4})?",
}

# One RFC 4180 field: quoted, with inner quotes doubled, or free of quotes, commas and line breaks.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast `text` to the given type, returning null unless it fully matches the type's pattern.

    A plain cast is too lenient for billing files: it accepts '1e3' as a number and '2027-01' as a
    date, and silently drops excess decimals.
    """
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse an RFC 4180 record into an array of unquoted, trimmed fields.

    Returns null unless the record is well-formed and has exactly `num_fields` fields. Spark's CSV
    reader repairs unclosed and stray quotes, which would let corrupt records through.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return trim_to_null(when(field.startswith('"'), unescaped).otherwise(field))

    is_well_formed = line.rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN + ","), 1)
    return when(is_well_formed, transform(fields, unquote))


def fold_case(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC and lowercase it, preserving accents."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def fold_case_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return fold_case_udf(as_column(text))


def normalize_name(name: ColumnOrName) -> Column:
    """Apply `fold_case` to a name, collapse repeated spaces and trim it."""
    return trim(regexp_replace(fold_case(name), " +", " "))
