"""Helpers for keying rows and passing a caller's columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, substring, unhex

from casetally.functions.columns import ColumnOrName, as_column


def text_digest(text: ColumnOrName) -> Column:
    """Return a 16-byte hash of `text` for use as a join or grouping key, or null if it is null."""
    return unhex(substring(sha2(as_column(text), 256), 1, 32))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    expanded = df.select(pack_row(), struct_col.alias("result")).select(
        "row", "result.*"
    )
    return unpack_row(expanded, *expanded.columns[1:])
