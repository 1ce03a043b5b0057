"""General helpers for naming and comparing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

ColumnOrName = Column | str


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, returning Column inputs unchanged."""
    return quoted(value) if isinstance(value, str) else value


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to a temporary column name until it is unique, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~as_column(left).eqNullSafe(as_column(right))


def fingerprint(*columns: ColumnOrName, seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the columns.

    Spark's hash functions skip nulls, so ('a', null) and (null, 'a') would otherwise collide.
    """
    values = [as_column(column) for column in columns]
    return xxhash64(lit(seed), *values, *(value.isNull() for value in values))


def comparable(field: StructField) -> Column:
    """Prepare a column for `fingerprint`. Nested types become JSON, as hashes ignore nesting."""
    value = quoted(field.name)
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return to_json(value) if is_nested else value


def build_struct_array(*rows: dict[str, Column]) -> Column:
    """Build an array with one struct for each mapping of field names to expressions."""
    return array(
        *(struct(*(value.alias(name) for name, value in row.items())) for row in rows)
    )


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Generate one output row from each mapping of column names to expressions."""
    return inline(build_struct_array(*rows))
