"""Discover inclusion dependencies between tables using an inverted index of values.

Following De Marchi, Lopes and Petit (2002), the index maps each distinct value to the columns that
contain it. Each table is scanned once, with no pairwise column joins. Values that occur in the same
set of columns are aggregated first, so pairs are generated per column set rather than per value.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from casetally.functions.columns import explode_rows, quoted

# Strings of at least this many bytes are indexed by their SHA-256 hex digest. The digest has this
# same length, so it cannot collide with a shorter, unhashed string.
_DIGEST_BYTES = 64


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find pairs of integer or string columns in different tables whose values overlap.

    A pair is returned if it has `shared_values` and they make up at least `min_containment` of the
    child's values. `child_values` and `parent_values` are the distinct counts of `child_column` and
    `parent_column`. A join from child to parent would drop `unmatched_rows` and duplicate
    `multiplied_rows`. Nulls and column names are ignored, and strings must match exactly.
    """
    if len(tables) < 2 or not 0 <= min_containment <= 1:
        raise ValueError("Give at least two tables, and a containment from 0 to 1")
    columns = [
        (table, field)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]

    def unpivot_table(table: str) -> DataFrame:
        cells = (
            _encode_cell(i, field)
            for i, (source_table, field) in enumerate(columns)
            if source_table == table
        )
        return tables[table].select(explode_rows(_encode_cell(-1, None), *cells))

    inverted_index = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .filter(col("number").isNotNull() | col("text").isNotNull())
        .groupBy("number", "text", "column")
        .agg(count("*").alias("rows"))
        .groupBy("number", "text")
        .agg(sort_array(collect_list(struct("column", "rows"))).alias("holders"))
    )
    table_names = lit([table for table, _ in columns]).cast("array<string>")
    column_names = lit([field.name for _, field in columns]).cast("array<string>")
    child, parent = col("child"), col("parent")
    return (
        _count_shared_values(inverted_index)
        .filter(table_names[child] != table_names[parent])
        .select(
            table_names[child].alias("child_table"),
            column_names[child].alias("child_column"),
            table_names[parent].alias("parent_table"),
            column_names[parent].alias("parent_column"),
            "child_values",
            "parent_values",
            "shared_values",
            (col("shared_values") / col("child_values")).alias("containment"),
            "unmatched_rows",
            "multiplied_rows",
        )
        .filter(col("containment") >= min_containment)
    )


def _encode_cell(column_index: int, field: StructField | None) -> dict[str, Column]:
    """Encode a cell as its column index and a `number` or `text`, both null if `field` is None."""
    cell = {"number": lit(None).cast("long"), "text": lit(None).cast("string")}
    if field is not None:
        value = quoted(field.name)
        if isinstance(field.dataType, IntegralType):
            cell["number"] = value.cast("long")
        else:
            is_short = octet_length(value) < _DIGEST_BYTES
            cell["text"] = when(is_short, value).otherwise(sha2(value, 256))
    return {"column": lit(column_index), **cell}


def _count_shared_values(inverted_index: DataFrame) -> DataFrame:
    """Compute overlap counts for each `child` and `parent` sharing a value, including self-pairs."""
    parents = transform(
        "holders", lambda entry: struct(entry["column"], entry["rows"] > 1)
    )
    pairs = (
        inverted_index.select(parents.alias("parents"), inline("holders"))
        .groupBy("parents", col("column").alias("child"))
        .agg(count("*").alias("values"), F.sum("rows").alias("rows"))
        .select("child", "values", "rows", inline("parents").alias("parent", "repeats"))
        .groupBy("child", "parent")
        .agg(
            F.sum("values").alias("shared_values"),
            F.sum("rows").alias("matched_rows"),
            F.sum(when(col("repeats"), col("rows")).otherwise(0)).alias(
                "multiplied_rows"
            ),
        )
    )
    # A column's largest overlap is with itself, so the maximum gives its own total. Each window
    # partition has at most one row per column.
    child_window = Window.partitionBy("child")
    parent_window = Window.partitionBy("parent")
    return pairs.withColumns(
        {
            "child_values": F.max("shared_values").over(child_window),
            "unmatched_rows": F.max("matched_rows").over(child_window)
            - col("matched_rows"),
            "parent_values": F.max("shared_values").over(parent_window),
        }
    )
