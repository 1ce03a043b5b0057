"""Diff two versions of a table using a hash tree, so that only mismatched rows are shuffled.

Each tree node covers a range of the first key column, and its hash is the sum of its rows' 64-bit
hashes. The sum is independent of row order and partitioning, is sensitive to duplicates, and
supports partial aggregation. Subtracting one version from the other gives zero for every matching
range, so the search descends only into mismatched ranges, down to individual keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField

from casetally.functions.columns import ColumnOrName, comparable, fingerprint, quoted
from casetally.operators.joins import join_small_lookup
from casetally.sources.schemas import require_columns, require_schema
from casetally.sources.workspace import materialize

# Each node has up to 2**FANOUT_BITS children.
FANOUT_BITS = 10
# Maximum number of nodes to broadcast when prefiltering rows.
MAX_SCREEN_NODES = 2**20
_COPY, _SOURCE = -1, 1


def compare_versions(
    copy_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    fanout_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Return one row per key whose rows, counting duplicates, differ between the two versions.

    `problem` is 'missing' if `copy_rows` is 0, 'extra' if `source_rows` is 0, and 'different'
    otherwise. For 'different' keys, `differing_columns` lists the columns whose sets of values
    differ; it is empty if only the counts or combinations of those values differ.

    Keys may be duplicated or null. Comparison is null-safe and strings must match exactly. Both
    versions must have the same column names and types, in any order.
    """
    if not keys or fanout_bits < 1:
        raise ValueError("Give at least one key column, and a positive fanout_bits")
    require_schema(
        require_columns(copy_df, keys, "the copy"), source_df.schema, "the copy"
    )
    require_schema(source_df, copy_df.schema, "the source")
    fields = sorted(source_df.schema, key=lambda field: field.name)
    hashed = _hash_rows(copy_df, _COPY, keys, fields).union(
        _hash_rows(source_df, _SOURCE, keys, fields)
    )

    range_filter, mismatched_keys = _narrow_mismatched_ranges(
        materialize(hashed.drop("key", "cells"), "leaves"), fanout_bits
    )
    mismatched_rows = join_small_lookup(
        _filter_to_nodes(hashed, *range_filter),
        mismatched_keys,
        mismatched_keys.columns,
        "semi",
    )
    return _build_column_diffs(mismatched_rows, [field.name for field in fields])


def _hash_rows(
    df: DataFrame, side: int, keys: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    values = list(map(comparable, fields))
    first_key_field = df.select(quoted(keys[0])).schema[0]
    # Ids are assigned and stored in order, so each task sees only a few id ranges.
    is_integer_key = isinstance(first_key_field.dataType, IntegralType)
    position = quoted(keys[0]) if is_integer_key else fingerprint(*keys, seed=1)
    return df.select(
        lit(side).alias("side"),
        zeroifnull(position.cast("long")).alias("position"),
        fingerprint(*keys).alias("key_hash"),
        fingerprint(*values).alias("row_hash"),
        struct(*map(quoted, keys)).alias("key"),
        array(*map(fingerprint, values)).alias("cells"),
    )


def _node_id(shift: int) -> Column:
    return shiftright("position", shift).alias("node")


def _filter_to_nodes(df: DataFrame, shift: int, nodes: DataFrame) -> DataFrame:
    return (
        df.select("*", _node_id(shift))
        .join(broadcast(nodes), "node", "semi")
        .drop("node")
    )


def _find_mismatched_nodes(leaves: DataFrame, *node_keys: ColumnOrName) -> DataFrame:
    """Return the nodes whose row counts or hash sums differ between the two versions."""
    signed_hash = col("row_hash").cast("decimal(20,0)") * col("side")
    is_mismatch = (F.sum("side") != 0) | (F.sum(signed_hash) != 0)
    nodes = leaves.groupBy(*node_keys).agg(is_mismatch.alias("differs"))
    return materialize(nodes.filter("differs").drop("differs"), "differing-nodes")


def _narrow_mismatched_ranges(
    leaves: DataFrame, fanout_bits: int
) -> tuple[tuple[int, DataFrame], DataFrame]:
    """Return the finest broadcastable level of mismatched ranges and the mismatched keys in it.

    If nearly everything differs, finer ranges would prune nothing, so keys are compared earlier.
    """
    min_position, max_position = leaves.agg(
        F.min("position"), F.max("position")
    ).first()
    top_shift = max(
        ((max_position or 0) - (min_position or 0)).bit_length() - fanout_bits, 0
    )
    range_filter = top_shift, _find_mismatched_nodes(leaves, _node_id(top_shift))
    for shift in range(top_shift - fanout_bits, 0, -fanout_bits):
        nodes = _find_mismatched_nodes(
            _filter_to_nodes(leaves, *range_filter), _node_id(shift)
        )
        if nodes.count() > MAX_SCREEN_NODES:
            break
        range_filter = shift, nodes
    return range_filter, _find_mismatched_nodes(
        _filter_to_nodes(leaves, *range_filter), "position", "key_hash"
    )


def _build_column_diffs(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compare the two versions of each mismatched key, column by column."""
    copy_rows = col("copy_rows")
    source_rows = col("source_rows")
    column_index = col("column")
    is_one_sided = (copy_rows == 0) | (source_rows == 0)
    key_diffs = (
        df.select("key", "side", posexplode("cells").alias("column", "value"))
        .groupBy("key", "column", "value")
        .agg(
            count_if(col("side") == _COPY).alias("copy_rows"),
            count_if(col("side") == _SOURCE).alias("source_rows"),
        )
        .groupBy("key")
        .agg(
            F.sum(when(column_index == 0, copy_rows)).alias("copy_rows"),
            F.sum(when(column_index == 0, source_rows)).alias("source_rows"),
            collect_set(
                when(is_one_sided, lit(list(column_names))[column_index])
            ).alias("columns"),
        )
    )
    problem = when(copy_rows == 0, "missing").when(source_rows == 0, "extra")
    differing_columns = array_join(sort_array("columns"), ",")
    return key_diffs.select(
        "key.*",
        problem.otherwise("different").alias("problem"),
        copy_rows,
        source_rows,
        when(~is_one_sided, differing_columns).alias("differing_columns"),
    )
