"""Joins that Spark lacks: skew-resistant, null-safe by column name, and as-of."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    last,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.types import AtomicType

from casetally.domain import LINE_KEY
from casetally.functions.columns import fingerprint, make_unique_name
from casetally.operators.skew import ROWS_PER_SPLIT, HotKeys

MAX_SMALL_BYTES = 8 * 2**20
# Batch ids are grouped into about ID_BUCKETS buckets, then merged into at most MAX_ID_RANGES ranges.
ID_BUCKETS = 4096
MAX_ID_RANGES = 32
# Maximum Bloom filter size, in 64-bit words.
FILTER_WORDS = 2**20


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def join_small_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup that doesn't grow with sales, such as one row per product or product and month.

    The lookup is broadcast if its estimated size is within MAX_SMALL_BYTES, even when automatic
    broadcast joins are disabled. Larger lookups fall back to `join_spread`.
    """
    if _estimate_size_bytes(lookup) <= MAX_SMALL_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_spread(rows, lookup, keys, how)


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates key skew in `rows`.

    A lookup under the broadcast threshold uses a regular join, and `rows` is not shuffled.
    Otherwise, hot keys are salted across as many tasks as needed, and only their lookup rows are
    replicated. The salt is a hash of the line key, falling back to all atomic-typed columns. Both
    paths are lazy, and filters on the result are pushed down to the scan of the joined rows.

    Adaptive query execution alone is not enough: it can't split a join whose lookup comes directly
    from an aggregation on the same keys. It can split the salted join if exact duplicates skew a
    single salt value.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt_hash = fingerprint(
        *(
            LINE_KEY
            if set(LINE_KEY) <= set(atomic_columns) - set(keys)
            else atomic_columns
        )
    )
    hot_keys = HotKeys(rows, keys, rows_per_split, lookup.columns)
    return (
        hot_keys.salted(rows, salt_hash)
        .join(hot_keys.repeated(lookup), [*keys, hot_keys.salt], how)
        .drop(hot_keys.salt)
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in the lookup, without shuffling `rows`.

    The lookup is aggregated into a Bloom filter, so the broadcast size is bounded. There are no
    false negatives. The false positive rate is about 0.1% with two million keys, 5% with ten
    million, and nearly 100% with a hundred million. Key types must match on both sides.
    """
    word_column, bits_column = (
        make_unique_name(name, rows.columns) for name in ("word", "bits")
    )
    key_hash = fingerprint(*keys)
    word_index = pmod(shiftrightunsigned(key_hash, 18), FILTER_WORDS)
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias(word_column)).agg(
        bit_or(mask).alias(bits_column)
    )
    might_contain = (col(word_column) == word_index) & (
        col(bits_column).bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def filter_to_batch_range(rows: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose `column` is between the batch's minimum and maximum for that column.

    No other row can match the batch on that column. Ids increase over time and files are written in
    order, so applying this before the join lets Parquet statistics skip most of a long history.
    """
    min_value, max_value = (
        batch.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max)
    )
    return rows.filter(col(column).between(min_value, max_value))


def filter_to_batch_id_ranges(
    rows: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Like `filter_to_batch_range`, but also exclude the widest gaps between the batch's ids.

    This prevents one old id in a recent batch from pulling in all the history in between. The batch
    is evaluated eagerly to find the gaps.
    """
    ids = batch.select(col(column).alias("id")).dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return rows.filter(lit(False))
    bucket = shiftright("id", ((max_id - min_id) // ID_BUCKETS).bit_length())
    bucket_bounds = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    gaps = [
        (prev_max, next_min) for (_, prev_max), (next_min, _) in pairwise(bucket_bounds)
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    range_bounds = sorted(
        [min_id, *(bound for gap in widest_gaps for bound in gap), max_id]
    )
    range_conditions = map(col(column).between, range_bounds[::2], range_bounds[1::2])
    return rows.filter(reduce(operator.or_, range_conditions))


def join_null_safe(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, so null keys match each other."""
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each row to the latest version with the same keys at or before the row's `on` value.

    All attribute columns come from that one version, nulls included, and are null if there is no
    match. Both sides are unioned and sorted per key, so no row is paired with more than one
    version. Reduce both to one row per key and day or month first, so that each window partition
    is bounded by the number of periods rather than by the key's line count.
    """
    attribute_columns = [name for name in versions.columns if name not in (*keys, on)]
    version_structs = versions.dropna(subset=[*keys, on]).select(
        *keys, on, struct(*attribute_columns).alias("_version")
    )
    is_left_row = col("_version").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(version_structs, allowMissingColumns=True)
        .withColumn("_latest", last("_version", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .select(*rows.columns, "_latest.*")
    )
