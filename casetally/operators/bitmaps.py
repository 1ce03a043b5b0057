"""Exact sets of integer ids as storable bitmaps that support union and intersection.

A set has one row per non-empty `block` of 32,768 consecutive ids. Row size is therefore fixed, and
a large set can be processed by as many tasks as it has blocks. Each row takes 4 kB, so map
potentially sparse ids to dense ids with a `DenseIdMapping` first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_and_agg,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    explode,
    zeroifnull,
)

from casetally.functions.columns import ColumnOrName
from casetally.operators.joins import join_null_safe


def build_id_bitmaps(
    df: DataFrame, keys: Sequence[ColumnOrName], id_col: str
) -> DataFrame:
    """Build bitmaps of each group's non-null ids, returning the keys, `block` and `bitmap`."""
    # Deduplicate first, since plain keys are cheaper to aggregate than bitmaps.
    members = (
        df.dropna(subset=id_col).select(*keys, col(id_col).alias("_member")).distinct()
    )
    block = bitmap_bucket_number("_member").alias("block")
    bitmap = bitmap_construct_agg(bitmap_bit_position("_member")).alias("bitmap")
    return members.groupBy(*members.columns[:-1], block).agg(bitmap)


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Union the bitmaps at the coarser grain given by `keys`."""
    return bitmaps.groupBy(*keys, "block").agg(bitmap_or_agg("bitmap").alias("bitmap"))


def count_set_members(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cardinality of each set as `members`."""
    return bitmaps.groupBy(*keys).agg(F.sum(bitmap_count("bitmap")).alias("members"))


def count_pairwise_overlaps(
    bitmaps: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Count `members_a`, `members_b` and `both` for every label pair `a` < `b` in each group.

    `label_col` must have low cardinality, such as brand or channel. Pairs with no overlap are
    included, and null keys form a group like any other value.
    """
    keys, is_ordered = list(keys), col("a") < col("b")
    blocks = bitmaps.select(*keys, "block", label_col, "bitmap")
    sizes = count_set_members(bitmaps, [*keys, label_col])
    blocks_a, blocks_b = (
        blocks.toDF(*keys, "block", side, f"bitmap_{side}") for side in "ab"
    )
    sizes_a, sizes_b = (sizes.toDF(*keys, side, f"members_{side}") for side in "ab")
    intersections = (
        join_null_safe(blocks_a, blocks_b.hint("merge"), [*keys, "block"])
        .filter(is_ordered)
        .withColumn("bitmap", explode(array("bitmap_a", "bitmap_b")))
        .groupBy(*keys, "block", "a", "b")
        .agg(bitmap_and_agg("bitmap").alias("bitmap"))
    )
    pair_keys = [*keys, "a", "b"]
    pairs = join_null_safe(sizes_a, sizes_b, keys).filter(is_ordered)
    return join_null_safe(
        pairs, count_set_members(intersections, pair_keys), pair_keys, "left"
    ).select(*pair_keys, "members_a", "members_b", zeroifnull("members").alias("both"))
