"""Size-balanced sharding using the largest differencing method of Karmarkar and Karp (1982).

Each indivisible group starts as its own partial partition. The two partitions with the largest
spread are merged, pairing the largest subset of one with the smallest of the other, until a single
partition remains.

To parallelize this across tasks, the few large groups are assigned first. The rest are hashed into
blocks, and each block is balanced against its proportional share of the large groups' shard loads.
One block is processed last to correct the remaining imbalance.
"""

import heapq
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from casetally.llm.rows import text_digest, unpack_row, pack_row
from casetally.llm.tasks import ship_package
from casetally.operators.joins import join_spread
from casetally.operators.ranking import add_running_totals
from casetally.sources.workspace import materialize

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 8


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def document_size() -> Column:
    """Return the size of `text` in UTF-8 bytes, plus ROW_OVERHEAD_BYTES."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    group: Column | None = None,
    groups_per_part: int = 128,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the zero-based row number in the shard by `doc_id`.

    Rows with the same `group` go to the same shard; null is treated as a regular group. By default,
    rows are grouped by identical text, treating null as empty, and `size` is `document_size()`. A
    group larger than the target shard size gets its own shard. Null sizes count as 0. Duplicate
    rows and rows with null ids each get their own slot. Long texts are only measured and passed
    through, and empty input gives empty output. Other columns are preserved, but existing `shard`
    and `slot` columns are overwritten.

    Each task balances about `groups_per_part` * `num_shards` groups.
    """
    if num_shards < 1 or groups_per_part < 8:
        raise ValueError("shards must be at least 1, and groups_per_part at least 8")
    size = document_size() if size is None else zeroifnull(size).cast("long")
    group = text_digest(text_or_empty()) if group is None else group
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    sized_df = docs.select(
        pack_row(), "doc_id", xxhash64(group).alias("group"), size.alias("bytes")
    )
    sized_df = materialize(sized_df, "sized")
    groups_df = materialize(
        sized_df.groupBy("group").agg(F.sum("bytes").alias("bytes")), "groups"
    )
    assigned_df = _assign_groups_to_shards(
        groups_df, num_shards, groups_per_part * num_shards
    ).select("group", "shard")
    sharded_df = join_spread(sized_df, assigned_df, ["group"], "inner").select(
        "row", "shard", "doc_id"
    )
    numbered_df = add_running_totals(
        sharded_df, ["shard"], ["doc_id"], {"rows": lit(1)}
    )
    return unpack_row(
        numbered_df.withColumn("slot", col("rows_so_far") - 1), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` and sorted by `slot`. `path` must not already exist."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        path, mode="errorifexists"
    )


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard for each size, given the current shard loads. Ties are broken by index."""
    num_shards = len(loads)

    def make_heap_entry(position: int, subsets: list[tuple[float, list[int]]]) -> tuple:
        """Build a heap entry from a partition's non-empty (load, members) subsets, largest first."""
        subsets.sort(key=itemgetter(0), reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], position, subsets

    # A negative member (~shard) marks the subset that holds that shard's existing load.
    heap = [make_heap_entry(-1, [(load, [~shard]) for shard, load in enumerate(loads)])]
    heap += [
        make_heap_entry(index, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, position, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        # Subsets are paired in opposite order, so each side's largest pair with the other's empty ones.
        unpaired_first = num_shards - len(second)
        unpaired_second = num_shards - len(first)
        subsets = first[:unpaired_first] + second[:unpaired_second]
        for (load, members), (other_load, other_members) in zip(
            first[unpaired_first:], reversed(second[unpaired_second:]), strict=True
        ):
            members.extend(other_members)
            subsets.append((load + other_load, members))
        heapq.heappush(heap, make_heap_entry(position, subsets))

    shard_by_index = {}
    for _, members in heap[0][2]:
        shard_by_index.update(dict.fromkeys(members, ~min(members)))
    return [shard_by_index[index] for index in range(len(sizes))]


def _assign_groups_to_shards(
    groups_df: DataFrame, num_shards: int, groups_per_block: int
) -> DataFrame:
    """Assign a `shard` to each `group`, balancing total `bytes` across shards."""
    num_groups, total_bytes = groups_df.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    num_blocks = num_groups // groups_per_block
    if num_blocks <= 1:
        return _balance_blocks(
            groups_df.withColumn("block", lit(0)), [0] * num_shards, total_bytes
        )

    # Large groups would skew a block, so assign them first. They are at most half of all groups.
    is_large = col("bytes") > total_bytes / (4 * num_shards * num_blocks)
    assigned_df = _assign_groups_to_shards(
        groups_df.filter(is_large), num_shards, groups_per_block
    )
    small_df = groups_df.filter(~is_large).withColumn(
        "block", pmod("group", lit(num_blocks))
    )
    for block_filter in (col("block") > 0, col("block") == 0):
        bytes_by_shard = dict(assigned_df.groupBy("shard").sum("bytes").collect())
        loads = [bytes_by_shard.get(shard, 0) for shard in range(num_shards)]
        assigned_df = assigned_df.unionByName(
            _balance_blocks(
                small_df.filter(block_filter), loads, total_bytes - sum(loads)
            )
        )
    return assigned_df


def _balance_blocks(
    groups_df: DataFrame, loads: list[int], unassigned_bytes: int
) -> DataFrame:
    """Balance each `block` against its proportional share of the existing shard loads."""

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "bytes"]).sort_by("group")
        sizes = block["bytes"].to_pylist()
        fraction = sum(sizes) / max(unassigned_bytes, 1)
        shard_ids = largest_differencing(sizes, [load * fraction for load in loads])
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    ship_package(groups_df.sparkSession)
    assigned_df = groups_df.groupBy("block").applyInArrow(
        assign_block, "group long, bytes long, shard int"
    )
    return materialize(assigned_df, "shards")
