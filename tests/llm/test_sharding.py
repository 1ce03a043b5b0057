"""Tests for shard assignment: load balancing, group co-location and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from casetally.llm.jobs import balanced_shards
from casetally.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir


def compute_final_loads(sizes: list[int], loads: list[int]) -> list[int]:
    loads = list(loads)
    for size, shard in zip(sizes, largest_differencing(sizes, loads), strict=True):
        loads[shard] += size
    return loads


def bytes_by_shard(rows) -> list[int]:
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sorted(loads.values())


def test_largest_differencing_matches_textbook_results():
    assert sorted(compute_final_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_final_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_final_loads([3, 3, 4], [10, 0]) == [10, 10]


@pytest.mark.parametrize("shards", [2, 3, 7])
@pytest.mark.parametrize("seed", range(5))
def test_loads_match_reference_implementation(shards, seed):
    sizes = random.Random(seed).sample(range(1, 10**9), 40)
    partitions = [[0] * (shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(first, reversed(second), strict=True))))
    assert sorted(compute_final_loads(sizes, [0] * shards)) == partitions[0]


def test_largest_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(1).choices(range(10**5, 10**6), k=1001)
    greedy_loads = [0] * 4
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_final_loads(sizes, [0] * 4)
    assert max(loads) - min(loads) < (max(greedy_loads) - min(greedy_loads)) / 100


@pytest.mark.parametrize("hot_rows", [300, 2000])
def test_skewed_group_is_balanced_or_gets_dedicated_shard(large_spark, hot_rows):
    id_col = col("id")
    df = large_spark.range(6000).select(
        id_col.alias("doc_id"),
        when(id_col >= hot_rows, id_col).alias("group"),
        (pmod(F.hash(id_col), lit(1000)) + 1).alias("size"),
    )
    sharded = assign_shards(
        df, 6, size=col("size"), group=col("group"), groups_per_part=64
    )
    sharded = sharded.collect()
    assert len({row.shard for row in sharded if row.group is None}) == 1
    *other_loads, max_load = bytes_by_shard(sharded)
    hot_bytes = sum(row.size for row in sharded if row.group is None)
    assert other_loads[-1] - other_loads[0] <= 10
    assert max_load <= max(other_loads[0] + 10, hot_bytes)


def test_edge_case_rows_get_unique_slots_and_round_trip(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "é"),
        (4, "x" * 10**6),
        (5, "ab"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "group", "bytes", "_range"
    )
    sharded = assign_shards(docs.withColumn("size", lit(1)), 24)
    actual = sharded.collect()
    assert bytes_by_shard(actual) == [1, 1, 2, 3]
    assert_conflicting_columns_preserved(actual)
    output_df = sharded.select("doc_id", "text", "slot", "shard")
    write_shards(output_df, str(tmp_path / "shards"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "shards")), output_df)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, {}), 3).isEmpty()


def test_shared_documents_are_balanced_and_duplicates_colocated(spark):
    rows_by_id = collect_by_key(
        balanced_shards(spark, get_data_dir("sf0.01")), "doc_id"
    )
    shard_by_text = {}
    for doc in read_shared_table("documents"):
        row = rows_by_id[doc["doc_id"]]
        encoded = doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 8, zlib.crc32(encoded))
        assert shard_by_text.setdefault(encoded, row.shard) == row.shard
    loads = bytes_by_shard(rows_by_id.values())
    assert len(loads) == 24
    assert loads[-1] - loads[0] < loads[0] / 1000
