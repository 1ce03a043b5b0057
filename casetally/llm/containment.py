"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. As in LSH
Ensemble (Zhu et al., VLDB 2016), the items are therefore partitioned by size, and each partition
converts the containment threshold into its own MinHash threshold. For each partition, documents
are split into windows of a matching size. If a fraction t of an item's q shingles occurs anywhere
in a document, each of its MinHash values collides with that of some window of w shingles with
probability at least t q / (q + w). Candidates with enough collisions are verified against the whole
document. Items shorter than a shingle are matched exactly instead, and reported separately.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from casetally.llm.rows import text_digest, unpack_row, pack_row
from casetally.llm.tasks import to_list_array, to_struct_array, make_text_udf
from casetally.llm.text import (
    SHINGLE_WORDS,
    Ragged,
    enumerate_lists,
    minhash_multipliers,
    shingles,
    split_words_or_characters,
)
from casetally.operators.joins import join_small_lookup
from casetally.sources.workspace import materialize, broadcast_value

NUM_HASHES = 128
# Items are indexed and broadcast in shards of about this many bytes of text and signatures.
MAX_INDEX_BYTES = 16 * 2**20
_SHINGLE_BATCH_SIZE = 2**16


def match_benchmark(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = 0.8,
    *,
    width: int = SHINGLE_WORDS,
    recall: float = 0.999999,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a `matches` column with the `item_id` and `containment` of each item found in `text`.

    Containment is the fraction of an item's distinct `width`-word shingles that occur in the text,
    ignoring case and punctuation. An item exactly at `threshold` is found with probability
    `recall`. In scripts without spaces, such as Chinese and Japanese, each character is a word.

    An item of fewer than `width` words matches where all its words occur consecutively. Items such
    as "A." occur in many uncontaminated texts, so they are reported separately in `short_matches`.

    Null texts and items without any letter or digit never match. Rows of `items_df` (`item_id`,
    `text`) are deduplicated. Each row of `docs_df` is processed independently, in time and memory
    linear in its length, and empty input gives empty output. Other columns are preserved unless
    their names collide with the output columns.

    A benchmark larger than `index_bytes` is sharded and searched in multiple passes over the
    documents. Each pass materializes only its matches.
    """

    def filter_matches(is_short: bool) -> Column:
        filtered = F.filter("matches", lambda match: match["short"] == is_short)
        return _sort_by_item_id(
            transform(filtered, lambda match: match.dropFields("short"))
        )

    matched_df = _add_matches(docs_df, items_df, threshold, width, recall, index_bytes)
    split_df = matched_df.withColumns(
        {"matches": filter_matches(False), "short_matches": filter_matches(True)}
    )
    return unpack_row(split_df, "matches", "short_matches")


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = 0.8,
    *,
    short_items: bool = False,
    **options,
) -> DataFrame:
    """Drop rows in which `match_benchmark` finds an item, and return the rest unchanged.

    Short items only count if `short_items` is set. Check `count_item_matches` before enabling it.
    """
    matched_df = match_benchmark(
        docs_df.select(pack_row(), "text"), items_df, threshold, **options
    )
    matches = concat("matches", "short_matches") if short_items else col("matches")
    return unpack_row(matched_df.filter(F.size(matches) == 0))


def count_item_matches(matched_df: DataFrame) -> DataFrame:
    """Count matching `documents` per `item_id` and `short` flag in `match_benchmark` output."""
    matches_by_type = explode(
        create_map(lit(False), "matches", lit(True), "short_matches")
    )
    exploded_df = matched_df.select(matches_by_type.alias("short", "found")).select(
        inline("found"), "short"
    )
    return exploded_df.groupBy("item_id", "short").agg(F.count("*").alias("documents"))


def _sort_by_item_id(matches: Column) -> Column:
    """Sort an array of matches by `item_id`, nulls last."""
    keyed = transform(
        matches, lambda match: struct(match["item_id"].isNull(), match.alias("it"))
    )
    return sort_array(keyed)["it"]


def _add_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float,
    width: int,
    recall: float,
    index_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs_df.sparkSession
    items_df = (
        items_df.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + 4 * NUM_HASHES)).first()[0] or 0
    )
    num_shards = total_bytes // index_bytes + 1

    def search_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = broadcast_value(
            spark, BenchmarkIndex(shard_df.toArrow(), threshold, width, recall)
        )
        search_udf = make_text_udf(
            spark,
            lambda texts: index.value.search(texts),
            "array<struct<item_id: long, containment: double, short: boolean>>",
        )
        return search_udf("row.text")

    packed_df = docs_df.select(pack_row())
    if num_shards == 1:
        return packed_df.withColumn("matches", search_shard(0))

    # Materialize each pass before the next so that a task holds only one index shard at a time.
    keyed_df = packed_df.withColumn("digest", text_digest(col("row.text")))
    shard_match_dfs = (
        keyed_df.select(
            "digest", lit(shard).alias("part"), posexplode(search_shard(shard))
        )
        for shard in range(num_shards)
    )
    matches_df = (
        reduce(
            DataFrame.unionByName,
            (materialize(df.distinct(), "matches") for df in shard_match_dfs),
        )
        .groupBy("digest")
        .agg(collect_list("col").alias("matches"))
    )
    joined_df = join_small_lookup(
        keyed_df, materialize(matches_df, "contaminated"), ["digest"]
    )
    return joined_df.withColumn("matches", coalesce("matches", array()))


class BenchmarkIndex:
    """Index of benchmark items' shingle sets and MinHash signatures, partitioned by item size."""

    def __init__(self, items: pa.Table, threshold: float, width: int, recall: float):
        words = split_words_or_characters(items["text"].combine_chunks())
        self._ids = items["item_id"].combine_chunks()
        self._sets = shingles(words, width).as_sets()
        self._threshold, self._width = threshold, width
        self._is_short = words.sizes < width
        long_items = np.flatnonzero(~self._is_short)
        size_buckets = np.ceil(np.log2(self._sets.sizes[long_items]))
        self.partitions = [
            SizePartition.build(
                self._sets, long_items[size_buckets == bucket], threshold, recall
            )
            for bucket in np.unique(size_buckets)
        ]
        self._short = [
            ShortItems.build(self._sets, np.flatnonzero(words.sizes == size), size)
            for size in range(1, width)
            if size in words.sizes
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching benchmark items for each text."""
        words = split_words_or_characters(texts)
        doc_shingles = shingles(words, self._width)
        pairs = [
            np.zeros((0, 2), np.int64),
            *(partition.candidates(doc_shingles) for partition in self.partitions),
        ]
        docs, items = np.unique(np.concatenate(pairs), axis=0).T
        scores = np.zeros(len(items))
        offsets = np.searchsorted(docs, np.arange(len(texts) + 1))
        for doc in np.unique(docs):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            scores[doc_slice] = self._containment(items[doc_slice], doc_shingles[doc])
        for short_index in self._short:
            exact_docs, exact_items = short_index.occurrences(words)
            docs = np.append(docs, exact_docs)
            items = np.append(items, exact_items)
            scores = np.append(scores, np.ones(len(exact_items)))
        match_indices = np.flatnonzero(scores >= self._threshold)
        match_indices = match_indices[np.argsort(docs[match_indices], kind="stable")]
        matches = to_struct_array(
            item_id=self._ids.take(items[match_indices]),
            containment=scores[match_indices],
            short=self._is_short[items[match_indices]],
        )
        return to_list_array(
            np.searchsorted(docs[match_indices], np.arange(len(texts) + 1)), matches
        )

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        starts = self._sets.offsets[items]
        sizes = self._sets.offsets[items + 1] - starts
        candidate_indices, positions = enumerate_lists(sizes)
        is_in_doc = np.isin(
            self._sets.values[starts[candidate_indices] + positions], doc_shingles
        )
        return np.bincount(candidate_indices, is_in_doc) / sizes


@dataclass(frozen=True)
class ShortItems:
    """Exact-match index of `size`-word items too short to shingle, keyed by whole-item hash."""

    size: int
    keys: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, shingle_sets: Ragged, items: np.ndarray, size: int) -> "ShortItems":
        """Index the given items, whose shingle sets each contain only the whole-item hash."""
        keys = shingle_sets.values[shingle_sets.offsets[items]]
        order = np.argsort(keys)
        return cls(size, keys[order], items[order])

    def occurrences(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document, item) matches as two parallel index arrays."""
        ngrams = shingles(words, self.size)
        key_starts = np.searchsorted(self.keys[:-1], ngrams.values)
        is_match = self.keys[key_starts] == ngrams.values
        doc_indices, key_starts = np.divmod(
            np.unique(ngrams.owners[is_match] << 32 | key_starts[is_match]), 2**32
        )
        key_ends = np.searchsorted(self.keys, self.keys[key_starts], "right")
        hit_indices, positions = enumerate_lists(key_ends - key_starts)
        return doc_indices[hit_indices], self.items[key_starts[hit_indices] + positions]


@dataclass(frozen=True)
class SizePartition:
    """Index of items within a factor of two in size, keyed by MinHash function and value."""

    window: int
    agreements: int
    keys: np.ndarray
    items: np.ndarray
    # Bitmap of the MinHash values in `keys`, modulo its length; cheaply filters out most windows.
    occurs: np.ndarray

    @classmethod
    def build(
        cls, shingle_sets: Ragged, items: np.ndarray, threshold: float, recall: float
    ) -> "SizePartition":
        """Index the given items, using the widest window that achieves the target recall."""
        min_size = int(shingle_sets.sizes[items].min())
        for window in (4 * min_size, 2 * min_size, min_size, 1):
            if agreements := min_hash_agreements(
                threshold * min_size / (min_size + window), recall
            ):
                break
        else:
            raise ValueError(
                f"A recall of {recall} is out of reach at a threshold of {threshold}"
            )
        multipliers = minhash_multipliers(NUM_HASHES)
        signatures = np.array(
            [
                np.outer(shingle_sets[item].astype(np.uint32), multipliers).min(axis=0)
                for item in items
            ]
        )
        keys = (np.arange(NUM_HASHES) << 32 | signatures).ravel()
        bitmap = np.zeros(2 ** min(keys.size.bit_length() + 6, 24), bool)
        bitmap[signatures & (len(bitmap) - 1)] = True
        order = np.argsort(keys)
        return cls(
            window,
            agreements,
            keys[order],
            items[order // NUM_HASHES].astype(np.int32),
            bitmap,
        )

    def candidates(self, docs: Ragged) -> np.ndarray:
        """Return the (document, item) pairs with at least `agreements` MinHash collisions."""
        doc_indices, positions = enumerate_lists(-(-docs.sizes // self.window))
        starts = docs.offsets[doc_indices] + positions * self.window
        ends = docs.offsets[doc_indices + 1]
        batch_size = max(_SHINGLE_BATCH_SIZE // self.window, 1)
        hits = [np.zeros((0, 2), np.int64)]
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            signatures = self._window_minima(docs.values, starts[batch], ends[batch])
            hash_indices, window_indices = np.nonzero(
                self.occurs[signatures & (len(self.occurs) - 1)]
            )
            keys = hash_indices << 32 | signatures[hash_indices, window_indices]
            is_match = self.keys[np.searchsorted(self.keys[:-1], keys)] == keys
            hits.append(
                np.column_stack([doc_indices[batch][window_indices], keys])[is_match]
            )
        doc_indices, keys = np.unique(np.concatenate(hits), axis=0).T
        key_starts = np.searchsorted(self.keys, keys)
        hit_indices, positions = enumerate_lists(
            np.searchsorted(self.keys, keys, "right") - key_starts
        )
        pairs = (
            doc_indices[hit_indices] << 32
            | self.items[key_starts[hit_indices] + positions]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return np.column_stack(np.divmod(pairs[counts >= self.agreements], 2**32))

    def _window_minima(
        self, shingle_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute MinHash values by (function, window). Short windows repeat their last shingle."""
        max_length = min(self.window, (ends - starts).max())
        positions = np.minimum(starts + np.arange(max_length)[:, None], ends - 1)
        windows = shingle_hashes[positions].astype(np.uint32)
        permuted = np.empty_like(windows)
        return np.array(
            [
                np.multiply(windows, multiplier, out=permuted).min(axis=0)
                for multiplier in minhash_multipliers(NUM_HASHES)
            ]
        )


def min_hash_agreements(collision_prob: float, recall: float) -> int:
    """Return the largest MinHash collision count reached with probability at least `recall`.

    The count is binomial: each hash function collides with probability `collision_prob`.
    """
    cdf = 0.0
    for count in range(NUM_HASHES):
        cdf += (
            math.comb(NUM_HASHES, count)
            * collision_prob**count
            * (1 - collision_prob) ** (NUM_HASHES - count)
        )
        if cdf > 1 - recall:
            return count
    return NUM_HASHES
