"""Pack related documents into the same training sequence using lexical retrieval.

As in structured packing (Staniszewski et al., 2023), each window starts with a seed document and is
filled with the unused documents that BM25 ranks highest for it. The document that overflows is
split and seeds the next window, so every window is full except the last in each shard.

The index is sharded by topic, as in selective search (Kulkarni and Callan, 2015), and a seed
queries only its own shard. A document's topic is a rarity-weighted MinHash of its terms, so
documents with more rare terms in common are more likely to share a shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from casetally.llm.bm25 import InvertedIndex, TermStatistics, compute_term_statistics
from casetally.llm.byte_tokens import (
    to_binary_array,
    decode_token_ids,
    tokenize_documents,
)
from casetally.llm.tasks import make_text_udf
from casetally.operators.joins import join_small_lookup
from casetally.sources.workspace import materialize

SHARD_TOKENS = 2**21
# Minimum token weight of a document when sizing shards. This also bounds documents per shard.
MIN_WEIGHT = 2**8
# A second MinHash splits documents with the same first MinHash into this many subtopics.
NUM_SUBTOPICS = 16


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    *,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Split documents (`doc_id`, `text`) into pieces that fill sequences of `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. A piece has `doc_id`, `start`
    (its token offset in the document), `length`, `ids` (little-endian uint32), `doc_tokens`,
    `sequence_id` and `offset`. `seed_id` and `relevance` are the seed that retrieved the document
    and its score; both are null for a document that starts an empty window. Use
    `packing.assemble_sequences` to concatenate the pieces.

    Null or empty text is encoded as just `end_id`. A long text spans consecutive sequences and is
    held in memory by a single task. Every row is packed, even with a null or duplicate id.
    Duplicate texts are each other's nearest neighbours, so deduplicate first. Ties go to the
    smaller id. Empty input returns no pieces. Other columns are ignored.

    `tokenizer_file` is a vocabulary in the `tokenizers` JSON format, at a path readable by all
    executors. Each index shard holds about `shard_tokens` tokens. If ids are unique, the output is
    deterministic regardless of row order, file layout or cluster.
    """
    if capacity < 1 or shard_tokens < 1:
        raise ValueError("capacity and shard_tokens must be positive")
    tokenized = materialize(
        tokenize_documents(docs, tokenizer_file, end_id), "tokenized"
    )
    statistics = compute_term_statistics(tokenized)

    def pack_shard(shard: pa.Table) -> pa.Table:
        (shard,) = shard.sort_by(
            [("doc_id", "ascending"), ("ids", "ascending")]
        ).to_batches()
        token_ids = decode_token_ids(shard["ids"], shard["tokens"])
        ordered_docs = fill_windows(
            InvertedIndex(token_ids, statistics), token_ids.sizes, capacity
        )
        return _split_into_pieces(shard, *zip(*ordered_docs, strict=True), capacity)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
        f"sequence_id long, offset long, seed_id {id_type}, relevance double"
    )
    sharded = _assign_topic_shards(tokenized, statistics, shard_tokens)
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def fill_windows(
    index: InvertedIndex, sizes: np.ndarray, capacity: int
) -> Iterator[tuple[int, int | None, float | None]]:
    """Yield each document in packing order, with the seed that retrieved it and its score."""
    is_unused = np.ones(len(sizes), bool)
    lengths = sizes.tolist()
    remaining, seed, scores = capacity, None, None
    for _ in lengths:
        doc = int(is_unused.argmax() if seed is None else scores.argmax())
        yield doc, seed, None if seed is None else scores[doc]
        is_unused[doc] = False
        remaining -= lengths[doc]
        if remaining % capacity == 0:
            remaining, seed = capacity, None
        elif remaining < 0 or seed is None:
            remaining, seed = remaining % capacity, doc
            scores = np.where(is_unused, index.scores(seed), -1.0)
        else:
            scores[doc] = -1.0


def _assign_topic_shards(
    tokenized: DataFrame, statistics: TermStatistics, shard_tokens: int
) -> DataFrame:
    """Range-partition topics into shards by cumulative weight. Only large topics are split."""
    exp_samples = np.random.default_rng(0).exponential(size=(2, len(statistics.rarity)))
    term_ranks = (
        (exp_samples / statistics.rarity**2).argsort().argsort().astype(np.int32)
    )

    def compute_topics(ids: pa.Array, tokens: pa.Array) -> pa.Array:
        docs = decode_token_ids(ids, tokens)
        minhash1, minhash2 = np.minimum.reduceat(
            term_ranks.take(docs.values, 1), docs.offsets[:-1], axis=1
        )
        return pa.array(minhash1 * NUM_SUBTOPICS + minhash2 % NUM_SUBTOPICS)

    topic_udf = make_text_udf(tokenized.sparkSession, compute_topics, "int")
    with_topic = tokenized.withColumn("topic", topic_udf("ids", "tokens"))
    # There are at most NUM_SUBTOPICS topics per token id, bounding this window and the broadcast.
    topics = (
        with_topic.groupBy("topic")
        .agg(F.sum(greatest("tokens", lit(MIN_WEIGHT))).alias("weight"))
        .withColumn(
            "before", F.sum("weight").over(Window.orderBy("topic")) - col("weight")
        )
    )
    weight = col("weight")
    offset_in_topic = when(2 * weight > shard_tokens, pmod("draw", weight)).otherwise(
        weight / 2
    )
    global_offset = col("before") + offset_in_topic
    return (
        _add_sampling_key(with_topic)
        .join(broadcast(materialize(topics, "topics")), "topic", "left")
        .select(*tokenized.columns, floor(global_offset / shard_tokens).alias("shard"))
    )


def _add_sampling_key(docs: DataFrame) -> DataFrame:
    """Add `draw`, a hash of `doc_id`, or of the row position for rows with duplicate ids."""
    hashed = docs.withColumn("draw", xxhash64("doc_id"))
    duplicates = materialize(
        hashed.groupBy("draw").count().filter(col("count") > 1), "repeated-ids"
    )
    # Row positions in a materialized table are stable across task retries if taken before a shuffle.
    with_position = hashed.withColumn("place", monotonically_increasing_id())
    sampling_key = when(col("count").isNull(), col("draw")).otherwise(xxhash64("place"))
    return join_small_lookup(with_position, duplicates, ["draw"]).select(
        *docs.columns, sampling_key.alias("draw")
    )


def _split_into_pieces(
    shard: pa.RecordBatch, order: tuple, seeds: tuple, scores: tuple, capacity: int
) -> pa.Table:
    ordered_docs = shard.take(list(order))
    stream = decode_token_ids(ordered_docs["ids"], ordered_docs["tokens"])
    boundaries = np.union1d(stream.offsets, np.arange(0, len(stream.values), capacity))
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    doc_idx = np.searchsorted(stream.offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": ordered_docs["doc_id"].take(doc_idx),
            "start": starts - stream.offsets[doc_idx],
            "length": lengths,
            "ids": to_binary_array(stream.values.astype("<u4"), lengths),
            "doc_tokens": stream.sizes[doc_idx],
            "sequence_id": shard["shard"][0].as_py() << 32 | starts // capacity,
            "offset": starts % capacity,
            "seed_id": shard["doc_id"].take(pa.array(seeds, pa.int64()).take(doc_idx)),
            "relevance": pa.array(scores, pa.float64()).take(doc_idx),
        }
    )
