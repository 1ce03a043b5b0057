"""Learn word vectors by random indexing and pool them into text features.

Random indexing (Kanerva, Kristofersson and Holst, 2000) assigns every token a sparse random *index
vector*, and represents it as the sum of its neighbours' index vectors across the corpus. Tokens are
case-sensitive and include runs of symbols, since both help distinguish junk text from prose.

The vectors are stored in one of two forms. In a matrix, tokens are hashed to a fixed number of
rows, so it can be broadcast and pooling needs no shuffle. In a Spark table, every token has its own
vector, and pooling shuffles the texts and the vectors they reference.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from casetally.llm.rows import unpack_row, pack_row
from casetally.llm.tasks import (
    list_array_to_matrix,
    to_list_array,
    matrix_to_list_array,
    iter_batch_slices,
    ship_package,
    make_text_udf,
)
from casetally.llm.text import Ragged, mix64, shingles, words_and_symbols
from casetally.operators.joins import join_spread
from casetally.sources.workspace import materialize, scratch_tables, broadcast_value

EMBEDDING_DIM = 64
NUM_FEATURES = EMBEDDING_DIM + 3
NUM_NONZEROS = 4
CONTEXT_WINDOW = 2
NUM_HASH_BUCKETS = 2**15
# Target size of the text blocks cogrouped with a vector table. Each row adds ROW_BYTES of overhead.
BLOCK_BYTES = 4 * 2**20
ROW_BYTES = 512
_TOKEN_BATCH_SIZE = 2**12

WordVectors = np.ndarray | DataFrame
# Maps a partition's texts to partial aggregates: word ids, and one row of context sums per word.
_ContextAggregator = Callable[
    [Iterator[pa.Array]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def learn_word_vectors(
    docs: DataFrame, num_buckets: int | None = NUM_HASH_BUCKETS
) -> WordVectors:
    """Learn unit-length context vectors from all tokens in the `text` column.

    Return a matrix with `num_buckets` rows, where a frequent token dominates its hash bucket, or a
    DataFrame of `word` and `vector` if `num_buckets` is None. Sums are integers, so the result does
    not depend on aggregation order.
    """
    if num_buckets is None:
        return materialize(
            _compute_centred_contexts(docs, _sum_contexts_by_token), "word-vectors"
        )

    def sum_contexts_by_bucket(
        texts: Iterator[pa.Array],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sums = np.zeros((num_buckets, EMBEDDING_DIM), np.int64)
        for tokens in map(words_and_symbols, texts):
            accumulate_contexts(sums, tokens.values % num_buckets, tokens)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield nonzero_buckets, sums[nonzero_buckets]

    vectors = np.zeros((num_buckets, EMBEDDING_DIM), np.float32)
    with scratch_tables():
        for bucket, vector in (
            _compute_centred_contexts(docs, sum_contexts_by_bucket)
            .coalesce(1)
            .toLocalIterator()
        ):
            vectors[bucket] = np.frombuffer(vector, np.float32)
    return vectors


def accumulate_contexts(
    sums: np.ndarray, token_rows: np.ndarray, tokens: Ragged
) -> None:
    """Add the index vectors of each token's neighbours in the same text to its row of `sums`."""
    token_rows = token_rows.astype(np.intp) * EMBEDDING_DIM
    hash_bytes = mix64(tokens.values).view(np.uint8).reshape(-1, 8)
    doc_indices = tokens.owners
    flat_sums = sums.reshape(-1)
    for hash_byte in hash_bytes.T[:NUM_NONZEROS]:
        axes = (hash_byte % EMBEDDING_DIM).astype(np.intp)
        signs = np.where(hash_byte < 128, 1, -1)
        for offset in range(1, CONTEXT_WINDOW + 1):
            same_doc = doc_indices[offset:] == doc_indices[:-offset]
            np.add.at(
                flat_sums,
                token_rows[offset:] + axes[:-offset],
                signs[:-offset] * same_doc,
            )
            np.add.at(
                flat_sums,
                token_rows[:-offset] + axes[offset:],
                signs[offset:] * same_doc,
            )


def with_features(df: DataFrame, vectors: WordVectors) -> DataFrame:
    """Add a `features` column computed from each row's `text`; see `pool_features`."""
    if isinstance(vectors, DataFrame):
        return _pool_from_table(df, vectors)
    spark = df.sparkSession
    broadcast_vectors = broadcast_value(df.sparkSession, vectors)
    features_udf = make_text_udf(
        spark,
        lambda texts: matrix_to_list_array(
            pool_features(broadcast_vectors.value, texts)
        ),
        "array<double>",
    )
    return df.withColumn("features", features_udf("text"))


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: its mean-pooled token vectors plus three extra features.

    Mean pooling loses token order and text length, so the extra features are the mean cosine
    similarity of adjacent tokens, the fraction of distinct bigrams and the log of the length.
    """
    tokens = words_and_symbols(texts)
    return _pool_rows(vectors, tokens.values % len(vectors), tokens)


def _pool_rows(
    vectors: np.ndarray, token_rows: np.ndarray, tokens: Ragged
) -> np.ndarray:
    rows_by_doc = Ragged(token_rows.astype(np.intp), tokens.offsets)
    sums = np.zeros((len(rows_by_doc), EMBEDDING_DIM))
    cosine_sums = np.zeros(len(rows_by_doc))
    ones = np.ones(_TOKEN_BATCH_SIZE, np.float32)
    for doc_index, num_tokens in enumerate(rows_by_doc.sizes):
        for start in range(0, num_tokens, _TOKEN_BATCH_SIZE):
            block = vectors.take(
                rows_by_doc[doc_index][start : start + _TOKEN_BATCH_SIZE + 1], axis=0
            )
            sums[doc_index] += ones[: len(block)] @ block[:_TOKEN_BATCH_SIZE]
            cosine_sums[doc_index] += np.vdot(block[1:], block[:-1])
    bigram_counts = np.maximum(rows_by_doc.sizes - 1, 1)
    return np.column_stack(
        [
            sums / np.maximum(rows_by_doc.sizes, 1)[:, None],
            cosine_sums / bigram_counts,
            shingles(tokens, 2).as_sets().sizes / bigram_counts,
            np.log1p(rows_by_doc.sizes),
        ]
    )


def _sum_contexts_by_token(
    texts: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for tokens in map(words_and_symbols, texts):
        words, token_rows = np.unique(tokens.values.view(np.int64), return_inverse=True)
        sums = np.zeros((len(words), EMBEDDING_DIM), np.int64)
        accumulate_contexts(sums, token_rows, tokens)
        yield words[sums.any(axis=1)], sums[sums.any(axis=1)]


def _compute_centred_contexts(
    docs: DataFrame, sum_contexts: _ContextAggregator
) -> DataFrame:
    """Return each `word` that has a context, with its centred unit `vector` as float32 bytes."""
    sum_columns = [f"sum_{axis}" for axis in range(EMBEDDING_DIM)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        )
        for words, sums in sum_contexts(texts):
            yield pa.record_batch(
                [words, *np.ascontiguousarray(sums.T)], ["word", *sum_columns]
            )

    ship_package(docs.sparkSession)
    context_sums = materialize(
        docs.select("text")
        .mapInArrow(
            compute_partial_sums,
            ", ".join(f"{name} long" for name in ["word", *sum_columns]),
        )
        .groupBy("word")
        .agg(array(*map(F.sum, sum_columns)).alias("sums")),
        "contexts",
    )
    # The most frequent words occur in every context. Subtracting the mean separates tokens better.
    mean = _mean_direction(context_sums)

    def centre_vectors(sums: pa.Array) -> pa.Array:
        vectors = _normalize_rows(
            _normalize_rows(list_array_to_matrix(sums)) - mean
        ).astype(np.float32)
        return pa.array(list(map(bytes, vectors)))

    return context_sums.select(
        "word", arrow_udf(centre_vectors, "binary")("sums").alias("vector")
    )


def _mean_direction(context_sums: DataFrame) -> np.ndarray:
    """Return the mean of the normalized context vectors, summed in fixed point for determinism."""
    scale = 2**24

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quantized = np.rint(
                scale * _normalize_rows(list_array_to_matrix(batch["sums"]))
            ).astype(np.int64)
            columns = (
                np.arange(EMBEDDING_DIM),
                quantized.sum(axis=0),
                np.full(EMBEDDING_DIM, len(quantized)),
            )
            yield pa.record_batch(list(columns), ["axis", "total", "words"])

    partial_sums = context_sums.select("sums").mapInArrow(
        sum_unit_vectors, "axis long, total long, words long"
    )
    means = (
        partial_sums.groupBy("axis")
        .agg(F.sum("total") / F.sum("words") / scale)
        .collect()
    )
    return np.array([mean for _, mean in sorted(means)])


def _pool_from_table(df: DataFrame, vectors: DataFrame) -> DataFrame:
    """Pool features by cogrouping each block of texts with the vectors of its distinct tokens.

    Out-of-vocabulary tokens get zero vectors.
    """

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = words_and_symbols(texts).as_sets()
        return to_list_array(words.offsets, words.values.view(np.int64))

    def pool_block(texts: pa.Table, vocab: pa.Table) -> pa.Table:
        tokens = words_and_symbols(texts["text"].combine_chunks())
        words, token_rows = np.unique(tokens.values.view(np.int64), return_inverse=True)
        matrix = np.zeros((len(words), EMBEDDING_DIM), np.float32)
        flat_vectors = np.frombuffer(b"".join(vocab["vector"].to_pylist()), np.float32)
        matrix[np.searchsorted(words, vocab["word"].to_numpy())] = flat_vectors.reshape(
            -1, EMBEDDING_DIM
        )
        features = matrix_to_list_array(_pool_rows(matrix, token_rows, tokens))
        return pa.table({"key": texts["key"], "features": features})

    row_key = monotonically_increasing_id().alias("key")
    keyed_df = materialize(df.select(pack_row(), row_key), "texts")
    (total_bytes,) = keyed_df.agg(
        F.sum(zeroifnull(octet_length("row.text")) + ROW_BYTES)
    ).first()

    def assign_block() -> Column:
        return pmod(xxhash64("key"), lit((total_bytes or 0) // BLOCK_BYTES + 1)).alias(
            "block"
        )

    words_udf = make_text_udf(df.sparkSession, extract_distinct_words, "array<long>")
    block_words = keyed_df.select(
        assign_block(), explode(words_udf("row.text")).alias("word")
    ).distinct()
    block_vectors = join_spread(
        materialize(block_words, "block-words"), vectors, ["word"], "inner"
    )
    text_blocks = keyed_df.select(assign_block(), "key", "row.text").groupBy("block")
    features_df = text_blocks.cogroup(block_vectors.groupBy("block")).applyInArrow(
        pool_block, "key long, features array<double>"
    )
    return unpack_row(keyed_df.join(features_df, "key"), "features")


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
