"""Jobs that run each corpus operator on full tables with production settings.

The corpus directory contains `<table>.parquet` for `documents` (doc_id, text, lang, ...), `labels`
(doc_id, quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding). Large outputs such as token ids are reported as checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    transform,
)

from casetally.llm.containment import match_benchmark
from casetally.llm.identifiers import IDENTIFIER_PATTERNS, PII_KINDS
from casetally.llm.language import identify_language, train_language_model
from casetally.llm.learning import is_held_out
from casetally.llm.lsh_forest import cluster_by_jaccard
from casetally.llm.main_text import extract_main_text, learn_content_weights
from casetally.llm.packing import pack_pieces
from casetally.llm.personal_data import find_personal_data
from casetally.llm.quality import score_quality, train_quality_model
from casetally.llm.retrieval_packing import pack_by_retrieval
from casetally.llm.rows import text_digest
from casetally.llm.sentence_spans import remove_repeated_spans
from casetally.llm.sharding import assign_shards, document_size, text_or_empty
from casetally.llm.subspace_join import cluster_by_cosine
from casetally.llm.tokenizing import tokenize_into_pieces
from casetally.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    quantize_vectors,
    whiten,
)
from casetally.llm.word_vectors import NUM_HASH_BUCKETS
from casetally.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24
MIN_QUALITY = 0.3
GRID_STEPS = 256
NUM_COMPONENTS = 4


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{os.fspath(corpus_dir).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def resolve_vocabulary_path(
    tokenizer_dir: str | None = None, name: str = WORD_VOCABULARY_FILE
) -> str:
    """Return a production vocabulary's path in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs_df = read_table(spark, corpus_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_vocabulary_path(tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up their content."""
    pages_df = read_table(spark, corpus_dir, "pages")
    return extract_main_text(pages_df, learn_content_weights(pages_df)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def balanced_shards(
    spark: SparkSession, corpus_dir: str, *, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because changing the shard count
    reassigns all documents.
    """
    doc_stats_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_digest(text_or_empty()).alias("digest"),
    )
    sharded_df = assign_shards(
        doc_stats_df, shards, size=col("size"), group=col("digest")
    )
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_table(spark, corpus_dir, "documents")
    model = train_language_model(docs_df.filter(~is_held_out()))
    return identify_language(docs_df.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count, ids and maximum containment.

    Items too short to prove contamination are only listed in `short_items`.
    """
    docs_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return match_benchmark(docs_df, read_table(spark, corpus_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        concat_ws(",", col("short_matches.item_id").cast("array<string>")).alias(
            "short_items"
        ),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return cluster_by_jaccard(read_table(spark, corpus_dir, "documents"))


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's spans as kind:start:end, plus counts and a checksum for `PII_KINDS`."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds) -> Column:
        labels = transform(
            concat(*map(filter_spans, kinds)),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(labels, ",")

    docs_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs_df).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(PII_KINDS), 256).alias("base_sha256"),
        format_spans(IDENTIFIER_PATTERNS).alias("spans"),
    )


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at 0.9 cosine similarity."""
    return cluster_by_cosine(read_table(spark, corpus_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much was removed."""
    return remove_repeated_spans(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def quality_scores(
    spark: SparkSession, corpus_dir: str, *, slots: int | None = NUM_HASH_BUCKETS
) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs_df = read_table(spark, corpus_dir, "documents")
    model = train_quality_model(
        docs_df, read_training_labels(spark, corpus_dir), slots=slots
    )
    return score_quality(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def whitened_embeddings(
    spark: SparkSession, corpus_dir: str, *, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return each valid vector's whitened coordinate along each top principal component.

    Vectors are quantized and the model is fitted on the `n` distinct ones, so duplicates can't bias
    the components. `deviation` is the `scaled_squared_distance`, `explained` is the component's
    explained variance ratio, and `identity_error` measures how far the covariance of the fitted
    vectors is from the identity matrix after whitening.
    """
    embeddings_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    quantized_df = quantize_vectors(embeddings_df, GRID_STEPS)
    distinct_df = materialize(
        quantized_df.select("embedding").distinct(), "different-vectors"
    )
    model = fit_whitening(distinct_df, components)
    whitened_df = whiten(quantized_df, model).withColumn(
        "deviation", scaled_squared_distance(distinct_df)
    )
    # With a non-outer explode, Spark would whiten each vector again just to filter empty results.
    coordinates_df = whitened_df.select(
        "vec_id", "deviation", posexplode_outer("whitened")
    )
    return coordinates_df.dropna(subset="pos").select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(identity_error(whiten(distinct_df, model))).alias("identity_error"),
    )


def related_sequences(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in sequences of related documents and its token id checksum."""
    docs_df = read_table(spark, corpus_dir, "documents")
    vocabulary_path = resolve_vocabulary_path(tokenizer_dir, BYTE_VOCABULARY_FILE)
    pieces_df = pack_by_retrieval(docs_df, vocabulary_path, SEQUENCE_TOKENS)
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
