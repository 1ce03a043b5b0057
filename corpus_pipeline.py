"""Pipeline that turns raw documents into packed training sequences. Part of `casetally.llm`.

Each stage takes a SparkSession, the previous stage's output, and the directory of the other tables.
All stages but the last preserve the input columns. Empty input produces empty output. Very long
texts are processed whole like any other, so a task's memory use grows with the text's length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from casetally.llm import jobs
from casetally.llm.containment import decontaminate
from casetally.llm.lsh_forest import drop_near_duplicates
from casetally.llm.packing import pack_pieces
from casetally.llm.personal_data import redact_personal_data
from casetally.llm.quality import score_quality, train_quality_model
from casetally.llm.rows import unpack_row, pack_row
from casetally.llm.tokenizing import tokenize_into_pieces
from casetally.sources.workspace import new_scratch_path, save, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Without training labels, only null and blank texts are dropped. Duplicate rows are either all
    kept or all dropped.
    """
    model = train_quality_model(docs, jobs.read_training_labels(spark, sf_dir))
    scored = score_quality(docs.select(pack_row(), "text"), model)
    return unpack_row(scored.filter(col("score") >= jobs.MIN_QUALITY))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one row with the smallest id in each cluster.

    Covers exact duplicates, near-duplicates and repeated rows. Rows with a null text or id are
    never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts never match.

    Items shorter than five words are not evidence of leakage, so they do not cause rows to be dropped.
    """
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as <EMAIL> and recompute `n_chars`. Keeps all rows."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the training sequences.

    A null or empty text produces one piece containing only the end-of-text token.
    """
    pieces = tokenize_into_pieces(
        docs, jobs.resolve_vocabulary_path(), jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, jobs.SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output to the shared directory."""
    df = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_tables():
            df = save(stage(spark, df, sf_dir), new_scratch_path(spark, name))
    return df
