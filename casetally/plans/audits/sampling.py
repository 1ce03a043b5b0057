"""Stratified sampling of billing documents for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2

from casetally.domain import DOCUMENT_KEY
from casetally.operators.aggregates import select_distinct_keys, aggregate_lines
from casetally.operators.joins import join_null_safe, join_small_lookup
from casetally.operators.ranking import top_n_per_group
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize

STRATUM_KEYS = ("mes", "direccion")
SAMPLING_UNIT_KEYS = (*STRATUM_KEYS, DOCUMENT_KEY)


def sample_documents(sales: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` documents per stratum and attach the stratum's total document count."""
    documents = select_distinct_keys(sales, SAMPLING_UNIT_KEYS)
    hashed = documents.withColumn("digest", sha2(col(DOCUMENT_KEY).cast("string"), 256))
    sampled = top_n_per_group(hashed, STRATUM_KEYS, ["digest"], size).select(
        *SAMPLING_UNIT_KEYS
    )
    stratum_sizes = documents.groupBy(*STRATUM_KEYS).agg(
        count("*").alias("stratum_documents")
    )
    return join_null_safe(sampled, stratum_sizes, STRATUM_KEYS)


def sample_documents_for_audit(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME, size: int = 5
) -> DataFrame:
    """Return a deterministic sample of documents per month and division for manual review.

    Selects the documents whose numbers have the smallest SHA-256 digests, so an auditor can
    reproduce the sample without Spark and selection is not biased by line count. All lines are
    included, official or not.
    """
    sales = Tables(spark, source, period).sales
    sampled = materialize(sample_documents(sales, size), "drawn-documents")
    lines = join_small_lookup(
        sales, sampled.select(DOCUMENT_KEY), [DOCUMENT_KEY], "semi"
    )
    return join_null_safe(
        sampled, aggregate_lines(lines, SAMPLING_UNIT_KEYS, ["nr"]), SAMPLING_UNIT_KEYS
    )
