"""Fuzzy matching of duplicate outlets in the customer master."""

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.text import normalize_name
from casetally.operators.masters import get_current_customers
from casetally.operators.near_names import find_similar_name_pairs
from casetally.sources.tables import Source, Tables


def match_duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of customers in the same district whose names are equal or one edit apart.

    Matching ignores case, whitespace and Unicode normalization form, but is accent-sensitive.
    Pairs are not clustered transitively.
    """
    outlets = get_current_customers(
        Tables(spark, source).customers, "distrito", "nombre"
    )
    normalized = outlets.withColumn("nombre", normalize_name("nombre"))
    return find_similar_name_pairs(normalized, "cliente_id", "distrito", "nombre")
