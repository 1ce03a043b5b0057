"""Fuzzy matching of records whose names are within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    xxhash64,
)

from casetally.operators.joins import join_spread
from casetally.sources.workspace import materialize

# Records with the same name are processed in blocks of about this size.
BLOCK_SIZE = 500
# Longer names get wider wildcards instead of more of them, keeping the cost linear in name length.
MAX_WILDCARDS = 64


def find_similar_name_pairs(
    records: DataFrame,
    key_column: str,
    area_column: str,
    name_column: str,
    bundle_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all pairs of records in the same area whose non-empty names are at most one edit apart.

    Returns `<key_column>_a` < `<key_column>_b`, the area and `edits`. To avoid a cross join, names
    are compared only if they share a wildcard pattern, so the cost scales with the output size.
    A very common name is matched once, and its records are paired across tasks in blocks of about
    `bundle_size`.
    """
    named_records = materialize(
        records.select(key_column, area_column, name_column), "names"
    )
    named_records = named_records.filter(
        col(area_column).isNotNull() & (col(name_column) != "")
    )
    distinct_names = materialize(
        named_records.groupBy(area_column, name_column).agg(
            F.min(key_column).alias("spelling"), count("*").alias("records")
        ),
        "spellings",
    )
    duplicate_names = distinct_names.filter(col("records") > 1)
    candidate_pairs = _generate_candidate_pairs(
        distinct_names, area_column, name_column
    ).unionByName(
        duplicate_names.select(
            col("spelling").alias("spelling_a"), col("spelling").alias("spelling_b")
        )
    )

    block_id = pmod(xxhash64(key_column), ceil(col("records") / bundle_size))
    blocks = (
        join_spread(named_records, distinct_names, [area_column, name_column], "inner")
        .groupBy("spelling", area_column, name_column, block_id.alias("bundle"))
        .agg(collect_list(key_column).alias("keys"))
    )
    for side in ("a", "b"):
        renamed = blocks.toDF(*(f"{column}_{side}" for column in blocks.columns))
        candidate_pairs = candidate_pairs.join(renamed, f"spelling_{side}")

    edit_distance = levenshtein(f"{name_column}_a", f"{name_column}_b", 1)
    # A pair of blocks is small in bytes but explodes into many rows; an explicit partition count
    # stops Spark from coalescing the partitions.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        candidate_pairs.withColumn("edits", edit_distance)
        .filter(
            (col(f"{area_column}_a") == col(f"{area_column}_b")) & (col("edits") >= 0)
        )
        .repartition(num_partitions, "spelling_a", "bundle_a", "spelling_b", "bundle_b")
        .withColumn("_one", explode("keys_a"))
        .withColumn("_other", explode("keys_b"))
        .filter((col("edits") == 1) | (col("_one") < col("_other")))
        .select(
            least("_one", "_other").alias(f"{key_column}_a"),
            greatest("_one", "_other").alias(f"{key_column}_b"),
            col(f"{area_column}_a").alias(area_column),
            "edits",
        )
    )


def _generate_wildcard_patterns(
    distinct_names: DataFrame, area_column: str, name_column: str, holes: int
) -> DataFrame:
    """Split each name into up to `holes` segments and hash it with each segment masked in turn.

    Names one edit apart share the pattern whose wildcard covers the edit. Wildcard positions are
    based on the longer name of a pair, so each name generates patterns both for its own length and
    as the `shorter` name of a pair.
    """
    text, offset = col(name_column), col("_cut")
    length = F.length(text) + col("shorter").cast("int")
    width = ceil(length / holes).cast("int")
    pattern = xxhash64(
        area_column,
        length,
        offset,
        left(text, offset),
        right(text, length - offset - width),
    )
    return (
        distinct_names.withColumn("shorter", explode(lit([False, True])))
        .withColumn("_cut", explode(sequence(lit(0), length - 1, width)))
        .select(pattern.alias("pattern"), "spelling", "shorter")
    )


def _generate_candidate_pairs(
    distinct_names: DataFrame, area_column: str, name_column: str
) -> DataFrame:
    """Return pairs of names that share a narrow wildcard pattern, a superset of the true matches."""
    # Prefilter to the few names that share a half with another; only those need per-character patterns.
    half_patterns = _generate_wildcard_patterns(
        distinct_names, area_column, name_column, holes=2
    )
    shared_halves = materialize(
        half_patterns.groupBy("pattern").count().filter("count > 1"), "shared-halves"
    )
    candidate_names = distinct_names.join(
        join_spread(half_patterns, shared_halves, ["pattern"], "semi"),
        "spelling",
        "semi",
    )

    patterns = _generate_wildcard_patterns(
        materialize(candidate_names, "hopeful-names"),
        area_column,
        name_column,
        MAX_WILDCARDS,
    )
    longer_patterns = patterns.filter(~col("shorter")).select(
        "pattern", col("spelling").alias("longer")
    )
    # Spark's size estimate ignores that each name yields many patterns, so force a sort-merge join
    # to prevent a broadcast.
    return (
        longer_patterns.join(patterns.hint("merge"), "pattern")
        .filter(col("longer") != col("spelling"))
        .select(
            least("longer", "spelling").alias("spelling_a"),
            greatest("longer", "spelling").alias("spelling_b"),
        )
        .distinct()
    )
