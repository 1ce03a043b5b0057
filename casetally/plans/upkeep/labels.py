"""Standardize the spelling of business labels in the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, desc, first, lit, trim

from casetally.domain import LINE_KEY
from casetally.functions.columns import quoted
from casetally.functions.text import fold_case
from casetally.operators.joins import join_small_lookup
from casetally.sources.partitioned import PartitionedTable, open_monthly_table
from casetally.sources.schemas import require_columns
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables

LABEL_COLUMNS = (
    "direccion",
    "gerencia",
    "agrupador",
    "estratificacion",
    "estado_venta",
    "clase_venta",
)


def find_misspellings(lines: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each non-standard `spelling` per `label_column`, with its `standard` and `line_count`.

    All columns are counted in one pass, and only their distinct values are processed in Python.
    """
    spellings = (
        lines.unpivot([], list(map(quoted, labels)), "label_column", "spelling")
        .dropna()
        .groupBy("label_column", "spelling")
        .agg(count("*").alias("line_count"))
        .withColumn("label", trim(fold_case("spelling")))
    )
    by_frequency = Window.partitionBy("label_column", "label").orderBy(
        desc("line_count"), "spelling"
    )
    return spellings.select(
        "label_column",
        "spelling",
        first("spelling").over(by_frequency).alias("standard"),
        "line_count",
    ).filter(col("spelling") != col("standard"))


def standardize_labels(
    lines: DataFrame, misspellings: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Replace `misspellings` with their standard form and add a `changed_labels` count per line."""
    standard = col("_standard")
    changed_count = col("changed_labels")
    lines = lines.withColumn("changed_labels", lit(0))
    columns = lines.columns
    for name in labels:
        lookup = misspellings.filter(col("label_column") == name).select(
            "spelling", "standard"
        )
        lines = join_small_lookup(
            lines, lookup.toDF(name, "_standard"), [name]
        ).withColumns(
            {
                name: coalesce(standard, quoted(name)),
                "changed_labels": changed_count + standard.isNotNull().cast("int"),
            }
        )
        lines = lines.drop("_standard")
    return lines.select(*map(quoted, columns))


def standardize_billing_labels(
    spark: SparkSession,
    source: Source,
    *,
    labels: Sequence[str] = LABEL_COLUMNS,
    store: str | None = None,
) -> DataFrame:
    """Standardize each label to one spelling so that exact-match filters don't miss lines.

    Values are the same label if they differ only in case, surrounding spaces or Unicode form. The
    most frequent spelling is the standard, with ties going to the smallest, so it is always an
    existing value. Two tables are written to `store`: `lines`, with all fact columns partitioned
    by month, and `spellings`, with the replacements made. A rerun overwrites both.
    """
    store = store or new_scratch_path(spark, "standardized-sales")
    labels = list(dict.fromkeys(labels))
    sales = require_columns(Tables(spark, source).sales, labels, "the billing lines")
    with scratch_tables():
        misspellings = materialize(find_misspellings(sales, labels), "misspellings")
        standardized = standardize_labels(sales, misspellings, labels)
        lines_table = open_monthly_table(spark, f"{store}/lines", standardized.schema)
        spellings_table = PartitionedTable(
            spark, f"{store}/spellings", misspellings.schema, "label_column"
        )
        lines_table.replace_all_of(standardized, lines_table.partitions())
        spellings_table.replace_all_of(misspellings, spellings_table.partitions())
    return lines_table.read().select(
        *LINE_KEY, *map(quoted, labels), "nr", "changed_labels"
    )
