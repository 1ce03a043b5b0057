"""SCD Type 2 history of the SKU classification, built from its successive uploads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, max_by, min_by, struct, when

from casetally.functions.amounts import or_zero, sum_or_zero
from casetally.functions.columns import is_distinct_from
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.sku_upload import HEADERS, is_header, parse_sku_lines
from casetally.sources.tables import Source, Tables, plain_name
from casetally.sources.workspace import new_scratch_path

CLASS_COLUMNS = tuple(plain_name(header) for header in HEADERS[1:])


def _get_valid_uploads(lines: DataFrame) -> DataFrame:
    """Return uploads with a valid header, each with its date and the next one's ID and date."""
    has_header = bool_or((col("numero_linea") == 1) & is_header(col("texto")))
    # Uploads are manual, so there are few enough for an unpartitioned window.
    upload_window = Window.orderBy("carga_id")
    return (
        lines.groupBy("carga_id")
        .agg(
            F.min("subido_en").cast("date").alias("valid_from"),
            has_header.alias("valid"),
        )
        .filter("valid")
        .withColumn("to_upload", lead("carga_id").over(upload_window))
        .withColumn("valid_to", lead("valid_from").over(upload_window))
    )


def _versions(valid_lines: DataFrame) -> DataFrame:
    """Collapse consecutive uploads that give a SKU the same classes into one version row."""
    sku_window = Window.partitionBy("sku").orderBy("carga_id")
    previous = lag(struct(col("to_upload").alias("carga_id"), *CLASS_COLUMNS)).over(
        sku_window
    )
    return (
        valid_lines.groupBy("sku", "carga_id", "to_upload", "valid_from", "valid_to")
        .agg(*(F.min(name).alias(name) for name in CLASS_COLUMNS))
        .withColumn(
            "is_new", is_distinct_from(previous, struct("carga_id", *CLASS_COLUMNS))
        )
        .withColumn(
            "from_upload", F.max(when(col("is_new"), col("carga_id"))).over(sku_window)
        )
        .groupBy("sku", "from_upload")
        .agg(
            max_by("to_upload", "carga_id").alias("to_upload"),
            min_by("valid_from", "carga_id").alias("valid_from"),
            max_by("valid_to", "carga_id").alias("valid_to"),
            *(F.min(name).alias(name) for name in CLASS_COLUMNS),
        )
    )


def _overwrite_upload_partition(
    df: DataFrame, path: str, upload_column: str
) -> DataFrame:
    table = PartitionedTable(
        df.sparkSession, path, df.schema, "upload", col(upload_column).cast("string")
    )
    table.replace_all_of(df, table.partitions())
    return table.read()


def sku_classification_history(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Return each version of each SKU's classes, with the sales made while it was in effect.

    A version is valid from the date of the upload that introduced it (inclusive) to the date of the
    next valid upload that changes or omits it (exclusive). Two tables are written to `store`,
    partitioned by upload: `versions`, and `rejected`, which holds the lines of invalid uploads and
    any other invalid lines. Both are fully overwritten, so a rerun picks up new uploads and
    recovers from an interrupted run.
    """
    store = store or new_scratch_path(spark, "sku-history")
    tables = Tables(spark, source)
    raw_lines = tables.sku_uploads
    parsed_lines = parse_sku_lines(raw_lines).withColumnsRenamed(
        dict(zip(HEADERS[1:], CLASS_COLUMNS, strict=True))
    )
    reason = when(col("valid").isNull(), "bad_header").otherwise(col("status"))
    lines = (
        parsed_lines.join(_get_valid_uploads(raw_lines), "carga_id", "left")
        .filter(col("valid").isNull() | (col("numero_linea") != 1))
        .withColumn("reason", reason)
    )
    rejected_lines = lines.filter("reason != 'ok'").select(*raw_lines.columns, "reason")
    _overwrite_upload_partition(rejected_lines, f"{store}/rejected", "carga_id")
    versions = _overwrite_upload_partition(
        _versions(lines.filter("reason = 'ok'")), f"{store}/versions", "from_upload"
    )

    sale_date = col("fecha_venta")
    is_effective = (sale_date >= col("valid_from")) & (
        col("valid_to").isNull() | (sale_date < col("valid_to"))
    )
    sales = filter_official_lines(tables.sales).filter(
        sale_date >= versions.agg(F.min("valid_from")).scalar()
    )
    daily_sales = aggregate_lines(sales, ["material_id", sale_date], ["nr"])
    return (
        versions.join(
            daily_sales, (col("sku") == col("material_id")) & is_effective, "left"
        )
        .groupBy(*versions.columns)
        .agg(
            or_zero(F.sum("line_count")).alias("line_count"),
            sum_or_zero("nr").alias("nr"),
        )
    )
