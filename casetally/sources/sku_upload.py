"""Readers for manually maintained CSV uploads of the SKU classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, trim, when

from casetally.functions.text import parse_csv_fields, strict_cast
from casetally.sources.schemas import SchemaError

# Column names required in an upload's header row.
HEADERS = (
    "sku",
    "marca",
    "marca_gpa",
    "pack",
    "Agrupador (Sku)",
    "Agrupador (Tipo 2.0)",
    "kpi_premium",
    "ms_ss",
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_header(line: Column) -> Column:
    """Return whether the line is the expected header, with or without a byte-order mark."""
    header = ",".join(HEADERS)
    return line.isin(header, BYTE_ORDER_MARK + header)


def parse_sku_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the raw CSV lines in `texto`, adding `status` and one column per header.

    The status is 'malformed' unless the line is a record of eight fields, 'bad_sku' when the first
    field is not an integer, and otherwise 'ok'. Only 'ok' lines have a non-null sku.
    """
    fields = col("_fields")
    sku = strict_cast(fields[0], "bigint")
    status = (
        when(fields.isNull(), "malformed").when(sku.isNull(), "bad_sku").otherwise("ok")
    )
    return lines_df.withColumn(
        "_fields", parse_csv_fields(col("texto"), len(HEADERS))
    ).select(
        *lines_df.columns,
        status.alias("status"),
        sku.alias("sku"),
        *(
            fields[index].alias(header)
            for index, header in enumerate(HEADERS)
            if index > 0
        ),
    )


def get_latest_valid_upload(uploads_df: DataFrame) -> DataFrame:
    """Return the parsed lines of the latest upload that has a valid header.

    An upload with any other header is skipped entirely, since its columns may have been swapped.
    """
    is_first_line = col("numero_linea") == 1
    latest_id_df = uploads_df.filter(is_first_line & is_header(col("texto"))).agg(
        F.max("carga_id")
    )
    return parse_sku_lines(
        uploads_df.filter(~is_first_line & (col("carga_id") == latest_id_df.scalar()))
    )


def load_sku_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read one uploaded file as the SKU classification, keeping its original column names.

    An invalid header raises immediately, and an invalid line fails the job that reads it. Silently
    dropping a product's classification would move it to the null brand in every report.
    """
    lines_df = spark.read.text(path).toDF("texto")
    line = col("texto")
    header_check = lines_df.select(is_header(line)).first()
    if not (header_check and header_check[0]):
        raise SchemaError(f"{path} does not start with the header {','.join(HEADERS)}")
    parsed_df = parse_sku_lines(lines_df.filter(~is_header(line) & (trim(line) != "")))
    error_message = concat(lit("Unusable line in the SKU upload: "), line)
    valid_or_raise = when(col("status") == "ok", True).otherwise(
        raise_error(error_message)
    )
    return parsed_df.filter(valid_or_raise).drop("texto", "status")
