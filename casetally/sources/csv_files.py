"""Write sorted records to numbered CSV files and verify that they round-trip exactly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
)
from pyspark.sql.types import StructType

from casetally.functions.columns import fingerprint, quoted

FOLDER = "folder"
FILE_NUMBER = "file_number"
FILE = "file"
# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportVerificationError(RuntimeError):
    """Raised when the contents of exported files don't match the source records."""


def safe_folder_name(label: Column) -> Column:
    """Build a folder name that is valid on any file system from the label's slug and hash."""
    slug = left(regexp_replace(lower(label), "[^a-z0-9]+", "-"), lit(40))
    folder_name = concat(slug, lit("_"), left(sha2(label, 256), lit(16)))
    return coalesce(folder_name, lit("none"))


def write_verified_files(
    records: DataFrame, sort_columns: Sequence[str], path: str
) -> DataFrame:
    """Write one file per `folder` and `file_number` under a new path, then verify every file.

    Returns the records as read back, with a `file` column giving each one's file relative to
    `path`. Raises `ExportVerificationError` if a file's row count or checksum doesn't match the
    input.
    """
    partition_columns = [FOLDER, FILE_NUMBER]
    data_fields = [
        field for field in records.schema if field.name not in partition_columns
    ]
    sorted_df = records.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, *map(quoted, sort_columns)
    )
    sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).partitionBy(
        *partition_columns
    ).csv(path)

    # Use a random null marker, since any string equal to the marker would be read as null.
    reader = records.sparkSession.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    schema = StructType(
        [*data_fields, *(records.schema[name] for name in partition_columns)]
    )
    stored_df = reader.csv(path, schema, multiLine=True, mode="FAILFAST")

    def get_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        row_hash = fingerprint(*(field.name for field in data_fields)).cast(
            "decimal(20,0)"
        )
        return df.select(
            *partition_columns,
            lit(sign).alias("count"),
            (sign * row_hash).alias("content"),
        )

    diffs = (
        get_signed_checksums(records, 1)
        .union(get_signed_checksums(stored_df, -1))
        .groupBy(*partition_columns)
    )
    diffs = diffs.agg(
        ((F.sum("count") != 0) | (F.sum("content") != 0)).alias("differs")
    )
    if mismatch := diffs.filter("differs").first():
        raise ExportVerificationError(
            f"File {mismatch[FILE_NUMBER]} of {mismatch[FOLDER]} reads back changed"
        )
    relative_path = format_string(
        f"{FOLDER}=%s/{FILE_NUMBER}=%d/%s", *partition_columns, "_metadata.file_name"
    )
    return stored_df.withColumn(FILE, relative_path)
