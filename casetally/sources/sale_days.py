"""An index of the sale dates in each month partition, used to prune partitions on date filters.

A late-arriving line may be stored under its load month, so the partitions to read can't be derived
from the dates. The index, a small table in the fact table's directory, records that mapping. The
scan is joined to it, and Spark's dynamic partition pruning then reads only the matching partitions.

An index entry is valid only while its partition has exactly the files it had when indexed. Any
other partition is always read, so a stale index slows queries but never drops rows. This relies on
a changed file getting a new name, which holds for every file that Spark writes.
"""

from collections import defaultdict
from datetime import date
from hashlib import sha256
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, collect_list, explode, lit
from pyspark.sql.types import ArrayType, DateType, StructType

from casetally.sources.folders import Folder
from casetally.sources.partitioned import NULL_PARTITION, Ledger

INDEX_FOLDER = "_sale_days"
# In these formats the data files alone define a table's rows, so file names identify its version.
FILE_FORMATS = ("parquet", "orc")
# One row holds all of a month's dates, so an interrupted append can't leave a month partly indexed.
_ENTRY_SCHEMA = StructType().add("files", "string").add("days", ArrayType(DateType()))


class SaleDayIndex:
    """Sale date index of the fact table at `path`. `lines` is its scan, partitioned by `mes`."""

    def __init__(self, lines: DataFrame, path: str):
        self._lines = lines
        self._spark = lines.sparkSession
        self._entries = Ledger(
            self._spark, f"{path.rstrip('/')}/{INDEX_FOLDER}/entries", _ENTRY_SCHEMA
        )

    def exists(self) -> bool:
        """Return whether the fact table has ever been indexed."""
        return Folder(self._spark, self._entries.path).exists()

    def update(self) -> list[str | None]:
        """Index new or changed months, reading only their dates, and return those months."""
        unindexed = self._unknown(self._versions()).toArrow()
        months = unindexed["month"].to_pylist()
        if months:
            days_df = (
                self._lines.filter(_month_join_key().isin(months))
                .select(_month_join_key().alias("month"), "fecha_venta")
                .distinct()
                .groupBy("month")
                .agg(collect_list("fecha_venta").alias("days"))
            )
            self._entries.append(
                self._spark.createDataFrame(unindexed).join(days_df, "month", "left")
            )
        return [month or None for month in sorted(months)]

    def around(self, start: date | None, end: date | None) -> DataFrame:
        """Return all rows of the partitions that may contain a sale from `start` through `end`."""
        versions_df = self._versions()
        days_df = self._entries.read().select("files", explode("days").alias("day"))
        days_df = days_df.filter(col("day") >= start) if start else days_df
        days_df = days_df.filter(col("day") <= end) if end else days_df
        months_df = versions_df.join(days_df, "files", "semi").unionByName(
            self._unknown(versions_df)
        )
        # At most one row per partition. Pruning needs the broadcast, so force it whatever the config.
        return self._lines.join(
            broadcast(months_df), _month_join_key() == months_df["month"], "semi"
        )

    def _unknown(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.join(self._entries.read(), "files", "anti")

    def _versions(self) -> DataFrame:
        """Return one row per `month`, with a hash of its file names in `files`."""
        files_by_month = self._files_by_month()
        digests = [
            sha256("\n".join(sorted(files)).encode()).hexdigest()
            for files in files_by_month.values()
        ]
        columns = (
            pa.array(values, pa.string()) for values in (list(files_by_month), digests)
        )
        return self._spark.createDataFrame(pa.table(list(columns), ["month", "files"]))

    def _files_by_month(self) -> dict[str, list[str]]:
        """Group the scan's input files by month, as paths that start with the partition value."""
        files_by_month = defaultdict(list)
        for uri in self._lines.inputFiles():
            _, separator, name = unquote(uri).rpartition("/mes=")
            if not separator:
                raise ValueError(
                    f"Sale days are indexed by month folder, and {uri} is in none"
                )
            files_by_month[_parse_partition_month(name)].append(name)
        return files_by_month


class CatalogSaleDays(SaleDayIndex):
    """Sale date index of a catalog table, whose partition locations come from the catalog."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark.table(name), path)
        self._name = name

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> "CatalogSaleDays | None":
        """Return the index, built or not, of a file-based table partitioned by `mes`, else None."""
        description_df = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        # Table metadata rows come last, so they override any columns with the same names.
        metadata = {row.col_name: row.data_type for row in description_df.collect()}
        is_file_based = metadata.get("Provider", "").lower() in FILE_FORMATS
        if not is_file_based or metadata.get("Partition Provider") != "Catalog":
            return None
        partition_columns = [
            column.name.lower()
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
        return (
            cls(spark, name, metadata["Location"])
            if "mes" in partition_columns
            else None
        )

    def _files_by_month(self) -> dict[str, list[str]]:
        partitions_df = self._spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self._name}
        )
        key_values = (
            part.split("=")
            for (spec,) in partitions_df.collect()
            for part in spec.split("/")
        )
        months = {
            _parse_partition_month(value)
            for column, value in key_values
            if column.lower() == "mes"
        }
        return {
            month: [f"{month}/{uri}" for uri in files]
            for month in months
            if (files := self._lines.filter(_month_join_key() == month).inputFiles())
        }


def _parse_partition_month(name: str) -> str:
    """Parse the month from a partition value, or from a path that starts with one."""
    month = unquote(name.partition("/")[0])
    return "" if month == NULL_PARTITION else month


def _month_join_key() -> Column:
    """Return `mes` as a null-safe join key. Null maps to "", which is never a partition name."""
    return coalesce(col("mes").cast("string"), lit(""))
