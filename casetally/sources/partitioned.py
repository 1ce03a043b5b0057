"""Hive-style partitioned Parquet tables with partition-level updates."""

import uuid
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from casetally.functions.columns import quoted
from casetally.sources.controls import open_control_log, control_aggregates
from casetally.sources.folders import Folder, StagingFolder

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A value that isn't a valid folder name is stored under this prefix plus its hash, or in the null
# partition if it is empty. The original value is preserved in RAW_PARTITION_COLUMN.
DIGEST_MARKER = "~"
RAW_PARTITION_COLUMN = "_verbatim_partition"
MAX_NAME_BYTES = 64
# Below this average row count per file, a shuffle is worth the cost to avoid small files.
MIN_ROWS_PER_FILE = 200_000
# Maximum write tasks per partition, unless adaptive query execution splits a large one further.
WRITERS_PER_PARTITION = 4

PartitionValues = Collection[str | None]


def _partition_folder_name(value: Column) -> Column:
    is_valid = (octet_length(value) <= MAX_NAME_BYTES) & ~value.contains("\0")
    is_reserved = value.startswith(DIGEST_MARKER) | (value == NULL_PARTITION)
    digest = concat(lit(DIGEST_MARKER), sha2(value, 224))
    return when(is_valid & ~is_reserved, nullif(value, lit(""))).otherwise(digest)


def in_partitions(value: Column, partitions: PartitionValues) -> Column:
    """Build a predicate for values in the given partitions. None matches null and empty values."""
    digests = [name for name in partitions if name and name.startswith(DIGEST_MARKER)]
    # Compare unhashed values directly so the predicate can be pushed down to the scan.
    predicate = value.isin(
        [name for name in partitions if name and name not in digests]
    )
    if digests:
        predicate |= _partition_folder_name(value).isin(digests)
    return (
        predicate | value.isNull() | (value == "") if None in partitions else predicate
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).filter(lit(False)).select(*columns)


def _read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    exists = Folder(spark, path).exists()
    return (
        spark.read.schema(schema).parquet(path)
        if exists
        else _empty_dataframe(spark, schema)
    )


class Ledger:
    """An append-only Parquet log of processed items. Retries may write duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return all recorded rows."""
        return _read_if_exists(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        """Select the ledger's columns from `df` and append the distinct rows."""
        df.select(*self.schema.names).distinct().write.parquet(self.path, mode="append")


class PartitionedTable:
    """A plain Parquet table partitioned by one string column. Supports one writer at a time.

    The partition column is either part of `schema`, or derived from `partition_expr` and hidden
    from readers. It must have low cardinality, such as months or id ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._column = column
        self._partition = col(column) if partition_expr is None else partition_expr
        self._stored_schema = StructType(
            [
                StructField(field.name, field.dataType)
                for field in schema
                if field.name != column
            ]
            + [
                StructField(RAW_PARTITION_COLUMN, StringType()),
                StructField(column, StringType()),
            ]
        )
        self._journal = Folder(spark, f"{path}/_journal")
        self._rewrites = 0
        self._last_batch = None
        self._finish_stopped_rewrite()

    def read(
        self, partitions: PartitionValues | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. The result is empty before the first write.

        `where` is evaluated against the partition values used in folder names, which allows
        partition pruning.
        """
        df = _read_if_exists(self.spark, self.path, self._stored_schema)
        df = df if where is None else df.filter(where)
        partition = col(self._column)
        if partitions is not None:
            is_selected = partition.isin(
                [name for name in partitions if name is not None]
            )
            df = df.filter(
                is_selected | partition.isNull() if None in partitions else is_selected
            )
        restored = df.withColumn(
            self._column, coalesce(col(RAW_PARTITION_COLUMN), partition)
        )
        return restored.select(*map(quoted, self.schema.names))

    def partitions(self) -> set[str | None]:
        """Return the partitions that have a folder in storage."""
        return self._partitions_in(self.path)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the partitions that the rows of `df` belong to."""
        values = df.select(self._partition.alias("value")).distinct()
        return list(
            {
                name
                for (name,) in values.select(
                    _partition_folder_name(col("value"))
                ).collect()
            }
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._gathered(df).write.parquet(
            self.path, mode="append", partitionBy=self._column
        )

    def replace(self, df: DataFrame, *metrics: Column) -> dict:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        `df` must contain complete partitions and must not be derived from the data it replaces,
        because recovering from a failure means writing it again.

        `metrics` are aliased aggregates. They are observed during the write and returned.
        """
        return self._overwrite_supplied(self._gathered(df), *metrics)

    def replace_all_of(
        self, df: DataFrame, partitions: PartitionValues, *metrics: Column
    ) -> dict:
        """Like `replace`, but also truncate any listed partitions that have no rows in `df`."""
        observed_metrics = self.replace(df, *metrics)
        if existing := self.partitions().intersection(partitions):
            for value in existing.difference(self.partitions_of(df)):
                self._overwrite_with_nothing(value)
        return observed_metrics

    def copy_in(self, df: DataFrame, *metrics: Column) -> dict:
        """Like `replace`, but optimized for data read directly from files.

        A fact table in load order already has few months per file. This scans the partition column
        to check for that clustering and, if it holds, writes the rows without a shuffle.
        """
        rows_per_file = df.groupBy(spark_partition_id(), self._partition).count()
        is_clustered = rows_per_file.agg(avg("count") >= MIN_ROWS_PER_FILE).first()[0]
        output_df = self._stored_form(df) if is_clustered else self._gathered(df)
        return self._overwrite_supplied(output_df, *metrics)

    def rewrite(
        self, df: DataFrame, partitions: PartitionValues, batch_id: int | None = None
    ) -> None:
        """Replace partitions with rows that may be derived from their current contents.

        A failed in-place overwrite could destroy the only copy of the data, so the rows are staged
        and recorded in a write-ahead journal first. An interrupted rewrite is completed the next
        time the table is opened. Listed partitions with no rows in `df` are truncated. `batch_id`
        is recorded even if there is nothing to write.
        """
        if not partitions and batch_id is None:
            return
        staging = StagingFolder(self.spark, self._journal)
        self._gathered(df).write.parquet(staging.path, partitionBy=self._column)
        entry = {
            "staged": staging.name,
            "partitions": list(partitions),
            "batch_id": batch_id,
        }
        self._journal.write_json(f"{self._rewrites + 1:012d}.json", entry)
        self._rewrites, self._last_batch = self._rewrites + 1, batch_id
        self._publish(entry)
        staging.discard()

    def absorb(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert `df` by applying `merge_fn` to its union with the affected partitions' rows.

        Pass increasing batch ids when the merge is not idempotent, as with sums. Batches that have
        already been applied are then skipped.
        """
        if self.holds(batch_id):
            return
        df = df.select(*map(quoted, self.schema.names)).persist()
        try:
            affected_partitions = self.partitions_of(df)
            self.rewrite(
                merge_fn(self.read(affected_partitions).unionByName(df)),
                affected_partitions,
                batch_id,
            )
        finally:
            df.unpersist()

    @property
    def last_batch(self) -> int | None:
        """The batch id of the latest rewrite, if it had one."""
        return self._last_batch

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this batch, or a later one, has been written."""
        return None not in (batch_id, self._last_batch) and batch_id <= self._last_batch

    def _finish_stopped_rewrite(self) -> None:
        entry_files = self._journal.names("*.json")
        if entry_files:
            sequence_number = entry_files[-1].removesuffix(".json")
            entry = self._journal.read_json(entry_files[-1])
            self._rewrites, self._last_batch = int(sequence_number), entry["batch_id"]
            if not self._journal.has(f"{sequence_number}.done"):
                self._publish(entry)

    def _partitions_in(self, path: str) -> set[str | None]:
        names = Folder(self.spark, path).names(f"{self._column}=*")
        values = (unquote(name.partition("=")[2]) for name in names)
        return {None if value == NULL_PARTITION else value for value in values}

    def _publish(self, entry: dict) -> None:
        staging_path = f"{self._journal.path}/{entry['staged']}"
        self._overwrite_supplied(self._scan(staging_path))
        for value in set(entry["partitions"]) - self._partitions_in(staging_path):
            self._overwrite_with_nothing(value)
        self._journal.write_json(f"{self._rewrites:012d}.done", {})

    def _overwrite_supplied(self, df: DataFrame, *metrics: Column) -> dict:
        # Observe after any shuffle so each row is counted once, even if a lost stage is retried.
        observation = Observation()
        df = df.observe(observation, *metrics) if metrics else df
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self._column)
        return observation.get if metrics else {}

    def _overwrite_with_nothing(self, value: str | None) -> None:
        view = f"table_{uuid.uuid4().hex}"
        self._scan(self.path).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({self._column} = :value) TABLE {{nothing}}",
                args={"value": value},
                nothing=_empty_dataframe(self.spark, self._stored_schema).drop(
                    self._column
                ),
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        value = col(self._column)
        folder_name = _partition_folder_name(value)
        output_df = df.withColumn(self._column, self._partition).withColumns(
            {
                RAW_PARTITION_COLUMN: when(~folder_name.eqNullSafe(value), value),
                self._column: folder_name,
            }
        )
        return output_df.select(*map(quoted, self._stored_schema.names))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Convert to the storage schema and repartition to produce a few well-sized files."""
        output_df = self._stored_form(df).withColumn("_writer", self._writer())
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return output_df.hint("rebalance", self._column, "_writer").drop("_writer")
        return output_df.repartition(self._column, "_writer").drop("_writer")

    def _writer(self) -> Column:
        """Return the salt that assigns a row to one of its partition's write tasks."""
        return spark_partition_id() % WRITERS_PER_PARTITION

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(path)


def open_monthly_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Open a table partitioned by the month column `mes`."""
    return PartitionedTable(spark, path, schema, "mes")


def write_sales_by_month(sales: DataFrame, path: str) -> dict:
    """Write billing lines partitioned by `mes`, overwriting the months present in `sales`.

    `sales` must contain complete months. Returns the `control_aggregates` of the written rows and
    appends them to the table's control log.
    """
    table = open_monthly_table(sales.sparkSession, path, sales.schema)
    controls = table.copy_in(sales, *control_aggregates(sales.columns))
    open_control_log(sales.sparkSession, path).add(controls)
    return controls
