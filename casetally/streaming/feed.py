"""Helpers to read a table as a stream and process all of its available data."""

import math
import os
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from casetally.sources.folders import Folder
from casetally.sources.schemas import declared_schema, require_schema
from casetally.sources.tables import CATALOG_PREFIX, Location, Tables, is_parquet_path
from casetally.sources.workspace import materialize, scratch_tables

MAX_STATE_STORES = 8

BatchHandler = Callable[[DataFrame, int], None]


class SourceRewritten(ValueError):
    """Raised when input that a stream has already processed was modified or removed."""

    def __init__(self, name: str, reason: str):
        super().__init__(
            f"The stream of {name} can't resume, as {reason}. Going on would lose or double rows. "
            "Start again with a new store, or stream from a table that is only appended to."
        )


def read_as_stream(
    tables: Tables, name: str, columns: Sequence[str], store: str, batches: int
) -> DataFrame:
    """Stream the given columns with their declared schema, in about `batches` micro-batches.

    A Parquet directory or catalog table is streamed in place. A single file, view or DataFrame
    can't be, so each run diffs it against a staging copy in the store and appends the new rows.
    If files or rows seen by an earlier run are missing, e.g. after a month is refreshed,
    `SourceRewritten` is raised. Streamed files must not be modified in place.
    """
    spark = tables.spark
    schema = declared_schema(columns)
    df = require_schema(tables.stored(name), schema, name)
    stream_location = _get_streamable_location(spark, tables.location(name))
    if Folder(spark, store).names("{checkpoint,inputs}") == ["checkpoint"]:
        raise SourceRewritten(name, "its store has no record of what it has read")
    input_log = _InputFileLog(Folder(spark, f"{store}/inputs"), name, stream_location)
    if stream_location:
        input_log.update(df.inputFiles())
    else:
        stream_location = f"{store}/feed"
        _copy_new_rows(df.select(*columns), name, stream_location, batches)
        df = spark.read.schema(schema).parquet(stream_location)

    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / batches))
    # The default maxFileAge would skip a newly arrived file whose timestamp is over a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if is_parquet_path(stream_location):
        return reader.schema(schema).parquet(stream_location).select(*columns)
    return reader.table(stream_location.removeprefix(CATALOG_PREFIX)).select(*columns)


def get_source_fingerprint(df: DataFrame, location: Location) -> str | None:
    """Return a hash of the DataFrame's input file paths, or None if changes can't be detected."""
    files = _get_streamable_location(df.sparkSession, location) and df.inputFiles()
    return sha256("\n".join(sorted(files)).encode()).hexdigest() if files else None


def _get_streamable_location(spark: SparkSession, location: Location) -> str | None:
    """Return the location if Spark can use it as a streaming source, else None."""
    if isinstance(location, DataFrame):
        return None
    location = os.fspath(location).rstrip("/")
    if is_parquet_path(location):
        return location if Folder(spark, location).exists() else None
    table = spark.catalog.getTable(location.removeprefix(CATALOG_PREFIX))
    return None if table.isTemporary or table.tableType == "VIEW" else location


class _InputFileLog:
    """A log of a store's source location and the new input files discovered by each run."""

    def __init__(self, folder: Folder, name: str, stream_location: str | None):
        self._folder = folder
        self._name = name
        self._followed = stream_location
        self._entries = [
            folder.read_json(filename) for filename in folder.names("*.json")
        ]
        if not self._entries:
            self._add([])
        elif (logged_location := self._entries[0]["source"]) != stream_location:
            raise SourceRewritten(
                name,
                f"its store was fed from {logged_location or 'a copy of the table'}",
            )

    def update(self, files: Sequence[str]) -> None:
        """Log the source's new files, or raise if any previously logged files are missing."""
        logged_files = {file for entry in self._entries for file in entry["files"]}
        if missing_files := logged_files.difference(files):
            raise SourceRewritten(
                self._name,
                f"{len(missing_files)} files have gone, {min(missing_files)} among them",
            )
        if new_files := set(files) - logged_files:
            self._add(sorted(new_files))

    def _add(self, files: list[str]) -> None:
        self._entries.append({"source": self._followed, "files": files})
        self._folder.write_json(f"{len(self._entries):012d}.json", self._entries[-1])


def _copy_new_rows(df: DataFrame, name: str, path: str, num_files: int) -> None:
    """Append new rows to the staging copy, preserving duplicates, in about `num_files` files."""
    spark = df.sparkSession
    with scratch_tables():
        if Folder(spark, path).exists():
            staged_df = spark.read.schema(df.schema).parquet(path)
            new_df = materialize(df.exceptAll(staged_df), "new-rows")
            new_count = new_df.count()
            if missing_count := staged_df.count() + new_count - df.count():
                raise SourceRewritten(
                    name, f"{missing_count} rows have been changed or removed"
                )
            if not new_count:
                return
        else:
            new_df, new_count = df, df.count()
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(new_count / num_files)
        ).parquet(path, mode="append")


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Clone the session with capped shuffle partitions, for low-cardinality streaming aggregations.

    A stream's number of state stores is fixed on its first run, from the session's shuffle
    partitions. A value tuned for the fact table would make a small aggregation commit thousands of
    near-empty state stores per batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(conf_key, min(int(spark.conf.get(conf_key)), MAX_STATE_STORES))
    return session


def process_available_batches(
    stream_df: DataFrame, store: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call `handler` on each unprocessed micro-batch, and return once the stream has caught up.

    After an interruption, the unfinished batch is replayed with the same rows and batch id. In
    'complete' output mode, an aggregation emits all of its groups in every batch.
    """
    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(scratch_tables()(handler))
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
