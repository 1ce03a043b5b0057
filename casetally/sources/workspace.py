"""Scratch space on shared storage that is accessible to every executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from casetally.sources.folders import Folder, StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cleanup callbacks for resources created in the innermost active `scratch_tables` block.
_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, in which case a temporary directory is used. On a
    cluster, files on one node's local disk would be invisible to the others and lost if it failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casetally-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/casetally-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory and read them back. Fail if the path exists."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to the checkpoint directory and return a DataFrame that reads them back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a small result derived from a large input can be broadcast.
    """
    spark = rows.sparkSession
    staging_folder = StagingFolder(
        spark, Folder(spark, _application_folder(spark)), label
    )
    if (cleanup_stack := _scratch_stack.get()) is not None:
        cleanup_stack.callback(staging_folder.discard)
    return save(rows, staging_folder.path)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value. Any enclosing `scratch_tables` block destroys it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if (cleanup_stack := _scratch_stack.get()) is not None:
        cleanup_stack.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, clean up everything this thread materialized or broadcast within the block.

    Write or collect results inside the block, because DataFrames read those tables lazily.
    """
    with ExitStack() as cleanup_stack:
        token = _scratch_stack.set(cleanup_stack)
        try:
            yield
        finally:
            _scratch_stack.reset(token)
