"""Helpers for running NumPy code inside Spark tasks on size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from casetally.llm.text import sizes_to_offsets
from casetally.sources.folders import Folder
from casetally.sources.workspace import new_scratch_path

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2**20

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files("casetally"), "casetally"):
            archive.writestr(name, module.read_bytes())
    folder, _, name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def iter_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices that split `texts` into batches exceeding `max_bytes` by at most one text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)
    # Arrow's memory pool retains freed memory, and Python workers are reused by later stages.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a batched UDF. Its first argument must be the texts."""
    ship_package(spark)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[batch_slice] for column in columns))
                for batch_slice in iter_batch_slices(columns[0], max_bytes)
            ]
        )

    return arrow_udf(apply_in_batches, result_type)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(rows)).reshape(len(rows), -1)
