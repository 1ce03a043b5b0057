"""Find hashed runs of words that occur in an earlier document, using a single shuffle.

A passage may appear in a third of all documents, so partitioning by hash alone would cause severe
skew. Each task therefore compares its own runs first. Known duplicates are then partitioned by
document instead of by hash, so only one document per task and hash is compared across tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from casetally.llm.tasks import iter_batch_slices, ship_package

RUN_SCHEMA = "hash long, start int, end int, recurs boolean"
# Approximate number of runs that a task compares at a time.
RUN_BATCH_SIZE = 2**19

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def find_repeated_runs(
    texts: DataFrame, extract_fn: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of each repeated run.

    A run is repeated if `recurs` is set or its hash occurs in a document with a smaller id.
    `extract_fn` takes a batch of `texts` and returns a list of runs for each row.
    """
    runs = extract_runs(texts, extract_fn, mark_copies, RUN_SCHEMA)
    return (
        runs.withColumn("hash", shuffle_key("hash", apart=col("recurs")))
        .withColumn("first_doc", F.min("doc_id").over(Window.partitionBy("hash")))
        .filter(col("recurs") | (col("doc_id") > col("first_doc")))
        .select("doc_id", "start", "end")
    )


def shuffle_key(key: str, apart: Column) -> Column:
    """Return `key`, or a hash of `doc_id` for runs that need no further comparison (`apart`)."""
    return when(apart, xxhash64("doc_id")).otherwise(col(key))


def extract_runs(
    texts: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], pa.Array],
    compare_fn: BatchTransform,
    schema: str,
) -> DataFrame:
    """Extract the runs of all texts with their `doc_id`, applying `compare_fn` within each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                run_lists = extract_fn(batch[row_slice])
                doc_ids = batch["doc_id"][row_slice].take(
                    run_lists.value_parent_indices()
                )
                runs = pa.RecordBatch.from_struct_array(run_lists.flatten())
                pending.append(runs.add_column(0, "doc_id", doc_ids))
                if sum(map(len, pending)) >= RUN_BATCH_SIZE:
                    yield compare_fn(pa.concat_batches(pending))
                    pending = []
        if any(map(len, pending)):
            yield compare_fn(pa.concat_batches(pending))

    ship_package(texts.sparkSession)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # Sort for determinism, so that a retried task sends each run to the same shuffle partition.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        process_partition, f"doc_id {id_type}, {schema}"
    )


def mark_copies(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Set `recurs` on runs whose hash first occurs in a document with a smaller id."""
    doc_ids = runs["doc_id"]
    is_later = pc.greater(
        doc_ids, doc_ids.take(first_occurrence_indices(runs["hash"].to_numpy()))
    )
    field_idx = runs.schema.get_field_index("recurs")
    return runs.set_column(field_idx, "recurs", pc.or_(runs["recurs"], is_later))


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return, for each key, the index of its first occurrence."""
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first_idx[inverse]
