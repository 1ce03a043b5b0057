"""Find every repeated run of MIN_PASSAGE_WORDS words, regardless of sentence boundaries.

Comparing all sliding windows would need one row per word. Instead, each window gets an anchor, its
minimum shingle hash, and adjacent windows with the same anchor form a block (minimizers; Roberts
et al., 2004). Identical windows have identical anchors, so blocks are compared first. Individual
windows are compared only where blocks with the same anchor differ, such as at passage boundaries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct

from casetally.llm.repeats import (
    RUN_SCHEMA,
    first_occurrence_indices,
    extract_runs,
    mark_copies,
    shuffle_key,
    find_repeated_runs,
)
from casetally.llm.tasks import to_list_array, to_struct_array
from casetally.llm.text import (
    enumerate_lists,
    hash_runs,
    split_spaced_words_or_characters,
)

MIN_PASSAGE_WORDS = 50
# Shingle size for anchors. Affects performance only, not results.
_ANCHOR_WORDS = 12


def find_repeated_passages(texts: DataFrame) -> DataFrame:
    """Return runs (`doc_id`, word offsets `start` and `end`) covering exactly the repeated windows.

    A window is repeated if it occurs in a document with a smaller id or earlier in the same
    document. Runs may overlap.
    """
    schema = f"anchor long, {RUN_SCHEMA}, unlike boolean, apart boolean"
    blocks = extract_runs(texts, _split_into_blocks, _compare_blocks, schema)
    blocks = blocks.withColumn("anchor", shuffle_key("anchor", col("apart")))
    anchor_window = Window.partitionBy("anchor")
    first_doc, last_doc, min_hash, max_hash = (
        agg_fn(name).over(anchor_window)
        for name in ("doc_id", "hash")
        for agg_fn in (F.min, F.max)
    )
    has_mismatch = F.max("unlike").over(anchor_window) | (
        (first_doc < last_doc) & (min_hash < max_hash)
    )
    candidates = (
        blocks.withColumns(
            {"unlike": has_mismatch, "is_later": col("doc_id") > first_doc}
        )
        .withColumn("recurs", col("recurs") | (col("is_later") & ~col("unlike")))
        .filter(col("unlike") | col("recurs"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("start", "end", "recurs"))).alias("blocks"))
    )
    return find_repeated_runs(
        texts.join(candidates.hint("merge"), "doc_id"), _hash_windows
    )


def _compare_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Set `unlike` for anchors whose blocks already differ within a task.

    For those anchors, all but the first document's blocks are flagged `apart`, since shuffling them
    by anchor would add no information.
    """
    blocks = mark_copies(blocks)
    is_resolved = np.array(blocks["recurs"])
    has_mismatch = np.zeros(len(blocks), bool)
    unresolved = np.flatnonzero(~is_resolved)
    doc_ids = blocks["doc_id"].take(unresolved)
    first_idx = first_occurrence_indices(blocks["anchor"].to_numpy()[unresolved])
    is_resolved[unresolved] = is_other_doc = np.array(
        pc.not_equal(doc_ids, doc_ids.take(first_idx))
    )
    has_mismatch[unresolved] = np.bincount(first_idx, is_other_doc)[first_idx] > 0
    return blocks.append_column("unlike", pa.array(has_mismatch)).append_column(
        "apart", pa.array(is_resolved)
    )


def _split_into_blocks(texts: pa.RecordBatch) -> pa.Array:
    """Split each text into blocks, setting `recurs` if all its windows occur earlier in the text."""
    words = split_spaced_words_or_characters(texts["text"])
    doc_idx, positions = enumerate_lists(
        np.maximum(words.sizes - MIN_PASSAGE_WORDS + 1, 0)
    )
    starts = words.offsets[doc_idx] + positions
    shingle_starts = np.arange(len(words.values) - _ANCHOR_WORDS + 1)
    shingles = hash_runs(words.values, shingle_starts, shingle_starts + _ANCHOR_WORDS)
    anchors = _rolling_min(shingles, MIN_PASSAGE_WORDS - _ANCHOR_WORDS + 1)[starts]

    hashes = hash_runs(words.values, starts, starts + MIN_PASSAGE_WORDS)
    order = np.argsort(hashes, kind="stable")
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(doc_idx[order]) == 0
    )

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (positions[1:] == 0) | (np.diff(anchors) != 0) | np.diff(is_repeat)
    )
    boundaries = np.flatnonzero(is_boundary)
    first_idx = boundaries[:-1]
    last_idx = boundaries[1:] - 1
    blocks = to_struct_array(
        anchor=anchors[first_idx].view(np.int64),
        hash=hash_runs(
            words.values, starts[first_idx], starts[last_idx] + MIN_PASSAGE_WORDS
        ).view(np.int64),
        start=positions[first_idx].astype(np.int32),
        end=(positions[last_idx] + MIN_PASSAGE_WORDS).astype(np.int32),
        recurs=is_repeat[first_idx],
    )
    return to_list_array(
        np.searchsorted(doc_idx[first_idx], np.arange(len(texts) + 1)), blocks
    )


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _hash_windows(texts: pa.RecordBatch) -> pa.Array:
    """Expand each text's `blocks` into one run per window. A block with `recurs` stays one run."""
    doc_idx = enumerate_lists(texts["blocks"].value_lengths().to_numpy())[0]
    block_starts, block_ends, is_repeat = map(
        np.array, texts["blocks"].flatten().flatten()
    )
    needs_hashing = np.bincount(doc_idx[~is_repeat], minlength=len(texts)) > 0
    rows_to_hash = pa.array(np.arange(len(texts)), mask=~needs_hashing)
    words = split_spaced_words_or_characters(texts["text"].take(rows_to_hash))
    # If several texts share an id, a block from one may extend past the end of another.
    num_windows = (
        np.minimum(block_ends, words.sizes[doc_idx])
        - block_starts
        - MIN_PASSAGE_WORDS
        + 1
    )
    block_idx, positions = enumerate_lists(
        np.where(is_repeat, 1, np.maximum(num_windows, 0))
    )
    doc_idx = doc_idx[block_idx]
    positions = block_starts[block_idx] + positions
    is_repeat = is_repeat[block_idx]
    starts = (words.offsets[doc_idx] + positions)[~is_repeat]
    hashes = np.zeros(len(block_idx), np.uint64)
    hashes[~is_repeat] = hash_runs(words.values, starts, starts + MIN_PASSAGE_WORDS)
    runs = to_struct_array(
        hash=hashes.view(np.int64),
        start=positions.astype(np.int32),
        end=np.where(
            is_repeat, block_ends[block_idx], positions + MIN_PASSAGE_WORDS
        ).astype(np.int32),
        recurs=is_repeat,
    )
    return to_list_array(np.searchsorted(doc_idx, np.arange(len(texts) + 1)), runs)
