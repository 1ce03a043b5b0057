"""BM25 retrieval (Robertson and Zaragoza, 2009) using token ids as terms.

Term statistics are bounded by the vocabulary size, so they are exact over the whole corpus and
still fit in each task's memory. Token ids also work for scripts that are written without spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from casetally.llm.byte_tokens import decode_token_ids
from casetally.llm.tasks import iter_batch_slices
from casetally.llm.text import Ragged, enumerate_lists, sizes_to_offsets

# Standard defaults: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75
# Terms that occur in at least 1 / _DENSE_SHARE of the documents store postings as a dense row.
_DENSE_SHARE = 32


@dataclass(frozen=True)
class TermStatistics:
    """Inverse document frequency per token id (`rarity`) and the mean document length."""

    rarity: np.ndarray
    mean_length: float


def compute_term_statistics(tokenized_df: DataFrame) -> TermStatistics:
    """Compute each term's IDF and the mean document length from `tokenize_documents` output."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(0, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["ids"]):
                terms, _ = compute_term_frequencies(
                    decode_token_ids(batch["ids"][rows], batch["tokens"][rows])
                )
                prev_freqs = doc_freqs
                doc_freqs = np.bincount(terms.values, minlength=len(doc_freqs))
                doc_freqs[: len(prev_freqs)] += prev_freqs
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    num_docs, mean_length = tokenized_df.agg(count("*"), avg("tokens")).first()
    counts_df = tokenized_df.select("ids", "tokens").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    terms, doc_freqs = map(
        np.asarray, counts_df.groupBy("term").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(terms, doc_freqs)
    return TermStatistics(
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length
    )


def compute_term_frequencies(docs: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each document's sorted distinct terms and their frequencies in that document."""
    term_bits = int(docs.values.max()).bit_length()
    base_keys = (np.arange(len(docs) + 1) << term_bits).astype(
        np.min_scalar_type(len(docs) << term_bits)
    )
    keys, counts = np.unique(
        base_keys[:-1].repeat(docs.sizes) | docs.values, return_counts=True
    )
    return (
        Ragged((keys % 2**term_bits).astype(np.intp), np.searchsorted(keys, base_keys)),
        counts,
    )


class InvertedIndex:
    """One index shard, mapping each term to the documents containing it and their BM25 weights."""

    def __init__(self, docs: Ragged, statistics: TermStatistics):
        self._terms, term_freqs = compute_term_frequencies(docs)
        terms = self._terms.values
        doc_indices = self._terms.owners
        length_norm = 1 - BM25_B + BM25_B * docs.sizes / statistics.mean_length
        saturated_tf = (
            term_freqs
            * (BM25_K1 + 1)
            / (term_freqs + BM25_K1 * length_norm[doc_indices])
        )
        weights = (statistics.rarity[terms] * saturated_tf).astype(np.float32)

        doc_freqs = np.bincount(terms)
        self._is_dense = doc_freqs * _DENSE_SHARE >= len(docs)
        self._rows = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(docs)), np.float32)
        dense_mask = self._is_dense[terms]
        self._dense[self._rows[terms[dense_mask]], doc_indices[dense_mask]] = weights[
            dense_mask
        ]

        postings = np.flatnonzero(~dense_mask)
        postings = postings[np.argsort(terms[postings])]
        self._holders = doc_indices[postings]
        self._weights = weights[postings]
        self._sizes = np.where(self._is_dense, 0, doc_freqs)
        self._starts = sizes_to_offsets(self._sizes)

    def scores(self, query: int) -> np.ndarray:
        """Score every document against the distinct terms of the document at index `query`."""
        terms = self._terms[query]
        term_indices, positions = enumerate_lists(self._sizes[terms])
        postings = self._starts[terms][term_indices] + positions
        sparse_scores = np.bincount(
            self._holders[postings], self._weights[postings], len(self._terms)
        )
        return sparse_scores + self._dense.take(
            self._rows[terms[self._is_dense[terms]]], axis=0
        ).sum(axis=0)
