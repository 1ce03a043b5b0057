"""Deduplication of text by sliding sentence windows, and of long passages by word-level matching."""

import re
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct

from casetally.functions.columns import quoted
from casetally.llm.passages import find_repeated_passages
from casetally.llm.repeats import find_repeated_runs
from casetally.llm.tasks import to_list_array, to_struct_array, make_text_udf
from casetally.llm.text import (
    UNSPACED_SCRIPT_RANGES,
    Ragged,
    sizes_to_offsets,
    hash_runs,
    split_spaced_words_or_characters,
)

# A sentence ends at the next line break, terminal punctuation followed by whitespace, or CJK
# terminal punctuation. Trailing whitespace is included in the match.
_SENTENCE_PATTERN = re.compile(
    r"""(?=.) \s*+
        (?: [^.!?\n。！？]++ | [.!?]++ (?! ["'”’»)\]]*+ \s ) )*+
        (?: [.!?。！？]++ ["'”’»)\]]*+ )? \s*+""",
    re.VERBOSE | re.DOTALL,
)
_WORD_PATTERN = re.compile(rf"\s*+(?:[^\s{UNSPACED_SCRIPT_RANGES}]++|\S)\s*+")
# Sentences longer than RUN_ON_WORDS words are split into clauses of at most CLAUSE_WORDS words.
RUN_ON_WORDS = 50
CLAUSE_WORDS = 12


def split_sentences(text: str | None) -> list[str]:
    """Split text into sentences, and run-ons into clauses. Concatenating them restores the text."""
    sentences = []
    for sentence in _SENTENCE_PATTERN.findall(text or ""):
        if len(sentence) > 2 * RUN_ON_WORDS and len(sentence.split()) > RUN_ON_WORDS:
            sentences += _split_clauses(sentence)
        else:
            sentences.append(sentence)
    return sentences


def _split_clauses(sentence: str) -> list[str]:
    """Split unpunctuated text, such as a transcript, at content-defined boundaries.

    As in winnowing (Schleimer, Wilkerson and Aiken, 2003), the word with the minimum hash in each
    window of CLAUSE_WORDS words ends a clause, so repeated word sequences are split consistently.
    """
    words = _WORD_PATTERN.findall(sentence)
    hashes = np.array([crc32(word.strip().lower().encode()) for word in words])
    min_offsets = sliding_window_view(hashes, CLAUSE_WORDS).argmin(axis=1).tolist()
    boundaries = {
        0,
        len(words),
        *(start + offset + 1 for start, offset in enumerate(min_offsets)),
    }
    return ["".join(words[start:end]) for start, end in pairwise(sorted(boundaries))]


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as at least `sentences` consecutive sentences with at least `min_words` words.

    The word minimum keeps "Yes. No. Maybe." from counting as a duplicate. Fewer sentences qualify
    if they have `enough_words` words, so that a passage of two long sentences isn't missed. Each
    sentence yields the shortest valid span that starts with it and the shortest that ends with it.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and 1 <= min_words <= enough_words"
            )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans as structs of `hash`, `start`, `end` and `recurs`.

        `start` and `end` are sentence indices. `recurs` flags a span that already occurred in the
        same text.
        """
        doc_sentences = [split_sentences(text) for text in texts.to_pylist()]
        words = split_spaced_words_or_characters(
            pa.array(doc_sentences, pa.list_(pa.large_string())).flatten()
        )
        docs = Ragged(
            np.arange(len(words)), sizes_to_offsets(list(map(len, doc_sentences)))
        )
        doc_indices, starts, ends = self._runs(docs, words.offsets)
        hashes = hash_runs(words.values, words.offsets[starts], words.offsets[ends])

        order = np.argsort(hashes, kind="stable")
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
            np.diff(doc_indices[order]) == 0
        )
        span_structs = to_struct_array(
            hash=hashes.view(np.int64),
            start=(starts - docs.offsets[doc_indices]).astype(np.int32),
            end=(ends - docs.offsets[doc_indices]).astype(np.int32),
            recurs=is_duplicate,
        )
        return to_list_array(
            np.searchsorted(doc_indices, np.arange(len(docs) + 1)), span_structs
        )

    def _runs(self, docs: Ragged, word_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each span's document index and start and end sentence, in document order."""
        sentence_starts = docs.values
        ends = docs.values + 1
        doc_indices = docs.owners
        thresholds = np.array([[self.min_words], [self.enough_words]])
        min_bound, enough_bound = np.searchsorted(
            word_offsets, word_offsets[sentence_starts] + thresholds
        )
        forward_ends = np.clip(
            sentence_starts + self.sentences, min_bound, enough_bound
        )
        min_bound, enough_bound = (
            np.searchsorted(word_offsets, word_offsets[ends] - thresholds, "right") - 1
        )
        backward_starts = np.clip(ends - self.sentences, enough_bound, min_bound)
        packed_spans = np.concatenate(
            [
                (sentence_starts << 32 | forward_ends)[
                    forward_ends <= docs.offsets[doc_indices + 1]
                ],
                (backward_starts << 32 | ends)[
                    backward_starts >= docs.offsets[doc_indices]
                ],
            ]
        )
        packed_spans.sort()
        starts, ends = np.divmod(
            packed_spans[np.diff(packed_spans, prepend=-1) > 0], 2**32
        )
        return doc_indices[starts], starts, ends


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each `text` the sentences of every span that occurred earlier in `docs`.

    Duplicate passages of at least MIN_PASSAGE_WORDS words are also removed, even if they start or
    end mid-sentence. A sentence counts as removed only when all of it is removed.

    "Earlier" means in a document with a smaller `doc_id`, or earlier in the same document. Spans
    and passages are compared by a 64-bit hash of their words, ignoring case and whitespace. In
    scripts without spaces, such as Chinese, each character is a word. Remaining text is unchanged.

    Returns every row, with `text` replaced and `removed_sentences` and `removed_chars` added or
    overwritten. Other columns are preserved. Null and empty texts are unchanged. Duplicate rows are
    treated as one document and get the same result. Each id should identify a single text; rows
    with a null id pass through and are excluded from matching. Empty input gives empty output. Each
    text is processed in a single task, with time and memory linear in its length.
    """
    reserved_columns = ("doc_id", "text", "removed_sentences", "removed_chars")
    extra_columns = (
        name for name in docs.columns if name.lower() not in reserved_columns
    )
    aliases = {f"other_{index}": name for index, name in enumerate(extra_columns)}
    aliased_df = docs.select(
        "doc_id", "text", *(quoted(aliases[alias]).alias(alias) for alias in aliases)
    )
    # All four consumers of the texts read the same columns, so Spark reuses a single shuffle.
    texts_df = aliased_df.filter(col("doc_id").isNotNull()).repartition("doc_id")
    cuts_df = (
        find_repeated_runs(texts_df, lambda batch: rule.spans(batch["text"]))
        .withColumn("in_words", lit(False))
        .union(find_repeated_passages(texts_df).withColumn("in_words", lit(True)))
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("in_words", "start", "end"))).alias("cuts"))
    )
    joined_df = texts_df.join(cuts_df.hint("merge"), "doc_id", "left").unionByName(
        aliased_df.filter(col("doc_id").isNull()), allowMissingColumns=True
    )
    apply_cuts_udf = make_text_udf(
        docs.sparkSession,
        _apply_cuts,
        "text string, removed_sentences long, removed_chars long",
    )
    result_df = joined_df.withColumn("cut", apply_cuts_udf("text", "cuts")).select(
        "doc_id", *aliases, "cut.*"
    )
    return result_df.toDF("doc_id", *aliases.values(), *reserved_columns[1:])


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    removed_sentences, removed_chars = np.zeros((2, len(texts)), np.int64)
    cleaned_texts = []
    for row in np.flatnonzero(cuts.is_valid()):
        text = texts[row].as_py() or ""
        in_words, *bounds = map(np.asarray, cuts[row].values.flatten())
        sentence_offsets = sizes_to_offsets(list(map(len, split_sentences(text))))
        word_offsets = sizes_to_offsets(
            list(map(len, _WORD_PATTERN.findall(text))) if in_words.any() else []
        )
        starts, ends = np.sort(
            np.where(
                in_words,
                word_offsets.take(bounds, mode="clip"),
                sentence_offsets.take(bounds, mode="clip"),
            )
        )
        gaps = np.column_stack([np.append(0, ends), np.append(starts, len(text))])
        retained_ranges = gaps[gaps[:, 0] < gaps[:, 1]]
        cleaned_text = "".join(
            text[start:end] for start, end in retained_ranges.tolist()
        )
        cleaned_texts.append(cleaned_text if texts[row].is_valid else None)
        num_started = np.searchsorted(retained_ranges[:, 0], sentence_offsets[1:])
        num_ended = np.searchsorted(
            retained_ranges[:, 1], sentence_offsets[:-1], "right"
        )
        removed_sentences[row] = np.count_nonzero(num_started == num_ended)
        removed_chars[row] = len(text) - len(cleaned_text)
    return to_struct_array(
        text=pc.replace_with_mask(
            texts, cuts.is_valid(), pa.array(cleaned_texts, texts.type)
        ),
        removed_sentences=removed_sentences,
        removed_chars=removed_chars,
    )
