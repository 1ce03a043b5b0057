"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from casetally.llm.tasks import to_list_array, iter_batch_slices, ship_package
from casetally.llm.text import Ragged, enumerate_lists, sizes_to_offsets

# Approximate number of words whose token ids are cached per Python worker.
MAX_CACHED_WORDS = 1_000_000
_BATCH_BYTES = 3 * 2**20
_WORD_BATCH_SIZE = 2**10


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split into pieces of at most `max_tokens` ids.

    Each output row has `doc_id`, `piece` (zero-based index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32). A null or empty text yields one piece
    containing only `end_id`. Rows are processed independently, even if `doc_id` is null or
    duplicated. Other columns are ignored. Time and memory are linear in the text length, and an
    empty input yields no rows.

    `tokenizer_file` is a vocabulary in the `tokenizers` JSON format. Its path must be readable
    from all executors.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(tokenizer_file)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                tokens = encoder.encode(batch["text"][row_slice])
                ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                doc_indices, piece_indices = enumerate_lists(
                    tokens.sizes // max_tokens + 1
                )
                starts = piece_indices * max_tokens
                lengths = np.minimum(tokens.sizes[doc_indices] + 1 - starts, max_tokens)
                byte_offsets = pa.py_buffer(
                    (4 * sizes_to_offsets(lengths)).astype(np.int32)
                )
                packed_ids = pa.Array.from_buffers(
                    pa.binary(),
                    len(doc_indices),
                    [None, byte_offsets, pa.py_buffer(ids)],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": starts,
                        "length": lengths,
                        "ids": packed_ids,
                    }
                )

    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = MAX_CACHED_WORDS):
        self._tokenizer = tokenizer
        self._remembered_words = remembered_words
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = " It's  one\tprobe,\n\nof 12 words . "
        per_word_ids = self._encode_words(probe.split()).flatten().to_pylist()
        self.works_by_word = (
            per_word_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without special tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.works_by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], self._ids.type)
            return Ragged(
                ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return Ragged(ids.values.to_numpy(), offsets.astype(np.int64))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._remembered_words:
            # Evict the newest entries: the words seen first tend to be the most frequent.
            keep_count = self._remembered_words * 3 // 4
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        # Build the hash table on the input words, since they are far fewer than the cached words.
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded_batches = (
            self._encode_words(new_words.slice(start, _WORD_BATCH_SIZE).to_pylist())
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(offsets, np.array(encoding.ids, np.uint32))


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> Encoder:
    return Encoder(Tokenizer.from_file(tokenizer_file))
