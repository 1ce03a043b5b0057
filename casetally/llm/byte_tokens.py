"""Tokenize whole documents into packed token ids, with a fast path for byte-level tokenizers."""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from casetally.llm.tasks import iter_batch_slices, ship_package
from casetally.llm.text import Ragged, is_non_whitespace, sizes_to_offsets, utf8_bytes
from casetally.llm.tokenizing import Encoder

# The word cache is cleared above this size, e.g. for scripts where a whole line is one word.
MAX_CACHE_BYTES = 32 * 2**20
_BATCH_BYTES = 4 * 2**20
# Latin, Greek and Cyrillic words, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
_PUNCTUATION_BYTES = b".,"


def tokenize_documents(
    docs_df: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each document into `doc_id`, `tokens` (the token count) and binary `ids`.

    `ids` holds the token ids of the whole `text` (none if it is null), followed by `end_id`. Each
    id takes two bytes if the vocabulary allows, otherwise four. Read them with `decode_token_ids`.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocab_size = _load_encoder(tokenizer_file)
        id_dtype = "<u2" if max(vocab_size, end_id + 1) <= 2**16 else "<u4"
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _BATCH_BYTES):
                encoded = encoder.encode(batch["text"][rows])
                ids = np.insert(
                    encoded.values.astype(id_dtype), encoded.offsets[1:], end_id
                )
                sizes = encoded.sizes + 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "tokens": sizes,
                        "ids": to_binary_array(ids, sizes),
                    }
                )

    ship_package(docs_df.sparkSession)
    schema = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, tokens long, ids binary"
    return docs_df.select("doc_id", "text").mapInArrow(tokenize, schema)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, of lengths `sizes`, into an Arrow array of raw bytes."""
    offsets_buffer = pa.py_buffer(
        (values.itemsize * sizes_to_offsets(sizes)).astype(np.int32)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets_buffer, pa.py_buffer(values)]
    )


def decode_token_ids(ids: pa.Array, token_counts: pa.Array) -> Ragged:
    """Decode the binary token ids from one or more rows of `tokenize_documents` output."""
    ids = ids.cast(pa.large_binary())
    offsets = sizes_to_offsets(token_counts.to_numpy())
    _, offsets_buffer, data = ids.buffers()
    start, end = np.frombuffer(offsets_buffer, np.int64, len(ids) + 1, 8 * ids.offset)[
        [0, -1]
    ]
    return Ragged(
        np.frombuffer(data[start:end], f"<u{(end - start) // offsets[-1]}"), offsets
    )


class ByteLevelEncoder(Encoder):
    """Encoder that caches token ids per word for byte-level vocabularies, which keep whitespace.

    A byte-level token never crosses from non-whitespace to whitespace, or from a letter to a
    period or comma. Text can therefore be split at those boundaries and encoded piece by piece.
    """

    def __init__(self, tokenizer: Tokenizer):
        # The vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
        alphabet = set(map(ord, ByteLevel.alphabet()))
        unprintable = (byte for byte in range(256) if byte not in alphabet)
        self._spelling = {
            byte: code_point for code_point, byte in enumerate(unprintable, 256)
        }
        super().__init__(tokenizer)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer uses only standard byte-level pre-tokenization."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not model.get("dropout")
            and all(
                re.fullmatch(r"<[\w|/]+>", token.content)
                and not (token.lstrip or token.rstrip or token.single_word)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, without adding special tokens."""
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        text_bytes = utf8_bytes(texts)
        data = text_bytes.values
        non_whitespace = is_non_whitespace(text_bytes.values)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_whitespace[:-1] > non_whitespace[1:]
        for punct_byte in _PUNCTUATION_BYTES:
            prev_pos = np.flatnonzero(data[1:] == punct_byte)
            is_boundary[prev_pos + 1] = (data[prev_pos] >= ord("a")) & (
                data[prev_pos] <= ord("z")
            )
        is_boundary[text_bytes.offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_bytes.offsets)
        ]
        return Ragged(ids.values.to_numpy(), offsets.astype(np.int64))

    def _encode_words(self, words: list[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if not _PLAIN_WORD.fullmatch(word):
                return self._tokenizer.encode(word, add_special_tokens=False).ids
            byte_level_word = word.encode().decode("latin-1").translate(self._spelling)
            return [token.id for token in tokenize(byte_level_word)]

        return pa.array(list(map(encode_word, words)), self._ids.type)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> tuple[Encoder, int]:
    """Return the fastest encoder that exactly matches the tokenizer, and the vocabulary size."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder_cls = ByteLevelEncoder if ByteLevelEncoder.suits(tokenizer) else Encoder
    return encoder_cls(tokenizer), max(tokenizer.get_vocab().values()) + 1
