"""Vectorized tokenization and shingling into 64-bit hashes, computed on Arrow byte buffers."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

_SPACE, _WORD, _SYMBOL = range(3)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_TOKEN_BYTES = 32
# Must be odd so that it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Code point ranges of scripts written without spaces: Thai and Lao, Burmese, Khmer, ideographic
# marks, kana and its extensions, Han, and half-width kana.
UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003fffd\uff66-\uff9f"
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length lists: list i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def as_sets(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        values = np.concatenate(
            [self.values[:0], *(np.sort(self[i]) for i in range(len(self)))]
        )
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def spaced_words(texts: pa.Array) -> Ragged:
    """Lowercase each text and hash its whitespace-delimited tokens."""
    encoded = utf8_bytes(pc.utf8_lower(texts))
    return _tokens(encoded, is_non_whitespace(encoded.values))


def bare_words(texts: pa.Array) -> Ragged:
    """Lowercase each text and hash its alphanumeric tokens, ignoring punctuation."""
    encoded = utf8_bytes(pc.utf8_lower(texts))
    return _tokens(encoded, _classify_bytes(encoded.values) == _WORD)


def split_words_or_characters(texts: pa.Array) -> Ragged:
    """Tokenize like `bare_words`, but per character in scripts without spaces, such as Chinese."""
    return bare_words(_pad_unspaced_characters(texts))


def split_spaced_words_or_characters(texts: pa.Array) -> Ragged:
    """Tokenize like `spaced_words`, but per character in scripts without spaces."""
    return spaced_words(_pad_unspaced_characters(texts))


def _pad_unspaced_characters(texts: pa.Array) -> pa.Array:
    # Fast path: these characters take 3+ bytes, and in most texts only punctuation is that wide.
    data = utf8_bytes(texts).values
    if not ((data >= 0xE0) & (data != 0xE2)).any():
        return texts
    return pc.replace_substring_regex(texts, f"[{UNSPACED_SCRIPT_RANGES}]", r" \0 ")


def words_and_symbols(texts: pa.Array) -> Ragged:
    """Hash alphanumeric runs and runs of other non-whitespace characters, preserving case."""
    encoded = utf8_bytes(texts)
    return _tokens(encoded, _classify_bytes(encoded.values))


def hash_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each range words[start:end]."""
    powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(words) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash every window of `width` words, in order. A shorter non-empty text yields one shingle."""
    widths = np.minimum(words.sizes, width)
    counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    text_indices, positions = enumerate_lists(counts)
    starts = words.offsets[text_indices] + positions
    return Ragged(
        hash_runs(words.values, starts, starts + widths[text_indices]),
        sizes_to_offsets(counts),
    )


def minhash_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a permutation of 32-bit hashes for MinHash."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to non-whitespace characters."""
    return _classify_bytes(data) != _SPACE


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    return _WORD if unicodedata.category(character)[0] in "LMN" else _SYMBOL


_BYTE_CLASSES = bytes(
    _classify_character(chr(code)) if code < 128 else _WORD for code in range(256)
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    codes, inverse = np.unique(
        _sliding_uint64(data)[lead_indices] & _LOW_BYTE_MASKS[widths],
        return_inverse=True,
    )
    characters = (code.to_bytes(4, "little").decode()[0] for code in codes.tolist())
    char_classes = np.fromiter(map(_classify_character, characters), np.uint8)[inverse]
    for offset in range(4):
        needs_update = (char_classes != _WORD) & (widths > offset)
        classes[lead_indices[needs_update] + offset] = char_classes[needs_update]
    return classes


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def _tokens(encoded: Ragged, classes: np.ndarray) -> Ragged:
    """Hash each run of same-class bytes as a token, skipping runs of class zero."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[encoded.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]

    windows = _sliding_uint64(encoded.values)
    lengths = ends - starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + np.uint64(_HASH_BASE)
    )
    for offset in range(8, _LONG_TOKEN_BYTES, 8):
        pending = np.flatnonzero(lengths > offset)
        chunks = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
    for index in np.flatnonzero(lengths > _LONG_TOKEN_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            encoded.values[starts[index] : ends[index]]
        )
    return Ragged(
        hashes + lengths.astype(np.uint64), np.searchsorted(starts, encoded.offsets)
    )
