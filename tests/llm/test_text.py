"""Tests for token and shingle hashing against Python string operations."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm.tasks import iter_batch_slices
from casetally.llm.text import (
    Ragged,
    bare_words,
    shingles,
    spaced_words,
    words_and_symbols,
)
from tests.llm.corpus import shingle_set

FRAGMENTS = [*"aAb1 \n.!éÉ中“\0 \N{BEER MUG}", "abcdefgh", "x" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


def assert_hashes_one_to_one(hashes: Ragged, expected: list[list]):
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.values.tolist(), sum(expected, []), strict=True))
    assert (
        len(pairs)
        == len({token_hash for token_hash, _ in pairs})
        == len({token for _, token in pairs})
    )


@pytest.mark.parametrize(
    ("split", "plainly"),
    [
        (spaced_words, lambda text: text.lower().split()),
        (bare_words, lambda text: regex.findall(r"\w+", text.lower())),
        (words_and_symbols, lambda text: regex.findall(r"\w+|[^\w\s]+", text)),
    ],
)
@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_tokens_map_one_to_one_to_hashes(split, plainly, texts):
    sliced = pa.array(["not this", *texts], pa.string())[1:]
    assert_hashes_one_to_one(split(sliced), [plainly(text or "") for text in texts])


def test_shingles_respect_text_boundaries_and_ignore_position():
    texts = ["a b c a b c a", "", "a b", "x a b c", "b a"]
    actual = shingles(spaced_words(pa.array(texts)), 3)
    expected = [["abc", "bca", "cab", "abc", "bca"], [], ["ab"], ["xab", "abc"], ["ba"]]
    assert_hashes_one_to_one(actual, expected)
    assert actual.as_sets().sizes.tolist() == [
        len(shingle_set(text.split(), 3)) for text in texts
    ]


def test_batch_slices_cover_all_rows_and_split_after_size_limit():
    texts = pa.array(["1234", None, "1234", "x" * 100, "1", "1"])
    assert list(iter_batch_slices(texts, 10)) == [slice(0, 4), slice(4, 6)]
