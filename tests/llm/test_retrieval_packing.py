"""Tests for retrieval packing, checked against the base tokenizer and a pure-Python BM25."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casetally.llm.byte_tokens import ByteLevelEncoder
from casetally.llm.jobs import (
    BYTE_VOCABULARY_FILE,
    WORD_VOCABULARY_FILE,
    related_sequences,
    resolve_vocabulary_path,
)
from casetally.llm.packing import assemble_sequences
from casetally.llm.retrieval_packing import pack_by_retrieval
from tests.llm.corpus import (
    documents,
    prose,
    read_shared_table,
    with_conflicting_columns,
    words,
)
from tests.support import get_data_dir

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!1²×é́жλ中🍺",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str = BYTE_VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name=name))


def encode_text(
    text: str | None, name: str = BYTE_VOCABULARY_FILE, end_id: int = 1
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def collect_packed_pieces(docs_df, capacity: int, **options) -> list:
    pieces_df = pack_by_retrieval(
        docs_df, resolve_vocabulary_path(name=BYTE_VOCABULARY_FILE), capacity, **options
    )
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def reference_chain(docs: dict[int, list[int]], capacity: int) -> list[tuple]:
    doc_freqs = Counter(term for ids in docs.values() for term in set(ids))
    avg_doc_length = sum(map(len, docs.values())) / len(docs)

    def bm25_score(seed_id: int, doc_id: int) -> float:
        term_freqs = Counter(docs[doc_id])
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[doc_id]) / avg_doc_length)
        return sum(
            math.log(1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (2.2 * term_freqs[term] / (term_freqs[term] + length_norm))
            for term in set(docs[seed_id])
        )

    chain = []
    remaining_ids = sorted(docs)
    packed_tokens = 0
    while remaining_ids:
        if packed_tokens % capacity:
            seed_id, end = chain[-1][0], packed_tokens + -packed_tokens % capacity
            ranked = [
                (doc_id, seed_id, bm25_score(seed_id, doc_id))
                for doc_id in remaining_ids
            ]
            ranked.sort(key=lambda entry: -entry[2])
        else:
            ranked = [(remaining_ids[0], None, None)]
            end = packed_tokens + 1
        for entry in ranked:
            if packed_tokens < end:
                chain.append(entry)
                remaining_ids.remove(entry[0])
                packed_tokens += len(docs[entry[0]])
    return chain


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = ByteLevelEncoder(tokenizer()).encode(pa.array(texts, pa.string()))
    assert [actual[row].tolist() for row in range(len(texts))] == [
        encode_text(t)[:-1] for t in texts
    ]


@pytest.mark.parametrize("capacity", [7, 200])
def test_packing_order_matches_reference_bm25(spark, capacity):
    rng, vocabulary = random.Random(1), words(400, 1)
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randint(8, 60)))
        for doc_id in range(90)
    }
    chain = reference_chain(
        {doc_id: encode_text(text) for doc_id, text in texts.items()}, capacity
    )
    first_pieces = [
        piece
        for piece in collect_packed_pieces(documents(spark, texts), capacity)
        if piece.start == 0
    ]
    assert [(piece.doc_id, piece.seed_id) for piece in first_pieces] == [
        entry[:2] for entry in chain
    ]
    assert [piece.relevance for piece in first_pieces] == pytest.approx(
        [e[2] for e in chain], abs=1e-3
    )


def test_sharding_colocates_topics_and_splits_skewed_topic(large_spark):
    rng = random.Random(2)
    topics = [words(25, seed) for seed in range(20)]
    texts = {
        doc_id: " ".join(rng.choices(topics[doc_id % 20], k=70))
        for doc_id in range(600)
    }
    texts |= dict.fromkeys(range(600, 900), prose(70, 99))
    pieces = collect_packed_pieces(
        documents(large_spark, texts), 1024, shard_tokens=16_000
    )
    shard_sizes = Counter()
    for piece in pieces:
        shard_sizes[piece.sequence_id >> 32] += piece.length
    assert len(shard_sizes) > 10
    assert max(shard_sizes.values()) < 24_000
    assert sum(length < 1024 for length in get_sequence_lengths(pieces)) <= len(
        shard_sizes
    )
    seed_by_doc = {
        piece.doc_id: piece.seed_id for piece in pieces if piece.seed_id is not None
    }
    assert (
        np.mean(
            [
                doc_id % 20 == seed_id % 20
                for doc_id, seed_id in seed_by_doc.items()
                if doc_id < 600
            ]
        )
        > 0.85
    )


def test_output_is_independent_of_input_partitioning(large_spark):
    texts = {
        doc_id: prose(60, doc_id % 40 if doc_id < 120 else 99) for doc_id in range(200)
    }
    docs_df = documents(large_spark, texts)
    input_dfs = docs_df.coalesce(1), docs_df.repartition(
        5, "doc_id"
    ).sortWithinPartitions("text")
    first, second = (
        collect_packed_pieces(df, 512, shard_tokens=4000) for df in input_dfs
    )
    assert len({piece.sequence_id >> 32 for piece in first if piece.doc_id >= 120}) > 2
    assert first == second


def test_rows_with_skewed_id_are_distributed_across_shards(large_spark):
    docs_df = documents(
        large_spark, [(7, prose(60, 1))] * 150 + [(None, prose(60, 2))] * 150
    )
    first_pieces = [
        piece
        for piece in collect_packed_pieces(docs_df, 512, shard_tokens=4000)
        if piece.start == 0
    ]
    assert Counter(piece.doc_id for piece in first_pieces) == {7: 150, None: 150}
    assert max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 40


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "No id"),
        (3, "Twice"),
        (3, "Twice"),
        (4, prose(100_000, 1)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "shard", "topic", "ids", "tokens"
    )
    pieces = collect_packed_pieces(docs_df, 2048)
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    starts = accumulate((piece.length for piece in pieces), initial=0)
    actual = [
        (piece.doc_id, tuple(token_ids[start : start + piece.doc_tokens]))
        for piece, start in zip(pieces, starts, strict=False)
        if piece.start == 0
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(encode_text(text))) for doc_id, text in rows
    )
    assert len(get_sequence_lengths(pieces)) == math.ceil(len(token_ids) / 2048)
    assert collect_packed_pieces(documents(spark, {}), 2048) == []


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    pieces = collect_packed_pieces(
        documents(spark, dict.fromkeys([5, 3, 9, 1], "The same text")), 2048
    )
    assert [(piece.doc_id, piece.seed_id) for piece in pieces] == [
        (1, None),
        (3, 1),
        (5, 1),
        (9, 1),
    ]


def test_supports_alternate_vocabulary_and_token_ids_above_uint16(spark):
    docs_df = documents(spark, {1: "One text,  in Words."})
    pieces_df = pack_by_retrieval(
        docs_df, resolve_vocabulary_path(name=WORD_VOCABULARY_FILE), end_id=70_000
    )
    (sequence,) = assemble_sequences(pieces_df).collect()
    expected = encode_text("One text,  in Words.", WORD_VOCABULARY_FILE, 70_000)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_shared_dataset_packs_losslessly_into_full_sequences(spark):
    pieces = related_sequences(spark, get_data_dir("sf0.01")).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_shared_table("documents"):
        ids = np.array(encode_text(doc["text"]), "<u4")
        covered_tokens = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert (piece.start, piece.doc_tokens) == (covered_tokens, len(ids))
            covered_tokens += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : covered_tokens])
        assert covered_tokens == len(ids)
    assert sorted(get_sequence_lengths(pieces))[1:] == [2048] * (
        len(get_sequence_lengths(pieces)) - 1
    )
