"""Tests for tokenization and sequence packing: lossless round trips and packing efficiency."""

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casetally.llm.jobs import packed_sequences, resolve_vocabulary_path
from casetally.llm.packing import (
    SwapSearch,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
)
from casetally.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's  ΟΔΟΣ é ́x y\x1c\x0bz 12,5€ 中文 \N{BEER MUG}",
    "a<|endoftext|>b <|startoftext|>",
    "w" * 500,
]


def assert_contiguous(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length or 0))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(sequences)


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed.

    A piece longer than `capacity - threshold` cannot share a bin with a piece of length
    `threshold` or more.
    """
    return max(
        sum(length > capacity - threshold for length in lengths)
        + math.ceil(
            sum(
                length
                for length in lengths
                if threshold <= length <= capacity - threshold
            )
            / capacity
        )
        for threshold in range(capacity // 2 + 1)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = Encoder(tokenizer, remembered_words=20)
    assert encoder.works_by_word == by_word
    for texts in (
        EDGE_CASE_TEXTS,
        [prose(50, 1), *EDGE_CASE_TEXTS],
        [prose(60, 1)],
        [None],
    ):
        actual = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [actual[index].tolist() for index in range(len(texts))] == expected


def test_swap_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, SwapSearch(initial_bins, 10).run())) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_swap_search_preserves_pieces_and_reaches_local_optimum(seed):
    lengths = random.Random(seed).choices(range(200, 460), k=200)
    initial_bins = best_fit_decreasing(lengths, 1000)
    bins = SwapSearch(initial_bins, 1000).run()
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert max(map(sum, bins)) <= 1000
    assert len(bins) < len(initial_bins)
    improving_swaps = [
        (outgoing, incoming)
        for target_bin, source_bin in permutations(
            (contents for contents in bins if sum(contents) < 1000), 2
        )
        for num_outgoing, num_incoming in ((0, 1), (1, 1), (2, 1), (1, 2))
        for outgoing in combinations(target_bin, num_outgoing)
        for incoming in combinations(source_bin, num_incoming)
        if max(sum(target_bin), sum(source_bin))
        < sum(target_bin) + sum(incoming) - sum(outgoing)
        <= 1000
    ]
    assert not improving_swaps or (len(bins) - 1) * 1000 < sum(lengths)


@pytest.mark.parametrize(("batch_pieces", "spare"), [(1000, 0), (100, 1)])
def test_packed_sequences_round_trip_every_document(large_spark, batch_pieces, spare):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(5000, 1), "a " * 63, "a " * 64]),
        (None, "no id"),
    ]
    rows += [(100 + index, prose(index % 17, index)) for index in range(150)] + rows[
        3:4
    ]
    docs_df = with_conflicting_columns(
        documents(large_spark, rows), "piece", "length", "ids"
    )
    tokenized_df = tokenize_into_pieces(docs_df, resolve_vocabulary_path(), 64)
    packed_df = pack_pieces(tokenized_df, 64, batch_pieces=batch_pieces)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    def read_token_ids(piece) -> list[int]:
        return np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        ).tolist()

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (piece.doc_id, piece.piece, piece.start, read_token_ids(piece))
        for piece in pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    lower_bound = bin_count_lower_bound([piece.length for piece in pieces], 64)
    assert assert_contiguous(pieces, 64) <= lower_bound + spare


def test_packing_preserves_extra_columns_and_handles_ties_and_null_lengths(spark):
    rows = [(1, 0, 5), (1, 0, 5), (2, None, 5), (None, 0, 5), (3, 0, None)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "batch"), 10
    ).collect()
    assert_conflicting_columns_preserved(packed_rows)
    assert (len(packed_rows), assert_contiguous(packed_rows, 10)) == (5, 2)
    with pytest.raises(ValueError, match="between 0 and 4"):
        pack_pieces(pieces_df, 4)


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, {}), resolve_vocabulary_path())
    ).isEmpty()


def test_shared_dataset_packs_within_one_sequence_of_lower_bound(spark):
    pieces = packed_sequences(spark, get_data_dir("sf0.001")).collect()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in read_shared_table("documents", "sf0.001")
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][:2048].tobytes()
        )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert (
        assert_contiguous(pieces, 2048) < sum(map(len, ids_by_doc.values())) / 2048 + 2
    )
