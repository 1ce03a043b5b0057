"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs reference."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import lsh_forest
from casetally.llm.jobs import near_duplicate_classes
from casetally.llm.links import compare_in_tiles
from casetally.llm.lsh_forest import (
    MAX_DEPTH,
    choose_depths,
    drop_near_duplicates,
    cluster_by_jaccard,
    near_consensus,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    reference_connected_components,
    documents,
    random_han_text,
    prose,
    read_shared_table,
    shingle_set,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, get_data_dir


def reference_duplicate_clusters(
    texts: dict[int, str], threshold: float = 0.8
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text.lower().split()) for doc_id, text in texts.items()
    }
    pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    )
    components = reference_connected_components(texts, pairs)
    return [
        (doc_id, cluster_id, degree, doc_id == cluster_id)
        for doc_id, (degree, cluster_id) in components.items()
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_reference_with_skew_transitive_chain_and_boilerplate(
    large_spark, threshold
):
    rng = random.Random(1)
    base = words(120, 1)
    chain_words = words(400, 2)

    def make_near_duplicate(variant: int) -> str:
        edit_positions = rng.sample(range(len(base)), rng.randint(1, 3))
        return " ".join(
            f"x{variant}" if i in edit_positions else word
            for i, word in enumerate(base)
        )

    texts = [" ".join(base)] * 100 + [
        make_near_duplicate(variant) for variant in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{prose(60, 3)} {prose(20, 100 + variant)}" for variant in range(60)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    actual = cluster_by_jaccard(
        documents(large_spark, texts), threshold, slice_shingles=5000
    )
    assert_rows_equal(actual, reference_duplicate_clusters(texts, threshold))


@pytest.mark.parametrize("loose", [0, 6])
def test_links_dense_cluster_exactly_without_pairwise_comparison(
    spark, monkeypatch, loose
):
    tile_row_counts = []

    def spy_compare_in_tiles(tiles, compare):
        tile_row_counts.append(tiles.count())
        return compare_in_tiles(tiles, compare)

    monkeypatch.setattr(lsh_forest, "compare_in_tiles", spy_compare_in_tiles)
    base = words(150, 1)
    texts = [[*base[: n % 150], f"x{n}", *base[n % 150 + 1 :]] for n in range(600)]
    # These texts are similar to some members of the cluster, but not all.
    texts += [base[: 122 + n] for n in range(loose)]
    texts = dict(enumerate(map(" ".join, texts + texts[:20])))
    actual = cluster_by_jaccard(documents(spark, texts), slice_shingles=5000)
    assert_rows_equal(actual, reference_duplicate_clusters(texts))
    # The cluster spans 31 slices, so pairwise comparison would replicate each text to 31 tiles.
    assert sum(tile_row_counts) < 3 * len(texts)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 29), max_size=4), st.booleans()), min_size=2
    ),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_texts_near_consensus_are_pairwise_similar_for_any_sample(variants, threshold):
    token_sets = [set(range(20)) ^ toggled_tokens for toggled_tokens, _ in variants]
    table = pa.table({"text": [" ".join(map(str, tokens)) for tokens in token_sets]})
    core_mask = near_consensus(
        table, np.array([is_sampled for _, is_sampled in variants]), 1, threshold
    )
    for a, b in combinations(np.flatnonzero(core_mask), 2):
        assert (
            len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
            >= threshold
        )


def test_shortens_prefixes_to_meet_recall_except_in_dense_subtrees():
    candidate_counts = {(0, depth): 10**6 for depth in range(MAX_DEPTH)}
    depths = choose_depths(candidate_counts, 0.8, 0.9999, 32)
    assert depths[0] == MAX_DEPTH
    assert 0.00008 < math.prod(1 - 0.8**depth for depth in depths) <= 0.0001
    assert choose_depths({}, 1.0, 0.9999, 4) == [MAX_DEPTH] * 4
    with pytest.raises(ValueError, match="recall"):
        choose_depths({}, 0.1, 0.9999, 4)


def test_handles_edge_case_rows(spark):
    long_text = prose(300_000, 1)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, " "),
        (6, "Two words"),
        (7, "two\nWORDS"),
    ]
    rows += [
        (8, "Again"),
        (8, "Again"),
        (None, "Again"),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    rows.append((11, f"{long_text[:50_000]} {prose(100_000, 2)}"))
    docs = with_conflicting_columns(documents(spark, rows), "kept", "class_id")
    assert_rows_equal(
        cluster_by_jaccard(docs).drop("kept"),
        [(1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 3, 1), (5, 5, 0), (6, 6, 1), (7, 6, 1)]
        + [(8, 8, 1), (8, 8, 1), (9, 9, 1), (10, 9, 1), (11, 11, 0), (None, None, 0)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 5, 6, 8, None, 9, 11)],
    )
    assert_conflicting_columns_preserved(deduplicated.collect())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, {})).isEmpty()


def test_matches_reference_on_shared_dataset(spark):
    texts = {row["doc_id"]: row["text"] for row in read_shared_table("documents")}
    assert_rows_equal(
        near_duplicate_classes(spark, get_data_dir("sf0.01")),
        reference_duplicate_clusters(texts),
    )


def test_clusters_near_duplicates_in_text_without_spaces(spark):
    text = random_han_text(1000, 1)
    docs = documents(spark, {1: text, 2: f"{text[:500]}的{text[501:]}", 3: text[:500]})
    assert_rows_equal(
        cluster_by_jaccard(docs), [(1, 1, 1, True), (2, 1, 1, False), (3, 3, 0, True)]
    )
