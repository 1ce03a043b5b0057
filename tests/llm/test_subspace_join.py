"""Tests for the cosine similarity join against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from casetally.llm.jobs import embedding_components
from casetally.llm.subspace_join import cluster_by_cosine
from tests.llm.corpus import (
    reference_connected_components,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def reference_components(vectors: np.ndarray, threshold: float = 0.9) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    components = reference_connected_components(range(len(vectors)), pairs)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in components.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "options"),
    [
        (64, {"cell_rows": 100, "slice_components": 64 * 100}),
        (7, {"cell_rows": 8, "block_width": 2}),
    ],
)
def test_no_missing_or_duplicate_pairs_near_threshold(large_spark, dimensions, options):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(120, dimensions))
    # A third of the vectors cluster around one centroid, with similarities on both sides of 0.9.
    assignments = np.concatenate([np.zeros(200, int), rng.integers(120, size=360)])
    vectors = centroids[assignments] + rng.normal(0, 0.33, (560, dimensions))
    vectors = np.vstack([vectors, vectors[[5] * 30], 1000 * vectors[-10:]])
    actual = cluster_by_cosine(
        make_embeddings_df(large_spark, enumerate(vectors.tolist())), **options
    )
    assert_rows_equal(actual, reference_components(vectors))


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [2.0],
        [3.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *enumerate(valid_vectors, 20),
        *[(30, [0.0, 1.0])] * 2,
        (None, [1.0]),
    ]
    actual = cluster_by_cosine(
        with_conflicting_columns(make_embeddings_df(spark, rows), "block", "n_links")
    )
    assert_rows_equal(
        actual.drop("kept"),
        [(vec_id, 0, vec_id) for vec_id in (*range(12), 23, 24, None)]
        + [
            (20, 2, 20),
            (21, 2, 20),
            (22, 2, 20),
            (25, 1, 25),
            (26, 1, 25),
            (30, 1, 30),
            (30, 1, 30),
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000001])]
    actual = cluster_by_cosine(make_embeddings_df(spark, rows), 0.8)
    assert_rows_equal(actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_components(spark):
    assert cluster_by_cosine(make_embeddings_df(spark, [])).isEmpty()


def test_shared_embeddings_match_reference(spark):
    rows = sorted(read_shared_table("embeddings"), key=lambda row: row["vec_id"])
    expected = reference_components(np.array([row["embedding"] for row in rows]))
    assert_rows_equal(embedding_components(spark, get_data_dir("sf0.01")), expected)
