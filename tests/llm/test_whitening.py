"""Tests for spectrum slicing and whitening against a full eigendecomposition."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm.jobs import whitened_embeddings
from casetally.llm.spectrum import InertiaCounter, compute_leading_eigenpairs
from casetally.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir

SPECTRA = {
    "spread": [9, 7, 4, 2, 1, 0.5],
    "tied": [5, 5, 5, 2, 2, 2],
    "all alike": [3] * 40,
    "clustered": [1 + 3e-9, 1 + 2e-9, 1 + 1e-13, 1, 1 - 1e-15, 0.2],
    "graded": [1e9, 1e6, 1e3, 1, 0.5, 0],
    "crowded": list(np.linspace(1.01, 1, 64)),
    "flat": [4, 1, 0, 0, 0],
    "single": [2],
}


def make_matrix_with_spectrum(eigenvalues: list[float], seed: int | None) -> np.ndarray:
    if seed is None:
        return np.diag(np.array(eigenvalues, float))
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )
    return basis * eigenvalues @ basis.T


def make_embeddings_df(spark, vectors, element_type: str = "double"):
    rows = list(enumerate(vectors))
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_inertia_counts_eigenvalues_above_shift(seed):
    inertia = InertiaCounter(make_matrix_with_spectrum([5, 5, 3, 1, -2], seed))
    assert [inertia.above(shift) for shift in (6, 4, 2, 0, -3)] == [0, 2, 3, 4, 5]
    assert InertiaCounter(np.array([[1, 2], [2, 1]])).above(1) == 1


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", [None, *range(8)])
def test_returns_leading_eigenpairs_in_descending_order(name, seed):
    matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
    scale = sum(SPECTRA[name])
    values, vectors = compute_leading_eigenpairs(matrix, 4)
    assert values == pytest.approx(
        [value for value in SPECTRA[name][:4] if value], abs=1e-13 * scale
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors @ matrix == pytest.approx(
        values[:, None] * vectors, abs=1e-13 * scale
    )


def test_converges_in_few_linear_solves(monkeypatch):
    solve, calls = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or solve(*args)
    )
    compute_leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["crowded"], 0), 4)
    assert len(calls) <= 4 * 8


def test_large_mean_does_not_reduce_precision(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 5)) * [5, 4, 3, 2, 1] + 1e9
    df = make_embeddings_df(spark, vectors.tolist())
    model = fit_whitening(df, 3)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1][:3]
    assert model.variances == pytest.approx(expected, rel=1e-9)
    assert identity_error(whiten(df, model)) < 1e-9
    assert identity_error(df, "embedding") > 10


def test_handles_invalid_and_variable_length_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid_vectors = [[4.0], [-4.0, 0.0], [0.0, 2.0], [0.0, -2.0, 0.0], [], [], [], []]
    df = with_conflicting_columns(
        make_embeddings_df(spark, invalid_vectors + valid_vectors), "whitened", "vector"
    )
    model = fit_whitening(df, 4)
    actual = whiten(df, model).collect()
    assert (model.count, *model.explained) == pytest.approx((8, 0.8, 0.2))
    assert [row.whitened for row in actual[:4]] == [None] * 4
    expected = [[2, 0], [-2, 0], [0, 2], [0, -2]] + [[0, 0]] * 4
    assert np.array([row.whitened for row in actual[4:]]) == pytest.approx(
        np.array(expected)
    )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 0.25]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, tmp_path).collect() == []


@pytest.mark.parametrize("fitted", [0, 1, 40])
def test_reloaded_model_gives_identical_results_on_new_vectors(spark, tmp_path, fitted):
    vectors = np.random.default_rng(1).normal(size=(50, 6)).tolist()
    model = fit_whitening(make_embeddings_df(spark, vectors[:fitted]), 3)
    input_df = make_embeddings_df(spark, vectors)
    model.save(spark, str(tmp_path))
    loaded_model = Whitening.load(spark, str(tmp_path))
    assert (loaded_model.count, *loaded_model.explained) == (fitted, *model.explained)
    assert whiten(input_df, loaded_model).collect() == whiten(input_df, model).collect()
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_oversized_vector_does_not_inflate_batch_memory():
    model = Whitening(9, np.zeros(2), np.eye(2), np.array([4.0, 1.0]), 5.0)
    batch = pa.array([[2.0, 3.0]] * 999 + [[4.0] * 100_000])
    tracemalloc.start()
    whitened, (_, peak_bytes) = model.apply(batch), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert whitened.to_pylist() == [[1.0, 3.0]] * 999 + [[2.0, 4.0]]
    assert peak_bytes < 10 * batch.nbytes


def test_scaled_squared_distance_is_exact_or_null_on_overflow(spark):
    near_df = make_embeddings_df(spark, [[2**62 + 1, -3], [2**62], [2**62, 1]], "long")
    assert_rows_equal(
        near_df.select("vec_id", scaled_squared_distance(near_df)),
        [(0, 53), (1, 5), (2, 26)],
    )
    far_df = make_embeddings_df(spark, [[2**40], [0]], "long")
    assert_rows_equal(
        far_df.select(scaled_squared_distance(far_df)), [(None,), (None,)]
    )


def test_shared_embeddings_with_many_duplicates_match_reference(spark, tmp_path):
    vectors = [row["embedding"] for row in read_shared_table("embeddings")]
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    eigenvalues, basis = np.linalg.eigh(np.cov(quantized.T, bias=True))
    whitened = (quantized - quantized.mean(axis=0)) @ basis / np.sqrt(eigenvalues)
    deviations = ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)

    duplicated_df = make_embeddings_df(
        spark, vectors + [vectors[0]] * 250 + [None], "float"
    )
    duplicated_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows_by_key = collect_by_key(
        whitened_embeddings(spark, tmp_path), "vec_id", "component"
    )
    assert len(rows_by_key) == 4 * (len(vectors) + 250)
    for component in range(1, 5):
        rows = [rows_by_key[vec_id, component] for vec_id in range(len(vectors))]
        expected = whitened[:, -component] * np.sign(
            rows[0].whitened * whitened[0, -component]
        )
        assert [row.whitened for row in rows] == pytest.approx(expected, abs=1e-9)
        assert [row.deviation for row in rows] == deviations.tolist()
        assert rows[0].explained == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-12
        )
        assert rows[0].n == len(vectors)
        assert rows[0].identity_error < 1e-12
    assert whitened_embeddings(spark, get_data_dir("sf0.01")).count() == 4 * len(
        vectors
    )
