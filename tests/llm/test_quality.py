"""Tests for word vectors, the quality classifier trained on them, and its held-out accuracy."""

import zlib
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from casetally.llm.jobs import quality_scores, read_table
from casetally.llm.learning import is_held_out, sample_per_label
from casetally.llm.quality import TwoLayerNetwork, score_quality, train_quality_model
from casetally.llm.text import mix64, words_and_symbols
from casetally.llm.word_vectors import learn_word_vectors, pool_features, with_features
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_shared_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir


def junk(count: int, seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return "!! ".join(words(count, seed)).upper()


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [
        "the black cat sat down",
        "the black dog sat down",
        "prices of steel rose again",
    ]
    docs_df = documents(spark, enumerate(texts))
    vectors = learn_word_vectors(docs_df)
    cat, dog, steel = pool_features(vectors, pa.array(["cat", "dog", "steel"]))[:, :-3]
    assert cat @ dog == pytest.approx(1)
    assert cat @ steel < 0.5
    assert (learn_word_vectors(docs_df.repartition(3)) == vectors).all()


def reference_features(
    texts: list[list[str]], unseen_text: list[str]
) -> list[list[float]]:
    def index_vector(word: str) -> np.ndarray:
        vector = np.zeros(64)
        for hash_byte in mix64(words_and_symbols(pa.array([word])).values).tobytes()[
            :4
        ]:
            vector[hash_byte % 64] += 1 if hash_byte < 128 else -1
        return vector

    context_sums = defaultdict(lambda: np.zeros(64))
    for text in texts:
        for i, word in enumerate(text):
            context_sums[word] += sum(
                map(index_vector, text[max(i - 2, 0) : i] + text[i + 1 : i + 3])
            )
    unit_vectors = {
        word: total / np.linalg.norm(total) for word, total in context_sums.items()
    }
    mean, vectors = np.mean(list(unit_vectors.values()), axis=0), defaultdict(
        lambda: np.zeros(64)
    )
    vectors |= {
        word: (unit - mean) / np.linalg.norm(unit - mean)
        for word, unit in unit_vectors.items()
    }
    return [
        [
            *np.mean([vectors[word] for word in text], axis=0),
            np.mean(
                [
                    vectors[word] @ vectors[next_word]
                    for word, next_word in pairwise(text)
                ]
            ),
            len(set(pairwise(text))) / (len(text) - 1),
            np.log1p(len(text)),
        ]
        for text in (*texts, unseen_text)
    ]


@pytest.mark.parametrize("slots", [2**15, None])
def test_features_match_reference_random_indexing(large_spark, monkeypatch, slots):
    monkeypatch.setattr("casetally.llm.word_vectors.BLOCK_BYTES", 4000)
    texts = [Random(size).choices(words(25, 1), k=size) for size in range(2, 30)]
    unseen_text = [texts[0][0], "unheard", "of"]
    docs_df = documents(
        large_spark, enumerate([*map(" ".join, (*texts, unseen_text)), None])
    )
    vectors = learn_word_vectors(docs_df.filter(col("doc_id") != len(texts)), slots)
    actual = [row.features for row in sorted(with_features(docs_df, vectors).collect())]
    expected = [*reference_features(texts, unseen_text), [0] * 67]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-5)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 5))
    labels = rng.integers(2, size=20)
    network = TwoLayerNetwork(features)

    def loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(features))).mean()

    gradients = network.gradients(features, labels)
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        perturbation = rng.normal(0, 1e-6, parameter.shape)
        parameter += perturbation
        loss_plus = loss()
        parameter -= 2 * perturbation
        assert (loss_plus - loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        parameter += perturbation


def test_conflicting_labels_count_as_one_example_per_class(spark):
    docs_df = documents(spark, {1: prose(30, 1)})
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 1)], "doc_id long, quality int"
    )
    (row,) = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, slots=None)
    ).collect()
    assert row.score == pytest.approx(0.5, abs=0.1)


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).normal(size=(1024, 64)).astype(np.float32)
    one, two, both = pool_features(
        vectors, pa.array(["one", "two", "one " * 10_000 + "two " * 30_000])
    )
    assert both[:64] == pytest.approx(0.25 * one[:64] + 0.75 * two[:64], abs=1e-3)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 2))
    weights = np.ones(4000)
    true_probabilities = 1 / (1 + np.exp(-2 * features[:, 0]))
    labels = (rng.random(8000) < true_probabilities).astype(int)
    network = TwoLayerNetwork(features)
    network.fit(features[:4000], labels[:4000], weights)
    network.parameters[2] *= 5
    assert np.abs(network.probabilities(features) - true_probabilities).mean() > 0.1
    network.calibrate(features[4000:], labels[4000:], weights)
    assert np.abs(network.probabilities(features) - true_probabilities).mean() < 0.03


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    labels_df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 10, 0, if(id > 4009, null, 1)) AS label"
    )
    sample_stats_df = (
        sample_per_label(labels_df, 100)
        .groupBy("label")
        .agg(F.count("*"), F.sum("weight"))
    )
    rare, common = sorted(sample_stats_df.collect())
    assert rare == (0, 10, 10.0)
    assert 45 <= common[1] <= 50
    assert common[2] == pytest.approx(4000)


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(30 + 3 * doc_id, doc_id))
        for doc_id in range(80)
    ]
    edge_cases = [
        (80, None),
        (81, " "),
        (None, prose(50, 99)),
        (82, prose(200_000, 98)),
        rows[0],
        rows[0],
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(82)),
        (1, None),
        (None, 1),
        (999, 0),
        (3, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_cases + rows), "score", "quality", "weight"
    )
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    actual = score_quality(docs_df, model).collect()
    assert [row.score >= 0.3 for row in actual[:6]] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert actual[0].score == actual[1].score == 0
    assert actual[4].score == pytest.approx(actual[5].score)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, "Some text", 0.5), (2, None, 0.0)]])
def test_returns_default_scores_without_labels(spark, rows):
    docs_df = documents(spark, [row[:2] for row in rows])
    model = train_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert_rows_equal(score_quality(docs_df, model), rows)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    predictions = collect_by_key(quality_scores(spark, data_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        row
        for row in read_shared_table("labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        >= 0.97
    )

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(quality_scores(spark, tmp_path), predictions.values())
