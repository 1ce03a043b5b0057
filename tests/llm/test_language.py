"""Tests for the language identification GRU, including gradient checks and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm.jobs import document_languages
from casetally.llm.language import (
    SEGMENT_BYTES,
    LanguageModel,
    sample_segments,
    identify_language,
    train_language_model,
)
from casetally.llm.learning import MAX_LABELS
from casetally.llm.recurrent import PADDING_ID, ByteGRU
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir

# Two synthetic languages that share an alphabet and differ only in character order.
UP, DOWN = "abc", "cba"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, UP * 99, "up"),
        (2, DOWN * 99, "down"),
        (3, None, "no"),
        (4, "12", "no"),
        (5, UP, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(with_conflicting_columns(docs), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(3, 4, dtype=np.float64)
    segments = rng.integers(5, size=(7, 4))
    labels = np.array([0, 2, 1, 2])
    segments[4:, 1] = PADDING_ID

    def compute_loss() -> float:
        true_label_probs = network.probabilities(segments)[:, labels, np.arange(4)]
        return -np.log(true_label_probs[segments != PADDING_ID]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(segments, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-6, parameter.shape)
        parameter += perturbation
        loss_plus = compute_loss()
        parameter -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        parameter += perturbation


def reference_probabilities(network: ByteGRU, segment: bytes) -> np.ndarray:
    def iter_logits(direction: int, symbols: bytes):
        state = np.zeros(network.inputs.shape[-1])
        for symbol in symbols:
            input_proj = network.inputs[:, symbol + 257 * direction]
            hidden_proj = [
                state @ weights for weights in network.recurrent[:, direction]
            ]
            update, reset = (
                1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    logits = np.add(
        list(iter_logits(0, segment)), list(iter_logits(1, segment[::-1]))[::-1]
    )
    exp_logits = np.exp(logits + network.bias.T)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_pooled_probabilities_match_byte_by_byte_reference():
    network = ByteGRU(3, 5, dtype=np.float64)
    texts = ["é", "x" * SEGMENT_BYTES, "añ中b " * 20]
    network.bias[:, 0] = 0.3, 0, -0.2
    actual = LanguageModel(["a", "b", "c"], network).probabilities(pa.array(texts))
    for encoded, pooled in zip(map(str.encode, texts), actual, strict=True):
        segments = (
            encoded[start : start + SEGMENT_BYTES]
            for start in range(0, len(encoded), SEGMENT_BYTES)
        )
        per_byte_probs = np.vstack(
            [reference_probabilities(network, segment) for segment in segments]
        )
        assert pooled == pytest.approx(per_byte_probs.mean(axis=0))


def test_samples_training_segments_across_entire_long_text(spark):
    text = "".join(digit * 10_000 for digit in "0123456789") + "a"
    docs = spark.createDataFrame(
        [(1, text, "xx")], "doc_id long, text string, lang string"
    )
    sampled = sample_segments(docs.withColumnRenamed("lang", "label"), 300).collect()
    assert {row.segment[0] for row in sampled} == set(b"0123456789")
    assert train_language_model(docs, steps=1).languages == ["xx"]


def test_rejects_too_many_languages(spark):
    docs = spark.range(MAX_LABELS + 1).selectExpr(
        "id doc_id", "'a' text", "string(id) lang"
    )
    with pytest.raises(ValueError, match="more than 1000 labels"):
        train_language_model(docs)


def test_uses_bidirectional_context_and_ignores_padding():
    network = ByteGRU(2, 4)
    segments = np.array(
        [[1, 2, 3, PADDING_ID], [9, 2, 3, PADDING_ID], [1, 2, 9, PADDING_ID]]
    ).T
    padded_probs = network.probabilities(segments)
    assert len(set(padded_probs[1, 0])) == 3
    assert padded_probs[:3] == pytest.approx(
        network.probabilities(segments[:3]), abs=1e-6
    )


def test_breaks_ties_by_first_language():
    network = ByteGRU(2, 4)
    network.outputs[:] = 0
    predicted = LanguageModel(["aa", "bb"], network).predict(pa.array(["text"]))
    assert predicted.to_pylist() == [{"lang_pred": "aa", "score": 0.5}]


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    long_text = UP * 100_000 + DOWN * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (None, UP * 5),
        (4, DOWN * 5),
        (4, DOWN * 5),
        (5, long_text),
    ]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert model.languages == ["down", "up"]
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["up"] + ["down"] * 3
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert predictions[-1].score == pytest.approx(0.75, abs=0.02)
    assert_conflicting_columns_preserved(predictions)
    assert identify_language(documents(spark, {}), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(
        spark.createDataFrame([], "doc_id long, text string, lang string")
    )
    assert_rows_equal(
        identify_language(documents(spark, {1: "text"}), model),
        [(1, "text", "und", 0.0)],
    )


def test_held_out_accuracy(spark):
    predictions = collect_by_key(
        document_languages(spark, get_data_dir("sf0.01")), "doc_id"
    )
    docs = [
        doc
        for doc in read_shared_table("documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert len(docs) > 150
    assert (
        np.mean([predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in docs])
        >= 0.98
    )
