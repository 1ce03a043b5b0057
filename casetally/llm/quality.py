"""A quality classifier: random-indexing word vectors, pooled and fed to a two-layer network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, concat, element_at

from casetally.llm.learning import Adam, sample_per_label
from casetally.llm.rows import unpack_row, pack_row
from casetally.llm.tasks import list_array_to_matrix
from casetally.llm.word_vectors import (
    NUM_FEATURES,
    NUM_HASH_BUCKETS,
    WordVectors,
    learn_word_vectors,
    with_features,
)
from casetally.sources.workspace import scratch_tables

# Every Nth labelled example is held out from training to calibrate the temperature.
CALIBRATION_SHARE = 5


class TwoLayerNetwork:
    """A binary classifier with a tanh hidden layer and a sigmoid output, on standardized features."""

    def __init__(self, features: np.ndarray, hidden: int = 32):
        rng = np.random.default_rng(0)
        self._mean = features.mean(axis=0)
        self._scale = features.std(axis=0) + 1e-3
        self.parameters = [
            rng.normal(0, 0.3 / features.shape[1] ** 0.5, (features.shape[1], hidden)),
            np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        self.temperature = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter."""
        inputs, hidden, logits = self._forward(features)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.parameters[2]) * (1 - hidden**2)
        return [
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        ]

    def fit(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Train on mini-batches, adding input noise to avoid overfitting small training sets."""
        rng, steps = np.random.default_rng(1), 1000
        optimizer = Adam(self.parameters, rate=0.01, steps=steps)
        for batch in rng.choice(len(labels), (steps, 128), p=weights / weights.sum()):
            noisy = (
                features[batch]
                + rng.normal(0, 0.4, features[batch].shape) * self._scale
            )
            gradients = self.gradients(noisy, labels[batch])
            optimizer.step(
                [g + 1e-3 * p for g, p in zip(gradients, self.parameters, strict=True)]
            )

    def calibrate(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Fit the temperature by maximum likelihood on held-out examples (Guo et al., 2017).

        Targets are Laplace-smoothed; otherwise separable data would drive the temperature to zero.
        """
        num_positive = labels.sum()
        num_negative = (1 - labels).sum()
        if not (num_positive and num_negative):
            return
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        logits = self._forward(features)[-1]

        def loss(temperature: float) -> float:
            scaled = logits / temperature
            return (np.logaddexp(0, scaled) - targets * scaled) @ weights

        self.temperature = float(min(np.geomspace(0.1, 10, 101), key=loss))

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.parameters
        inputs = (features - self._mean) / self._scale
        hidden = np.tanh(inputs @ w1 + b1)
        return inputs, hidden, hidden @ w2 + b2


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier trained on them. `network` is None if there were no labels."""

    vectors: WordVectors
    network: TwoLayerNetwork | None


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    slots: int | None = NUM_HASH_BUCKETS,
) -> QualityModel:
    """Learn word vectors from all `docs` and train the network on at most `max_examples` of them.

    Tokens are hashed into `slots` shared vectors. With `slots=None`, each token has its own vector
    in a Spark table. That is exact, but shuffles several times the corpus size during training and
    again during scoring.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values, nulls and labels for
    missing documents or texts without tokens are ignored. Duplicate rows count once, and an id with
    both labels contributes one example to each class.
    """
    vectors = learn_word_vectors(docs, slots)
    valid_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = broadcast(sample_per_label(valid_labels, max_examples))
    with scratch_tables():
        examples = (
            with_features(docs.select("doc_id", "text").join(sample, "doc_id"), vectors)
            .groupBy("doc_id", "label", "weight")
            .agg(F.max("features").alias("features"))
            .filter(element_at("features", -1) > 0)
            .repartition(1)
            .sortWithinPartitions("label", F.hash("doc_id"), "doc_id")
            .select(concat(array("label", "weight"), "features"))
        )
        # Stream rows so that the driver holds only the numeric array, not a list of Row objects.
        matrix = np.fromiter(
            (row for (row,) in examples.toLocalIterator()), (float, 2 + NUM_FEATURES)
        )
    if not len(matrix):
        return QualityModel(vectors, None)
    columns = matrix[:, 2:], matrix[:, 0], matrix[:, 1]
    is_holdout = np.arange(1, len(matrix) + 1) % CALIBRATION_SHARE == 0
    network = TwoLayerNetwork(columns[0])
    network.fit(*(column[~is_holdout] for column in columns))
    network.calibrate(*(column[is_holdout] for column in columns))
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is good. No other column affects it.

    Null or blank text scores 0. If the model was trained without labels, all other text scores 0.5.
    Rows are scored independently, in time and memory linear in text length. Empty input returns an
    empty DataFrame. Other columns are preserved, and an existing `score` column is replaced.
    """
    network = model.network

    def predict_scores(pooled: pa.Array) -> pa.Array:
        features = list_array_to_matrix(pooled)
        probabilities = network.probabilities(features) if network else 0.5
        return pa.array(np.where(features[:, -1] > 0, probabilities, 0.0))

    featurized = with_features(docs.select(pack_row(), "text"), model.vectors)
    scored = featurized.select(
        "row", arrow_udf(predict_scores, "double")("features").alias("score")
    )
    return unpack_row(scored, "score")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
