"""Shared classifier utilities: the holdout split, stratified sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    crc32,
    floor,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

NUM_FOLDS = 5
MAX_LABELS = 1000


def is_held_out() -> Column:
    """Return true for the 20% of `doc_id`s whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_per_label(examples_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most `max_examples` rows by hash of `doc_id`, with an equal quota per `label`.

    Each row gets a `weight`, the number of input rows it represents. Unlabeled rows are dropped.
    Hashes are counted in buckets, each 4% wider than the previous one, and each label takes as many
    buckets as fit its quota. This enforces a strict limit without collecting or sorting any
    label's rows.
    """
    examples_df = examples_df.dropna(subset="label")
    bucket = floor(16 * log2(pmod(xxhash64("doc_id"), lit(2**52)) + 1))
    counts_df = examples_df.groupBy("label", bucket.alias("band")).count()
    histograms = (
        counts_df.groupBy("label")
        .agg(collect_list(array("band", "count")))
        .take(MAX_LABELS + 1)
    )
    if len(histograms) > min(MAX_LABELS, max_examples):
        raise ValueError(f"There are more than {min(MAX_LABELS, max_examples)} labels")

    weight = when(lit(False), 1.0)
    for label, histogram in histograms:
        buckets, sizes = np.array(sorted(histogram)).T
        if (within_quota := sizes.cumsum() <= max_examples // len(histograms)).any():
            is_sampled = (col("label") == label) & (
                bucket <= int(buckets[within_quota][-1])
            )
            weight = weight.when(
                is_sampled, float(sizes.sum() / sizes[within_quota].sum())
            )
    return examples_df.withColumn("weight", weight).dropna(subset="weight")


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
