"""Language identification with a byte-level RNN, based on Kocmi and Bojar (EACL 2017).

Each text is split into consecutive segments, which the network processes in batches. It predicts
language probabilities for every byte, and these are averaged over the document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
)

from casetally.llm.learning import Adam, sample_per_label
from casetally.llm.recurrent import PADDING_ID, ByteGRU
from casetally.llm.rows import with_struct_fields
from casetally.llm.tasks import to_struct_array, make_text_udf
from casetally.llm.text import Ragged, enumerate_lists, sizes_to_offsets, utf8_bytes
from casetally.sources.workspace import materialize, scratch_tables

UNDETERMINED = "und"
SEGMENT_BYTES = 64
_LETTER_PATTERN = r"\p{L}"
_TRAINING_SEGMENTS = 64
_SEGMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the sorted language labels and the network."""

    languages: list[str]
    network: ByteGRU

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (texts, languages), averaged over each text's bytes."""
        encoded = utf8_bytes(texts)
        text_indices, segment_indices = enumerate_lists(
            -(-encoded.sizes // SEGMENT_BYTES)
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _SEGMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
            segments = _build_segment_matrix(
                encoded, text_indices[batch], segment_indices[batch] * SEGMENT_BYTES
            )
            np.add.at(
                sums,
                text_indices[batch],
                self.network.probabilities(segments).sum(axis=0).T,
            )
        return sums / np.maximum(encoded.sizes, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language (`lang_pred`) and its probability (`score`)."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        probabilities = self.probabilities(texts)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, probabilities.max(axis=1).clip(0, 1), 0.0),
        )


@scratch_tables()
def train_language_model(
    docs: DataFrame, *, max_examples: int = 8192, hidden: int = 16, steps: int = 300
) -> LanguageModel | None:
    """Train a class-balanced model to predict `lang` from `text`, on at most `max_examples` rows.

    Each step trains on segments that may start at any byte of the sampled texts. `doc_id` only
    seeds the sampling. Rows with no language or no letters are ignored, and None is returned if no
    rows remain. The defaults suit a handful of languages; increase `hidden` and `steps` for more.
    More than `learning.MAX_LABELS` languages raises a ValueError, as it suggests the wrong column.
    """
    examples_df = docs.select("doc_id", col("lang").alias("label"), "text")
    sample_df = sample_per_label(
        examples_df.filter(col("text").rlike(_LETTER_PATTERN)), max_examples
    )
    segments_df = sample_segments(
        materialize(sample_df, "examples"), steps * _TRAINING_SEGMENTS
    )
    segments = segments_df.toArrow().sort_by(
        [("label", "ascending"), ("segment", "ascending")]
    )
    if not len(segments):
        return None
    languages, counts = pc.value_counts(segments["label"]).flatten()
    counts = counts.to_numpy()
    segment_bytes = segments["segment"].to_pylist()
    encoded = Ragged(
        np.frombuffer(b"".join(segment_bytes), np.uint8),
        sizes_to_offsets(list(map(len, segment_bytes))),
    )

    network = ByteGRU(len(languages), hidden)
    rng = np.random.default_rng(0)
    optimizer = Adam(network.parameters, rate=0.03, steps=steps)
    for labels in rng.integers(len(languages), size=(steps, _TRAINING_SEGMENTS)):
        indices = (np.cumsum(counts) - counts)[labels] + rng.integers(counts[labels])
        optimizer.step(
            network.gradients(
                _build_segment_matrix(encoded, indices, np.zeros_like(indices)), labels
            )
        )
    return LanguageModel(languages.to_pylist(), network)


def sample_segments(examples_df: DataFrame, num_segments: int) -> DataFrame:
    """Sample about `num_segments` (`label`, `segment`) rows, evenly across labels and then texts.

    Segments can start at any byte, so those near the end of a text also serve as short examples.
    """
    num_labels = max(examples_df.select("label").distinct().count(), 1)
    draws_df = examples_df.groupBy("label").agg(
        ceil(num_segments / num_labels / count("*")).alias("draws")
    )
    text_bytes = col("text").cast("binary")
    start = pmod(F.hash("doc_id", "draw"), length(text_bytes)) + 1
    return (
        examples_df.join(broadcast(draws_df), "label")
        .withColumn("draw", explode(sequence(lit(1), "draws")))
        .select("label", substr(text_bytes, start, lit(SEGMENT_BYTES)).alias("segment"))
    )


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using only the full `text` as input.

    Texts that are null or have no letters get `und` with score 0, as do all texts if `model` is
    None. Ties are broken alphabetically. Each row is scored independently, in time linear in its
    length, and empty input gives empty output. Other columns are preserved unless their names
    collide with the output columns.
    """
    if model is None:
        fallback = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return with_struct_fields(docs, fallback)
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf("text"))


def _build_segment_matrix(
    encoded: Ragged, text_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Build a padded (position, segment) matrix of byte ids from the given texts and offsets."""
    positions = (
        encoded.offsets[text_indices] + starts + np.arange(SEGMENT_BYTES)[:, None]
    )
    byte_ids = encoded.values.take(positions, mode="clip").astype(np.intp)
    return np.where(positions < encoded.offsets[text_indices + 1], byte_ids, PADDING_ID)
