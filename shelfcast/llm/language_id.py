"""Identify the language of documents with a byte-level bidirectional GRU."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, lit, when

from shelfcast.llm import batches, byte_gru, training
from shelfcast.llm.training import TrainingSample, SampleLimits, Weights
from shelfcast.operators.tables import with_materialized_column
from shelfcast.terms import SEED

UNDETERMINED_LANGUAGE = "und"
HIDDEN_UNITS = 12
TRAINING_STEPS = 300
LEARNING_RATE = 0.02
# Training samples short excerpts at random offsets. Inference splits the full text into segments.
EXCERPT_BYTES, EXCERPTS_PER_STEP = 48, 96
SEGMENT_BYTES, SEGMENTS_AT_ONCE = 128, 512


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier: its language labels, in ascending order, and its network weights."""

    languages: list[str]
    weights: Weights

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each language's probability for each text, averaged over all of the text's bytes."""
        data, offsets = batches.text_bytes(texts)
        lengths = np.maximum(1, np.diff(offsets))
        segment_counts = -(-lengths // SEGMENT_BYTES)
        segments = batches.pad_texts(
            data, offsets, segment_counts * SEGMENT_BYTES
        ).reshape(-1, SEGMENT_BYTES)
        segment_batches = np.array_split(
            segments, -(-len(segments) // SEGMENTS_AT_ONCE)
        )
        segment_sums = np.concatenate(
            [
                byte_gru.probabilities(self.weights, batch.T).sum(axis=0).T
                for batch in segment_batches
            ]
        )
        text_sums = np.add.reduceat(
            segment_sums,
            batches.lengths_to_offsets(segment_counts)[:-1],
            dtype=np.float64,
        )
        return np.minimum(text_sums / lengths[:, None], 1)


def fit_language_id_model(
    docs: DataFrame,
    label_col: str = "lang",
    limits: SampleLimits = SampleLimits(),
    hidden_units: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
) -> LanguageIdModel:
    """Train on the ``text`` of rows with a ``doc_id`` and a label in ``label_col``, sampled within ``limits``.

    Increase ``hidden_units`` and ``steps`` when there are many languages or closely related ones.
    """
    labels = docs.select("doc_id", col(label_col).cast("string").alias("label"))
    return train(
        training.draw_training_sample(docs, labels, limits), hidden_units, steps
    )


def train(
    sample: TrainingSample,
    hidden_units: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = SEED,
) -> LanguageIdModel:
    """Train a model on ``sample`` using class-balanced batches."""
    rng = np.random.default_rng(seed)
    weights = byte_gru.initial_weights(rng, max(1, len(sample.classes)), hidden_units)
    data, offsets = batches.text_bytes(sample.texts)
    data = np.append(data, np.uint8(batches.PAD_BYTE))

    def compute_batch_gradients(current_weights: Weights) -> Weights:
        batch_indices = sample.balanced_draw(rng, EXCERPTS_PER_STEP)
        starts = offsets[batch_indices]
        stops = offsets[batch_indices + 1]
        excerpt_starts = rng.integers(
            starts, np.maximum(starts, stops - EXCERPT_BYTES), endpoint=True
        )
        positions = excerpt_starts + np.arange(EXCERPT_BYTES)[:, None]
        return byte_gru.gradients(
            current_weights,
            data[np.where(positions < stops, positions, -1)],
            sample.targets[batch_indices],
        )

    if len(sample.classes) > 1:
        training.minimize_with_adam(
            weights, compute_batch_gradients, steps, LEARNING_RATE
        )
    return LanguageIdModel(sample.classes, weights)


def with_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add or replace ``lang_shares``, ``lang_pred`` (the most likely language) and ``score`` (its share).

    ``text`` is the only input and is never truncated. ``lang_shares`` has one entry per language in
    ``model.languages`` order, so it also reveals mixed-language documents. Ties go to the earlier
    language. A text that is null or has no letters gets `UNDETERMINED_LANGUAGE` with score 0, as does
    every text if the model has no languages. Duplicate rows get identical results, and empty input
    gives empty output.
    """

    def language_shares(texts):
        shares = model.shares(texts)
        return batches.to_list_array(
            shares.ravel(), np.arange(len(shares) + 1) * shares.shape[1]
        )

    scored = with_materialized_column(
        docs, "lang_shares", batches.apply_text_udf(language_shares, "array<double>")
    )
    is_classifiable = col("text").rlike(r"\p{L}") & lit(bool(model.languages))
    max_share = array_max("lang_shares")
    top_language = get(
        lit(model.languages).cast("array<string>"),
        array_position("lang_shares", max_share) - 1,
    )
    predicted = when(is_classifiable, top_language).otherwise(UNDETERMINED_LANGUAGE)
    return scored.withColumns(
        {
            "lang_pred": predicted,
            "score": when(is_classifiable, max_share).otherwise(0.0),
        }
    )
