"""Score the quality of documents with a byte-level convolutional network."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.llm import byte_cnn, training
from shelfcast.llm.batches import apply_text_udf
from shelfcast.llm.training import TrainingSample, SampleLimits, Weights, sigmoid
from shelfcast.operators.tables import with_materialized_column
from shelfcast.terms import SEED

QUALITY_THRESHOLD = 0.3
TRAINING_STEPS = 200
TRAINING_BATCH_SIZE = 24
LEARNING_RATE = 0.01
SLICE_BYTES = 1 << 17


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    steps: int = TRAINING_STEPS,
) -> Weights:
    """Train on the full text of ``docs`` with 0/1 ``labels`` joined on ``doc_id``, sampled within ``bound``.

    Text is the only feature. If either class is missing, the model predicts the smoothed positive
    rate for every text, which is 0.5 when there are no labels at all.
    """
    return train(
        training.draw_training_sample(
            docs, training.select_binary_labels(docs, labels, label), bound
        ),
        steps,
    )


def train(
    sample: TrainingSample, steps: int = TRAINING_STEPS, seed: int = SEED
) -> Weights:
    """Train the network on class-balanced batches, then add the prior log-odds to the bias."""
    rng = np.random.default_rng(seed)
    weights = byte_cnn.init_weights(rng)

    def compute_batch_gradients(current_weights: Weights) -> Weights:
        batch_indices = sample.balanced_draw(rng, TRAINING_BATCH_SIZE)
        return byte_cnn.compute_gradients(
            current_weights,
            sample.texts.take(batch_indices),
            sample.targets[batch_indices],
        )

    if len(sample.classes) == 2:
        training.minimize_with_adam(
            weights, compute_batch_gradients, steps, LEARNING_RATE
        )
    else:
        weights["output"][:] = weights["bias"][:] = 0
    positive_rate = training.smoothed_positive_rate(sample)
    weights["bias"] += math.log(positive_rate / (1 - positive_rate))
    return weights


def quality_score(model: Weights) -> Column:
    """Return the probability of label 1 for ``text``. The text is never truncated, and null is treated as empty."""

    def score_quality(texts):
        return pa.array(
            sigmoid(byte_cnn.compute_logits(model, texts).astype(np.float64))
        )

    return apply_text_udf(score_quality, "double", SLICE_BYTES)


def with_quality(
    docs: DataFrame, model: Weights, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    Scores depend only on the text, so duplicate rows get identical scores. Empty input gives empty output.
    """
    scored = with_materialized_column(docs, "score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Weights, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, without adding columns."""
    return docs.filter(quality_score(model) >= threshold)
