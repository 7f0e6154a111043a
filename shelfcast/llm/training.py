"""Shared training utilities for the text classifiers: bounded stratified sampling and an Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    row_number,
    when,
)

from shelfcast.errors import InputError
from shelfcast.llm.batches import valid_utf8_text
from shelfcast.operators.ranking import uniform_from_keys

Weights = dict[str, np.ndarray]

MAX_CLASSES = 1000
# Adam's decay rates (beta1, beta2) for the first and second moments of the gradients.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and bytes of text in a training sample, split equally across classes."""

    rows: int = 6000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts, with ``targets`` holding the index of each text's label in ``classes``.

    ``totals`` holds the approximate number of labelled documents per class before sampling.
    """

    texts: pa.Array
    targets: np.ndarray
    classes: list
    totals: np.ndarray

    def balanced_draw(self, rng: np.random.Generator, count: int) -> np.ndarray:
        """Sample ``count`` text indices with replacement, giving each class equal probability."""
        sample_weights = 1 / np.bincount(self.targets)[self.targets]
        return rng.choice(
            len(sample_weights), count, p=sample_weights / sample_weights.sum()
        )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null for null ids."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def select_binary_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents in ``docs`` whose ``label_col`` is 0 or 1."""
    valid_labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    return valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Draw a sample of ``docs``, stratified by ``labels`` (``doc_id``, ``label``) and selected by id hash.

    The sample does not depend on partitioning. Rows are deduplicated by id and label, keeping the
    lexicographically smallest text. Rows with a null id or label are dropped, and null texts become empty.
    Texts larger than a quarter of their class's byte budget are skipped. To avoid losing a class,
    one with only oversized texts keeps its shortest, even if that exceeds the limit.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = dict(
        labels.groupBy("label")
        .agg(approx_count_distinct("doc_id"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > min(MAX_CLASSES, limits.rows):
        raise InputError(
            f"There are more than {min(MAX_CLASSES, limits.rows)} different labels."
        )
    rows_per_class, bytes_per_class = (
        limit // max(1, len(class_counts)) for limit in (limits.rows, limits.text_bytes)
    )

    # Downsample to twice the quota first to avoid sorting a large class in a single task.
    rates = [
        when(col("label") == label, 2 * rows_per_class / total)
        for label, total in class_counts.items()
    ]
    downsampled_df = labels.withColumn("draw", uniform_from_keys(["doc_id"])).filter(
        col("draw") < coalesce(*rates, lit(0.0))
    )
    label_window = Window.partitionBy("label").orderBy("draw", "doc_id")
    selected_df = (
        downsampled_df.distinct()
        .withColumn("place", row_number().over(label_window))
        .filter(col("place") <= rows_per_class)
    )

    texts_df = docs.select("doc_id", "text").join(broadcast(selected_df), "doc_id")
    texts_df = texts_df.groupBy("label", "place").agg(
        F.min(coalesce(valid_utf8_text(), lit(""))).alias("text")
    )
    text_size = octet_length("text")
    cumulative_bytes = F.sum(text_size).over(
        Window.partitionBy("label").orderBy("place")
    )
    is_shortest = (
        row_number().over(Window.partitionBy("label").orderBy(text_size, "place")) == 1
    )
    eligible_df = (
        texts_df.withColumn("fits", is_shortest | (text_size <= bytes_per_class / 4))
        .filter("fits")
        .withColumn("used", cumulative_bytes)
    )
    sample_table = eligible_df.filter(
        col("used") <= greatest(text_size, lit(bytes_per_class))
    ).toArrow()
    sample_table = sample_table.sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )

    classes, targets = np.unique(sample_table["label"].to_numpy(), return_inverse=True)
    totals = np.array([class_counts[label] for label in classes.tolist()])
    return TrainingSample(
        sample_table["text"].combine_chunks(), targets, classes.tolist(), totals
    )


def smoothed_positive_rate(sample: TrainingSample) -> float:
    """Return the Laplace-smoothed rate of label 1, the fallback prediction when there are fewer than two classes."""
    return (float(sample.totals[np.equal(sample.classes, 1)].sum()) + 1) / (
        float(sample.totals.sum()) + 2
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam, decaying ``learning_rate`` towards zero over the second half of the steps. Updates ``weights`` in place."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += (1 - MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
