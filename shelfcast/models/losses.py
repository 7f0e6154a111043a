"""Loss functions for gradient boosting, quantized so that each row contributes an integer."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value

# Quantization step for sums, as a fraction of a typical term.
PRECISION = 2.0**-24
# Quantization step for ranking gain, which is at most 1.
GAIN_PRECISION = 2.0**-32
# Evaluation sums per model: the error and, for a ranker, the total NDCG and the number of groups where it is defined.
NUM_MEASURES = 3

register_pickle_by_value(__name__)


def tanh(values: np.ndarray) -> np.ndarray:
    """Compute the hyperbolic tangent. For float64, use the exponential form, which is faster and accurate to 1e-15."""
    if np.result_type(values) != np.float64:
        return np.tanh(values)
    with np.errstate(over="ignore"):
        return 1 - 2 / (np.exp(2 * values) + 1)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities using an overflow-safe sigmoid."""
    return 0.5 + 0.5 * tanh(log_odds / 2)


def log_loss(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of each 0/1 label."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    # For float64, log(1 + x) loses only 1e-16 of accuracy and is twice as fast as log1p.
    loss_if_correct = (
        np.log(1 + exp_neg_abs)
        if exp_neg_abs.dtype == np.float64
        else np.log1p(exp_neg_abs)
    )
    return loss_if_correct + np.maximum(log_odds * (1 - 2 * labels), 0)


def _quantize_gradients(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    gradient_pairs = np.empty(residuals.shape, complex)
    gradient_pairs.real, gradient_pairs.imag = np.rint(residuals), np.rint(hessians)
    return gradient_pairs


def _quantized_sum(terms: np.ndarray, weights: np.ndarray) -> float:
    """Weight and round ``terms`` in place, then return their sum."""
    terms *= weights
    return np.rint(terms, out=terms).sum()


class LearningCurve(NamedTuple):
    """Training and validation row counts, and their errors after 0, 1, 2, ... steps. An empty split has NaN errors.

    A ranker also records the ``ndcg`` of the validation groups, which is NaN if no group has a relevant item.
    """

    train_rows: int
    validation_rows: int
    errors: np.ndarray
    ndcg: np.ndarray | None = None

    @property
    def criterion(self) -> np.ndarray:
        """The validation metric to minimise: the error, or the negated NDCG for a ranker."""
        return self.errors[:, 1] if self.ndcg is None else -np.nan_to_num(self.ndcg)

    @property
    def best(self) -> int:
        """The first step with the lowest criterion, or the last step if there are no validation rows."""
        return (
            int(self.criterion.argmin())
            if self.validation_rows
            else len(self.errors) - 1
        )

    def first(self, count: int | None) -> LearningCurve:
        return self._replace(
            errors=self.errors[:count],
            ndcg=None if self.ndcg is None else self.ndcg[:count],
        )

    def end_of_patience(self, patience: int | None) -> int | None:
        """Return the curve length at early stopping (``patience`` consecutive steps without improvement), if any."""
        if not patience or not self.validation_rows:
            return None
        running_min = np.minimum.accumulate(self.criterion)
        plateau_starts = np.flatnonzero(
            running_min[patience:] == running_min[:-patience]
        )
        return int(plateau_starts[0]) + patience + 1 if len(plateau_starts) else None


@dataclass(frozen=True)
class SquaredLoss:
    """Squared error loss, evaluated as RMSE or, if ``power`` is 1, as MAE."""

    label_unit: float
    weight_unit: float
    power: int = 2

    # Upper bound on the Hessian of a row with unit weight.
    curvature = 1.0
    ranks = False

    def start(self, mean_label: float) -> float:
        """Return the base score: the optimal constant prediction before any trees are added."""
        return mean_label

    def residuals(self, labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        return labels - outputs

    def slopes(
        self, labels: np.ndarray, weights: np.ndarray, outputs: np.ndarray
    ) -> np.ndarray:
        """Pack each row's residual (real part) and Hessian (imaginary part) into a complex number."""
        return _quantize_gradients(
            self.residuals(labels, outputs) / self.label_unit * weights, weights
        )

    def error(
        self, labels: np.ndarray, weights: np.ndarray, outputs: np.ndarray
    ) -> float:
        terms = self.residuals(labels, outputs)
        terms *= 1 / self.label_unit
        return _quantized_sum(
            (np.abs if self.power == 1 else np.square)(terms, out=terms), weights
        )

    def reported(self, mean_errors: np.ndarray) -> np.ndarray:
        return mean_errors ** (1 / self.power) * self.label_unit


class LogisticLoss(SquaredLoss):
    """Log loss for 0/1 labels, with log odds as outputs."""

    curvature = 0.25

    def start(self, mean_label: float) -> float:
        positive_rate = np.clip(mean_label, PRECISION, 1 - PRECISION)
        return float(np.log(positive_rate / (1 - positive_rate)))

    def slopes(
        self, labels: np.ndarray, weights: np.ndarray, outputs: np.ndarray
    ) -> np.ndarray:
        probs = logistic(outputs)
        return _quantize_gradients(
            (labels - probs) * weights, probs * (1 - probs) * weights
        )

    def error(
        self, labels: np.ndarray, weights: np.ndarray, outputs: np.ndarray
    ) -> float:
        return _quantized_sum(log_loss(labels, outputs), weights)

    def reported(self, mean_errors: np.ndarray) -> np.ndarray:
        return mean_errors


class GroupCenteredLoss(SquaredLoss):
    """Squared error after centring labels and outputs, both of shape (item, group), within each group.

    Only within-group differences matter, so no trees are wasted on modelling a group's overall activity level.
    """

    ranks = True

    def start(self, mean_label: float) -> float:
        return 0.0

    def residuals(self, labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        differences = labels - outputs
        # Unlike NumPy's sum, the built-in uses the same summation order regardless of the number of groups.
        return differences - sum(differences) / len(differences)

    def gain(self, labels: np.ndarray, outputs: np.ndarray) -> tuple[float, float]:
        """Return the total NDCG and the count of groups with a relevant item. Discounts are averaged across ties."""
        cumulative_discounts = np.append(
            0, np.cumsum(1 / np.log2(np.arange(len(labels)) + 2))
        )
        (item_idx, group_idx), num_relevant = np.nonzero(labels), np.count_nonzero(
            labels, axis=0
        )
        item_scores = outputs[item_idx, group_idx]
        group_scores = outputs.take(group_idx, axis=1)
        tie_start = (group_scores > item_scores).sum(axis=0)
        tie_end = (group_scores >= item_scores).sum(axis=0)
        gains = (
            (cumulative_discounts[tie_end] - cumulative_discounts[tie_start])
            / (tie_end - tie_start)
            / cumulative_discounts[num_relevant[group_idx]]
        )
        return (
            np.round(gains / GAIN_PRECISION).sum(),
            np.count_nonzero(num_relevant) / GAIN_PRECISION,
        )
