"""L2-regularised logistic regression using Newton's method, with multiple models sharing each pass over the data.

Training converges in under ten passes, whereas a quasi-Newton method takes about forty per model.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.losses import log_loss, logistic
from shelfcast.models.passes import BlockStore

log = logging.getLogger(__name__)

# The solver has converged when a full Newton step would reduce the mean loss by less than this.
TOLERANCE = 1e-8
# A feature whose variance is below this fraction of its mean square is constant up to rounding error.
MIN_CURVATURE = 1e-12
# The magnitude of the intercept when all rows belong to one class.
MAX_LOG_ODDS = 30.0

# Maps the arrays of a block to any number of (model index, features, labels, weights) tuples.
DesignMatrixFn = Callable[
    [list[np.ndarray]], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
]

register_pickle_by_value(__name__)


def probabilities(coefficients: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row. The last coefficient is the intercept."""
    return logistic(np.einsum("ij,j->i", inputs, coefficients[:-1]) + coefficients[-1])


def fit_logistic(
    passes: BlockStore,
    designs: DesignMatrixFn,
    widths: Sequence[int],
    penalty: float,
    iterations: int,
) -> list[np.ndarray]:
    """Fit each model and return its coefficients. ``penalty`` applies to the coefficients of unit-variance features."""
    solvers = [_SolverState(width, penalty) for width in widths]
    for _ in range(iterations):
        trial_coefs = {
            model_idx: solver.trial
            for model_idx, solver in enumerate(solvers)
            if not solver.has_converged
        }
        if not trial_coefs:
            break
        for model_idx, sums in _compute_derivatives(
            passes, designs, trial_coefs
        ).items():
            solvers[model_idx].advance(*sums)
    if not all(solver.has_converged for solver in solvers):
        log.warning(
            "A logistic regression has not converged in %d iterations.", iterations
        )
    return [solver.trial for solver in solvers]


def _compute_derivatives(
    passes: BlockStore, designs: DesignMatrixFn, trial_coefs: dict[int, np.ndarray]
) -> dict[int, list[np.ndarray]]:
    """Sum each model's (weight, loss), gradient and flattened Hessian over all rows at its trial coefficients."""
    end_offsets = np.cumsum(
        [
            size
            for coefs in trial_coefs.values()
            for size in (2, len(coefs), len(coefs) ** 2)
        ]
    )

    def split_by_model(sums: np.ndarray) -> dict[int, list[np.ndarray]]:
        views = np.split(sums, end_offsets[:-1])
        return {
            model_idx: views[3 * i : 3 * i + 3]
            for i, model_idx in enumerate(trial_coefs)
        }

    def accumulate_derivatives(arrays, sums):
        sums_by_model = split_by_model(sums)
        for model_idx, inputs, labels, weights in designs(arrays):
            if model_idx in trial_coefs:
                totals, gradient, hessian = sums_by_model[model_idx]
                inputs = np.vstack([inputs.T, np.ones(len(inputs))]).T
                log_odds = inputs @ trial_coefs[model_idx]
                probs = logistic(log_odds)
                totals += weights.sum(), weights @ log_loss(labels, log_odds)
                gradient += weights * (probs - labels) @ inputs
                inputs *= np.sqrt(weights * probs * (1 - probs))[:, None]
                hessian += (inputs.T @ inputs).ravel()

    return split_by_model(passes.add_up(accumulate_derivatives, int(end_offsets[-1])))


class _SolverState:
    """The Newton solver state for one model. ``trial`` holds the coefficients to evaluate next."""

    def __init__(self, width: int, penalty: float):
        self.trial = np.zeros(width + 1)
        self.has_converged = False
        self._penalty, self._accepted, self._loss, self._scaling = (
            penalty,
            self.trial,
            np.inf,
            None,
        )

    def advance(
        self, totals: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        total_weight, loss = totals
        gradient, hessian = gradient / (total_weight or 1), hessian.reshape(
            len(gradient), -1
        ) / (total_weight or 1)
        if self._scaling is None:
            # With all coefficients at zero, the derivatives give the moments of the labels and features.
            positive_rate = 0.5 - gradient[-1] if total_weight else 0
            if min(positive_rate, 1 - positive_rate) < MIN_CURVATURE:
                self.trial[-1], self.has_converged = (
                    np.copysign(MAX_LOG_ODDS, positive_rate - 0.5),
                    True,
                )
                return
            self._standardise(4 * hessian)

        l2_penalties = self._penalty * self._variances
        loss = loss / total_weight + l2_penalties @ self.trial**2 / 2
        if loss > self._loss:
            self.trial = (self._accepted + self.trial) / 2
            return
        gradient = self._scaling.T @ (gradient + l2_penalties * self.trial)
        step = np.linalg.solve(
            self._scaling.T @ (hessian + np.diag(l2_penalties)) @ self._scaling,
            gradient,
        )
        self._accepted, self._loss = self.trial, loss
        self.trial, self.has_converged = (
            self.trial - self._scaling @ step,
            step @ gradient / 2 < TOLERANCE,
        )

    def _standardise(self, moments: np.ndarray) -> None:
        """Compute the matrix that maps coefficients of standardised features back to the original feature scale."""
        means = moments[-1]
        mean_squares = moments.diagonal()
        has_variance = mean_squares - means**2 > MIN_CURVATURE * mean_squares
        self._variances = np.where(has_variance, mean_squares - means**2, 0)
        centring = np.eye(len(means))
        centring[-1, :-1] = -means[:-1]
        self._scaling = np.column_stack(
            [
                centring[:, has_variance] / np.sqrt(self._variances[has_variance]),
                centring[:, -1],
            ]
        )
