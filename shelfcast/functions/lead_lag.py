"""Cross-correlation of two daily time series over a range of lags."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position

from shelfcast.functions.arrow import (
    chunked_arrow_udf,
    matrix_to_lists,
    lists_to_matrix,
    register_pickle_by_value,
)
from shelfcast.functions.numbers import COMPARISON_DECIMALS, null_to_zero

MAX_LAG = 30
MIN_POINTS = 10

register_pickle_by_value(__name__)


def lagged_correlations(
    leader: str | Column,
    follower: str | Column,
    max_lag: int = MAX_LAG,
    min_points: int = MIN_POINTS,
) -> Column:
    """Return the Pearson correlation of ``leader[t]`` with ``follower[t + lag]`` for lags 0 to ``max_lag``.

    An element is null if fewer than ``min_points`` days overlap, or if either series is constant
    over the overlap. A row-based implementation would have to explode every day by every lag,
    whereas NumPy needs only a few vectorized operations per lag for a batch of series.
    """

    def correlate(leaders: pa.Array, followers: pa.Array) -> pa.Array:
        return matrix_to_lists(
            _compute_lagged_correlations(
                lists_to_matrix(leaders),
                lists_to_matrix(followers),
                max_lag,
                min_points,
            )
        )

    return chunked_arrow_udf(correlate, "array<double>")(leader, follower)


def _compute_lagged_correlations(
    leaders: np.ndarray, followers: np.ndarray, max_lag: int, min_points: int
) -> np.ndarray:
    num_series, num_days = leaders.shape
    correlations = np.full((num_series, max_lag + 1), np.nan)
    for lag in range(min(max_lag, num_days - min_points) + 1):
        x = _center_rows(leaders[:, : num_days - lag])
        y = _center_rows(followers[:, lag:])
        scale = np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
        np.divide(
            np.einsum("ij,ij->i", x, y),
            scale,
            out=correlations[:, lag],
            where=scale > 0,
        )
    return correlations.round(COMPARISON_DECIMALS) + 0.0


def _center_rows(values: np.ndarray) -> np.ndarray:
    """Mean-center each row. Subtracting the first value beforehand makes a constant row exactly 0."""
    shifted = values - values[:, :1]
    shifted -= shifted.mean(axis=1, keepdims=True)
    return shifted


def peak_correlation_and_lag(correlations_col: str) -> dict[str, Column]:
    """Return the maximum signed correlation and the smallest lag that reaches it, or null and 0 if there is none."""
    max_corr = array_max(correlations_col)
    return {
        "best_lag_days": null_to_zero(
            array_position(correlations_col, max_corr) - 1
        ).cast("int"),
        "best_corr": max_corr,
    }
