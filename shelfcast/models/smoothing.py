"""Per-series exponential smoothing with a damped additive trend (Gardner and McKenzie, 1985)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from shelfcast.functions.arrow import (
    chunked_arrow_udf,
    get_list_lengths,
    lists_to_matrix,
    register_pickle_by_value,
    struct_type_ddl,
    matrix_to_structs,
)
from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.terms import HORIZON_DAYS

# Grid search values for level smoothing (alpha), trend smoothing (beta) and damping (phi).
ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8)
BETAS = (0.0, 0.1, 0.3)
PHIS = (0.8, 0.9, 0.98, 0.995)

PARAMETERS = ("alpha", "beta", "phi", "initial_level", "initial_trend", "sse")
FIT_FIELDS = (*PARAMETERS, "level", "trend")

register_pickle_by_value(__name__)


def damped_trend_forecast(
    series_df: DataFrame,
    keys: Sequence[str],
    last_day: int,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit each ``quantity`` time series, which ends on ``last_day``, and forecast the next ``horizon`` days."""

    def fit_damped_trends(time_series: pa.Array) -> pa.Array:
        return matrix_to_structs(
            FIT_FIELDS,
            _fit_damped_trend(
                lists_to_matrix(time_series), get_list_lengths(time_series)
            ),
        )

    fitted_df = series_df.select(
        *keys,
        chunked_arrow_udf(fit_damped_trends, struct_type_ddl(FIT_FIELDS))(
            "quantity"
        ).alias("fit"),
    )
    step, phi = col("step"), col("phi")
    damped_steps = phi * (1 - F.pow(phi, step)) / (1 - phi)
    return fitted_df.select(
        *keys, "fit.*", explode(sequence(lit(1), lit(horizon))).alias("step")
    ).select(
        *keys,
        epoch_day_to_date(step + last_day).alias("forecast_date"),
        (col("level") + col("trend") * damped_steps).alias("forecast_quantity"),
        *PARAMETERS,
    )


def _smooth(values: np.ndarray, lengths: np.ndarray, alpha, beta, phi, level, trend):
    """Run the smoothing recursion up to each series' length. Return the daily errors and the final level and trend."""
    errors = []
    for day in range(values.shape[1]):
        is_active = (day < lengths)[:, None]
        forecast = level + phi * trend
        error = (values[:, day, None] - forecast) * is_active
        level = np.where(is_active, forecast + alpha * error, level)
        trend = np.where(is_active, phi * trend + alpha * beta * error, trend)
        errors.append(error)
    return np.stack(errors), level, trend


def _fit_damped_trend(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Fit each row of ``values`` and return its `FIT_FIELDS`.

    For fixed smoothing parameters the errors are linear in the initial level and trend, so the optimal initial
    state is a two-variable least-squares problem and only the smoothing parameters need a grid search.
    """
    param_grid = np.array(list(itertools.product(ALPHAS, BETAS, PHIS))).T
    means = values.sum(axis=1, keepdims=True) / lengths[:, None]
    baseline_errors, _, _ = _smooth(values, lengths, *param_grid, means, 0.0)
    zero_series = np.zeros((2, values.shape[1]))
    unit_states = np.eye(2)[:, :, None]
    unit_response, _, _ = _smooth(
        zero_series, np.full(2, values.shape[1]), *param_grid, *unit_states
    )

    gram = np.einsum("dig,djg->dgij", unit_response, unit_response).cumsum(axis=0)[
        lengths - 1
    ]
    cross_products = np.einsum("dig,dsg->sgi", unit_response, baseline_errors)
    initial_states = -np.linalg.solve(
        gram + 1e-9 * np.eye(2), cross_products[..., None]
    )[..., 0]
    sse = np.einsum("dsg,dsg->sg", baseline_errors, baseline_errors) + (
        initial_states * cross_products
    ).sum(axis=-1)
    initial_states[..., 0] += means

    best_idx = sse.argmin(axis=1)
    best_params = np.hstack(
        [param_grid.T[best_idx], initial_states[np.arange(len(best_idx)), best_idx]]
    )
    errors, level, trend = _smooth(values, lengths, *best_params.T[:, :, None])
    return np.hstack([best_params, np.square(errors).sum(axis=0), level, trend])
