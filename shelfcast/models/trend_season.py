"""Per-series forecasts from a piecewise-linear trend plus weekly seasonality (after Taylor and Letham, 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.arrow import (
    chunked_arrow_udf,
    get_list_lengths,
    lists_to_matrix,
    register_pickle_by_value,
    struct_type_ddl,
    matrix_to_structs,
)
from shelfcast.functions.numbers import round_quantity
from shelfcast.terms import HORIZON_DAYS

WEEKLY_HARMONICS = 3
# Trend changepoints are evenly spaced over the first CHANGEPOINT_RANGE fraction of the history.
NUM_CHANGEPOINTS = 4
CHANGEPOINT_RANGE = 0.8
TREND_UNIT_DAYS = 100

# Ridge penalties. The intercept is not penalized, so a constant series is forecast exactly.
SLOPE_PENALTY = 10.0
CHANGEPOINT_PENALTY = 10.0
SEASON_PENALTY = 2.0

ERROR_METRICS = ("mae", "rmse", "r2")
TRAINING_METRICS = tuple(f"train_{name}" for name in ERROR_METRICS)
HOLDOUT_METRICS = tuple(f"holdout_{name}" for name in ERROR_METRICS)
FIT_FIELDS = (
    *TRAINING_METRICS,
    "holdout_actual",
    *HOLDOUT_METRICS,
    "predicted_quantity",
)

SERIES_PER_CHUNK = 4096

register_pickle_by_value(__name__)


def trend_season_forecast(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Replace each ``quantity`` timeline, which must be longer than the horizon, with the `FIT_FIELDS` columns.

    The model is first backtested with the last ``horizon`` days held out. It is then refit on all
    days to compute ``predicted_quantity``, the sum of the daily forecasts, each clipped at 0.
    """

    def fit_trend_and_season(timelines: pa.Array) -> pa.Array:
        values = lists_to_matrix(timelines)
        lengths = get_list_lengths(timelines)
        results = np.empty((len(values), len(FIT_FIELDS)))
        for length in np.unique(lengths):
            results[lengths == length] = _backtest_and_forecast(
                values[lengths == length, :length], horizon
            )
        return matrix_to_structs(FIT_FIELDS, results)

    fit_col = chunked_arrow_udf(
        fit_trend_and_season, struct_type_ddl(FIT_FIELDS), SERIES_PER_CHUNK
    )("quantity")
    fitted_df = (
        series.withColumn("fit", fit_col).select("*", "fit.*").drop("quantity", "fit")
    )
    return fitted_df.withColumn(
        "predicted_quantity", round_quantity(col("predicted_quantity"))
    )


def _fit_and_forecast(values: np.ndarray, horizon: int) -> np.ndarray:
    """Return each row's fitted values followed by a ``horizon``-day forecast. Equal-length rows share one solve."""
    num_days = values.shape[1]
    time = np.arange(num_days + horizon)[:, None]
    knots = np.linspace(0, CHANGEPOINT_RANGE * num_days, NUM_CHANGEPOINTS + 1)
    angles = 2 * np.pi * time * np.arange(1, WEEKLY_HARMONICS + 1) / 7
    design = np.hstack(
        [
            np.ones_like(time),
            (time - knots).clip(min=0) / TREND_UNIT_DAYS,
            np.sin(angles),
            np.cos(angles),
        ]
    )
    penalties = (
        [0.0, SLOPE_PENALTY]
        + [CHANGEPOINT_PENALTY] * NUM_CHANGEPOINTS
        + [SEASON_PENALTY] * 2 * WEEKLY_HARMONICS
    )
    x_train = design[:num_days]
    return (
        design
        @ np.linalg.solve(
            x_train.T @ x_train + np.diag(penalties), x_train.T @ values.T
        )
    ).T


def _compute_error_metrics(
    actual: np.ndarray, predicted: np.ndarray
) -> list[np.ndarray]:
    """Compute `ERROR_METRICS` for each row. R-squared is NaN where the actual values are constant."""
    mse = np.square(predicted - actual).mean(axis=1)
    variance = np.where(np.ptp(actual, axis=1) > 0, actual.var(axis=1), np.nan)
    return [np.abs(predicted - actual).mean(axis=1), np.sqrt(mse), 1 - mse / variance]


def _backtest_and_forecast(values: np.ndarray, horizon: int) -> np.ndarray:
    training = values[:, :-horizon]
    holdout = values[:, -horizon:]
    backtest = _fit_and_forecast(training, horizon)
    forecast = _fit_and_forecast(values, horizon)[:, -horizon:]
    return np.column_stack(
        [
            *_compute_error_metrics(training, backtest[:, :-horizon]),
            holdout.sum(axis=1),
            *_compute_error_metrics(holdout, backtest[:, -horizon:]),
            forecast.clip(min=0).sum(axis=1),
        ]
    )
