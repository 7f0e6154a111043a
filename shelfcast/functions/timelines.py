"""Column expressions for timelines: array columns with one value per day of a date range, referenced by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    ceil,
    expr,
    floor,
    lit,
    size,
    sort_array,
)


def total(timeline: str | Column) -> Column:
    """Sum the values over all days."""
    return aggregate(
        array_remove(timeline, 0.0), lit(0.0), lambda acc, value: acc + value
    )


def count_active_days(timeline: str) -> Column:
    """Count the days with a nonzero value."""
    return size(array_remove(timeline, 0.0))


def is_non_constant(timeline: str) -> Column:
    """Return whether the timeline has more than one distinct value."""
    return size(array_distinct(timeline)) > 1


def quantile(timeline: str, fraction: float) -> Column:
    """Return the exact, linearly interpolated quantile of the daily values."""
    position = (size(timeline) - 1) * fraction
    lower, upper = (
        sort_array(timeline)[round_func(position)] for round_func in (floor, ceil)
    )
    return lower + (upper - lower) * (position - floor(position))


def trailing_sum(timeline: str, position: str, window_days: int = 7) -> Column:
    """Sum the ``window_days`` values up to and including ``position``, truncating at the start of the timeline."""
    return expr(_trailing_sum_sql(timeline, position, window_days))


def rolling_sum(timeline: str, window_days: int = 7) -> Column:
    """Return an array of the `trailing_sum` for each day."""
    return expr(
        f"transform({timeline}, (value, i) -> {_trailing_sum_sql(timeline, 'i', window_days)})"
    )


def _trailing_sum_sql(timeline: str, position: str, window_days: int) -> str:
    return " + ".join(
        f"coalesce(get({timeline}, {position} - {lag}), 0d)"
        for lag in reversed(range(window_days))
    )
