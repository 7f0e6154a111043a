"""Numeric column expressions for monetary amounts, quantities, counts and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    element_at,
    expm1,
    greatest,
    lit,
    log1p,
    rint,
    when,
)

from shelfcast.terms import HORIZON_DAYS

# Maps each demand bucket label to its inclusive upper bound. The last bucket is unbounded.
DEMAND_BUCKETS = {
    "0": 0,
    "1-10": 10,
    "11-50": 50,
    "51-100": 100,
    "101-500": 500,
    "501-1000": 1000,
    "1000+": None,
}

# Correlations and search scores are compared at this many decimals, so that floating-point
# summation order cannot break a tie.
COMPARISON_DECIMALS = 9


def cents(amount_col: str) -> Column:
    """Convert an amount to whole cents, treating null as 0. Whole numbers sum exactly in any order."""
    return rint(null_to_zero(col(amount_col)) * 100)


def null_to_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def floor_at_zero(value: str | Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(lit(0.0), value)


def clip(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def clamped_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so that a low-activity period cannot inflate the ratio."""
    return numerator / greatest(denominator, lit(1))


def order_count(expected: str | Column, horizon: int = HORIZON_DAYS) -> Column:
    """Round a predicted number of order days half-even and clip it to ``[0, horizon]``."""
    return clip(rint(expected), 0, horizon).cast("int")


def round_quantity(quantity: str | Column) -> Column:
    """Round a quantity half-even to two decimals for output."""
    return bround(quantity, 2)


def log_quantity(quantity: str | Column) -> Column:
    """Return ``ln(1 + quantity)``, treating negative quantities (product returns) as 0."""
    return log1p(floor_at_zero(quantity))


def run_rate_quantity(
    log_daily_quantity: str | Column, horizon: int = HORIZON_DAYS
) -> Column:
    """Invert `log_quantity` and extrapolate the daily rate over the horizon."""
    return round_quantity(floor_at_zero(expm1(log_daily_quantity) * horizon))


def demand_bucket_order(quantity: Column) -> Column:
    """Return the 1-based index of the demand bucket containing ``quantity``."""
    upper_bounds = [bound for bound in DEMAND_BUCKETS.values() if bound is not None]
    return sum(((quantity > bound).cast("int") for bound in upper_bounds), lit(1))


def demand_bucket_label(bucket_index: Column) -> Column:
    """Return the label of the demand bucket at the given 1-based index."""
    return element_at(lit(list(DEMAND_BUCKETS)), bucket_index)


def percent_reached(score: Column) -> Column:
    """Return the largest integer ``p`` such that ``score >= p / 100``, clipped to ``[-1, 100]``.

    ``floor(score * 100)`` would be off by one for scores such as 0.29 due to floating-point error.
    """
    rounded_percent = rint(score * 100)
    return clip(
        rounded_percent - (score < rounded_percent / 100).cast("int"), -1, 100
    ).cast("int")
