"""Aggregate expressions that return null instead of raising on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, try_divide, var_pop, when

from shelfcast.functions.numbers import COMPARISON_DECIMALS


def has_multiple_values(value: str | Column) -> Column:
    """Return whether the group has at least two distinct values.

    Compares min and max because rounding error can give a constant group a nonzero variance.
    """
    return F.min(value) < F.max(value)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in the group that satisfy ``condition``."""
    return avg(condition.cast("int"))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there."""
    both_not_null = x.isNotNull() & y.isNotNull()
    x = when(both_not_null, x)
    y = when(both_not_null, y)
    pearson = try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        F.round(pearson, COMPARISON_DECIMALS),
    )
