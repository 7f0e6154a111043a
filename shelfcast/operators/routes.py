"""Daily demand, price and discount features for frequently ordered customer-item-warehouse routes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    get,
    lit,
    posexplode_outer,
    rint,
    sqrt,
    try_divide,
)

from shelfcast.functions.dates import calendar_features, epoch_day_to_date
from shelfcast.functions.numbers import COMPARISON_DECIMALS, cents, null_to_zero
from shelfcast.operators.calendar import filter_lookback, build_timelines_over_key_range
from shelfcast.operators.cleaning import active_series
from shelfcast.operators.tables import alias_columns, with_materialized_column
from shelfcast.runtime import spread
from shelfcast.terms import ROUTE_KEY

LOOKBACK_DAYS = 150
MIN_ORDER_DAYS = 10
DAYS_PER_WEEK = 7
ROLLING_MEAN_DAYS = (7, 14, 28)
LAG_DAYS = (1, 7, 14, 30)
# Approximate maximum number of daily rows per task, used to choose the partition count.
DAYS_PER_TASK = 1 << 18

ROUTE_FEATURES = (
    *(f"rolling_{n}" for n in ROLLING_MEAN_DAYS),
    "rolling_price",
    "rolling_discount",
    "rolling_var",
    "rolling_skew",
    *(f"lag_quantity_{n}" for n in LAG_DAYS),
    "dayofweek",
    "month",
    "is_weekend",
    "trend",
)


def filter_frequent_routes(
    route_days: DataFrame, days: int = LOOKBACK_DAYS, min_days: int = MIN_ORDER_DAYS
) -> DataFrame:
    """Return the rows in the lookback window for routes with at least ``min_days`` order days in it."""
    return active_series(filter_lookback(route_days, days), ROUTE_KEY, min_days)


def _count_spanned_days(route_days: DataFrame) -> int:
    span_days = datediff(F.max("order_date"), F.min("order_date")) + 1
    return (
        route_days.groupBy(*ROUTE_KEY)
        .agg(span_days.alias("days"))
        .agg(F.sum("days"))
        .first()[0]
        or 0
    )


def _with_moments(rows: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Add the ``mean`` of ``values`` and the summed ``squares`` and ``cubes`` of their deviations (Welford's algorithm)."""
    rows = rows.withColumns(dict.fromkeys(("mean", "squares", "cubes"), lit(0.0)))
    for count, value in enumerate(values, start=1):
        delta = col("deviation")
        delta_n = delta / count
        m2 = col("squares") + delta * (delta - delta_n)
        m3 = (
            col("cubes")
            - delta_n * m2 * 3
            + delta * (delta * delta - delta_n * delta_n)
        )
        updated_moments = {"mean": col("mean") + delta_n, "squares": m2, "cubes": m3}
        rows = rows.withColumn("deviation", value - col("mean")).withColumns(
            updated_moments
        )
    return rows


def build_price_demand_panel(
    route_days: DataFrame, include_current: bool = True
) -> DataFrame:
    """Compute `ROUTE_FEATURES` for every day between each route's first and last date.

    Rolling features are 0 until their window is full. By default windows include the current day,
    which suits smoothing a current rate; pass ``include_current=False`` to predict that day instead.

    ``route_days`` must have one row per route and date, each with a quantity. Window values are read from
    per-route arrays, whose size is bounded by the date range, so the daily rows are never sorted.
    """
    sparse_df = route_days.select(
        *ROUTE_KEY,
        "order_date",
        "quantity",
        null_to_zero("price_per_unit").alias("price"),
        cents("discount_amount").alias("discount_cents"),
    )
    sparse_df = spread(
        sparse_df,
        *ROUTE_KEY,
        least_tasks=math.ceil(_count_spanned_days(route_days) / DAYS_PER_TASK),
    )
    panel = build_timelines_over_key_range(
        sparse_df, ROUTE_KEY, ["quantity", "price", "discount_cents"]
    )
    panel = panel.select(
        "*", posexplode_outer("quantity").alias("trend", "own_quantity")
    )
    day_index = col("trend")
    end_offset = 0 if include_current else -1

    def get_window_values(name: str, length: int = DAYS_PER_WEEK) -> list[Column]:
        """Return the values in the trailing window, oldest first. Days before the route's first day are null."""
        return [
            get(name, day_index + offset)
            for offset in range(end_offset - length + 1, end_offset + 1)
        ]

    # Materialize each step separately to keep the generated code small enough for the JVM to compile.
    for name, length in (
        *(("quantity", n) for n in ROLLING_MEAN_DAYS),
        ("price", DAYS_PER_WEEK),
        ("discount_cents", DAYS_PER_WEEK),
    ):
        panel = with_materialized_column(
            panel,
            f"{name}_{length}",
            null_to_zero(sum(get_window_values(name, length))),
        )
    panel = with_materialized_column(
        _with_moments(panel, get_window_values("quantity")),
        "order_date",
        epoch_day_to_date(col("first_day") + day_index),
    )

    m2 = col("squares")
    bias_correction = math.sqrt(DAYS_PER_WEEK * (DAYS_PER_WEEK - 1)) / (
        DAYS_PER_WEEK - 2
    )
    skewness = null_to_zero(
        try_divide(math.sqrt(DAYS_PER_WEEK) * col("cubes"), sqrt(m2 * m2 * m2))
    )
    feature_exprs = (
        *(col(f"quantity_{n}") / n for n in ROLLING_MEAN_DAYS),
        col(f"price_{DAYS_PER_WEEK}") / DAYS_PER_WEEK,
        col(f"discount_cents_{DAYS_PER_WEEK}") / 100,
        null_to_zero(m2 / (DAYS_PER_WEEK - 1)),
        rint(skewness * bias_correction * 10**COMPARISON_DECIMALS)
        / 10**COMPARISON_DECIMALS
        + 0.0,
        *(null_to_zero(get("quantity", day_index - n)) for n in LAG_DAYS),
        *calendar_features("order_date").values(),
        day_index,
    )
    features = alias_columns(dict(zip(ROUTE_FEATURES, feature_exprs)))
    return panel.select(
        *ROUTE_KEY, "order_date", col("own_quantity").alias("quantity"), *features
    )
