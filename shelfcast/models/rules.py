"""A rule-based demand forecast that requires no training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, unix_date, when

from shelfcast.functions.numbers import floor_at_zero
from shelfcast.operators.history import standing
from shelfcast.terms import HORIZON_DAYS, PAIR_KEY, ROUTE_KEY


def trailing_rate_forecast(
    purchases: DataFrame,
    as_of_day: int,
    lookback_days: int = 30,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Extrapolate each pair's purchase rate over the last ``lookback_days`` days, assigned to its primary warehouse."""
    order_day = unix_date("order_date")
    route_stats_df = (
        purchases.filter(order_day < as_of_day)
        .repartition(*PAIR_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            standing(count("*"), F.max(order_day)).alias("standing"),
            F.sum(when(order_day >= as_of_day - lookback_days, col("quantity"))).alias(
                "recent"
            ),
        )
    )
    return route_stats_df.groupBy(*PAIR_KEY).agg(
        max_by("warehouse_id", "standing").alias("warehouse_id"),
        floor_at_zero(F.sum("recent") * horizon / lookback_days).alias(
            "predicted_quantity"
        ),
    )
