"""Order-timing features and labels per customer and as-of date."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    date_add,
    element_at,
    get,
    greatest,
    lit,
    max_by,
    month,
    pmod,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions.dates import weekday_distance
from shelfcast.functions.numbers import COMPARISON_DECIMALS, cents
from shelfcast.functions.profiles import flag_count
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.cleaning import fill_missing
from shelfcast.operators.day_profiles import explode_by_day
from shelfcast.operators.history import History, explode_as_of_dates, with_running_mode
from shelfcast.operators.tables import alias_columns
from shelfcast.runtime import spread
from shelfcast.terms import CUSTOMER_DATE_KEY, HORIZON_DAYS, TRAILING_DAYS

CUSTOMER_FEATURES = (
    "frequency_7d",
    "frequency_14d",
    "frequency_30d",
    "freq7_freq14_ratio",
    "freq7_freq30_ratio",
    "days_since_last_1_order",
    "days_since_last_2_order",
    "days_since_last_3_order",
    "days_since_first_order",
    "total_orders",
    "last_1_net_order_amount",
    "last_2_net_order_amount",
    "last_3_net_order_amount",
    "mean_net_order_amount_till_now",
    "peak_order_day_till_now",
    "remaining_days_till_next_peak_day",
    "day_of_week",
    "month",
)

CANDIDATE_FEATURES = (
    "future_day",
    "future_day_of_week",
    "is_peak_weekday",
    "distance_from_peak_day",
    "sin_future_day",
    "cos_future_day",
)

# Sentinel passed to models for features that are not defined yet.
MISSING_VALUE = -1
RECENT_ORDERS = (1, 2, 3)

ORDER_HISTORY = History("orders")


def build_customer_histories(customer_days: DataFrame) -> DataFrame:
    """Build one history row per customer, from which features and labels can be derived for any as-of date."""
    events = spread(customer_days, "customer_id").withColumns(
        {"cents": cents("net_order_amount"), "weekday": F.weekday("order_date")}
    )
    events = with_running_mode(events, ["customer_id"], "weekday", "peak")
    histories = ORDER_HISTORY.collect(
        events, ["customer_id"], states=["net_order_amount", "peak"], counts=["cents"]
    )
    return ORDER_HISTORY.flagged(histories)


def order_frequency_features(first_day: int) -> dict[str, Column]:
    """Return the order-day count per trailing window, and the ratio of the last week to each longer window."""
    frequency = {
        n: when(col("day") > first_day, ORDER_HISTORY.events(-n)) for n in TRAILING_DAYS
    }
    week, *longer_windows = TRAILING_DAYS
    return {f"frequency_{n}d": frequency[n] for n in TRAILING_DAYS} | {
        f"freq{week}_freq{n}_ratio": try_divide(frequency[week], frequency[n])
        for n in longer_windows
    }


def recent_order_features() -> dict[str, Column]:
    """Return the recency and net amount of the most recent order days."""
    return {
        f"days_since_last_{k}_order": ORDER_HISTORY.days_since(back=k)
        for k in RECENT_ORDERS
    } | {
        f"last_{k}_net_order_amount": ORDER_HISTORY.latest("net_order_amount", k)
        for k in RECENT_ORDERS
    }


def customer_lifetime_features() -> dict[str, Column]:
    """Return tenure, order-day count and mean spend. Tenure looks ahead: it is negative before the first order."""
    return {
        "days_since_first_order": col("day") - ORDER_HISTORY.first_day,
        "total_orders": ORDER_HISTORY.events(),
        "mean_net_order_amount_till_now": try_divide(
            ORDER_HISTORY.count_of("cents") / 100, ORDER_HISTORY.events()
        ),
    }


def weekday_features() -> dict[str, Column]:
    """Return the most frequent order weekday to date, the days until it recurs, and the as-of weekday and month."""
    peak_weekday = ORDER_HISTORY.latest("peak")
    as_of_weekday = F.weekday("as_of_date")
    return {
        "peak_order_day_till_now": peak_weekday,
        "remaining_days_till_next_peak_day": pmod(peak_weekday - as_of_weekday, lit(7)),
        "day_of_week": as_of_weekday,
        "month": month("as_of_date"),
    }


def order_labels() -> dict[str, Column]:
    """Return a flag per horizon day indicating whether the customer ordered, and the number of order days."""
    return {
        "order_days": ORDER_HISTORY.coming_flags(),
        "target_order_count": ORDER_HISTORY.events(1, HORIZON_DAYS),
    }


def feature_columns(first_day: int, filled: bool = False) -> dict[str, Column]:
    """Return the `CUSTOMER_FEATURES` expressions, replacing nulls with `MISSING_VALUE` if ``filled`` is set."""
    columns = (
        order_frequency_features(first_day)
        | recent_order_features()
        | customer_lifetime_features()
        | weekday_features()
    )
    return {
        name: coalesce(columns[name], lit(MISSING_VALUE)) if filled else columns[name]
        for name in CUSTOMER_FEATURES
    }


def build_customer_panel(
    histories: DataFrame, dates: DayRange, columns: dict[str, Column]
) -> DataFrame:
    """Compute the given feature or label columns for every customer on each of ``dates``."""
    return explode_as_of_dates(histories, dates).select(
        *CUSTOMER_DATE_KEY, *alias_columns(columns)
    )


def build_label_panel(histories: DataFrame, dates: DayRange) -> DataFrame:
    """Build a panel of `order_labels`, plus ``day_shares``: the flags normalized by the order-day count."""
    labelled_df = build_customer_panel(histories, dates, order_labels())
    share = 1 / greatest("target_order_count", lit(1))
    shares = array(*(get("order_days", day) * share for day in range(HORIZON_DAYS)))
    return labelled_df.withColumn("day_shares", shares)


def attach_order_labels(df: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Join `order_labels` to rows with a customer and as-of date. Unknown customers get all-zero labels."""
    order_days_df = valid_orders.groupBy("customer_id").agg(
        sort_array(collect_set(unix_date("order_date"))).alias("orders_days")
    )
    histories = ORDER_HISTORY.flagged(ORDER_HISTORY.indexed(order_days_df))
    joined_df = spread(df, "customer_id").join(
        histories.hint("merge"), "customer_id", "left"
    )
    flags = coalesce(ORDER_HISTORY.coming_flags(), array_repeat(lit(0), HORIZON_DAYS))
    return joined_df.select(
        *df.columns,
        flags.alias("order_days"),
        flag_count(flags).alias("target_order_count"),
    )


def latest_non_null_features(
    panel: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each feature's latest non-null value per key, or `MISSING_VALUE` if it has none.

    ``carried_features`` counts the features forward-filled from before the key's last date.
    """
    non_null_dates = {
        name: when(col(name).isNotNull(), col("as_of_date")) for name in features
    }
    carried_flags = (
        when(F.max(date) < F.max("as_of_date"), 1).otherwise(0)
        for date in non_null_dates.values()
    )
    latest_df = panel.groupBy(*keys).agg(
        F.max("as_of_date").alias("as_of_date"),
        *(max_by(name, non_null_dates[name]).alias(name) for name in features),
        sum(carried_flags).alias("carried_features"),
    )
    return fill_missing(latest_df, dict.fromkeys(features, MISSING_VALUE))


def candidate_features(future_day: Column) -> dict[str, Column]:
    """Return the `CANDIDATE_FEATURES` expressions for one day of a row's horizon."""
    weekday = F.weekday(date_add("as_of_date", future_day))
    distance = coalesce(
        weekday_distance(weekday, col("peak_order_day_till_now")), lit(MISSING_VALUE)
    )

    def encode_cyclical(trig_fn: Callable[[float], float]) -> Column:
        angles = (
            2 * math.pi * day / HORIZON_DAYS for day in range(1, HORIZON_DAYS + 1)
        )
        return element_at(
            lit([round(trig_fn(angle), COMPARISON_DECIMALS) + 0.0 for angle in angles]),
            future_day,
        )

    columns = (
        future_day,
        weekday,
        (distance == 0).cast("int"),
        distance,
        encode_cyclical(math.sin),
        encode_cyclical(math.cos),
    )
    return dict(zip(CANDIDATE_FEATURES, columns))


def explode_candidate_days(labelled_df: DataFrame) -> DataFrame:
    """Explode each row into one row per horizon day, with `CANDIDATE_FEATURES` and that day's ``label``."""
    passthrough_cols = [name for name in labelled_df.columns if name != "order_days"]
    exploded_df = explode_by_day(labelled_df, passthrough_cols, label="order_days")
    return exploded_df.select(
        *passthrough_cols,
        *alias_columns(candidate_features(col("future_day"))),
        "label",
    )
