"""Demand features and labels per customer-item pair and as-of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import floor_at_zero, null_to_zero
from shelfcast.operators.calendar import DayRange, cumulative_window
from shelfcast.operators.history import History, explode_as_of_dates, with_running_mode
from shelfcast.operators.profiling import count_violations
from shelfcast.operators.ranking import sample_rows
from shelfcast.operators.tables import alias_columns
from shelfcast.runtime import materialize, get_shuffle_partitions, spread
from shelfcast.terms import HORIZON_DAYS, PAIR_KEY, SEED, TRAILING_DAYS

USUAL_WAREHOUSE_COL = "general_warehouse_of_this_item_till_now"
WAREHOUSE_FEATURES = (USUAL_WAREHOUSE_COL, "last_warehouse_of_this_item")
NUMERIC_FEATURES = (
    "purchase_day_count_of_this_item",
    "days_since_last_order_of_this_item",
    "days_since_first_order_of_this_item",
    "last_quantity_of_this_item",
    "mean_quantity_of_this_item_till_now",
    "total_quantity_of_this_item_till_now",
    "max_quantity_of_this_item",
    *(f"item_quantity_last{n}d" for n in TRAILING_DAYS),
    "avg_days_between_item_orders",
    "stop_ratio",
    "orders_since_last_purchase_of_item",
)
PAIR_FEATURES = NUMERIC_FEATURES + WAREHOUSE_FEATURES
PAIR_DATE_KEYS = (*PAIR_KEY, "as_of_date")

BUCKETS_PER_PARTITION = 4
QUANTITY_TOLERANCE = 1e-9
AUDIT_TOLERANCE = 1e-6

PURCHASE_HISTORY = History("bought")
VISIT_HISTORY = History("visits")


def build_label_histories(purchases: DataFrame) -> DataFrame:
    """Build one history row per pair, with only the columns needed to compute labels."""
    return PURCHASE_HISTORY.collect(
        spread(purchases, *PAIR_KEY),
        PAIR_KEY,
        states=["warehouse_id"],
        sums=["quantity"],
        listed=["warehouse_id"],
    )


def build_pair_histories(purchases: DataFrame) -> DataFrame:
    """Build one history row per pair, from which all its features and labels can be computed.

    Each pair also needs the dates on which its customer bought anything. To avoid skew from large
    accounts, the join is salted: a customer's items are hashed into buckets (the ``lane`` column)
    and those dates are replicated to each non-empty bucket. Scans ``purchases`` twice.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(purchases.sparkSession)
    salted_df = purchases.withColumn(
        "lane", pmod(xxhash64("item_name"), lit(num_buckets))
    )
    join_keys = ["customer_id", "lane"]
    history_keys = ["customer_id", "lane", "item_name"]
    events_df = with_running_mode(
        spread(salted_df, *join_keys), history_keys, "warehouse_id", "usual_warehouse"
    )
    pairs_df = PURCHASE_HISTORY.collect(
        events_df.withColumn(
            "largest",
            floor_at_zero(F.max("quantity").over(cumulative_window(*history_keys))),
        ),
        history_keys,
        states=["quantity", "largest", "warehouse_id", "usual_warehouse"],
        sums=["quantity"],
        listed=["warehouse_id"],
    )
    visits_df = salted_df.groupBy("customer_id").agg(
        sort_array(collect_set(unix_date("order_date"))).alias("visits_days"),
        collect_set("lane").alias("lane"),
    )
    replicated_df = VISIT_HISTORY.indexed(
        spread(visits_df.withColumn("lane", explode("lane")), *join_keys)
    ).drop("visits_days")
    return pairs_df.join(replicated_df.hint("merge"), join_keys).drop("lane")


def purchase_total_features() -> dict[str, Column]:
    """Return the pair's purchase frequency, recency and quantity features."""
    total = PURCHASE_HISTORY.sum_of("quantity")
    return {
        "purchase_day_count_of_this_item": PURCHASE_HISTORY.events(),
        "days_since_last_order_of_this_item": PURCHASE_HISTORY.days_since(),
        "days_since_first_order_of_this_item": col("day") - PURCHASE_HISTORY.first_day,
        "last_quantity_of_this_item": PURCHASE_HISTORY.latest("quantity"),
        "mean_quantity_of_this_item_till_now": try_divide(
            total, PURCHASE_HISTORY.events()
        ),
        "total_quantity_of_this_item_till_now": total,
        "max_quantity_of_this_item": PURCHASE_HISTORY.latest("largest"),
    }


def trailing_quantity_features() -> dict[str, Column]:
    """Return the pair's total quantity in each trailing window."""
    return {
        f"item_quantity_last{n}d": PURCHASE_HISTORY.sum_of("quantity", -n)
        for n in TRAILING_DAYS
    }


def cadence_features() -> dict[str, Column]:
    """Return churn signals: mean order interval, recency relative to it, and order days without the item."""
    last_day = PURCHASE_HISTORY.latest("day")
    avg_interval = try_divide(
        last_day - PURCHASE_HISTORY.first_day, PURCHASE_HISTORY.events() - 1
    )
    return {
        "avg_days_between_item_orders": avg_interval,
        "stop_ratio": try_divide(PURCHASE_HISTORY.days_since(), avg_interval),
        "orders_since_last_purchase_of_item": VISIT_HISTORY.events_after(last_day),
    }


def preferred_warehouse_features() -> dict[str, Column]:
    """Return the pair's most frequent and most recent warehouse."""
    return dict(
        zip(
            WAREHOUSE_FEATURES,
            (
                PURCHASE_HISTORY.latest("usual_warehouse"),
                PURCHASE_HISTORY.latest("warehouse_id"),
            ),
        )
    )


def demand_labels() -> dict[str, Column]:
    """Return the pair's total quantity over the horizon and a flag for whether it is positive."""
    quantity = PURCHASE_HISTORY.sum_of("quantity", 1, HORIZON_DAYS)
    return {
        "quantity_next14d": quantity,
        "will_purchase_next14d": (quantity > 0).cast("int"),
    }


def _latest_mode(values: Column) -> Column:
    """Return the mode of a short array, breaking ties by last occurrence."""
    sort_keys = transform(
        values,
        lambda value, i: struct(
            -size(array_remove(values, value)), i, value.alias("value")
        ),
    )
    values_differ = array_min(values) < array_max(values)
    return when(values_differ, array_max(sort_keys)["value"]).otherwise(get(values, 0))


def build_pair_panel(
    histories: DataFrame, dates: DayRange, features: bool = True, labels: bool = False
) -> DataFrame:
    """Compute `PAIR_FEATURES`, labels or both for each pair on the ``dates`` after its first purchase."""
    columns: dict[str, Column] = {}
    if features:
        columns |= (
            purchase_total_features()
            | trailing_quantity_features()
            | cadence_features()
            | preferred_warehouse_features()
        )
    if labels:
        # Most pairs only ever use one warehouse, so skip computing the daily mode for them.
        warehouses = PURCHASE_HISTORY.column("warehouse_id")
        daily_modes = transform(
            PURCHASE_HISTORY.values_by_day("warehouse_id", 1, HORIZON_DAYS),
            _latest_mode,
        )
        histories = histories.withColumn(
            "votes", when(array_min(warehouses) < array_max(warehouses), daily_modes)
        )
        mode_warehouse = coalesce(
            get("votes", col("day") - PURCHASE_HISTORY.first_day), warehouses[0]
        )
        columns |= demand_labels() | {
            "mode_warehouse_next14d": when(
                PURCHASE_HISTORY.events(1, HORIZON_DAYS) > 0, mode_warehouse
            )
        }
    return explode_as_of_dates(histories, dates, PURCHASE_HISTORY.first_day + 1).select(
        *PAIR_DATE_KEYS, *alias_columns(columns)
    )


def attach_demand_labels(
    df: DataFrame, histories: DataFrame, label_dates: DayRange
) -> DataFrame:
    """Add `demand_labels` to rows keyed by pair and as-of date, dropping rows that cannot be labelled."""
    return (
        label_dates.rows_of(df)
        .join(histories, list(PAIR_KEY))
        .withColumn("day", unix_date("as_of_date"))
        .filter(col("day") > PURCHASE_HISTORY.first_day)
        .select(*df.columns, *alias_columns(demand_labels()))
    )


def demand_by_novelty(histories: DataFrame, dates: DayRange) -> DataFrame:
    """Split each date's horizon demand between pairs with an earlier purchase (known) and the rest (new)."""
    is_known = PURCHASE_HISTORY.first_day < col("day")
    demand_df = (
        explode_as_of_dates(histories, dates, PURCHASE_HISTORY.first_day - HORIZON_DAYS)
        .filter(PURCHASE_HISTORY.events(1, HORIZON_DAYS) > 0)
        .select(
            "as_of_date",
            is_known.alias("known"),
            PURCHASE_HISTORY.sum_of("quantity", 1, HORIZON_DAYS).alias("quantity"),
        )
    )
    segments = {"known": col("known"), "new": ~col("known")}
    daily_df = demand_df.groupBy("as_of_date").agg(
        *(
            null_to_zero(F.sum(when(condition, col("quantity")))).alias(
                f"{name}_quantity"
            )
            for name, condition in segments.items()
        ),
        *(
            count_if(condition).alias(f"{name}_pairs")
            for name, condition in segments.items()
        ),
    )
    total_quantity = col("known_quantity") + col("new_quantity")
    return daily_df.filter(total_quantity > 0).withColumns(
        {
            "new_quantity_share": col("new_quantity") / total_quantity,
            "new_pair_share": col("new_pairs")
            / (col("known_pairs") + col("new_pairs")),
        }
    )


def novelty_summary(daily_df: DataFrame) -> DataFrame:
    """Summarize the shares from `demand_by_novelty`, both averaged and pooled across dates."""
    return daily_df.selectExpr(
        "count(*) as dates",
        "avg(new_quantity_share) as mean_new_quantity_share",
        "avg(new_pair_share) as mean_new_pair_share",
        "try_divide(sum(new_quantity), sum(new_quantity + known_quantity)) as pooled_new_quantity_share",
        "try_divide(sum(new_pairs), sum(new_pairs + known_pairs)) as pooled_new_pair_share",
    )


def check_feature_invariants(features: DataFrame) -> DataFrame:
    """Count the feature rows whose values indicate data leakage or product returns."""

    def exceeds(left_col: str, right_col: str) -> Column:
        return col(left_col) - col(right_col) > QUANTITY_TOLERANCE

    checks = {
        "negative_recency": col("days_since_last_order_of_this_item") < 0,
        "negative_age": col("days_since_first_order_of_this_item") < 0,
        "no_purchase_days": col("purchase_day_count_of_this_item") == 0,
        "last_above_total": exceeds(
            "last_quantity_of_this_item", "total_quantity_of_this_item_till_now"
        ),
        "week_above_fortnight": exceeds(
            "item_quantity_last7d", "item_quantity_last14d"
        ),
        "fortnight_above_month": exceeds(
            "item_quantity_last14d", "item_quantity_last30d"
        ),
    }
    return count_violations(features, checks, PAIR_KEY).withColumnRenamed(
        "keys_affected", "pairs_affected"
    )


def audit_labels(
    labels: DataFrame, purchases: DataFrame, sample_size: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` label rows and compare their quantities with totals recomputed from ``purchases``."""
    sample_df = materialize(
        sample_rows(
            labels.select(*PAIR_DATE_KEYS, "quantity_next14d"),
            PAIR_DATE_KEYS,
            sample_size,
            seed,
        )
    )
    recomputed_df = (
        purchases.join(sample_df, list(PAIR_KEY))
        .filter(datediff("order_date", "as_of_date").between(1, HORIZON_DAYS))
        .groupBy(*PAIR_DATE_KEYS)
        .agg(F.sum("quantity").alias("quantity"), count("*").alias("days"))
    )
    return sample_df.join(recomputed_df, list(PAIR_DATE_KEYS), "left").select(
        *PAIR_DATE_KEYS,
        col("quantity_next14d").alias("stored_quantity"),
        null_to_zero("quantity").alias("recomputed_quantity"),
        null_to_zero("days").cast("int").alias("purchase_day_count"),
        (
            F.abs(col("quantity_next14d") - null_to_zero("quantity")) <= AUDIT_TOLERANCE
        ).alias("agrees"),
    )
