"""Demand per warehouse and item: roll-ups, point-in-time features and naive baselines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    unix_date,
    weekday,
    when,
)

from shelfcast.functions.numbers import clamped_ratio, null_to_zero
from shelfcast.operators.calendar import (
    DayRange,
    date_ordered_window,
    densify,
    cumulative_window,
)
from shelfcast.operators.facts import daily_demand
from shelfcast.operators.history import History, explode_as_of_dates
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.tables import alias_columns, with_materialized_column
from shelfcast.runtime import spread
from shelfcast.terms import HORIZON_DAYS, SERIES_KEY, TRAILING_DAYS

SERIES_DATE_KEYS = (*SERIES_KEY, "as_of_date")

LAGS = {"quantity_yesterday": 1, "quantity_7_days_ago": 7, "quantity_14_days_ago": 14}
PEAK_DAYS = (7, 14)
GROWTH_DAYS = (7, 14)
VOLATILITY_DAYS = (14, 30)
# Maps each ratio to its (numerator, denominator) window lengths in days.
RATIOS = {"active_ratio": (14, 30), "recent_ratio": (7, 14), "trend_ratio": (7, 30)}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

LOCAL_HISTORY = History("local")
ITEM_HISTORY = History("item")


def demand_rollups(purchases: DataFrame) -> DataFrame:
    """Aggregate daily quantity per series, item, warehouse and overall. ``level`` identifies the grouping set."""
    level_names = lit(["series", "warehouse", "item", "all"])
    grouping_sets = [
        ["order_date", *keys]
        for keys in (SERIES_KEY, ["warehouse_id"], ["item_name"], [])
    ]
    return (
        daily_demand(purchases, SERIES_KEY)
        .groupingSets(grouping_sets, "order_date", *SERIES_KEY)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("quantity").alias("quantity"),
        )
        .select(
            level_names[col("level")].alias("level"),
            "order_date",
            *SERIES_KEY,
            "quantity",
        )
    )


def item_adoption(purchases: DataFrame) -> DataFrame:
    """Count customers and warehouses per item and date. Each row of ``purchases`` counts as one customer."""
    per_warehouse = purchases.groupBy("item_name", "order_date", "warehouse_id").count()
    return per_warehouse.groupBy("item_name", "order_date").agg(
        F.sum("count").alias("unique_customers"), count("*").alias("active_warehouses")
    )


def pivot_by_warehouse(purchases: DataFrame, warehouse_ids: Sequence[int]) -> DataFrame:
    """Pivot quantity per item and order date into one column per given warehouse and one for all others."""
    warehouse_col = col("warehouse_id")
    conditions = {
        f"warehouse_{warehouse_id}": warehouse_col == warehouse_id
        for warehouse_id in warehouse_ids
    }
    conditions["warehouse_other"] = ~warehouse_col.isin(list(warehouse_ids))
    return purchases.groupBy("item_name", "order_date").agg(
        *(
            F.sum(when(condition, col("quantity")).otherwise(0.0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def sum_last_selling_days(
    purchases: DataFrame, keys: Sequence[str], days: int = HORIZON_DAYS
) -> DataFrame:
    """Sum each key's quantity over its latest ``days`` dates with a purchase."""
    latest_df = top_n_per_group(
        daily_demand(purchases, keys), [desc("order_date")], days, "recency", keys
    )
    return latest_df.groupBy(*keys).agg(
        count("*").cast("int").alias("days_used"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("quantity").alias("quantity"),
    )


def history_lengths(series_days: DataFrame, labelled_range: DayRange) -> DataFrame:
    """Count the labelled feature rows of each series without building them."""
    first_demand_day = unix_date(F.min("order_date"))
    return (
        series_days.filter(col("quantity") > 0)
        .groupBy(*SERIES_KEY)
        .agg((labelled_range.last - first_demand_day).alias("history_rows"))
        .filter(col("history_rows") > 0)
    )


def daily_demand_and_reach(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate daily quantity per key, with counts of customers entering and leaving each trailing window.

    A customer enters an n-day window on a purchase with no other in the previous n days, and leaves
    it n days after a purchase with no other in the next n days. Cumulative entries minus exits gives
    the exact distinct customer count without ever collecting a set of customer IDs.
    """
    customer_window = date_ordered_window("customer_id", *keys)
    gaps_df = purchases.withColumns(
        {
            "idle_before": datediff(
                "order_date", lag("order_date").over(customer_window)
            ),
            "idle_after": datediff(
                lead("order_date").over(customer_window), "order_date"
            ),
        }
    )
    transition_counts = {
        f"{transition}_{n}": count_if(col(gap_col).isNull() | (col(gap_col) > n))
        for transition, gap_col in (
            ("entered", "idle_before"),
            ("leaving", "idle_after"),
        )
        for n in TRAILING_DAYS
    }
    return gaps_df.groupBy(*keys, "order_date").agg(
        F.sum("quantity").alias("quantity"), *alias_columns(transition_counts)
    )


def build_demand_histories(
    daily_df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    history: History = LOCAL_HISTORY,
) -> DataFrame:
    """Collect daily ``quantity`` into one history row per key. Any extra columns are accumulated as counts."""
    extra_cols = [
        name
        for name in daily_df.columns
        if name not in (*keys, "order_date", "quantity")
    ]
    has_demand = col("quantity") > 0
    events = spread(daily_df, "item_name").withColumns(
        {
            "demand": has_demand.cast("int"),
            "last_demand": F.max(when(has_demand, unix_date("order_date"))).over(
                cumulative_window(*keys)
            ),
            "quantity_squared": col("quantity") * col("quantity"),
        }
    )
    histories = history.collect(
        events,
        keys,
        states=["quantity", "last_demand"],
        counts=["demand", *extra_cols],
        sums=["quantity", "quantity_squared"],
        listed=["quantity", "last_demand"],
    )
    return histories.withColumn(
        f"{history.name}_first_demand", array_min(history.column("last_demand"))
    )


def demand_features() -> dict[str, Column]:
    """Return a series' trailing sum, lag, daily maximum, purchase frequency and recency features."""
    first_demand_day = LOCAL_HISTORY.column("first_demand")
    return (
        {
            f"quantity_last{n}d": LOCAL_HISTORY.sum_of("quantity", -n)
            for n in TRAILING_DAYS
        }
        | {name: LOCAL_HISTORY.on("quantity", -n) for name, n in LAGS.items()}
        | {
            f"max_daily_quantity_last{n}d": LOCAL_HISTORY.daily_max("quantity", n)
            for n in PEAK_DAYS
        }
        | {
            f"purchase_days_last{n}d": LOCAL_HISTORY.count_of("demand", -n).cast("int")
            for n in TRAILING_DAYS
        }
        | {
            "days_since_last_purchase": LOCAL_HISTORY.days_since("last_demand"),
            "days_since_first_purchase": when(
                first_demand_day < col("day"), col("day") - first_demand_day
            ),
        }
    )


def demand_ratios() -> dict[str, Column]:
    """Return the ratios of short-window to long-window trailing sums."""
    return {
        name: clamped_ratio(
            LOCAL_HISTORY.sum_of("quantity", -short_days),
            LOCAL_HISTORY.sum_of("quantity", -long_days),
        )
        for name, (short_days, long_days) in RATIOS.items()
    }


def volatility_and_growth() -> dict[str, Column]:
    """Return the rolling standard deviation and period-over-period growth of a series' daily quantity."""
    return {
        f"std_daily_quantity_last{n}d": LOCAL_HISTORY.daily_std("quantity", n)
        for n in VOLATILITY_DAYS
    } | {
        f"local_growth_{n}_vs_prev{n}": LOCAL_HISTORY.growth("quantity", n)
        for n in GROWTH_DAYS
    }


def distinct_customers(history: History, days: int, earlier: int = 0) -> Column:
    """Return the exact distinct customer count for the ``days``-day window ending ``earlier`` days before yesterday."""
    end_offset = -earlier - 1
    return history.count_of(f"entered_{days}", stop=end_offset) - history.count_of(
        f"leaving_{days}", stop=end_offset - days
    )


def customer_reach_features(
    history: History, count_prefix: str, growth_prefix: str
) -> dict[str, Column]:
    """Return the distinct customer count for each trailing window and its period-over-period growth."""
    return {
        f"{count_prefix}_last{n}d": distinct_customers(history, n)
        for n in TRAILING_DAYS
    } | {
        f"{growth_prefix}_{n}_vs_prev{n}": clamped_ratio(
            distinct_customers(history, n), distinct_customers(history, n, earlier=n)
        )
        for n in GROWTH_DAYS
    }


def adoption_features() -> dict[str, Column]:
    """Return the features for the direct forecast. Requires histories built from `daily_demand_and_reach`."""
    reach_features = customer_reach_features(
        LOCAL_HISTORY, "local_unique_customers", "local_unique_customers_growth"
    )
    return (
        demand_features()
        | volatility_and_growth()
        | reach_features
        | {"weekday": weekday("as_of_date")}
    )


def item_features() -> dict[str, Column]:
    """Return item-level demand and customer reach features across all warehouses."""
    reach_features = customer_reach_features(
        ITEM_HISTORY, "global_item_unique_customers", "global_customer_growth"
    )
    growth_features = {
        f"global_item_growth_{n}_vs_prev{n}": ITEM_HISTORY.growth("quantity", n)
        for n in GROWTH_DAYS
    }
    return (
        {
            f"global_item_quantity_last{n}d": ITEM_HISTORY.sum_of("quantity", -n)
            for n in TRAILING_DAYS
        }
        | {
            f"global_item_max_daily_quantity_last{n}d": ITEM_HISTORY.daily_max(
                "quantity", n
            )
            for n in PEAK_DAYS
        }
        | {
            f"global_item_std_last{n}d": ITEM_HISTORY.daily_std("quantity", n)
            for n in VOLATILITY_DAYS
        }
        | {
            f"global_item_purchase_days_last{n}d": ITEM_HISTORY.count_of(
                "demand", -n
            ).cast("int")
            for n in TRAILING_DAYS
        }
        | {
            name: column
            for name, column in reach_features.items()
            if "growth" not in name
        }
        | growth_features
        | reach_features
    )


def outcome_and_baselines(
    first_day: int, horizon: int = HORIZON_DAYS
) -> dict[str, Column]:
    """Return actual demand over the horizon and two naive baselines: persistence and historical mean."""
    historical_mean = try_divide(
        LOCAL_HISTORY.sum_of("quantity") * horizon, col("day") - first_day
    )
    return {
        "actual_quantity": LOCAL_HISTORY.sum_of("quantity", 1, horizon),
        "persistence_baseline": LOCAL_HISTORY.sum_of("quantity", -horizon),
        "historical_mean_baseline": null_to_zero(historical_mean),
    }


def build_series_panel(
    histories: DataFrame, dates: DayRange, columns: dict[str, Column]
) -> DataFrame:
    """Compute ``columns`` for each series on the ``dates`` after its first day with demand."""
    exploded_df = explode_as_of_dates(
        histories, dates, LOCAL_HISTORY.column("first_demand") + 1
    )
    return exploded_df.select(*SERIES_DATE_KEYS, *alias_columns(columns))


def build_global_panel(purchases: DataFrame, dates: DayRange) -> DataFrame:
    """Compute local features and `item_features` from each series' first date onward. Scans ``purchases`` twice.

    The local and item histories are joined at one row per key, before exploding to one row per date.
    """
    local_histories = build_demand_histories(daily_demand(purchases, SERIES_KEY))
    item_histories = build_demand_histories(
        daily_demand_and_reach(purchases, ["item_name"]), ["item_name"], ITEM_HISTORY
    )
    exploded_df = explode_as_of_dates(
        local_histories.join(item_histories.hint("merge"), "item_name"),
        dates,
        LOCAL_HISTORY.first_day,
    )
    local_features = demand_features() | volatility_and_growth()
    # Computing both feature sets in one projection would generate a method too large for the JVM to compile.
    local_features_df = with_materialized_column(
        exploded_df.withColumns(local_features), "as_of_date", col("as_of_date")
    )
    return local_features_df.select(
        *SERIES_DATE_KEYS, *local_features, *alias_columns(item_features())
    )


def build_baseline_panel(
    series_days: DataFrame, first_day: int, dates: DayRange | Sequence[int]
) -> DataFrame:
    """Compute `outcome_and_baselines` for every series on ``dates``, including dates before its first sale."""
    histories = LOCAL_HISTORY.collect(
        spread(series_days, *SERIES_KEY), SERIES_KEY, sums=["quantity"]
    )
    return explode_as_of_dates(histories, dates).select(
        *SERIES_DATE_KEYS, *alias_columns(outcome_and_baselines(first_day))
    )


def approx_distinct_customers(
    sales: DataFrame, keys: Sequence[str], last_day: int
) -> DataFrame:
    """Estimate distinct customers per key in each trailing window using HyperLogLog sketches.

    ``sales`` need not be deduplicated by customer, so raw order lines work without a shuffle by customer.
    Sketch union is idempotent, so each window is built from overlapping shorter windows.
    """
    daily_sketches = sales.groupBy(*keys, "order_date").agg(
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch")
    )
    date_window = date_ordered_window(*keys)
    shortest_days = TRAILING_DAYS[0]
    trailing_window = date_window.rowsBetween(-shortest_days, -1)
    rolling_sketches = densify(
        daily_sketches, keys, last=last_day, fill=None
    ).withColumns(
        {
            "has_past": row_number().over(date_window) > 1,
            f"last{shortest_days}d": when(
                count("sketch").over(trailing_window) > 0,
                hll_union_agg("sketch").over(trailing_window),
            ),
        }
    )
    for shorter_days, days in zip(TRAILING_DAYS, TRAILING_DAYS[1:]):
        offsets = [*range(0, days - shorter_days, shorter_days), days - shorter_days]
        lagged_sketches = (
            lag(f"last{shorter_days}d", offset).over(date_window) for offset in offsets
        )
        merged_sketch = reduce(
            lambda acc, sketch: coalesce(hll_union(acc, sketch), acc, sketch),
            lagged_sketches,
        )
        rolling_sketches = rolling_sketches.withColumn(f"last{days}d", merged_sketch)
    return rolling_sketches.filter("has_past").select(
        *keys,
        col("order_date").alias("as_of_date"),
        *(
            null_to_zero(hll_sketch_estimate(f"last{n}d")).alias(f"customers_last{n}d")
            for n in TRAILING_DAYS
        ),
    )
