"""Lead-lag analysis of whether demand elsewhere is a leading indicator of a warehouse's own demand.

Each series is one row whose timelines are arrays with a value for every day. Signals are joined
at that grain, so a high-volume warehouse or item is still a single row and does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.functions.aggregates import fraction_where
from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.functions.lead_lag import peak_correlation_and_lag, lagged_correlations
from shelfcast.functions.numbers import floor_at_zero
from shelfcast.functions.timelines import (
    count_active_days,
    quantile,
    rolling_sum,
    total,
    trailing_sum,
    is_non_constant,
)
from shelfcast.operators.calendar import DayRange, build_timelines
from shelfcast.operators.profiling import exact_quantiles
from shelfcast.operators.series import item_adoption
from shelfcast.operators.tables import (
    LookupTable,
    alias_columns,
    unpivot_columns,
    with_materialized_column,
)
from shelfcast.runtime import spread
from shelfcast.terms import SERIES_KEY

SCOPES = ("local", "other", "item", "warehouse")

MIN_ACTIVE_DAYS = 5
CLEAR_CORRELATION = 0.5
STRONG_CORRELATION = 0.7

# A spike is a 7-day sum above both this many units and this quantile of the series' own 7-day sums.
SPIKE_FLOOR = 1000.0
SPIKE_QUANTILE = 0.9
SPIKE_TOLERANCE = 1e-9
SPIKE_RADIUS = 30
# Weekly quantities are rounded so that a customer whose purchase and return cancel out is not counted as a buyer.
BUYER_DECIMALS = 9


def local_timelines(series_days: DataFrame, date_range: DayRange) -> DataFrame:
    """Build each series' ``local`` daily demand timeline, partitioned by item."""
    series = build_timelines(
        spread(series_days, "item_name"), SERIES_KEY, date_range, local="quantity"
    )
    return with_materialized_column(series, "local", col("local"))


def demand_timelines(series_days: DataFrame, date_range: DayRange) -> DataFrame:
    """Extend `local_timelines` with the item's demand in all warehouses (``item``) and in the rest (``other``)."""
    item_timelines = build_timelines(
        spread(series_days, "item_name"), ["item_name"], date_range, item="quantity"
    )
    other_demand = zip_with(
        "item", "local", lambda item_qty, local_qty: floor_at_zero(item_qty - local_qty)
    )
    return with_materialized_column(
        local_timelines(series_days, date_range).join(
            item_timelines.hint("merge"), "item_name"
        ),
        "other",
        other_demand,
    )


def with_warehouse_timeline(
    series: DataFrame, series_days: DataFrame, date_range: DayRange
) -> DataFrame:
    """Add the ``warehouse`` timeline, which holds the warehouse's daily demand across all items."""
    warehouse_lookup = LookupTable.of(
        build_timelines(
            series_days, ["warehouse_id"], date_range, warehouse="quantity"
        ),
        "warehouse_id",
    )
    return warehouse_lookup.attach(series, salt_by=["item_name"])


def _weekly_sums() -> list[Column]:
    return [trailing_sum(scope, "position").alias(f"{scope}_7d") for scope in SCOPES]


def explode_timelines(series: DataFrame, date_range: DayRange) -> DataFrame:
    """Explode all four timelines to one row per series and date, with their trailing 7-day sums."""
    position = col("position")
    return series.select("*", posexplode("local").alias("position", "value")).select(
        *SERIES_KEY,
        epoch_day_to_date(position + date_range.first).alias("order_date"),
        *(col(scope)[position].alias(f"{scope}_quantity") for scope in SCOPES),
        *_weekly_sums(),
    )


def lead_lag_curves(series: DataFrame) -> DataFrame:
    """Cross-correlate demand in other warehouses with local demand, returning one row per series and lag."""
    curves = series.select(
        *SERIES_KEY,
        size("local").alias("days"),
        lagged_correlations("other", "local").alias("curve"),
    )
    # With an inner explode, the optimizer would add a non-empty filter and compute each curve twice.
    return curves.select(
        "*", posexplode_outer("curve").alias("lag_days", "correlation")
    ).select(
        *SERIES_KEY,
        "lag_days",
        greatest(col("days") - col("lag_days"), lit(0)).alias("points"),
        "correlation",
    )


def _lead_columns(lags: Sequence[int]) -> list[Column]:
    return alias_columns(
        peak_correlation_and_lag("curve")
        | {f"corr_lag{lag}": col("curve")[lag] for lag in lags}
    )


def cross_warehouse_lead(series: DataFrame) -> DataFrame:
    """Find the peak-correlation lag from other warehouses' demand to local demand, where neither is constant."""
    scopes = ("local", "other")
    summary_stats = {f"{scope}_total": total(scope) for scope in scopes} | {
        f"{scope}_nonzero_days": count_active_days(scope) for scope in scopes
    }
    curves = series.filter(is_non_constant("local") & is_non_constant("other")).select(
        *SERIES_KEY,
        lagged_correlations("other", "local").alias("curve"),
        *alias_columns(summary_stats),
    )
    return curves.select(*SERIES_KEY, *_lead_columns([0, 7, 14]), *summary_stats)


def warehouse_lead_matrix(
    series: DataFrame, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Average the best lag and correlation over shared items for each ordered pair of warehouses.

    An item has one row per warehouse, so the self-join's fan-out depends only on the number of warehouses.
    """
    active_df = series.filter(
        (count_active_days("local") >= min_days) & is_non_constant("local")
    )
    source_df, destination_df = (
        active_df.select(
            "item_name",
            col("warehouse_id").alias(f"{role}_warehouse_id"),
            col("local").alias(role),
        )
        for role in ("source", "destination")
    )
    warehouse_keys = ["source_warehouse_id", "destination_warehouse_id"]
    return (
        source_df.join(destination_df.hint("merge"), "item_name")
        .filter(col(warehouse_keys[0]) != col(warehouse_keys[1]))
        .select(
            *warehouse_keys, lagged_correlations("source", "destination").alias("curve")
        )
        .select(*warehouse_keys, *alias_columns(peak_correlation_and_lag("curve")))
        .groupBy(*warehouse_keys)
        .agg(
            count("best_corr").alias("item_count"),
            avg("best_corr").alias("mean_best_corr"),
            avg(when(col("best_corr").isNotNull(), col("best_lag_days"))).alias(
                "mean_best_lag"
            ),
        )
        .filter(col("item_count") > 0)
    )


def screen_signals(
    series: DataFrame, purchases: DataFrame, date_range: DayRange
) -> DataFrame:
    """Cross-correlate the 7-day rolling sums of five candidate signals with each series' daily demand."""
    count_cols = {
        "customers": "unique_customers",
        "active_warehouses": "active_warehouses",
    }
    reach_timelines = build_timelines(
        item_adoption(purchases), ["item_name"], date_range, **count_cols
    )
    signal_cols = [
        col(name).alias(f"{name}_7d")
        for name in ("other", "item", "warehouse", *count_cols)
    ]
    return (
        series.join(reach_timelines, "item_name")
        .unpivot([*SERIES_KEY, "local"], signal_cols, "signal", "daily")
        .select(
            *SERIES_KEY,
            "signal",
            lagged_correlations(rolling_sum("daily"), "local").alias("curve"),
        )
        .select(*SERIES_KEY, "signal", *_lead_columns([0, 7, 14, 21]))
    )


def lead_summary(leads: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize best lags and correlations, and count clear (correlation > 0.5) and strong (> 0.7) leads."""
    lag = col("best_lag_days")
    corr = col("best_corr")
    summary_df = leads.groupBy(*by).agg(
        count("*").alias("series"),
        avg(lag).alias("mean_best_lag_days"),
        avg(corr).alias("mean_best_corr"),
        fraction_where(lag > 0).alias("share_leading"),
        (count_if(corr > CLEAR_CORRELATION) / count("*")).alias("share_clear"),
        count_if((lag > 0) & (corr > CLEAR_CORRELATION)).alias("clear_leads"),
        count_if((lag > 0) & (corr > STRONG_CORRELATION)).alias("strong_leads"),
    )
    metric_cols = ["best_lag_days", "best_corr"]
    medians_df = (
        exact_quantiles(
            unpivot_columns(leads, metric_cols, "measure", by),
            "value",
            {"median": 0.5},
            [*by, "measure"],
        )
        .groupBy(*by)
        .agg(
            *(
                F.max(when(col("measure") == name, col("median"))).alias(
                    f"median_{name}"
                )
                for name in metric_cols
            )
        )
    )
    return summary_df.join(medians_df, list(by))


def align_on_spikes(
    series: DataFrame,
    date_range: DayRange,
    min_threshold: float = SPIKE_FLOOR,
    radius: int = SPIKE_RADIUS,
) -> DataFrame:
    """Return the 7-day sums of all four timelines within ``radius`` days of each series' first spike."""
    # Filter early: a 7-day sum can only exceed the minimum threshold if some day exceeds a seventh of it.
    candidates_df = series.filter(array_max("local") * 7 > min_threshold).withColumn(
        "weeks", rolling_sum("local")
    )
    thresholds_df = with_materialized_column(
        candidates_df,
        "threshold",
        greatest(lit(min_threshold), quantile("weeks", SPIKE_QUANTILE)),
    )
    exceeds_threshold = transform(
        "weeks", lambda weekly_sum: weekly_sum - col("threshold") > SPIKE_TOLERANCE
    )
    spike_index = col("spike")
    window_positions = sequence(
        greatest(spike_index - radius, lit(0)),
        least(spike_index + radius, size("local") - 1),
    )
    return (
        thresholds_df.withColumn(
            "spike", (array_position(exceeds_threshold, True) - 1).cast("int")
        )
        .withColumn("position", explode(when(spike_index >= 0, window_positions)))
        .select(
            *SERIES_KEY,
            (col("position") - spike_index).alias("relative_day"),
            epoch_day_to_date(spike_index + date_range.first).alias("spike_date"),
            "threshold",
            *_weekly_sums(),
        )
    )


def spike_buyers(spikes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare buyers in the week ending on each series' ``spike_date`` with those in the previous week.

    Purchases are aggregated per customer first and then per series, so both steps benefit from
    map-side partial aggregation.
    """
    days_before_spike = datediff("spike_date", "order_date")
    recent_purchases = (
        LookupTable.of(spikes, *SERIES_KEY)
        .attach(purchases, salt_by=["customer_id"])
        .filter(days_before_spike.between(0, 13))
    )
    customer_totals = recent_purchases.groupBy(
        *SERIES_KEY, "spike_date", "customer_id"
    ).agg(
        F.sum(when(days_before_spike < 7, col("quantity")).otherwise(0.0)).alias(
            "spike"
        ),
        F.sum(when(days_before_spike >= 7, col("quantity")).otherwise(0.0)).alias(
            "previous"
        ),
    )
    spike_qty = F.round("spike", BUYER_DECIMALS)
    previous_qty = F.round("previous", BUYER_DECIMALS)
    is_buyer = spike_qty > 0
    is_activated = (spike_qty > 0) & (previous_qty <= 0)
    total_buyer_qty = F.sum(when(is_buyer, spike_qty))
    return customer_totals.groupBy(*SERIES_KEY, "spike_date").agg(
        F.sum("spike").alias("spike_quantity"),
        F.sum("previous").alias("previous_quantity"),
        count_if(is_buyer).alias("buyers"),
        count_if(previous_qty > 0).alias("previous_buyers"),
        count_if(is_activated).alias("activated_buyers"),
        (F.sum(when(is_activated, spike_qty).otherwise(0.0)) / total_buyer_qty).alias(
            "activated_share"
        ),
        F.min(struct(-spike_qty, "customer_id"))["customer_id"].alias(
            "top_customer_id"
        ),
        (F.max(spike_qty) / total_buyer_qty).alias("top_share"),
    )
