"""Jobs that aggregate demand by warehouse and item and build the series feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, weekday

from shelfcast.operators import profiling, series
from shelfcast.operators.calendar import DayRange, densify
from shelfcast.operators.ranking import flag_top_n, rows_with_max_value
from shelfcast.operators.tables import LookupTable
from shelfcast.plans.inputs import JobInputs
from shelfcast.runtime import materialize
from shelfcast.sources.readers import Source
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import PAIR_KEY, SERIES_KEY

WAREHOUSES = (1, 2, 3, 4, 5, 6)
SHORT_HISTORY_DAYS = (30, 60)
NUM_SPARSEST_SERIES = 20


def demand_rollups(spark: SparkSession, data: Source) -> DataFrame:
    """Aggregate daily demand at the warehouse-item, item, warehouse and overall levels."""
    return series.demand_rollups(JobInputs(spark, data).purchases)


def item_adoption(spark: SparkSession, data: Source) -> DataFrame:
    """Count distinct customers and warehouses per item and day."""
    return series.item_adoption(JobInputs(spark, data).purchases)


def approx_rolling_customers(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct customers per item over rolling 7-, 14- and 30-day windows using sketches."""
    inputs = JobInputs(spark, data)
    return series.approx_distinct_customers(
        inputs.purchase_lines, ["item_name"], inputs.calendar.last
    )


def warehouse_pivot(
    spark: SparkSession, data: Source, warehouses: Sequence[int] = WAREHOUSES
) -> DataFrame:
    """Pivot each item's daily demand into one column per warehouse."""
    pivoted_df = materialize(
        series.pivot_by_warehouse(JobInputs(spark, data).purchases, warehouses)
    )
    date_range = DayRange.of(pivoted_df)
    return densify(pivoted_df, ["item_name"], date_range.first, date_range.last)


def recent_order_days_total(spark: SparkSession, data: Source) -> DataFrame:
    """Sum each item's quantity over its last 14 days with sales, as a forecast baseline for slow-moving items."""
    return series.sum_last_selling_days(JobInputs(spark, data).purchases, ["item_name"])


def top_series_extract(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Export the purchases for the ``chosen`` series, defaulting to the best-selling series.

    Writes the result to the ``extract`` CSV.
    """
    purchases_df = materialize(JobInputs(spark, data).purchases)
    totals_df = purchases_df.groupBy(*SERIES_KEY).agg(
        F.sum("quantity").alias("series_quantity")
    )
    if chosen is None:
        selected_series_df = rows_with_max_value(
            materialize(totals_df), "series_quantity"
        )
    else:
        selected_series_df = totals_df.join(chosen, list(SERIES_KEY), "left_semi")
    joined_df = LookupTable.of(selected_series_df, *SERIES_KEY).attach(
        purchases_df, salt_by=["customer_id"]
    )
    matched_df = joined_df.filter(col("series_quantity").isNotNull())
    extract_df = materialize(
        matched_df.select(
            *PAIR_KEY, "order_date", "warehouse_id", "quantity", "series_quantity"
        )
    )
    JobOutput(spark, "top_series_extract", output_dir).csv("extract", extract_df)
    return extract_df


def series_sparsity(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Flag series with insufficient history for rolling features and report their counts."""
    inputs = JobInputs(spark, data)
    short_history_flags = {
        f"under_{days}": col("history_rows") < days for days in SHORT_HISTORY_DAYS
    }
    lengths_df = materialize(
        series.history_lengths(
            inputs.series_days, inputs.calendar.labelled()
        ).withColumns(short_history_flags)
    )
    counts_df = lengths_df.agg(
        count("*").alias("series"),
        *(count_if(name).alias(name) for name in short_history_flags),
    )
    JobOutput(spark, "series_sparsity", output_dir).report(short_series=counts_df)
    return flag_top_n(
        lengths_df,
        SERIES_KEY,
        ["history_rows", *SERIES_KEY],
        NUM_SPARSEST_SERIES,
        "among_sparsest",
    )


def series_baselines(spark: SparkSession, data: Source) -> DataFrame:
    """Compute actual 14-day demand and naive baseline forecasts for each series and date."""
    inputs = JobInputs(spark, data)
    daily_df = inputs.store(inputs.series_days)
    first_day = DayRange.of(daily_df).first
    return series.build_baseline_panel(
        daily_df, first_day, DayRange(first_day, inputs.calendar.labelled().last)
    )


def series_features(spark: SparkSession, data: Source) -> DataFrame:
    """Build rolling demand, lag, recency and ratio features for each series and labelled date."""
    inputs = JobInputs(spark, data)
    feature_cols = (
        series.demand_features()
        | {"weekday": weekday("as_of_date")}
        | series.demand_ratios()
    )
    return series.build_series_panel(
        series.build_demand_histories(inputs.series_days),
        inputs.calendar.labelled(),
        feature_cols,
    )


def series_features_adoption(spark: SparkSession, data: Source) -> DataFrame:
    """Build series features with volatility, growth and exact rolling counts of distinct customers."""
    inputs = JobInputs(spark, data)
    histories_df = series.build_demand_histories(
        series.daily_demand_and_reach(inputs.purchases, SERIES_KEY)
    )
    return series.build_series_panel(
        histories_df, inputs.calendar.labelled(), series.adoption_features()
    )


def series_features_global(spark: SparkSession, data: Source) -> DataFrame:
    """Build series features with item-level demand and customer counts across all warehouses."""
    inputs = JobInputs(spark, data)
    return series.build_global_panel(
        inputs.stored_purchases, inputs.calendar.labelled()
    )


def item_demand_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Summarize each item's trailing 14-day demand across warehouses and dates.

    Shows how demand scale and the share of zero-demand periods vary across items that share a model.
    """
    return profiling.describe(
        series_features(spark, data), "quantity_last14d", ["item_name"]
    )


def series_feature_correlations(spark: SparkSession, data: Source) -> DataFrame:
    """Rank the series features by correlation with demand over the next 14 days."""
    inputs = JobInputs(spark, data)
    feature_cols = series.demand_features() | series.demand_ratios()
    panel_cols = feature_cols | series.outcome_and_baselines(inputs.calendar.first)
    panel_df = series.build_series_panel(
        series.build_demand_histories(inputs.series_days),
        inputs.calendar.labelled(),
        panel_cols,
    )
    return profiling.rank_by_correlation(
        panel_df, list(feature_cols), "actual_quantity"
    )
