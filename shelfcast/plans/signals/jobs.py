"""Jobs that search related demand series for leading indicators of a warehouse's demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import facts, signals, stock
from shelfcast.operators.calendar import DayRange
from shelfcast.plans.inputs import JobInputs
from shelfcast.plans.stock.jobs import align_planner_forecasts
from shelfcast.runtime import materialize
from shelfcast.sources.readers import Source
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import SERIES_KEY


def _load_daily_demand(spark: SparkSession, data: Source) -> tuple[DataFrame, DayRange]:
    daily_df = materialize(JobInputs(spark, data).series_days)
    return daily_df, DayRange.of(daily_df)


def _build_all_timelines(daily_df: DataFrame, date_range: DayRange) -> DataFrame:
    return signals.with_warehouse_timeline(
        signals.demand_timelines(daily_df, date_range), daily_df, date_range
    )


def dense_series_demand(spark: SparkSession, data: Source) -> DataFrame:
    """Return gap-filled daily demand for each series and its related series, each with a rolling 7-day sum."""
    daily_df, date_range = _load_daily_demand(spark, data)
    return signals.explode_timelines(
        _build_all_timelines(daily_df, date_range), date_range
    )


def lead_lag_curves(spark: SparkSession, data: Source) -> DataFrame:
    """For each series, cross-correlate demand at other warehouses with local demand up to 30 days later."""
    return signals.lead_lag_curves(
        signals.demand_timelines(*_load_daily_demand(spark, data))
    )


def cross_warehouse_lead(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Determine whether demand at other warehouses leads each series, and by how many days.

    Reports the typical lead and the number of series with a strong leading signal.
    """
    leads_df = materialize(
        signals.cross_warehouse_lead(
            signals.demand_timelines(*_load_daily_demand(spark, data))
        )
    )
    summary_df = signals.lead_summary(
        leads_df.withColumn("signal", lit("other_quantity")), ["signal"]
    )
    JobOutput(spark, "cross_warehouse_lead", output_dir).report(leads=summary_df)
    return leads_df


def warehouse_lead_matrix(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the lead-lag matrix of demand between warehouses, averaged over their shared items."""
    return signals.warehouse_lead_matrix(
        signals.local_timelines(*_load_daily_demand(spark, data))
    )


def spike_alignment(
    spark: SparkSession, data: Source, floor: float = signals.SPIKE_FLOOR
) -> DataFrame:
    """Detect each series' first demand spike and align local and related demand on the spike date."""
    daily_df, date_range = _load_daily_demand(spark, data)
    return signals.align_on_spikes(
        _build_all_timelines(daily_df, date_range), date_range, floor
    )


def spike_buyers(
    spark: SparkSession, data: Source, floor: float = signals.SPIKE_FLOOR
) -> DataFrame:
    """Show whether each series' first spike came from one large buyer or from many buying at the same time."""
    purchases_df = materialize(JobInputs(spark, data).purchases)
    date_range = DayRange.of(purchases_df)
    daily_df = materialize(facts.daily_demand(purchases_df, SERIES_KEY))
    spikes_df = signals.align_on_spikes(
        _build_all_timelines(daily_df, date_range), date_range, floor, radius=0
    )
    return signals.spike_buyers(
        spikes_df.select(*SERIES_KEY, "spike_date"), purchases_df
    )


def signal_screen(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    series_count: int = 8,
) -> DataFrame:
    """Screen candidate leading indicators of demand for the most under-forecast series.

    Reports a summary per signal.
    """
    inputs = JobInputs(spark, data)
    purchases_df = inputs.stored_purchases
    daily_df = materialize(facts.daily_demand(purchases_df, SERIES_KEY))
    forecasts_df = align_planner_forecasts(inputs, daily_df).join(
        daily_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    underforecast_df = stock.top_missed_demand_keys(forecasts_df, series_count)
    date_range = DayRange.of(daily_df)
    timelines_df = signals.demand_timelines(
        daily_df.join(underforecast_df, "item_name", "left_semi"), date_range
    )
    candidates_df = signals.with_warehouse_timeline(
        timelines_df.join(underforecast_df, list(SERIES_KEY), "left_semi"),
        daily_df,
        date_range,
    )
    leads_df = materialize(
        signals.screen_signals(
            candidates_df,
            purchases_df.join(underforecast_df, "item_name", "left_semi"),
            date_range,
        )
    )
    JobOutput(spark, "signal_screen", output_dir).report(
        signals=signals.lead_summary(leads_df, ["signal"])
    )
    return leads_df
