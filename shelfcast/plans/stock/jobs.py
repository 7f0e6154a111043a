"""Jobs that publish stock plans and evaluate a planning tool's past forecasts against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from shelfcast.functions.numbers import floor_at_zero
from shelfcast.models.rules import trailing_rate_forecast
from shelfcast.operators import metrics, pairs, profiling, series, stock
from shelfcast.operators.calendar import DayRange, distinct_days
from shelfcast.operators.ranking import with_row_number
from shelfcast.plans.inputs import JobInputs
from shelfcast.runtime import run_concurrently, materialize
from shelfcast.sources.readers import Source, read_table
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import SERIES_KEY


def write_stock_plan(output: JobOutput, plan: DataFrame, as_of_day: int) -> None:
    """Write the ``stock_plan`` CSV, sorted by predicted quantity in descending order."""
    sorted_plan = plan.select(*SERIES_KEY, "predicted_quantity").orderBy(
        *stock.stock_plan_ordering()
    )
    output.forecast_csv("stock_plan", sorted_plan, as_of_day)


def write_pair_forecast(
    output: JobOutput, pair_forecast: DataFrame, as_of_day: int
) -> None:
    """Write the ``customer_item_forecast`` CSV, excluding pairs forecast at less than one unit."""
    output.forecast_csv(
        "customer_item_forecast", stock.listed_pairs(pair_forecast), as_of_day
    )


def trailing_rate_stock_plan(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Build a rule-based 14-day stock plan per warehouse from each pair's trailing 30-day demand."""
    inputs = JobInputs(spark, data)
    as_of_day = inputs.calendar.last
    plan = materialize(
        stock.stock_plan(trailing_rate_forecast(inputs.purchases, as_of_day)).drop(
            "listed_pairs"
        )
    )
    write_stock_plan(
        JobOutput(spark, "trailing_rate_stock_plan", output_dir), plan, as_of_day
    )
    return plan.withColumns(stock.forecast_period(as_of_day))


def publish_stock_plan(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the planning tool's latest run as two CSV outputs for planners.

    One lists demand per customer and the other stock per warehouse. Returns the ranked plan.
    """
    planner_quantities = read_table(spark, data, "planner_quantities")
    latest_run = DayRange.of(planner_quantities, "as_of_date").tail()
    forecast = latest_run.rows_of(planner_quantities).withColumn(
        "predicted_quantity", floor_at_zero("planned_quantity")
    )
    plan = materialize(stock.stock_plan(forecast))
    output = JobOutput(spark, "publish_stock_plan", output_dir)
    ranked_plan, *_ = run_concurrently(
        spark,
        lambda: with_row_number(plan, stock.stock_plan_ordering(), "plan_rank"),
        lambda: write_pair_forecast(output, forecast, latest_run.last),
        lambda: write_stock_plan(output, plan, latest_run.last),
    )
    return ranked_plan.withColumns(stock.forecast_period(latest_run.last))


def prediction_collapse(spark: SparkSession, data: Source) -> DataFrame:
    """Return the most frequent planned quantities, to detect predictions collapsing to a few values."""
    planner_quantities = read_table(
        spark, data, "planner_quantities", "planned_quantity"
    )
    return profiling.most_frequent_values(planner_quantities, "planned_quantity")


def pair_forecast_errors(spark: SparkSession, data: Source) -> DataFrame:
    """Compute error metrics for past customer-item forecasts, overall and per warehouse."""
    inputs = JobInputs(spark, data)
    planner_quantities = inputs.table("planner_quantities").filter(
        col("planned_quantity").isNotNull()
    )
    labelled_forecasts = pairs.attach_demand_labels(
        planner_quantities,
        pairs.build_label_histories(inputs.purchases),
        inputs.calendar.labelled(),
    )
    forecasts_by_scope = labelled_forecasts.select(
        "quantity_next14d",
        floor_at_zero("planned_quantity").alias("predicted"),
        explode(array(lit("all"), col("warehouse_id").cast("string"))).alias("scope"),
    )
    return metrics.regression_metrics(
        forecasts_by_scope, "quantity_next14d", "predicted", ["scope"]
    )


def align_planner_forecasts(inputs: JobInputs, series_days: DataFrame) -> DataFrame:
    """Align planner runs that have complete labels with stored daily series demand, and decompose them."""
    planner_quantities = inputs.table(
        "planner_quantities", *series.SERIES_DATE_KEYS, "planned_quantity"
    )
    sales_range, run_days = run_concurrently(
        inputs.spark,
        lambda: DayRange.of(series_days),
        lambda: distinct_days(planner_quantities),
    )
    eval_range = (
        DayRange(sales_range.first, inputs.calendar.labelled().last)
        if sales_range.days
        else sales_range
    )
    actuals = series.build_baseline_panel(
        series_days,
        sales_range.first,
        [day for day in run_days if day in eval_range.days],
    )
    forecast = eval_range.rows_of(planner_quantities).withColumnRenamed(
        "planned_quantity", "predicted_quantity"
    )
    return stock.decompose_forecast(
        stock.align_forecast(actuals, stock.bottom_up(forecast))
    )


def forecast_alignment(spark: SparkSession, data: Source) -> DataFrame:
    """Roll past pair forecasts up to warehouses, and split each into useful, excess and missed stock."""
    inputs = JobInputs(spark, data)
    return align_planner_forecasts(inputs, inputs.store(inputs.series_days))


def inventory_metrics(spark: SparkSession, data: Source) -> DataFrame:
    """Compute overall fill rate, overstock, bias and naive baseline metrics for past stock forecasts."""
    return stock.inventory_metrics(forecast_alignment(spark, data))


def daily_inventory_metrics(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute fill rate, overstock, bias and scaled error by forecast date, and report their means."""
    daily_metrics = materialize(stock.daily_metrics(forecast_alignment(spark, data)))
    JobOutput(spark, "daily_inventory_metrics", output_dir).report(
        mean_of_dates=stock.mean_daily_metrics(daily_metrics)
    )
    return daily_metrics


def stock_scorecard(spark: SparkSession, data: Source) -> DataFrame:
    """Score past stock forecasts per series, per item and per warehouse."""
    return stock.build_scorecard(forecast_alignment(spark, data))


def worst_stock_offenders(spark: SparkSession, data: Source) -> DataFrame:
    """List the series and items that contribute most to missed demand and overstock."""
    return stock.top_error_contributors(stock_scorecard(spark, data))


def missed_series_history(
    spark: SparkSession, data: Source, series_count: int = 4
) -> DataFrame:
    """Return forecast and actual demand by date for the series with the most missed demand.

    Helps distinguish persistent under-forecasting from a single missed demand spike.
    """
    aligned_forecasts = materialize(forecast_alignment(spark, data))
    history = aligned_forecasts.join(
        stock.top_missed_demand_keys(aligned_forecasts, series_count), list(SERIES_KEY)
    )
    return history.select(*series.SERIES_DATE_KEYS, *stock.QUANTITIES)


def bucket_scorecard(spark: SparkSession, data: Source) -> DataFrame:
    """Score past stock forecasts, bucketed by actual demand."""
    return stock.bucket_scorecard(materialize(forecast_alignment(spark, data)))


def zero_demand_report(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Find stock planned where actual demand was zero, and report its share of total overstock."""
    aligned_forecasts = materialize(forecast_alignment(spark, data))
    JobOutput(spark, "zero_demand_report", output_dir).report(
        totals=stock.zero_demand_totals(aligned_forecasts)
    )
    return stock.zero_demand_series(aligned_forecasts)
