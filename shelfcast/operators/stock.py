"""Aggregate pair forecasts into stock plans and evaluate them against actual demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    grouping_id,
    least,
    lit,
    try_divide,
    when,
)

from shelfcast.functions.aggregates import fraction_where
from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.functions.numbers import (
    demand_bucket_label,
    demand_bucket_order,
    floor_at_zero,
    null_to_zero,
    round_quantity,
    safe_divide,
)
from shelfcast.operators.profiling import exact_quantiles
from shelfcast.operators.ranking import flag_top_n, top_n_per_group
from shelfcast.operators.series import SERIES_DATE_KEYS
from shelfcast.runtime import materialize
from shelfcast.terms import HORIZON_DAYS, PAIR_KEY, SERIES_KEY

# Published forecasts exclude rows below this many units.
MIN_LISTED_QUANTITY = 1
# A forecast must beat a baseline by more than floating-point error to count as a win.
WIN_TOLERANCE = 1e-9

BASELINES = ("persistence", "historical_mean")
QUANTITIES = (
    "actual_quantity",
    "predicted_quantity",
    "useful_quantity",
    "excess_quantity",
    "missed_quantity",
)
DAILY_RATIOS = (
    "vfr",
    "osr",
    "bias",
    "mase_persistence",
    "mase_historical_mean",
    "mean_fill_rate",
)


def forecast_period(as_of_day: int) -> dict[str, Column]:
    """Return the first and last date covered by a forecast made on ``as_of_day``."""
    return {
        "forecast_from": epoch_day_to_date(as_of_day + 1),
        "forecast_to": epoch_day_to_date(as_of_day + HORIZON_DAYS),
    }


def stock_plan_ordering() -> list[Column | str]:
    """Return the sort order for published stock plans."""
    return [desc("predicted_quantity"), *SERIES_KEY]


def is_publishable() -> Column:
    """Return whether a row's ``predicted_quantity`` is large enough to publish."""
    return round_quantity("predicted_quantity") >= MIN_LISTED_QUANTITY


def listed_pairs(pair_forecast: DataFrame) -> DataFrame:
    """Return the publishable pair forecasts with rounded quantities."""
    return pair_forecast.filter(is_publishable()).select(
        *PAIR_KEY,
        "warehouse_id",
        round_quantity("predicted_quantity").alias("predicted_quantity"),
    )


def bottom_up(pair_forecast: DataFrame) -> DataFrame:
    """Sum pair forecasts, floored at 0, per warehouse, item and as-of date."""
    return pair_forecast.groupBy(*SERIES_DATE_KEYS).agg(
        F.sum(floor_at_zero("predicted_quantity")).alias("predicted_quantity")
    )


def stock_plan(
    pair_forecast: DataFrame, minimum: float = MIN_LISTED_QUANTITY
) -> DataFrame:
    """Compute the quantity to stock per warehouse and item, summing before rounding so small forecasts still count."""
    plan = pair_forecast.groupBy(*SERIES_KEY).agg(
        round_quantity(F.sum("predicted_quantity")).alias("predicted_quantity"),
        count("*").alias("pair_count"),
        count_if(is_publishable()).alias("listed_pairs"),
    )
    return plan.filter(col("predicted_quantity") >= minimum)


def align_forecast(
    actuals: DataFrame, forecast: DataFrame, how: str = "full"
) -> DataFrame:
    """Join a series forecast to actual demand and baselines, filling missing values with 0."""
    return actuals.join(forecast, list(SERIES_DATE_KEYS), how).fillna(0.0)


def decompose_forecast(aligned_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decompose each row into fulfilled demand, excess stock and missed demand, and add row-level error metrics."""
    actual = col("actual_quantity")
    predicted = col("predicted_quantity")
    fulfilled = least(predicted, actual)
    excess = floor_at_zero(predicted - actual)
    abs_error = F.abs(predicted - actual)
    return aligned_df.select(
        *keep,
        *SERIES_DATE_KEYS,
        actual,
        predicted,
        fulfilled.alias("useful_quantity"),
        excess.alias("excess_quantity"),
        floor_at_zero(actual - predicted).alias("missed_quantity"),
        *(f"{name}_baseline" for name in BASELINES),
        abs_error.alias("abs_error"),
        safe_divide(fulfilled, actual).alias("fill_rate"),
        safe_divide(excess, actual).alias("overstock_ratio"),
        safe_divide(abs_error, actual).alias("relative_error"),
        safe_divide(excess, predicted).alias("excess_share"),
    )


def _metric_aggregates(*names: str) -> list[Column]:
    """Return the named aggregates over `decompose_forecast` output. All scorecards share these definitions."""
    sums = {name: null_to_zero(F.sum(name)) for name in QUANTITIES}
    actual, predicted, fulfilled, excess, missed = sums.values()
    metrics = sums | {
        "row_count": count("*"),
        "vfr": safe_divide(fulfilled, actual),
        "osr": safe_divide(excess, actual),
        "miss_rate": safe_divide(missed, actual),
        "bias": safe_divide(predicted - actual, actual),
        "excess_share": safe_divide(excess, predicted),
        "model_mae": avg("abs_error"),
        "mean_actual": avg("actual_quantity"),
        "mean_prediction": avg("predicted_quantity"),
        "mean_relative_error": avg("relative_error"),
        "mean_fill_rate": avg("fill_rate"),
        "mean_overstock_ratio": avg("overstock_ratio"),
    }
    for baseline in BASELINES:
        baseline_error = F.abs(col(f"{baseline}_baseline") - col("actual_quantity"))
        metrics[f"{baseline}_mae"] = avg(baseline_error)
        metrics[f"mase_{baseline}"] = try_divide(
            F.sum("abs_error"), F.sum(baseline_error)
        )
        metrics[f"wins_{baseline}_percent"] = (
            fraction_where(baseline_error - col("abs_error") > WIN_TOLERANCE) * 100
        )
    return [metrics[name].alias(name) for name in names]


def inventory_metrics(decomposed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute pooled fill rate (``vfr``), overstock ratio (``osr``), bias, and errors relative to both baselines."""
    baseline_metrics = (
        template.format(name)
        for template in ("{}_mae", "mase_{}", "wins_{}_percent")
        for name in BASELINES
    )
    return decomposed_df.groupBy(*by).agg(
        *_metric_aggregates(
            "row_count",
            *QUANTITIES,
            "vfr",
            "osr",
            "bias",
            "excess_share",
            "model_mae",
            *baseline_metrics,
        )
    )


def daily_metrics(decomposed_df: DataFrame) -> DataFrame:
    """Compute the pooled ratios for each as-of date with positive demand."""
    daily_df = decomposed_df.groupBy("as_of_date").agg(
        *_metric_aggregates("row_count", *QUANTITIES, *DAILY_RATIOS)
    )
    return daily_df.filter(col("actual_quantity") > 0).withColumnRenamed(
        "row_count", "series_count"
    )


def mean_daily_metrics(daily_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each ratio from `daily_metrics`."""
    return daily_df.agg(*(avg(name).alias(name) for name in DAILY_RATIOS))


def build_scorecard(decomposed_df: DataFrame) -> DataFrame:
    """Aggregate quantities and ratios per series, item and warehouse. ``level`` identifies the grouping set."""
    metrics = _metric_aggregates(
        *QUANTITIES, "vfr", "osr", "miss_rate", "bias", "excess_share"
    )
    grouping_sets = [
        ["as_of_date", *keys] for keys in (SERIES_KEY, ["warehouse_id"], ["item_name"])
    ]
    level = lit(["series", "warehouse", "item"])[grouping_id().cast("int")]
    daily_df = decomposed_df.groupingSets(grouping_sets, "as_of_date", *SERIES_KEY).agg(
        level.alias("level"), *_metric_aggregates(*QUANTITIES)
    )
    return daily_df.groupBy("level", *SERIES_KEY).agg(
        count("*").cast("int").alias("days_present"), *metrics
    )


def top_error_contributors(scorecard: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` series and items from `build_scorecard` by missed demand and by excess stock."""
    error_map = create_map(
        lit("missed"), "missed_quantity", lit("excess"), "excess_quantity"
    )
    candidates_df = scorecard.filter(col("level") != "warehouse").select(
        "*", explode(error_map).alias("measure", "quantity")
    )
    ranked_df = top_n_per_group(
        candidates_df,
        [desc("quantity"), *SERIES_KEY],
        n,
        "offender_rank",
        ["level", "measure"],
    )
    return ranked_df.select(
        "level",
        "measure",
        "offender_rank",
        *SERIES_KEY,
        "quantity",
        "actual_quantity",
        "predicted_quantity",
    )


def top_missed_demand_keys(decomposed_df: DataFrame, n: int) -> DataFrame:
    """Return the keys of the ``n`` series with the most missed demand. The result is small, so it is broadcast."""
    missed_df = decomposed_df.groupBy(*SERIES_KEY).agg(
        F.sum("missed_quantity").alias("missed")
    )
    return broadcast(
        materialize(
            missed_df.orderBy(desc("missed"), *SERIES_KEY).limit(n).drop("missed")
        )
    )


def bucket_scorecard(decomposed_df: DataFrame) -> DataFrame:
    """Compute forecast metrics for each bucket of actual demand."""
    pooled_metrics = ("row_count", *QUANTITIES, "vfr", "osr")
    mean_metrics = (
        "mean_actual",
        "mean_prediction",
        "mean_relative_error",
        "mean_fill_rate",
        "mean_overstock_ratio",
    )
    bucketed_df = decomposed_df.withColumn(
        "bucket_order", demand_bucket_order(col("actual_quantity"))
    )
    medians_df = exact_quantiles(
        bucketed_df, "actual_quantity", {"median_actual": 0.5}, ["bucket_order"]
    )
    metrics_df = bucketed_df.groupBy("bucket_order").agg(
        *_metric_aggregates(*pooled_metrics, "model_mae", *mean_metrics)
    )
    return metrics_df.join(medians_df, "bucket_order").select(
        demand_bucket_label(col("bucket_order")).alias("bucket"),
        "bucket_order",
        *pooled_metrics,
        col("model_mae").alias("mae"),
        "median_actual",
        *mean_metrics,
    )


def zero_demand_series(decomposed_df: DataFrame, n: int = 20) -> DataFrame:
    """Sum each series' planned stock over as-of dates with zero actual demand, and flag the ``n`` largest."""
    total_rows, total_excess = decomposed_df.agg(
        *_metric_aggregates("row_count", "excess_quantity")
    ).first()
    zero_demand_df = (
        decomposed_df.filter(col("actual_quantity") == 0)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("zero_dates"),
            F.sum("predicted_quantity").alias("predicted_quantity"),
        )
        .withColumn("row_share", try_divide("zero_dates", lit(total_rows)))
        .withColumn("excess_share", try_divide("predicted_quantity", lit(total_excess)))
    )
    return flag_top_n(
        zero_demand_df, SERIES_KEY, stock_plan_ordering(), n, "among_worst"
    )


def zero_demand_totals(decomposed_df: DataFrame) -> DataFrame:
    """Count the rows with zero demand and compute their share of total excess stock."""
    is_zero_demand = col("actual_quantity") == 0
    planned_qty = null_to_zero(F.sum(when(is_zero_demand, col("predicted_quantity"))))
    return decomposed_df.agg(
        count_if(is_zero_demand).alias("zero_rows"),
        fraction_where(is_zero_demand).alias("row_share"),
        planned_qty.alias("planned_quantity"),
        try_divide(planned_qty, F.sum("excess_quantity")).alias("excess_share"),
    )
