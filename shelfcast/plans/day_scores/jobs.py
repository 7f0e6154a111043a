"""Jobs that decode the day scores of order models and evaluate them against actual orders."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, unix_date

from shelfcast.errors import InputError
from shelfcast.functions.numbers import order_count
from shelfcast.functions.profiles import expected_orders, normalize, top_k_flags
from shelfcast.operators import day_profiles, facts, metrics, thresholds
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.customers import attach_order_labels
from shelfcast.plans.inputs import JobInputs
from shelfcast.runtime import run_concurrently
from shelfcast.sources.readers import Source, read_table
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import CUSTOMER_DATE_KEY

MAX_CALENDARS = 100
MODEL_KEYS = ["model_name"]
ORDER_THRESHOLD = 0.5


def _load_labelled_scores(spark: SparkSession, data: Source) -> DataFrame:
    """Load the complete score rows whose horizon has elapsed, labelled with the actual order days."""
    inputs = JobInputs(spark, data)
    scores_df = inputs.table("planner_day_scores")
    horizon_elapsed = (
        unix_date("as_of_date") <= inputs.calendar.labelled().last
        if inputs.calendar.days
        else lit(False)
    )
    eligible_df = scores_df.filter(horizon_elapsed & day_profiles.is_complete())
    return attach_order_labels(
        eligible_df,
        facts.filter_valid_date_orders(inputs.orders("customer_id", "order_date")),
    )


def _load_daily_scores(spark: SparkSession, data: Source) -> DataFrame:
    return day_profiles.explode_by_day(
        _load_labelled_scores(spark, data),
        MODEL_KEYS,
        label="order_days",
        score="day_scores",
    )


def _add_predicted_days(scores_df: DataFrame) -> DataFrame:
    with_count_df = scores_df.withColumn("order_count", order_count("expected_orders"))
    return with_count_df.withColumn(
        "predicted_days", top_k_flags(col("day_scores"), col("order_count"))
    )


def top_k_order_days(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Convert day scores and a predicted order count into a 14-day calendar per customer.

    Writes each model's latest run under ``calendars/`` and reports the incomplete rows.
    """
    scores_df = read_table(spark, data, "planner_day_scores")
    decoded_df = _add_predicted_days(scores_df.filter(day_profiles.is_complete()))
    calendars_df = decoded_df.select(
        *CUSTOMER_DATE_KEY, *MODEL_KEYS, "order_count", "predicted_days"
    )
    output = JobOutput(spark, "top_k_order_days", output_dir)

    def write_run(model_name: str, as_of_day: int) -> None:
        run_df = calendars_df.filter(
            (col("model_name") == model_name)
            & DayRange(as_of_day, as_of_day).holds("as_of_date")
        )
        output.calendar_csv(
            f"calendars/model-{quote(model_name, safe='')}", run_df, as_of_day
        )

    incomplete_df = scores_df.filter(~day_profiles.is_complete()).withColumn(
        "day_scores", to_json("day_scores")
    )
    latest_runs = (
        calendars_df.groupBy(*MODEL_KEYS)
        .agg(unix_date(F.max("as_of_date")))
        .take(MAX_CALENDARS + 1)
    )
    if len(latest_runs) > MAX_CALENDARS:
        raise InputError(
            f"Input planner_day_scores names over {MAX_CALENDARS} models, and each needs its own file."
        )
    run_concurrently(
        spark,
        lambda: output.report(incomplete_rows=incomplete_df),
        *(partial(write_run, *run) for run in latest_runs),
    )
    return calendars_df


def order_count_accuracy(spark: SparkSession, data: Source) -> DataFrame:
    """Measure how accurately each model predicted the number of order days in the next 14 days."""
    return metrics.count_accuracy(
        _load_labelled_scores(spark, data),
        "target_order_count",
        "expected_orders",
        MODEL_KEYS,
    )


def profile_leaderboard(spark: SparkSession, data: Source) -> DataFrame:
    """Compare models by the overlap of predicted and actual order days, both exact and with a one-day tolerance."""
    return day_profiles.build_leaderboard(
        _add_predicted_days(_load_labelled_scores(spark, data)), MODEL_KEYS
    )


def day_ranking_quality(spark: SparkSession, data: Source) -> DataFrame:
    """Measure how well each model ranks a customer's actual order days above the other days."""
    return day_profiles.ranking_quality(
        _load_labelled_scores(spark, data), "day_scores", MODEL_KEYS
    )


def profile_threshold_search(spark: SparkSession, data: Source) -> DataFrame:
    """Grid search for the score threshold that maximizes each model's tolerant Jaccard."""
    grid_df = thresholds.threshold_grid(
        _load_labelled_scores(spark, data), "day_scores", by=MODEL_KEYS
    )
    return thresholds.flag_best_settings(
        grid_df, "tolerant_jaccard", ["threshold_percent"], MODEL_KEYS
    )


def power_threshold_search(spark: SparkSession, data: Source) -> DataFrame:
    """Distribute each predicted order count across the days, then grid search the exponent and threshold."""
    expectations = expected_orders(normalize(col("day_scores")), col("expected_orders"))
    grid_df = thresholds.power_grid(
        _load_labelled_scores(spark, data).withColumn("expectations", expectations),
        "expectations",
        MODEL_KEYS,
    )
    return thresholds.flag_best_settings(
        grid_df, "tolerant_jaccard", ["alpha_tenths", "threshold_percent"], MODEL_KEYS
    )


def f1_threshold_search(spark: SparkSession, data: Source) -> DataFrame:
    """Grid search for the score threshold that maximizes each model's day-level F1."""
    grid_df = thresholds.f1_grid(
        _load_daily_scores(spark, data), "label", "score", by=MODEL_KEYS
    )
    return thresholds.flag_best_settings(
        grid_df, "f1", ["threshold_percent"], MODEL_KEYS
    )


def order_day_classification_report(
    spark: SparkSession, data: Source, threshold: float = ORDER_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each model's order and no-order predictions."""
    report_df = metrics.order_classification_report(
        _load_daily_scores(spark, data),
        col("label") == 1,
        col("score") >= threshold,
        MODEL_KEYS,
    )
    return report_df.withColumnRenamed("predicted_rows", "predicted_days")


def order_day_auc(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC of each model's day scores."""
    return metrics.curve_areas(
        metrics.cumulative_counts_by_score(
            _load_daily_scores(spark, data), "label", "score", MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def precision_recall_curve(spark: SparkSession, data: Source) -> DataFrame:
    """Compute precision and recall at every score of each model, for choosing an outreach threshold."""
    cumulative_counts_df = metrics.cumulative_counts_by_score(
        _load_daily_scores(spark, data), "label", "score", MODEL_KEYS
    )
    return metrics.precision_recall_curve(cumulative_counts_df, MODEL_KEYS)
