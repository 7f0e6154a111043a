"""Jobs that train, backtest and explain demand models, and build stock plans from their forecasts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from shelfcast.functions.numbers import log_quantity, round_quantity, run_rate_quantity
from shelfcast.models import explain, smoothing, trend_season
from shelfcast.models.demand import (
    PURCHASE,
    QUANTITY,
    PairDemand,
    SeriesDemand,
    deliver_model,
    forecast_from_stored,
    forecast_quantity,
    read_pair_model,
)
from shelfcast.models.learners import (
    STANDARD_LEARNERS,
    THOROUGH_LEARNERS,
    Examples,
    Learner,
    LearnerConfig,
    fit,
    passthrough_inputs,
)
from shelfcast.models.rolling import RollingOrigins
from shelfcast.models.updates import with_further_trees
from shelfcast.operators import (
    facts,
    metrics,
    pairs,
    rfm,
    routes,
    series,
    splits,
    stock,
)
from shelfcast.operators.calendar import DayRange, build_timelines_from_first_order
from shelfcast.operators.cleaning import active_series
from shelfcast.operators.pairs import PAIR_DATE_KEYS
from shelfcast.operators.ranking import sample_rows
from shelfcast.operators.tables import alias_columns, small_table
from shelfcast.plans.ingest.upkeep import StoredTrade
from shelfcast.plans.inputs import JobInputs
from shelfcast.plans.next_day.jobs import fit_next_day_model
from shelfcast.plans.order_timing.jobs import prepare_order_timing
from shelfcast.plans.stock.jobs import write_pair_forecast, write_stock_plan
from shelfcast.runtime import run_concurrently, materialize, spread, store
from shelfcast.sources.readers import Source
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import PAIR_KEY, ROUTE_KEY, SERIES_KEY

NUM_LARGEST_ERRORS = 25
BACKTEST_PERIODS = 3
MIN_SMOOTHING_SPAN = 30
MIN_SEASONAL_ORDER_DAYS = 16

PAIR_MODEL_PATH = "models/pair_quantity"
BASE_PAIR_MODEL_PATH = "models/base_pair_quantity"
SERIES_MODEL_PATH = "models/series_quantity"


def _prepare_pair_demand(inputs: JobInputs, nested: bool = False) -> PairDemand:
    return PairDemand.prepare(
        materialize(pairs.build_pair_histories(inputs.stored_purchases)),
        inputs.calendar,
        nested,
    )


def _prepare_series_demand(inputs: JobInputs, purchases_df: DataFrame) -> SeriesDemand:
    histories_df = inputs.store(
        series.build_demand_histories(
            series.daily_demand_and_reach(purchases_df, SERIES_KEY)
        )
    )
    return SeriesDemand.prepare(histories_df, inputs.calendar)


def _fit_model_if_missing(
    inputs: JobInputs, model_store: JobOutput, model_path: str, learners: LearnerConfig
) -> None:
    if not model_store.current(model_path):
        demand = _prepare_pair_demand(inputs, nested=True)
        deliver_model(
            model_store,
            model_path,
            demand.fit_quantity(learners.pair_quantity),
            demand.codes,
        )


def _compute_metrics_by_split(
    forecast_df: DataFrame, split: splits.DateSplit, label_col: str = QUANTITY
) -> DataFrame:
    return metrics.regression_metrics(
        forecast_df.withColumn("part", split.part()),
        label_col,
        "predicted_quantity",
        ["part"],
    )


def _build_bottom_up_backtest(
    inputs: JobInputs, pair_forecast_df: DataFrame, dates: DayRange
) -> DataFrame:
    """Return one row per series and date in ``dates``, with actuals, baselines and the summed pair forecasts."""
    purchases_df = inputs.stored_purchases
    actuals_df = series.build_baseline_panel(
        facts.daily_demand(purchases_df, SERIES_KEY),
        DayRange.of(purchases_df).first,
        dates,
    )
    return stock.align_forecast(
        actuals_df, stock.bottom_up(dates.rows_of(pair_forecast_df)), "left"
    )


def _report_backtest(
    output: JobOutput, backtest_df: DataFrame, errors_df: DataFrame
) -> None:
    decomposed_df = stock.decompose_forecast(backtest_df)
    output.report(
        forecast_errors=errors_df,
        pooled_metrics=stock.inventory_metrics(decomposed_df),
        daily_metrics=stock.daily_metrics(decomposed_df),
        largest_errors=decomposed_df.orderBy(
            desc("abs_error"), *series.SERIES_DATE_KEYS
        ).limit(NUM_LARGEST_ERRORS),
        scorecard=stock.build_scorecard(decomposed_df),
        bucket_scorecard=stock.bucket_scorecard(decomposed_df),
        zero_demand=stock.zero_demand_totals(decomposed_df),
    )


def inventory_plan(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Forecast customer-item demand and aggregate it into a 14-day stock plan per warehouse.

    Writes the CSVs ``customer_item_forecast`` and ``stock_plan``. For the latest labelled dates, reports
    pair-level errors and compares the aggregated forecast with actual demand and the baselines.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "inventory_plan", output_dir)
    demand = _prepare_pair_demand(inputs, nested=True)
    model = demand.fit_quantity(learners.pair_quantity)
    as_of_range = inputs.calendar.tail()

    def publish_plan() -> DataFrame:
        forecast_df = materialize(demand.forecast(model, as_of_range, labels=False))
        plan_df = materialize(stock.stock_plan(forecast_df))
        write_pair_forecast(output, forecast_df, as_of_range.last)
        write_stock_plan(output, plan_df, as_of_range.last)
        return plan_df

    def write_reports() -> None:
        test_forecast_df = store(demand.forecast(model, demand.split.test))
        backtest_df = _build_bottom_up_backtest(
            inputs, test_forecast_df, demand.split.test
        )
        output.report(
            forecast_errors=_compute_metrics_by_split(test_forecast_df, demand.split),
            pooled_metrics=stock.inventory_metrics(
                stock.decompose_forecast(backtest_df)
            ),
        )

    plan_df, _ = run_concurrently(spark, publish_plan, write_reports)
    period_cols = stock.forecast_period(as_of_range.last)
    return plan_df.withColumns(period_cols).select(
        *SERIES_KEY, *period_cols, "predicted_quantity"
    )


def customer_item_forecast(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Forecast 14-day demand for each known customer-item pair, along with its warehouse.

    Writes the publishable pairs to the CSV ``customer_item_forecast`` and reports the test errors.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "customer_item_forecast", output_dir)
    demand = _prepare_pair_demand(inputs, nested=True)
    model = demand.fit_quantity(learners.pair_quantity)
    as_of_range = inputs.calendar.tail()
    forecast_df, _ = run_concurrently(
        spark,
        lambda: materialize(demand.forecast(model, as_of_range, labels=False)),
        lambda: output.report(
            forecast_errors=_compute_metrics_by_split(
                demand.forecast(model, demand.split.test), demand.split
            )
        ),
    )
    write_pair_forecast(output, forecast_df, as_of_range.last)
    period_cols = stock.forecast_period(as_of_range.last)
    return forecast_df.withColumns(period_cols).select(
        *PAIR_KEY,
        "warehouse_id",
        *period_cols,
        "predicted_quantity",
        stock.is_publishable().alias("listed"),
    )


def boosted_demand_training(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = THOROUGH_LEARNERS,
) -> DataFrame:
    """Train the boosted pair and series demand models and return their per-iteration learning curves.

    Saves both under ``models/``, truncated to the tree count with the lowest validation error, and
    reports their errors on the validation and test dates.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "boosted_demand_training", output_dir)
    purchases_df = inputs.stored_purchases

    def train_and_evaluate(
        demand: PairDemand | SeriesDemand,
        learner: Learner,
        model_path: str,
        label_col: str,
    ):
        model = demand.fit_quantity(learner)
        deliver_model(output, model_path, model, demand.codes)
        return model, _compute_metrics_by_split(
            demand.forecast(model, demand.split.held_out), demand.split, label_col
        )

    (pair_model, pair_errors_df), (series_model, series_errors_df) = run_concurrently(
        spark,
        lambda: train_and_evaluate(
            _prepare_pair_demand(inputs, nested=True),
            learners.pair_quantity,
            PAIR_MODEL_PATH,
            QUANTITY,
        ),
        lambda: train_and_evaluate(
            _prepare_series_demand(inputs, purchases_df),
            learners.series_quantity,
            SERIES_MODEL_PATH,
            "actual_quantity",
        ),
    )
    output.report(
        pair_quantity_errors=pair_errors_df, series_quantity_errors=series_errors_df
    )
    return explain.curve_table(
        spark, {"pair_quantity": pair_model, "series_quantity": series_model}
    )


def refresh_from_exports(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    model_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Ingest new export files into the stored tables and regenerate the stock plan from the saved model.

    ``model_dir`` is the output directory of `boosted_demand_training` and defaults to this job's own.
    If it has no pair model, one is trained on the input tables, excluding the export files. Maintains the
    same tables as `refreshed_pair_snapshot`, and writes their rejected records and the CSV ``stock_plan``.
    The job is safe to interrupt and rerun.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "refresh_from_exports", output_dir)
    model_store = JobOutput(spark, "refresh_from_exports", model_dir or output.folder)
    _fit_model_if_missing(inputs, model_store, PAIR_MODEL_PATH, learners)
    stored_tables = StoredTrade(inputs, output)
    stored_tables.take_exports()
    as_of_day, features_df = stored_tables.pair_snapshot()
    forecast_df = forecast_from_stored(model_store, PAIR_MODEL_PATH, features_df)
    aggregations = {
        "pair_count": count("*"),
        "total_quantity": F.sum("total_quantity_of_this_item_till_now"),
        "quantity_last30d": F.sum("item_quantity_last30d"),
        "predicted_quantity": round_quantity(F.sum("predicted_quantity")),
    }
    grouped_by_series = forecast_df.withColumnRenamed(
        pairs.USUAL_WAREHOUSE_COL, "warehouse_id"
    ).groupBy(*SERIES_KEY)
    plan_df = materialize(
        grouped_by_series.agg(*alias_columns(aggregations)).withColumn(
            "listed", stock.is_publishable()
        )
    )
    write_stock_plan(output, plan_df.filter("listed"), as_of_day)
    return plan_df.select(
        *SERIES_KEY,
        *alias_columns(stock.forecast_period(as_of_day)),
        *aggregations,
        "listed",
    )


def demand_model_update(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    model_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Ingest new export files and continue boosting the saved pair model on dates after its training period.

    Returns the RMSE of a trial fit for each number of ``added_trees``, with ``kept`` marking the selected
    number, which is 0 if extra trees do not help. Saves the model for `refresh_from_exports` and maintains
    the tables of `purchase_fact_changes`. Every run starts from the same base model, so trees do not
    accumulate across runs. The base model is loaded from ``model_dir`` (another job's output directory)
    if given; otherwise the first run trains it without the export files.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "demand_model_update", output_dir)
    base_model_location = (
        (JobOutput(spark, "demand_model_update", model_dir), PAIR_MODEL_PATH)
        if model_dir
        else (output, BASE_PAIR_MODEL_PATH)
    )
    _fit_model_if_missing(inputs, *base_model_location, learners)
    stored_tables = StoredTrade(inputs, output)
    (base_model, encodings), _ = run_concurrently(
        spark, lambda: read_pair_model(*base_model_location), stored_tables.take_exports
    )
    new_dates = DayRange(
        encodings.last_training_day + 1,
        DayRange.of(stored_tables.orders.read()).labelled().last,
    )
    training_df = encodings.attach(
        pairs.build_pair_panel(
            pairs.build_pair_histories(stored_tables.fact.read()),
            new_dates,
            labels=True,
        ),
        PAIR_DATE_KEYS,
    )
    updated_model = with_further_trees(
        base_model, training_df, new_dates, col(QUANTITY), learners.pair_update
    )
    deliver_model(output, PAIR_MODEL_PATH, updated_model, encodings)
    curve = updated_model.curve
    curve_rows = [
        (added_trees, *errors, added_trees == curve.best)
        for added_trees, errors in enumerate(curve.errors.tolist())
    ]
    return small_table(
        spark,
        "added_trees int, train_error double, validation_error double, kept boolean",
        curve_rows,
    )


def bottom_up_backtest(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Train the pair demand model on early dates and evaluate its warehouse-level totals on later dates.

    Reports pair-level errors, pooled and per-date inventory metrics, the largest errors and the scorecards.
    """
    inputs = JobInputs(spark, data)
    demand = _prepare_pair_demand(inputs)
    holdout_df = store(
        demand.forecast(
            demand.fit_quantity(learners.pair_quantity), demand.split.held_out
        )
    )
    backtest_df = materialize(
        _build_bottom_up_backtest(inputs, holdout_df, demand.split.test)
    )
    errors_df = _compute_metrics_by_split(holdout_df, demand.split)
    _report_backtest(
        JobOutput(spark, "bottom_up_backtest", output_dir), backtest_df, errors_df
    )
    return backtest_df


def direct_inventory_backtest(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Forecast 14-day demand directly per warehouse and item, and evaluate it on later dates.

    Writes the same reports as the bottom-up backtest, but only for series with prior demand.
    """
    inputs = JobInputs(spark, data)
    demand = _prepare_series_demand(inputs, inputs.purchases)
    holdout_df = store(
        demand.forecast(
            demand.fit_quantity(learners.series_quantity), demand.split.held_out
        )
    )
    backtest_df = demand.split.test.rows_of(holdout_df)
    errors_df = _compute_metrics_by_split(holdout_df, demand.split, "actual_quantity")
    _report_backtest(
        JobOutput(spark, "direct_inventory_backtest", output_dir),
        backtest_df,
        errors_df,
    )
    return backtest_df


def relative_inventory_plan(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Build a 14-day stock plan per warehouse and item by predicting a multiple of its usual demand.

    Returns the series with demand before the as-of date and a forecast of at least one unit, along with their
    ``usual_quantity``. Writes the CSV ``stock_plan`` and backtest reports for the latest labelled dates.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "relative_inventory_plan", output_dir)
    demand = _prepare_series_demand(inputs, inputs.purchases)
    model = demand.fit_relative(learners.demand_multiple)
    as_of_range = inputs.calendar.tail()

    def publish_plan() -> DataFrame:
        publishable_df = forecast_quantity(model, demand.rows(as_of_range)).filter(
            stock.is_publishable()
        )
        quantity_cols = {
            name: round_quantity(name)
            for name in ("usual_quantity", "predicted_quantity")
        }
        plan_df = materialize(
            publishable_df.select(
                *SERIES_KEY,
                *alias_columns(stock.forecast_period(as_of_range.last) | quantity_cols),
            )
        )
        write_stock_plan(output, plan_df, as_of_range.last)
        return plan_df

    def write_reports() -> None:
        holdout_df = store(demand.forecast(model, demand.split.held_out))
        errors_df = _compute_metrics_by_split(
            holdout_df, demand.split, "actual_quantity"
        )
        _report_backtest(output, demand.split.test.rows_of(holdout_df), errors_df)

    plan_df, _ = run_concurrently(spark, publish_plan, write_reports)
    return plan_df


def forecast_approach_comparison(
    spark: SparkSession, data: Source, learners: LearnerConfig = STANDARD_LEARNERS
) -> DataFrame:
    """Compare the bottom-up and direct forecasts and both naive baselines on the same series and dates.

    Each model is trained on absolute quantities and, in its 'relative' variant, on multiples of the usual quantity.
    The two standalone backtests cover different rows. Here every approach is evaluated on every series,
    so demand for a series that an approach cannot forecast counts as missed.
    """
    inputs = JobInputs(spark, data)
    pair_demand = _prepare_pair_demand(inputs)
    series_demand = _prepare_series_demand(inputs, inputs.stored_purchases)
    test_dates = DayRange(
        max(pair_demand.split.test.first, series_demand.split.test.first),
        pair_demand.split.test.last,
    )
    return stock.inventory_metrics(
        _backtest_all_approaches(
            inputs, pair_demand, series_demand, test_dates, learners
        ),
        by=["approach"],
    )


def rolling_demand_backtest(
    spark: SparkSession,
    data: Source,
    learners: LearnerConfig = STANDARD_LEARNERS,
    periods: int = BACKTEST_PERIODS,
) -> DataFrame:
    """Compare the forecast approaches and baselines in a rolling-origin backtest over several periods.

    Returns the rows of `forecast_approach_comparison` for each period. As in production, a period's models
    train only on labels that were complete before it began. Periods with no such training dates
    are skipped. An approach that wins in every period is a safer choice than one that wins on average.
    """
    inputs = JobInputs(spark, data)
    pair_demand, series_demand = _prepare_pair_demand(inputs), _prepare_series_demand(
        inputs, inputs.stored_purchases
    )
    origins = RollingOrigins.within(
        pair_demand.split.train.union(pair_demand.split.test), periods
    )
    pair_demand, series_demand = (
        replace(demand, split=origins.splits[-1])
        for demand in (pair_demand, series_demand)
    )
    decomposed_df = _backtest_all_approaches(
        inputs, pair_demand, series_demand, origins.tested, learners, origins.fit
    )
    return stock.inventory_metrics(
        decomposed_df.withColumns(origins.period()), by=[*origins.period(), "approach"]
    )


def _backtest_all_approaches(
    inputs: JobInputs,
    pair_demand: PairDemand,
    series_demand: SeriesDemand,
    dates: DayRange,
    learners: LearnerConfig,
    fit_fn: Callable = fit,
) -> DataFrame:
    """Return the output of `stock.decompose_forecast` on ``dates`` for every ``approach``."""

    def fit_and_forecast(
        demand: PairDemand | SeriesDemand, learner: Learner, **options: bool
    ) -> list[DataFrame]:
        # Each fit keeps its training data on disk until it finishes, so fits on the same data run sequentially.
        models = demand.fit_quantity(learner, fit_fn), demand.fit_relative(
            learners.demand_multiple, fit_fn
        )
        return [demand.forecast(model, dates, **options) for model in models]

    (pair_forecast_df, relative_pair_forecast_df), (direct_df, relative_direct_df) = (
        run_concurrently(
            inputs.spark,
            lambda: fit_and_forecast(pair_demand, learners.pair_quantity, labels=False),
            lambda: fit_and_forecast(series_demand, learners.series_quantity),
        )
    )
    relative_bottom_up_df = stock.bottom_up(relative_pair_forecast_df)
    other_forecasts = {
        "direct": direct_df,
        "relative_direct": relative_direct_df,
        "relative_bottom_up": relative_bottom_up_df,
    }
    aligned_df = _build_bottom_up_backtest(inputs, pair_forecast_df, dates)
    for name, forecast_df in other_forecasts.items():
        aligned_df = stock.align_forecast(
            aligned_df,
            forecast_df.select(
                *series.SERIES_DATE_KEYS, forecast_df.predicted_quantity.alias(name)
            ),
        )
    baseline_cols = [f"{name}_baseline" for name in stock.BASELINES]
    approach_cols = [
        col("predicted_quantity").alias("bottom_up"),
        *other_forecasts,
        *baseline_cols,
    ]
    unpivoted_df = aligned_df.unpivot(
        [*series.SERIES_DATE_KEYS, "actual_quantity", *baseline_cols],
        approach_cols,
        "approach",
        "forecast",
    )
    return stock.decompose_forecast(
        unpivoted_df.withColumnRenamed("forecast", "predicted_quantity"),
        keep=["approach"],
    )


def pair_purchase_probability(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Predict the probability that a customer repurchases a known item within 14 days.

    The threshold is tuned for F1 on the validation dates. Reports metrics for the validation and test periods.
    """
    demand = _prepare_pair_demand(JobInputs(spark, data))
    holdout_df = demand.fit_purchase(learners.pair_purchase).score(
        demand.rows(demand.split.held_out), "probability"
    )
    scored_df = store(
        holdout_df.select(
            *PAIR_DATE_KEYS, demand.split.part().alias("part"), PURCHASE, "probability"
        )
    )
    threshold = demand.purchase_threshold(scored_df)
    predictions_df = scored_df.withColumns(
        {
            "threshold": lit(threshold),
            "flagged": (col("probability") >= threshold).cast("int"),
        }
    )
    confusion_df = metrics.confusion_matrix(
        predictions_df, col(PURCHASE), col("flagged"), ["part"]
    )
    JobOutput(spark, "pair_purchase_probability", output_dir).report(
        confusion_matrix=confusion_df,
        class_scores=metrics.class_scores(confusion_df, ["part"]),
        curve_areas=metrics.curve_areas(
            metrics.cumulative_counts_by_score(
                predictions_df, PURCHASE, "probability", ["part"]
            ),
            ["part"],
        ),
    )
    return predictions_df


def two_stage_quantity(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Forecast intermittent pair demand in two stages: a purchase classifier, then a quantity regressor."""
    demand = _prepare_pair_demand(JobInputs(spark, data))
    purchase_model, quantity_model = run_concurrently(
        spark,
        lambda: demand.fit_purchase(learners.pair_purchase),
        lambda: demand.fit_quantity_if_bought(learners.pair_quantity),
    )
    holdout_df = purchase_model.score(demand.rows(demand.split.held_out), "probability")
    holdout_df = forecast_quantity(quantity_model, holdout_df, "quantity_if_bought")
    scored_df = store(
        holdout_df.select(
            *PAIR_DATE_KEYS, QUANTITY, PURCHASE, "probability", "quantity_if_bought"
        )
    )
    threshold = demand.purchase_threshold(scored_df)
    predicted_quantity = when(
        col("probability") >= threshold, col("quantity_if_bought")
    ).otherwise(0.0)
    forecast_df = scored_df.select(
        *PAIR_DATE_KEYS,
        QUANTITY,
        "probability",
        lit(threshold).alias("threshold"),
        "quantity_if_bought",
        predicted_quantity.alias("predicted_quantity"),
    )
    JobOutput(spark, "two_stage_quantity", output_dir).report(
        forecast_errors=_compute_metrics_by_split(forecast_df, demand.split)
    )
    return demand.split.test.rows_of(forecast_df)


def run_rate_inventory_plan(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Estimate a daily run rate for frequently purchased items and build a 14-day stock plan from it.

    The features include the target day (target leakage), so the model smooths each route's latest
    day rather than predicting a future one, and the reported errors are optimistic. Writes the CSVs
    ``route_forecast`` and ``stock_plan``.
    """
    frequent_routes_df = materialize(
        routes.filter_frequent_routes(materialize(JobInputs(spark, data).route_days))
    )
    holdout_ranges_df = splits.ordered_holdout_ranges(frequent_routes_df, ROUTE_KEY)
    panel_df = store(
        routes.build_price_demand_panel(frequent_routes_df)
        .join(
            spread(holdout_ranges_df, *ROUTE_KEY).hint("shuffle_hash"), list(ROUTE_KEY)
        )
        .withColumns(
            {
                "part": splits.holdout_position()["part"],
                "log_quantity": log_quantity("quantity"),
            }
        )
        .drop("quantity", "first_date", "rows_before", "train_rows")
    )
    examples = Examples.of(panel_df.filter(col("part") == "train"))
    model = fit(
        learners.daily_rate,
        examples,
        passthrough_inputs(*routes.ROUTE_FEATURES),
        col("log_quantity"),
    )
    scored_df = model.score(panel_df, "log_rate")
    latest_df = scored_df.filter(col("order_date") == col("last_date"))
    forecast_df = materialize(
        latest_df.select(
            *ROUTE_KEY, run_rate_quantity("log_rate").alias("predicted_quantity")
        )
    )
    plan_df = stock.stock_plan(forecast_df, minimum=0).select(
        *SERIES_KEY, col("pair_count").alias("series_count"), "predicted_quantity"
    )

    output = JobOutput(spark, "run_rate_inventory_plan", output_dir)
    run_concurrently(
        spark,
        lambda: output.csv("route_forecast", forecast_df),
        lambda: output.csv(
            "stock_plan", plan_df.drop("series_count").orderBy(*SERIES_KEY)
        ),
        lambda: output.report(
            log_errors=metrics.regression_metrics(
                scored_df, "log_quantity", "log_rate", ["part"]
            )
        ),
    )
    return plan_df


def item_damped_trend_forecast(spark: SparkSession, data: Source) -> DataFrame:
    """Forecast each item's daily demand for 14 days by exponential smoothing with a damped trend."""
    inputs = JobInputs(spark, data)
    keys = ["item_name"]
    daily_df = active_series(
        facts.daily_demand(inputs.purchases, keys), keys, min_span=MIN_SMOOTHING_SPAN
    )
    return smoothing.damped_trend_forecast(
        build_timelines_from_first_order(daily_df, keys, inputs.calendar),
        keys,
        inputs.calendar.last,
    )


def trend_seasonal_forecast(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Fit trend and weekly seasonality to each customer's frequently purchased items, then backtest and forecast.

    Writes the CSV ``stock_plan``. Reports each route's training errors and the mean holdout errors.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "trend_seasonal_forecast", output_dir)
    active_routes_df = active_series(
        inputs.route_days, ROUTE_KEY, min_days=MIN_SEASONAL_ORDER_DAYS, positive=True
    )
    forecast_df = materialize(
        trend_season.trend_season_forecast(
            build_timelines_from_first_order(
                active_routes_df, ROUTE_KEY, inputs.calendar
            )
        )
    )
    run_concurrently(
        spark,
        lambda: write_stock_plan(
            output, stock.stock_plan(forecast_df, minimum=0), inputs.calendar.last
        ),
        lambda: output.report(
            training_errors=forecast_df.select(
                *ROUTE_KEY, *trend_season.TRAINING_METRICS
            ),
            mean_holdout_errors=forecast_df.agg(
                *(avg(name).alias(name) for name in trend_season.HOLDOUT_METRICS)
            ),
        ),
    )
    return forecast_df.drop(*trend_season.TRAINING_METRICS)


def shapley_attributions(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
    sample_size: int = 10_000,
) -> DataFrame:
    """Compute Shapley values for a sample of pair demand predictions and rank the features by contribution."""
    demand = _prepare_pair_demand(JobInputs(spark, data))
    test_df = demand.rows(demand.split.test, labels=False)
    model, sample_df = run_concurrently(
        spark,
        lambda: demand.fit_quantity(learners.pair_quantity),
        lambda: materialize(
            spread(sample_rows(test_df, PAIR_DATE_KEYS, sample_size), *PAIR_DATE_KEYS)
        ),
    )
    attributions_df = materialize(
        explain.shapley_values(model, sample_df, PAIR_DATE_KEYS).drop("feature_value")
    )
    JobOutput(spark, "shapley_attributions", output_dir).report(
        feature_ranking=explain.rank_attributions(attributions_df)
    )
    return attributions_df


def feature_importance(
    spark: SparkSession, data: Source, learners: LearnerConfig = STANDARD_LEARNERS
) -> DataFrame:
    """Rank the features of the two demand models and the two order models by importance."""
    inputs = JobInputs(spark, data)
    purchases_df = inputs.stored_purchases
    training_tasks = {
        "pair_quantity": lambda: _prepare_pair_demand(inputs).fit_quantity(
            learners.pair_quantity
        ),
        "series_quantity": lambda: _prepare_series_demand(
            inputs, purchases_df
        ).fit_quantity(learners.series_quantity),
        "order_count": lambda: prepare_order_timing(inputs).fit_count_model(
            learners.order_count
        ),
        "next_day_order": lambda: fit_next_day_model(
            materialize(rfm.spend_histories(inputs.customer_days)),
            inputs.calendar,
            learners,
        ),
    }
    return explain.importance_table(
        spark,
        dict(zip(training_tasks, run_concurrently(spark, *training_tasks.values()))),
    )
