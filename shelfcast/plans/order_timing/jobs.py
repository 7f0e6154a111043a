"""Jobs that predict each customer's order count and order days over the next 14 days."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from shelfcast.functions.numbers import order_count
from shelfcast.models import explain
from shelfcast.models.binned import TRAINS, VALIDATES
from shelfcast.models.day_scorers import (
    DayRanker,
    IndependentDays,
    day_shards,
    day_weights,
    fit_days,
)
from shelfcast.models.encoding import require_both_classes
from shelfcast.models.learners import (
    STANDARD_LEARNERS,
    THOROUGH_LEARNERS,
    LearnerConfig,
)
from shelfcast.models.order_calendar import (
    DAY_MODELS,
    StoredCalendar,
    deliver_day_models,
)
from shelfcast.models.order_count import (
    PREDICTED_COUNT_COL,
    OrderTimingDataset,
    filter_since_first_order,
)
from shelfcast.models.strategies import Strategies, TunedChain, flag_top_k
from shelfcast.operators import facts, metrics, rfm
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.customers import (
    build_customer_histories,
    build_customer_panel,
    feature_columns,
)
from shelfcast.operators.day_profiles import (
    explode_by_day,
    build_leaderboard,
    ranking_quality,
    with_overlap,
)
from shelfcast.operators.tables import alias_columns, small_table, union_all
from shelfcast.plans.ingest.jobs import merge_order_exports
from shelfcast.plans.inputs import JobInputs
from shelfcast.plans.next_day.jobs import deliver_tomorrow, fit_next_day_model
from shelfcast.runtime import run_concurrently, materialize, store
from shelfcast.sources.readers import Source
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import CUSTOMER_DATE_KEY

LEADERBOARD_DECIMALS = 4

# Thorough day models with the standard count model, so counts match the defaults of `order_count_model` and `out_of_fold_counts`.
THOROUGH_DAY_LEARNERS = replace(
    THOROUGH_LEARNERS, order_count=STANDARD_LEARNERS.order_count
)


def prepare_order_timing(inputs: JobInputs, nested: bool = False) -> OrderTimingDataset:
    """Persist the customer histories and split them by date. Raises if there are too few dates."""
    return OrderTimingDataset.prepare(
        inputs.store(build_customer_histories(inputs.customer_days)),
        inputs.calendar,
        nested,
    )


def _compute_count_accuracy(test_df: DataFrame) -> DataFrame:
    return metrics.count_accuracy(test_df, "target_order_count", PREDICTED_COUNT_COL)


def _build_threshold_table(
    spark: SparkSession, key_col: str, chains: Mapping[str, TunedChain]
) -> DataFrame:
    rows = [
        (name, tuned_chain.percent, tuned_chain.tolerant_jaccard)
        for name, tuned_chain in chains.items()
    ]
    return small_table(
        spark, f"{key_col} string, threshold_percent int, tolerant_jaccard double", rows
    )


def order_profile(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Predict on which of the next 14 days each customer will order.

    A count model predicts the number of order days, which a chain of daily classifiers uses as its budget.
    Writes the ``order_profile`` CSV with one flag column per date. Reports the threshold and classifier
    type selected on the validation set, and the count and flag accuracy on the test set.
    """
    dataset = prepare_order_timing(JobInputs(spark, data), nested=True)
    strategies = Strategies.prepare(dataset, learners)
    candidate_chains = strategies.rival_chains(budgeted=True)
    link_type, best_chain = next(iter(candidate_chains.items()))
    today = dataset.calendar.tail()
    unlabelled_df = strategies.with_count(dataset.rows(today, labels=False))
    scored_df = best_chain.run(
        strategies.test.unionByName(unlabelled_df, allowMissingColumns=True)
    )
    test_df = dataset.split.test.rows_of(scored_df)
    profiles_df = today.rows_of(scored_df)
    passthrough_cols = [*CUSTOMER_DATE_KEY, PREDICTED_COUNT_COL, "threshold"]
    output = JobOutput(spark, "order_profile", output_dir)
    output.calendar_csv("order_profile", profiles_df, dataset.calendar.last)
    output.report(
        count_accuracy=_compute_count_accuracy(strategies.test),
        chosen_threshold=_build_threshold_table(
            spark, "links", {link_type: best_chain}
        ),
        link_comparison=_build_threshold_table(spark, "links", candidate_chains),
        profile_accuracy=build_leaderboard(test_df),
    )
    return explode_by_day(
        profiles_df,
        passthrough_cols,
        probability="day_scores",
        will_order="predicted_days",
    ).select(
        "customer_id",
        date_add("as_of_date", "future_day").alias("forecast_date"),
        order_count(PREDICTED_COUNT_COL).alias(PREDICTED_COUNT_COL),
        "probability",
        "threshold",
        "will_order",
    )


def order_calendar_refresh(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    model_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
    day_model: str | None = None,
) -> DataFrame:
    """Merge new export files into the stored orders and regenerate the order calendar from saved models.

    ``model_dir`` is the output directory of a chain, ranker or day network training job, and ``day_model``
    selects a model if it contains several. Without ``model_dir``, the first run fits the `order_profile`
    models on the orders excluding the new files and saves them in this job's directory. Maintains ``orders``
    as `merge_order_exports` does and writes the ``order_profile`` CSV. Safe to interrupt and rerun.
    """
    output = JobOutput(spark, "order_calendar_refresh", output_dir)
    if not model_dir and not any(
        output.current(f"models/{name}") for name in DAY_MODELS
    ):
        strategies = Strategies.prepare(
            prepare_order_timing(JobInputs(spark, data), nested=True), learners
        )
        strategies.require_dates()
        best_chain, _ = strategies.rival_chains(budgeted=True).values()
        deliver_day_models(output, strategies, budget_chain=best_chain.to_table(spark))
    calendar_model = StoredCalendar.load(
        JobOutput(spark, "order_calendar_refresh", model_dir or output.folder),
        day_model,
    )

    orders_df = merge_order_exports(spark, data, output.folder)
    calendar = DayRange.of(orders_df)
    histories_df = build_customer_histories(facts.customer_days(orders_df))
    profiles_df = calendar_model.run(
        build_customer_panel(
            histories_df, calendar.tail(), feature_columns(calendar.first, filled=True)
        )
    )
    output.calendar_csv("order_profile", profiles_df, calendar.last)
    return explode_by_day(
        profiles_df,
        [*CUSTOMER_DATE_KEY, PREDICTED_COUNT_COL],
        score="day_scores",
        will_order="predicted_days",
    ).select(
        "customer_id",
        date_add("as_of_date", "future_day").alias("forecast_date"),
        lit(calendar_model.day_model).alias("day_model"),
        order_count(PREDICTED_COUNT_COL).alias(PREDICTED_COUNT_COL),
        "score",
        "will_order",
    )


def order_count_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Train a model of each customer's number of order days in the next 14 days and evaluate it on later dates.

    Reports accuracy on all test rows and on the subset where the customer had already placed an order.
    The model is trained only on rows meeting that condition and is not intended for others.
    """
    dataset = prepare_order_timing(JobInputs(spark, data))
    scored_df = dataset.fit_count_model(learners.order_count).score(
        dataset.rows(dataset.split.test), PREDICTED_COUNT_COL
    )
    test_df = materialize(
        scored_df.select(
            *CUSTOMER_DATE_KEY,
            "days_since_first_order",
            "target_order_count",
            PREDICTED_COUNT_COL,
        )
    )
    JobOutput(spark, "order_count_model", output_dir).report(
        count_accuracy=_compute_count_accuracy(test_df),
        started_count_accuracy=_compute_count_accuracy(
            filter_since_first_order(test_df)
        ),
    )
    return test_df.drop("days_since_first_order").withColumn(
        "order_count", order_count(PREDICTED_COUNT_COL)
    )


def order_count_attributions(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Compute Shapley values for each order count prediction in the test set and rank features by importance."""
    dataset = prepare_order_timing(JobInputs(spark, data))
    model = dataset.fit_count_model(learners.order_count)
    test_df = dataset.rows(dataset.split.test, labels=False)
    attributions_df = store(explain.shapley_values(model, test_df, CUSTOMER_DATE_KEY))
    ranking_df = explain.rank_attributions(attributions_df)
    JobOutput(spark, "order_count_attributions", output_dir).report(
        feature_ranking=ranking_df
    )
    return attributions_df


def boosted_order_training(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = THOROUGH_LEARNERS,
) -> DataFrame:
    """Train the boosted order-count and next-day models and return their learning curves.

    Saves both under ``models/``, truncated to the tree count with the lowest validation error. Reports
    count accuracy on the test set and writes tomorrow's ``order_probabilities``.
    """
    inputs = JobInputs(spark, data)
    output = JobOutput(spark, "boosted_order_training", output_dir)
    dataset = prepare_order_timing(inputs, nested=True)
    spend_histories_df = materialize(rfm.spend_histories(inputs.customer_days))
    count_model, next_day_model = run_concurrently(
        spark,
        lambda: dataset.fit_count_model(learners.order_count, started_only=False),
        lambda: fit_next_day_model(spend_histories_df, inputs.calendar, learners),
    )
    models = {"order_count": count_model, "next_day": next_day_model}
    for name, model in models.items():
        output.table(f"models/{name}", model.to_table(spark))
    output.report(
        count_accuracy=_compute_count_accuracy(
            count_model.score(dataset.rows(dataset.split.test), PREDICTED_COUNT_COL)
        )
    )
    deliver_tomorrow(next_day_model, spend_histories_df, inputs.calendar, output)
    return explain.curve_table(spark, models)


def out_of_fold_counts(
    spark: SparkSession, data: Source, learners: LearnerConfig = STANDARD_LEARNERS
) -> DataFrame:
    """Predict out-of-fold order counts from earlier dates only, as training input for second-stage models."""
    counts_df = prepare_order_timing(JobInputs(spark, data)).out_of_fold_counts(
        learners.order_count
    )
    return counts_df.select(
        *CUSTOMER_DATE_KEY,
        "fold",
        "train_end_date",
        "target_order_count",
        PREDICTED_COUNT_COL,
    )


def classifier_chain_profile(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Predict the 14 days after each test date in sequence, passing each prediction to the next classifier."""
    profiles_df = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    ).classifier_chain()
    JobOutput(spark, "classifier_chain_profile", output_dir).report(
        profile_accuracy=build_leaderboard(profiles_df)
    )
    daily_df = explode_by_day(
        profiles_df,
        [*CUSTOMER_DATE_KEY, "threshold"],
        label="order_days",
        probability="day_scores",
        flagged="predicted_days",
    )
    return daily_df.select(
        *CUSTOMER_DATE_KEY, "future_day", "label", "probability", "threshold", "flagged"
    )


def boosted_chain_training(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = THOROUGH_DAY_LEARNERS,
) -> DataFrame:
    """Train both 14-day chains with boosted trees as links and return each link's loss by tree count.

    Each link uses the base customer features, the earlier flags and the total or remaining order count.
    Saves both chains under ``models/`` with all their trees and the threshold selected on the
    validation set. Reports those thresholds and the test accuracy of the chains' own predictions.
    """
    strategies = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    )
    examples = strategies.all_examples()
    output = JobOutput(spark, "boosted_chain_training", output_dir)

    def fit_and_score(name: str) -> tuple[TunedChain, DataFrame]:
        budgeted = name == "budget_chain"
        tuned_chain = TunedChain.fit(
            learners.boosted_link,
            examples,
            strategies.validation,
            budgeted,
            habits=False,
        )
        return tuned_chain, tuned_chain.run(strategies.test).withColumn(
            "chain", lit(name)
        )

    chain_names = "budget_chain", "classifier_chain"
    tuned_chains, prediction_dfs = zip(
        *run_concurrently(
            spark, *(partial(fit_and_score, name) for name in chain_names)
        )
    )
    chains = dict(zip(chain_names, tuned_chains))
    deliver_day_models(
        output,
        strategies,
        **{name: tuned_chain.to_table(spark) for name, tuned_chain in chains.items()},
    )
    output.report(
        chosen_threshold=_build_threshold_table(spark, "chain", chains),
        profile_accuracy=build_leaderboard(union_all(prediction_dfs), ["chain"]),
    )
    rows = [
        (
            name,
            day,
            tree_count,
            link.curve.train_rows,
            link.curve.validation_rows,
            *losses,
        )
        for name, tuned_chain in chains.items()
        for day, link in enumerate(tuned_chain.chain.links, start=1)
        for tree_count, losses in enumerate(link.curve.errors.tolist())
    ]
    schema = (
        "chain string, future_day int, tree_count int, train_rows bigint, validation_rows bigint, "
        "train_loss double, validation_loss double"
    )
    return small_table(spark, schema, rows)


def _report_top_k(profiles_df: DataFrame, output: JobOutput) -> None:
    output.report(
        ranking_quality=ranking_quality(profiles_df, "day_scores"),
        profile_accuracy=build_leaderboard(profiles_df),
    )


def _write_top_k(profiles_df: DataFrame, output: JobOutput) -> DataFrame:
    _report_top_k(profiles_df, output)
    daily_df = explode_by_day(
        profiles_df,
        [*CUSTOMER_DATE_KEY, "order_count"],
        label="order_days",
        score="day_scores",
        flagged="predicted_days",
    )
    return daily_df.select(
        *CUSTOMER_DATE_KEY, "future_day", "label", "score", "order_count", "flagged"
    )


def day_ranker_profile(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Train a model to rank the next 14 days by order likelihood and flag the top k, where k is the predicted count."""
    profiles_df = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    ).ranker_top_k()
    return _write_top_k(profiles_df, JobOutput(spark, "day_ranker_profile", output_dir))


def day_ranker_training(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = THOROUGH_DAY_LEARNERS,
) -> DataFrame:
    """Train the boosted ranker for the next 14 days and return its error and NDCG by tree count.

    Saves ``models/day_ranker``, truncated to the tree count with the best validation NDCG, and reports
    its ranking quality and flag accuracy on the test set.
    """
    strategies = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    )
    ranker = DayRanker.fit(learners.day_ranker, strategies.all_examples(), habits=False)
    output = JobOutput(spark, "day_ranker_training", output_dir)
    curve = ranker.curve
    deliver_day_models(output, strategies, day_ranker=ranker.to_table(spark))
    _report_top_k(flag_top_k(ranker.score(strategies.test)), output)
    rows = [
        (
            tree_count,
            curve.train_rows,
            curve.validation_rows,
            *errors,
            ndcg,
            tree_count == curve.best,
        )
        for tree_count, (errors, ndcg) in enumerate(
            zip(curve.errors.tolist(), curve.ndcg.tolist())
        )
    ]
    schema = (
        "tree_count int, train_groups bigint, validation_groups bigint, "
        "train_error double, validation_error double, validation_ndcg double, is_best boolean"
    )
    return small_table(spark, schema, rows)


def independent_day_profile(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Score each of the next 14 days independently and flag the top k, where k is the predicted count."""
    profiles_df = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    ).independent_top_k()
    return _write_top_k(
        profiles_df, JobOutput(spark, "independent_day_profile", output_dir)
    )


def day_network_training(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = THOROUGH_DAY_LEARNERS,
) -> DataFrame:
    """Train the neural network that scores the next 14 days and return its loss per epoch.

    ``baseline_loss`` is the loss of a constant 0.5 prediction. Saves the best epoch's model and its input
    scaling as ``models/day_network``, and reports its ranking quality and flag accuracy on the test set.
    """
    strategies = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    )
    with day_shards(strategies.all_examples()) as shards:
        require_both_classes("training", shards.counts[TRAINS])
        fit_result = fit_days(learners.day_network, shards)
    output = JobOutput(spark, "day_network_training", output_dir)
    curve = fit_result.curve
    label_counts = shards.counts[VALIDATES]
    deliver_day_models(output, strategies, day_network=fit_result.best.to_table(spark))
    _report_top_k(
        flag_top_k(IndependentDays(fit_result.best).score(strategies.test)), output
    )
    baseline_loss = math.log(2) * float(
        label_counts @ day_weights(shards) / label_counts.sum()
    )
    rows = [
        (
            epoch + 1,
            curve.train_rows,
            curve.validation_rows,
            baseline_loss,
            *losses,
            epoch == curve.best,
        )
        for epoch, losses in enumerate(curve.errors.tolist())
    ]
    schema = (
        "epoch int, train_rows bigint, validation_rows bigint, "
        "baseline_loss double, train_loss double, validation_loss double, is_best boolean"
    )
    return small_table(spark, schema, rows)


def day_distribution_profile(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Model the distribution of orders over the next 14 days and decode it with top-k, threshold and power rules."""
    profiles_df = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    ).distribution()
    flag_cols = {
        "top_k_flag": "predicted_days",
        "threshold_flag": "threshold_days",
        "power_flag": "power_days",
    }
    decoded_df = profiles_df.unpivot(
        ["order_days"],
        [col(days_col).alias(flag) for flag, days_col in flag_cols.items()],
        "flag",
        "predicted_days",
    )
    JobOutput(spark, "day_distribution_profile", output_dir).report(
        profile_accuracy=build_leaderboard(decoded_df, ["flag"])
    )
    param_cols = ["threshold", "alpha", "power_threshold"]
    array_cols = {
        "label": "order_days",
        "share": "day_scores",
        "expectation": "expectations",
    } | flag_cols
    daily_df = explode_by_day(
        profiles_df,
        [*CUSTOMER_DATE_KEY, PREDICTED_COUNT_COL, *param_cols],
        **array_cols,
    )
    return daily_df.select(
        *CUSTOMER_DATE_KEY,
        "future_day",
        "label",
        PREDICTED_COUNT_COL,
        "share",
        "expectation",
        *param_cols,
        *flag_cols,
    )


def chain_link_comparison(
    spark: SparkSession, data: Source, learners: LearnerConfig = STANDARD_LEARNERS
) -> DataFrame:
    """Compare boosted and linear links in both order chains on the validation and test sets.

    Returns one row per chain and link type (``links``). ``chosen`` marks the type selected on the validation
    set, and the metrics from `build_leaderboard` show whether it also performs best on the test set.
    """
    strategies = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    )

    def evaluate_chain(chain_name: str, budgeted: bool) -> DataFrame:
        leaderboard_dfs = []
        for rank, (link_type, tuned_chain) in enumerate(
            strategies.rival_chains(budgeted).items()
        ):
            tuning_cols = {
                "chain": lit(chain_name),
                "links": lit(link_type),
                "chosen": lit(rank == 0),
                "threshold": lit(tuned_chain.percent / 100),
                "validation_jaccard": lit(tuned_chain.tolerant_jaccard).cast("double"),
            }
            leaderboard_dfs.append(
                build_leaderboard(tuned_chain.run(strategies.test)).select(
                    *alias_columns(tuning_cols), "*"
                )
            )
        return union_all(leaderboard_dfs)

    tasks = partial(evaluate_chain, "budget_chain", budgeted=True), partial(
        evaluate_chain, "classifier_chain", budgeted=False
    )
    return union_all(run_concurrently(spark, *tasks))


def profile_strategy_comparison(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    learners: LearnerConfig = STANDARD_LEARNERS,
) -> DataFrame:
    """Fit and compare seven strategies for allocating a predicted order count across 14 days.

    All strategies share the same count model and date split. Reports a leaderboard of test metrics.
    """
    profiles_df = Strategies.prepare(
        prepare_order_timing(JobInputs(spark, data)), learners
    ).compare()
    leaderboard_df = build_leaderboard(profiles_df, ["strategy"])
    rounded_cols = {
        name: F.round(name, LEADERBOARD_DECIMALS)
        for name, dtype in leaderboard_df.dtypes
        if dtype == "double"
    }
    JobOutput(spark, "profile_strategy_comparison", output_dir).report(
        leaderboard=leaderboard_df.withColumns(rounded_cols)
    )
    return with_overlap(profiles_df).select(
        "strategy",
        *CUSTOMER_DATE_KEY,
        col("order_days").alias("true_days"),
        "predicted_days",
        "tolerant_jaccard",
    )
