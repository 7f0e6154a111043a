"""Jobs that build and validate the feature and label tables for customer-item demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    sequence,
    unix_date,
)

from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.operators import metrics, pairs, profiling, routes, splits
from shelfcast.operators.calendar import distinct_days
from shelfcast.operators.splits import DateSplit
from shelfcast.operators.tables import alias_columns, unpivot_columns
from shelfcast.plans.ingest.upkeep import StoredTrade
from shelfcast.plans.inputs import JobInputs
from shelfcast.runtime import materialize
from shelfcast.sources.readers import Source
from shelfcast.sources.sinks import JobOutput
from shelfcast.terms import ROUTE_KEY, SEED

NUM_LARGEST_LABELS = 20


def _build_pair_histories(inputs: JobInputs) -> DataFrame:
    return pairs.build_pair_histories(inputs.stored_purchases)


def _build_labels(histories_df: DataFrame, inputs: JobInputs) -> DataFrame:
    return pairs.build_pair_panel(
        histories_df, inputs.calendar.labelled(), features=False, labels=True
    )


def _build_labelled_features(inputs: JobInputs) -> DataFrame:
    return pairs.build_pair_panel(
        _build_pair_histories(inputs), inputs.calendar.labelled(), labels=True
    )


def pair_features(spark: SparkSession, data: Source) -> DataFrame:
    """Build purchase history, cadence and warehouse features for each customer-item pair and date."""
    inputs = JobInputs(spark, data)
    return pairs.build_pair_panel(_build_pair_histories(inputs), inputs.calendar)


def pair_snapshot(spark: SparkSession, data: Source) -> DataFrame:
    """Build each pair's features as of the latest date, as input for daily scoring."""
    inputs = JobInputs(spark, data)
    return pairs.build_pair_panel(_build_pair_histories(inputs), inputs.calendar.tail())


def refreshed_pair_snapshot(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge new export files into the stored tables and return each pair's features as of the new latest date.

    The result matches `pair_snapshot` on the merged tables. In addition to the `purchase_fact_changes`
    tables, the job maintains running totals for days more than a month old, and rereads those days
    only if a correction updates or deletes one. Safe to interrupt and rerun.
    """
    stored_trade = StoredTrade(
        JobInputs(spark, data), JobOutput(spark, "refreshed_pair_snapshot", output_dir)
    )
    stored_trade.take_exports()
    _, features_df = stored_trade.pair_snapshot()
    return features_df


def pair_labels(spark: SparkSession, data: Source) -> DataFrame:
    """Label each pair and date with its purchases over the next 14 days and their main warehouse."""
    inputs = JobInputs(spark, data)
    return _build_labels(pairs.build_label_histories(inputs.purchases), inputs)


def pair_feature_invariants(spark: SparkSession, data: Source) -> DataFrame:
    """Check every pair feature row for values that indicate leakage or invalid data."""
    return pairs.check_feature_invariants(pair_features(spark, data))


def pair_label_audit(
    spark: SparkSession, data: Source, size: int = 10, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of demand labels and recompute each from the purchases."""
    inputs = JobInputs(spark, data)
    purchases_df = inputs.stored_purchases
    return pairs.audit_labels(
        _build_labels(pairs.build_label_histories(purchases_df), inputs),
        purchases_df,
        size,
        seed,
    )


def pair_feature_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Profile each pair feature's null rate, class separation and correlation with future quantity."""
    panel_df = _build_labelled_features(JobInputs(spark, data))
    return profiling.class_profile(
        panel_df, pairs.NUMERIC_FEATURES, "will_purchase_next14d", "quantity_next14d"
    )


def pair_class_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Summarize future quantity, purchase day count and stop ratio by purchase label.

    These columns are long-tailed, so quartiles are more informative than the means in the feature profile.
    """
    value_cols = ["quantity_next14d", "purchase_day_count_of_this_item", "stop_ratio"]
    long_df = unpivot_columns(
        _build_labelled_features(JobInputs(spark, data)),
        value_cols,
        "column_name",
        ["will_purchase_next14d"],
    )
    return profiling.describe(
        long_df, "value", ["column_name", "will_purchase_next14d"]
    )


def pair_label_distribution(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Summarize the class balance and warehouse distribution of the demand labels.

    Reports the largest labels, which tend to reveal data errors.
    """
    inputs = JobInputs(spark, data)
    labels_df = _build_labels(
        inputs.store(pairs.build_label_histories(inputs.purchases)), inputs
    )
    largest_labels_df = labels_df.orderBy(
        desc("quantity_next14d"), *pairs.PAIR_DATE_KEYS
    ).limit(NUM_LARGEST_LABELS)
    JobOutput(spark, "pair_label_distribution", output_dir).report(
        largest_labels=largest_labels_df
    )
    return profiling.label_distribution(
        labels_df,
        ["will_purchase_next14d", "mode_warehouse_next14d"],
        "quantity_next14d",
    )


def temporal_split(spark: SparkSession, data: Source) -> DataFrame:
    """Split the labelled pair history into training, validation and test periods and summarize each."""
    daily_counts_df = materialize(
        pair_labels(spark, data)
        .groupBy("as_of_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("will_purchase_next14d").alias("positives"),
        )
    )
    days = distinct_days(daily_counts_df)
    split_cols = {
        "70_15_15": DateSplit.for_fitting(days, fill_parts=True).part(),
        "nested_85": DateSplit.for_fitting(days, nested=True, fill_parts=True).part(),
    }
    return (
        daily_counts_df.withColumns(split_cols)
        .unpivot(daily_counts_df.columns, list(split_cols), "scheme", "part")
        .groupBy("scheme", "part")
        .agg(
            F.min("as_of_date").alias("first_date"),
            F.max("as_of_date").alias("last_date"),
            count("*").cast("int").alias("date_count"),
            F.sum("row_count").alias("row_count"),
            (F.sum("positives") / F.sum("row_count")).alias("positive_rate"),
        )
    )


def warehouse_rule_accuracy(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Evaluate how well a pair's usual warehouse predicts the warehouse of its next purchases.

    Stock plans allocate each forecast to the usual warehouse. Reports the confusion matrices.
    """
    positives_df = _build_labelled_features(JobInputs(spark, data)).filter(
        col("quantity_next14d") > 0
    )
    actual = col("mode_warehouse_next14d")
    predicted = col(pairs.USUAL_WAREHOUSE_COL)
    daily_confusion_df = materialize(
        metrics.confusion_matrix(positives_df, actual, predicted, ["as_of_date"])
    )
    split = DateSplit.cut(distinct_days(daily_confusion_df))
    confusion_df = (
        split.held_out.rows_of(daily_confusion_df)
        .groupBy(split.part().alias("part"), "actual", "predicted")
        .agg(F.sum("row_count").alias("row_count"))
    )
    JobOutput(spark, "warehouse_rule_accuracy", output_dir).report(
        confusion_matrix=confusion_df
    )
    return metrics.class_scores(confusion_df, ["part"]).withColumnRenamed(
        "label", "warehouse_id"
    )


def new_pair_demand(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Measure future demand from cold-start pairs, which a bottom-up forecast cannot cover.

    Reports the demand shares over the last 15% of dates, the models' test period.
    """
    inputs = JobInputs(spark, data)
    histories_df = inputs.store(pairs.build_label_histories(inputs.purchases))
    date_range = inputs.calendar.labelled().after_earliest(
        histories_df, pairs.PURCHASE_HISTORY.first_day
    )
    daily_df = materialize(pairs.demand_by_novelty(histories_df, date_range))
    test_df = daily_df.filter(
        DateSplit.cut(distinct_days(daily_df)).test.holds("as_of_date")
    )
    JobOutput(spark, "new_pair_demand", output_dir).report(
        latest_shares=pairs.novelty_summary(test_df)
    )
    return daily_df


def customer_catalogue_size(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the distinct items each customer bought before the latest date and report the distribution."""
    inputs = JobInputs(spark, data)
    sizes_df = materialize(
        inputs.purchase_lines.filter(
            col("order_date") < epoch_day_to_date(inputs.calendar.last)
        )
        .groupBy("customer_id")
        .agg(count_distinct("item_name").alias("catalogue_size"))
    )
    JobOutput(spark, "customer_catalogue_size", output_dir).report(
        sizes=profiling.describe(sizes_df, "catalogue_size")
    )
    return sizes_df


def price_demand_features(spark: SparkSession, data: Source) -> DataFrame:
    """Build rolling demand, price and discount features for customer-item-warehouse routes with frequent purchases."""
    return routes.build_price_demand_panel(
        routes.filter_frequent_routes(materialize(JobInputs(spark, data).route_days))
    )


def ordered_holdout(spark: SparkSession, data: Source) -> DataFrame:
    """Hold out the last 20% of route feature rows in key order, so that entire routes are excluded from training."""
    route_dates_df = materialize(
        JobInputs(spark, data).route_days.select(*ROUTE_KEY, "order_date")
    )
    ranges_df = splits.ordered_holdout_ranges(
        routes.filter_frequent_routes(route_dates_df), ROUTE_KEY
    )
    epoch_days = sequence(unix_date("first_date"), unix_date("last_date"))
    return (
        ranges_df.withColumn("day", explode(epoch_days))
        .withColumn("order_date", epoch_day_to_date(col("day")))
        .select(*ROUTE_KEY, "order_date", *alias_columns(splits.holdout_position()))
    )
