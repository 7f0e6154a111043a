"""Regression and classification metrics for any prediction column, optionally per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.aggregates import fraction_where, has_multiple_values
from shelfcast.functions.numbers import null_to_zero, order_count
from shelfcast.operators.ranking import with_running_totals

CLASS_COUNTS = ("support", "predicted_rows", "hits")
CLASS_SCORES = ("precision", "recall", "f1")


def _error_aggregates(actual_col: str, predicted_col: str) -> list[Column]:
    error = col(predicted_col) - col(actual_col)
    return [avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse")]


def regression_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, RMSE and R-squared. R-squared is null when the actual values are constant."""
    error = col(predicted_col) - col(actual_col)
    r2 = when(
        has_multiple_values(actual_col),
        1 - try_divide(avg(error * error), var_pop(actual_col)),
    )
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *_error_aggregates(actual_col, predicted_col),
        r2.alias("r2"),
    )


def count_accuracy(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE and RMSE of raw order count predictions, and their accuracy after rounding."""
    abs_error = F.abs(order_count(predicted_col) - col(actual_col))
    return df.groupBy(*by).agg(
        count("*").alias("case_count"),
        *_error_aggregates(actual_col, predicted_col),
        fraction_where(abs_error == 0).alias("exact_accuracy"),
        fraction_where(abs_error <= 1).alias("within_one_accuracy"),
    )


def confusion_matrix(
    df: DataFrame, actual: Column, predicted: Column, by: Sequence[str]
) -> DataFrame:
    """Count the rows for each combination of ``actual`` and ``predicted`` class."""
    return df.groupBy(*by, actual.alias("actual"), predicted.alias("predicted")).agg(
        count("*").alias("row_count")
    )


def class_scores(
    confusion_df: DataFrame, by: Sequence[str], classes: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 per ``label`` (0 if undefined), plus accuracy and macro F1 per group.

    ``classes`` defaults to every class that appears as an actual or predicted value.
    """
    labels = (
        lit(list(classes)) if classes else array_distinct(array("actual", "predicted"))
    )
    is_actual, is_predicted = (
        col(name) == col("label") for name in ("actual", "predicted")
    )
    counts_df = (
        confusion_df.withColumn("label", explode(labels))
        .groupBy(*by, "label")
        .agg(
            *(
                null_to_zero(F.sum(when(condition, col("row_count")))).alias(name)
                for name, condition in zip(
                    CLASS_COUNTS, (is_actual, is_predicted, is_actual & is_predicted)
                )
            )
        )
    )
    support, predicted_count, true_positives = map(col, CLASS_COUNTS)
    f1 = null_to_zero(try_divide(2 * true_positives, support + predicted_count))
    group_window = Window.partitionBy(*by)
    return counts_df.withColumns(
        {
            "precision": null_to_zero(try_divide(true_positives, predicted_count)),
            "recall": null_to_zero(try_divide(true_positives, support)),
            "f1": f1,
            "accuracy": F.sum(true_positives).over(group_window)
            / F.sum(support).over(group_window),
            "macro_f1": avg(f1).over(group_window),
        }
    )


def order_classification_report(
    df: DataFrame, actual_order: Column, predicted_order: Column, by: Sequence[str]
) -> DataFrame:
    """Compute `class_scores` for 'order' and 'no_order', plus their 'macro' and 'weighted' averages."""
    actual, predicted = (
        when(is_order, "order").otherwise("no_order")
        for is_order in (actual_order, predicted_order)
    )
    scores_df = class_scores(
        confusion_matrix(df, actual, predicted, by), by, ["order", "no_order"]
    )
    weights = create_map(
        "label", lit(1), lit("macro"), lit(1), lit("weighted"), "support"
    )
    return (
        scores_df.select("*", explode(weights).alias("row_label", "weight"))
        .groupBy(*by, "row_label")
        .agg(
            *(F.sum(name).alias(name) for name in CLASS_COUNTS),
            *(
                (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
                for name in CLASS_SCORES
            ),
            F.max("accuracy").alias("accuracy"),
        )
    )


def cumulative_counts_by_score(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives at each distinct score, and cumulatively at or above it.

    Scores are neither binned nor rounded, and the sort is distributed across the cluster.
    """
    counts_df = df.groupBy(*by, col(score_col).alias("threshold")).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) != 1).alias("negatives"),
    )
    return with_running_totals(
        counts_df, [desc("threshold")], ["positives", "negatives"], by
    )


def precision_recall_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every threshold from `cumulative_counts_by_score`."""
    true_positives = col("positives_so_far")
    predicted_positives = true_positives + col("negatives_so_far")
    return counts_df.select(
        *by,
        "threshold",
        predicted_positives.alias("flagged_days"),
        true_positives.alias("true_positives"),
        (true_positives / predicted_positives).alias("precision"),
        try_divide(true_positives, "positives_overall").alias("recall"),
    )


def curve_areas(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC and PR AUC from the output of `cumulative_counts_by_score`."""
    recall_delta = try_divide("positives", "positives_overall")
    negatives_below = (
        col("negatives_overall") - col("negatives_so_far") + col("negatives") / 2
    )
    precision = col("positives_so_far") / (
        col("positives_so_far") + col("negatives_so_far")
    )
    return counts_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(recall_delta * try_divide(negatives_below, "negatives_overall")).alias(
            "roc_auc"
        ),
        F.sum(recall_delta * precision).alias("pr_auc"),
    )
