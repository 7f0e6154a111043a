"""Evaluate predicted order days against the ground-truth flags in ``order_days``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    try_divide,
)

from shelfcast.functions.numbers import null_to_zero
from shelfcast.functions.profiles import (
    flags_to_bitmask,
    flag_count,
    jaccard,
    ranking_metrics,
    count_exact_matches,
    count_tolerant_matches,
)
from shelfcast.terms import HORIZON_DAYS


def is_complete(
    count_col: str = "expected_orders", scores_col: str = "day_scores"
) -> Column:
    """Check that a row has a non-null count and a non-null score for every day of the horizon."""
    # Nulls sort first, so checking the first element is enough.
    has_no_nulls = get(sort_array(scores_col), 0).isNotNull()
    return (
        col(count_col).isNotNull()
        & array_size(scores_col).eqNullSafe(HORIZON_DAYS)
        & has_no_nulls
    )


def explode_by_day(
    profiles: DataFrame, keep: Sequence[str], **array_cols: str
) -> DataFrame:
    """Explode to one row per ``future_day``, with that day's element of each array aliased to its keyword."""
    exploded_df = profiles.withColumn(
        "future_day", explode(sequence(lit(1), lit(HORIZON_DAYS)))
    )
    elements = (
        element_at(array_col, col("future_day")).alias(name)
        for name, array_col in array_cols.items()
    )
    return exploded_df.select(*keep, "future_day", *elements)


def tolerant_jaccard(
    true_mask: Column, predicted_mask: Column, tolerance: int = 1
) -> Column:
    """Return the Jaccard index of two `flags_to_bitmask` masks within ``tolerance`` days; 1 if both are empty."""
    matches = count_tolerant_matches(true_mask, predicted_mask, tolerance)
    return coalesce(
        jaccard(matches, bit_count(true_mask), bit_count(predicted_mask)), lit(1.0)
    )


def with_overlap(profiles: DataFrame, tolerance: int = 1) -> DataFrame:
    """Add the bitmasks of ``order_days`` and ``predicted_days``, and their ``tolerant_jaccard``."""
    masks_df = profiles.withColumns(
        {
            "true_mask": flags_to_bitmask(col("order_days")),
            "predicted_mask": flags_to_bitmask(col("predicted_days")),
        }
    )
    return masks_df.withColumn(
        "tolerant_jaccard",
        tolerant_jaccard(col("true_mask"), col("predicted_mask"), tolerance),
    )


def build_leaderboard(profiles: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute Jaccard and multilabel classification metrics for ``predicted_days``, per group."""
    true_mask = col("true_mask")
    predicted_mask = col("predicted_mask")
    true_count = bit_count(true_mask)
    predicted_count = bit_count(predicted_mask)
    exact_matches = count_exact_matches(true_mask, predicted_mask)
    strict_jaccard = jaccard(exact_matches, true_count, predicted_count)
    return (
        with_overlap(profiles)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("case_count"),
            avg("tolerant_jaccard").alias("tolerant_jaccard"),
            avg(null_to_zero(strict_jaccard)).alias("strict_jaccard"),
            avg(strict_jaccard).alias("strict_jaccard_nonempty"),
            null_to_zero(
                try_divide(
                    2 * F.sum(exact_matches), F.sum(true_count + predicted_count)
                )
            ).alias("micro_f1"),
            (
                avg(true_count + predicted_count - 2 * exact_matches) / HORIZON_DAYS
            ).alias("hamming_loss"),
            avg(F.abs(predicted_count - true_count)).alias("count_error"),
        )
    )


def ranking_quality(
    profiles: DataFrame, scores_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean average precision and NDCG of the day scores, over rows with at least one actual order day."""
    metrics_df = profiles.filter(flag_count(col("order_days")) > 0).select(
        *group_cols,
        ranking_metrics(col(scores_col), col("order_days")).alias("quality"),
    )
    return metrics_df.groupBy(*group_cols).agg(
        count("*").alias("case_count"),
        avg("quality.average_precision").alias(f"map_at_{HORIZON_DAYS}"),
        avg("quality.ndcg").alias(f"ndcg_at_{HORIZON_DAYS}"),
    )
