"""Grid searches for the threshold that converts scores to flags. Each runs in a single pass over the data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    try_divide,
    when,
)

from shelfcast.functions.numbers import (
    COMPARISON_DECIMALS,
    null_to_zero,
    percent_reached,
)
from shelfcast.functions.profiles import flags_to_bitmask
from shelfcast.operators.day_profiles import tolerant_jaccard
from shelfcast.operators.tables import with_materialized_column
from shelfcast.terms import HORIZON_DAYS

# Grids use integer percents and tenths to avoid accumulating floating-point error.
PROFILE_PERCENTS = range(5, 54, 2)
EXPECTATION_PERCENTS = range(5, 101)
F1_PERCENTS = range(5, 96)
POWER_TENTHS = range(5, 20, 2)
POWER_PERCENTS = range(10, 86, 5)

# Prevents rounding error from excluding a value whose power equals the threshold exactly.
POWER_TOLERANCE = 1e-12


def flag_best_settings(
    grid_df: DataFrame,
    score_col: str,
    setting_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Set ``is_best`` on the highest-scoring row of each group, breaking ties by the lowest settings."""
    window = Window.partitionBy(*by).orderBy(
        F.round(score_col, COMPARISON_DECIMALS).desc(), *setting_cols
    )
    return grid_df.withColumn("is_best", row_number().over(window) == 1)


def best_settings(
    grid_df: DataFrame, score_col: str, **defaults: int
) -> tuple[int, ...]:
    """Return the settings that `flag_best_settings` would select, or the defaults if the grid is empty."""
    best_row = (
        grid_df.orderBy(F.round(score_col, COMPARISON_DECIMALS).desc(), *defaults)
        .select(*defaults)
        .first()
    )
    return tuple(best_row or defaults.values())


def _with_cutoff_bucket(df: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Add ``reached``, the highest cutoff at or below each row's ``score``, using binary search."""
    sorted_cutoffs = lit([-math.inf, *sorted(cutoffs)])
    df = df.withColumn("found", lit(0))
    for exponent in reversed(range(len(cutoffs).bit_length())):
        candidate_index = col("found") + 2**exponent
        df = df.withColumn(
            "found",
            when(
                col("score") >= get(sorted_cutoffs, candidate_index), candidate_index
            ).otherwise(col("found")),
        )
    return df.withColumn("reached", get(sorted_cutoffs, "found"))


def _evaluate_cutoffs(
    profiles_df: DataFrame, scores_col: str, cutoffs: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Compute mean tolerant Jaccard and the flagged day count per cutoff, keyed by its list ``position``.

    Lowering the cutoff flags a row's days in descending score order, and each day changes the row's
    overlap by a delta. The deltas are summed per cutoff bucket, so the work per row does not grow
    with the grid size. A sentinel day 0 passes every cutoff and contributes the overlap with no days flagged.
    Higher-ranked days are found with plain comparisons, because Spark codegen supports them but not lambdas.
    """
    masked_df = profiles_df.select(
        *by,
        array_prepend(col(scores_col), math.inf).alias("scores"),
        flags_to_bitmask("order_days").alias("true_mask"),
    )
    day, score = col("day"), col("score")

    def bit_if_ranked_higher(other_day: int) -> Column:
        other_score = get("scores", other_day)
        return when(
            when(day < other_day, other_score >= score).otherwise(other_score > score),
            1 << (other_day - 1),
        ).otherwise(0)

    daily_df = masked_df.select("*", posexplode_outer("scores").alias("day", "score"))
    # Materialize each intermediate column to keep the generated code small enough for the JVM to compile.
    daily_df = with_materialized_column(
        daily_df,
        "before",
        when(
            day > 0, sum(map(bit_if_ranked_higher, range(1, HORIZON_DAYS + 1)))
        ).otherwise(0),
    )
    daily_df = with_materialized_column(
        daily_df, "after", expr("before + shiftright(shiftleft(1, day), 1)")
    )
    for mask_col in ("before", "after"):
        daily_df = with_materialized_column(
            daily_df,
            f"overlap_{mask_col}",
            tolerant_jaccard(col("true_mask"), col(mask_col)),
        )
    overlap_delta = col("overlap_after") - when(
        day > 0, col("overlap_before")
    ).otherwise(0.0)
    bucket_totals_df = (
        _with_cutoff_bucket(daily_df, cutoffs)
        .groupBy(*by, "reached")
        .agg(
            F.sum(overlap_delta).alias("overlap"),
            count_if(day == 0).alias("cases"),
            count_if(day > 0).alias("days"),
        )
    )
    total_overlap, profile_count, flagged_day_count = (
        F.sum(when(col("reached") >= col("cutoff"), col(name)))
        for name in ("overlap", "cases", "days")
    )
    return (
        bucket_totals_df.select(
            "*", posexplode(lit(list(cutoffs))).alias("position", "cutoff")
        )
        .groupBy(*by, "position")
        .agg(
            (total_overlap / profile_count).alias("tolerant_jaccard"),
            flagged_day_count.alias("flagged_days"),
        )
    )


def threshold_grid(
    profiles_df: DataFrame,
    scores_col: str,
    percents: range = PROFILE_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute tolerant Jaccard between actual order days and the days scoring at or above each threshold."""
    grid_df = _evaluate_cutoffs(
        profiles_df, scores_col, [percent / 100 for percent in percents], by
    )
    percent = (col("position") * percents.step + percents.start).alias(
        "threshold_percent"
    )
    return grid_df.select(*by, percent, "tolerant_jaccard", "flagged_days")


def power_grid(
    profiles_df: DataFrame, expectations_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate thresholds as in `threshold_grid`, for each power transform of the non-negative expectations."""
    settings = itertools.product(POWER_TENTHS, POWER_PERCENTS)
    cutoffs = [
        (percent / 100 - POWER_TOLERANCE) ** (10 / tenths)
        for tenths, percent in settings
    ]
    position = col("position")
    num_thresholds = len(POWER_PERCENTS)
    return _evaluate_cutoffs(profiles_df, expectations_col, cutoffs, by).select(
        *by,
        lit(list(POWER_TENTHS))[floor(position / num_thresholds)].alias("alpha_tenths"),
        lit(list(POWER_PERCENTS))[position % num_thresholds].alias("threshold_percent"),
        "tolerant_jaccard",
    )


def f1_grid(
    df: DataFrame,
    label_col: str,
    score_col: str,
    percents: range = F1_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and F1 for each threshold, flagging the rows that score at or above it."""
    is_positive = col("positive")
    is_flagged = col("reached") >= col("threshold_percent")
    outcomes = {
        "true_positives": is_flagged & is_positive,
        "false_positives": is_flagged & ~is_positive,
        "false_negatives": ~is_flagged & is_positive,
    }
    counts_df = (
        df.groupBy(
            *by,
            percent_reached(col(score_col)).alias("reached"),
            (col(label_col) == 1).alias("positive"),
        )
        .count()
        .withColumn("threshold_percent", explode(lit(list(percents))))
        .groupBy(*by, "threshold_percent")
        .agg(
            *(
                null_to_zero(F.sum(when(outcome, col("count")))).alias(name)
                for name, outcome in outcomes.items()
            )
        )
    )
    tp, fp, fn = map(col, outcomes)
    return counts_df.withColumn(
        "f1", null_to_zero(try_divide(2 * tp, 2 * tp + fp + fn))
    )
