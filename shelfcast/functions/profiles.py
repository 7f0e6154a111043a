"""Column expressions for day profiles: arrays with one flag or score per day after an as-of date."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    bit_count,
    bitwise_not,
    coalesce,
    conv,
    get,
    lit,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.functions.numbers import floor_at_zero, null_to_zero
from shelfcast.terms import HORIZON_DAYS


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inside a lambda it would be evaluated per element."""
    return transform(array(value), func)[0]


def flag_count(flags: Column) -> Column:
    """Count the flagged days."""
    return size(array_remove(flags, 0))


def normalize(scores: Column) -> Column:
    """Normalize the scores to sum to 1, or return all zeros if their sum is 0."""
    return aggregate(
        scores,
        lit(0.0),
        lambda acc, score: acc + score,
        lambda total: transform(
            scores, lambda score: null_to_zero(try_divide(score, total))
        ),
    )


def center_scores(scores: Column) -> Column:
    """Subtract the profile's mean from each day's score."""
    return aggregate(
        scores,
        lit(0.0),
        lambda acc, score: acc + score,
        lambda total: transform(scores, lambda score: score - total / size(scores)),
    )


def expected_orders(shares: Column, count: Column) -> Column:
    """Distribute a predicted order count across days in proportion to ``shares``, floored at 0."""
    return transform(shares, lambda share: floor_at_zero(share * count))


def threshold_flags(
    scores: Column, threshold: float | Column, power: float = 1.0
) -> Column:
    """Flag the days whose score, raised to ``power``, is at least ``threshold``."""
    return transform(
        scores, lambda score: (F.pow(score, power) >= threshold).cast("int")
    )


def top_k_flags(scores: Column, k: Column) -> Column:
    """Flag the ``k`` highest-scoring days, breaking ties in favour of the later day."""
    days = arrays_zip(
        scores.alias("score"), sequence(lit(1), size(scores)).alias("day")
    )
    kth_largest = get(sort_array(days, asc=False), k - 1)
    return _evaluate_once(
        kth_largest,
        lambda cutoff: transform(
            days, lambda day: null_to_zero((day >= cutoff).cast("int"))
        ),
    )


def flags_to_bitmask(flags: str | Column) -> Column:
    """Encode the flags as an integer bitmask, with the first day as the least significant bit."""
    # Fast path: bit shifts for exactly HORIZON_DAYS flags. The string fallback is much slower but handles any length.
    horizon_mask = when(
        size(flags) == HORIZON_DAYS,
        sum(shiftleft(get(flags, day), day) for day in range(HORIZON_DAYS)),
    )
    return coalesce(
        horizon_mask.cast("int"),
        conv(reverse(array_join(flags, "")), 2, 10).cast("int"),
    )


def count_exact_matches(true_mask: Column, predicted_mask: Column) -> Column:
    """Count the days that are set in both masks."""
    return bit_count(true_mask.bitwiseAND(predicted_mask))


def count_tolerant_matches(
    true_mask: Column, predicted_mask: Column, tolerance: int = 1
) -> Column:
    """Count the predicted days that match a true day within ``tolerance`` days.

    Matching is greedy: in chronological order, each predicted day takes the earliest unmatched true day in range.
    """
    if tolerance == 1:
        return count_exact_matches(
            true_mask, predicted_mask
        ) + _count_off_by_one_matches(true_mask, predicted_mask)
    window_mask = (1 << (2 * tolerance + 1)) - 1
    days = arrays_zip(
        lit([1 << day for day in range(HORIZON_DAYS)]).alias("bit"),
        lit([(window_mask << day) >> tolerance for day in range(HORIZON_DAYS)]).alias(
            "reach"
        ),
    )

    def match_day(unmatched: Column, day: Column) -> Column:
        candidates = unmatched.bitwiseAND(day["reach"])
        earliest = candidates.bitwiseAND(-candidates)
        return when(predicted_mask.bitwiseAND(day["bit"]) == 0, unmatched).otherwise(
            unmatched - earliest
        )

    return bit_count(true_mask - aggregate(days, true_mask.cast("long"), match_day))


def _count_off_by_one_matches(true_mask: Column, predicted_mask: Column) -> Column:
    """Count the additional matches allowed by a one-day tolerance, without looping over the days.

    A true-only day and a predicted-only day are linked if they are adjacent or separated only by exact
    matches, which then all shift by one day. In a chain of such links, every second day adds one match,
    namely each day of the opposite kind to the chain's first day. Carry propagation through runs of
    set bits is used to find both the links and the start of each chain.
    """
    exact = true_mask.bitwiseAND(predicted_mask)
    only_true = true_mask - exact
    only_predicted = predicted_mask - exact
    linked = (2 * only_true + exact).bitwiseAND(only_predicted) + (
        2 * only_predicted + exact
    ).bitwiseAND(only_true)
    true_chain_starts = only_true.bitwiseAND(bitwise_not(linked))
    predicted_chain_mask = 2 * true_chain_starts + exact + linked
    return bit_count(predicted_chain_mask.bitwiseXOR(only_predicted).bitwiseAND(linked))


def jaccard(match_count: Column, true_count: Column, predicted_count: Column) -> Column:
    """Return the Jaccard index of the true and predicted days, or null if both sets are empty."""
    return try_divide(match_count, true_count + predicted_count - match_count)


def ranking_metrics(
    scores: Column, flags: Column, horizon: int = HORIZON_DAYS
) -> Column:
    """Return a struct of ``average_precision`` and ``ndcg`` for a profile with at least one true day.

    Tied days share a precision threshold and use the mean discount of their positions.
    """
    discounts = (1 / math.log2(position + 1) for position in range(1, horizon + 1))
    cumulative_discounts = lit([0.0, *itertools.accumulate(discounts)])

    def compute_metrics(sorted_scores: Column) -> Column:
        true_count = size(sorted_scores["true"])

        def count_at_least(score: Column) -> Column:
            return horizon + 1 - array_position(sorted_scores["rising"], score)

        def precision(score: Column) -> Column:
            return (
                true_count + 1 - array_position(sorted_scores["true"], score)
            ) / count_at_least(score)

        def discounted_gain(score: Column) -> Column:
            count_above = array_position(sorted_scores["falling"], score) - 1
            tied_gain = (
                cumulative_discounts[count_at_least(score)]
                - cumulative_discounts[count_above]
            )
            return tied_gain / (count_at_least(score) - count_above)

        def sum_over_true_days(term: Callable[[Column], Column]) -> Column:
            return aggregate(
                sorted_scores["true"], lit(0.0), lambda acc, score: acc + term(score)
            )

        return struct(
            try_divide(sum_over_true_days(precision), true_count).alias(
                "average_precision"
            ),
            try_divide(
                sum_over_true_days(discounted_gain), cumulative_discounts[true_count]
            ).alias("ndcg"),
        )

    sorted_scores = struct(
        sort_array(scores).alias("rising"),
        sort_array(scores, asc=False).alias("falling"),
        sort_array(F.filter(scores, lambda _, day: flags[day] == 1)).alias("true"),
    )
    return _evaluate_once(sorted_scores, compute_metrics)
