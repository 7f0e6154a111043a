"""Train, validation and test splits: chronological, random, stratified and key-ordered."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, lit, struct, when

from shelfcast.errors import InsufficientHistoryError
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.ranking import uniform_from_keys, with_running_totals
from shelfcast.terms import SEED

TRAIN_SHARE = 0.7
FITTING_SHARE = 0.85
MIN_DATES = 3

STRATUM_SLOTS = 1 << 16


@dataclass(frozen=True)
class DateSplit:
    """Consecutive training, validation and test periods."""

    train: DayRange
    validation: DayRange
    test: DayRange

    @classmethod
    def cut(
        cls,
        days: Sequence[int],
        nested: bool = False,
        fill_parts: bool = False,
        gap_days: int = 0,
    ) -> DateSplit:
        """Split ascending epoch days 70/15/15, or with ``nested`` 85/15 and the first part 85/15 again.

        ``fill_parts`` adjusts the boundaries so that no split is empty. ``gap_days`` drops that many days
        from the end of the training and validation periods to prevent label leakage into the next period.
        """
        validation_end = int(FITTING_SHARE * len(days))
        train_end = int(
            FITTING_SHARE * validation_end if nested else TRAIN_SHARE * len(days)
        )
        if fill_parts:
            validation_end = min(max(validation_end, 2), len(days) - 1)
            train_end = min(max(train_end, 1), validation_end - 1)
        train, validation, test = map(
            DayRange.over,
            (days[:train_end], days[train_end:validation_end], days[validation_end:]),
        )
        return cls(train.labelled(gap_days), validation.labelled(gap_days), test)

    @classmethod
    def for_fitting(cls, days: Sequence[int], **split_options: int) -> DateSplit:
        """Like `cut`, but raise `InsufficientHistoryError` if there are too few dates to fit and test a model."""
        if len(days) < MIN_DATES:
            raise InsufficientHistoryError(
                f"Found {len(days)} labelled dates, but need at least {MIN_DATES}. "
                "A date is labelled once its whole forecast horizon lies within the data."
            )
        return cls.cut(days, **split_options)

    @property
    def fitting(self) -> DayRange:
        """The combined training and validation periods."""
        return self.train.union(self.validation)

    @property
    def held_out(self) -> DayRange:
        """The combined validation and test periods."""
        return self.validation.union(self.test)

    def is_validation(self, date_col: str = "as_of_date") -> Column:
        """Return true for validation dates, false for training dates, and null otherwise."""
        return when(self.validation.holds(date_col), True).when(
            self.train.holds(date_col), False
        )

    def part(self, date_col: str = "as_of_date") -> Column:
        """Return the name of the split that contains the date."""
        return (
            when(self.train.holds(date_col), "train")
            .when(self.validation.holds(date_col), "validation")
            .when(self.test.holds(date_col), "test")
        )


def expanding_folds(dates: DayRange, num_folds: int = 5) -> list[DayRange]:
    """Return the test ranges for expanding-window validation: the last ``num_folds`` of ``num_folds + 1`` equal blocks."""
    fold_size = len(dates.days) // (num_folds + 1)
    fold_starts = (
        range(dates.last + 1 - num_folds * fold_size, dates.last + 1, fold_size)
        if fold_size
        else ()
    )
    return [DayRange(start, start + fold_size - 1) for start in fold_starts]


def random_split_column(
    keys: Sequence[str], fractions: Mapping[str, float], seed: int = SEED
) -> Column:
    """Assign each row a split name from a hash of its keys, with the probabilities given in ``fractions``."""
    random_value = uniform_from_keys(keys, seed)
    *names, last_name = fractions
    upper_bounds = itertools.accumulate(fractions[name] for name in names)
    return coalesce(
        *(when(random_value < bound, name) for name, bound in zip(names, upper_bounds)),
        lit(last_name),
    )


def stratified_split_column(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> Column:
    """Randomly assign 'train' or 'test', with ``test_fraction`` of each class of ``df`` in the test set.

    Rows are hashed into a fixed number of buckets, and each class is split at the bucket closest
    to the target fraction. Only bucket counts are shuffled, so class imbalance does not cause skew.
    """
    bucket = floor(uniform_from_keys(keys, seed) * STRATUM_SLOTS)
    class_window = Window.partitionBy(label_col)
    preceding_count = F.sum("count").over(class_window.orderBy("slot")) - col("count")
    cutoffs = (
        df.groupBy(label_col, bucket.alias("slot"))
        .count()
        .withColumn(
            "miss",
            F.abs(preceding_count - F.sum("count").over(class_window) * test_fraction),
        )
        .groupBy(label_col)
        .agg(F.min(struct("miss", "slot"))["slot"])
        .collect()
    )
    test_assignments = (
        when(col(label_col).eqNullSafe(label) & (bucket < cutoff), "test")
        for label, cutoff in cutoffs
    )
    return coalesce(*test_assignments, lit("train"))


def ordered_holdout_ranges(
    daily_df: DataFrame, keys: Sequence[str], num_parts: int = 5
) -> DataFrame:
    """Compute each key's row offset when the gap-free daily rows are numbered in key and date order.

    Only one row per key is ranked. Its ``rows_before`` and ``first_date`` give the row number of any of
    its days. Rows after ``train_rows`` form the holdout set, which is the last of ``num_parts`` parts.
    """
    date_ranges = daily_df.groupBy(*keys).agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )
    cumulative_df = with_running_totals(
        date_ranges.withColumn("days", datediff("last_date", "first_date") + 1),
        keys,
        ["days"],
    )
    return cumulative_df.selectExpr(
        *keys,
        "first_date",
        "last_date",
        "days_so_far - days as rows_before",
        f"days_overall - (days_overall + {num_parts - 1}) div {num_parts} as train_rows",
    )


def holdout_position() -> dict[str, Column]:
    """Return the ``row_position`` and ``part`` columns for daily rows joined to `ordered_holdout_ranges`."""
    position = col("rows_before") + datediff("order_date", "first_date") + 1
    return {
        "row_position": position,
        "part": when(position > col("train_rows"), "holdout").otherwise("train"),
    }
