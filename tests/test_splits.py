"""Tests for date-based, random and stratified dataset splits."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfcast.errors import InsufficientHistoryError
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.splits import (
    DateSplit,
    expanding_folds,
    random_split_column,
    stratified_split_column,
)


def sizes(split: DateSplit) -> tuple[int, ...]:
    return tuple(
        len(period.days) for period in (split.train, split.validation, split.test)
    )


@pytest.mark.parametrize(
    ("dates", "scheme", "expected"),
    [
        (170, {}, (118, 26, 26)),
        (170, {"nested": True}, (122, 22, 26)),
        (170, {"gap_days": 14}, (104, 12, 26)),
        (3, {}, (2, 0, 1)),
        (3, {"fill_parts": True}, (1, 1, 1)),
        (0, {}, (0, 0, 0)),
    ],
)
def test_date_split_sizes(dates, scheme, expected):
    assert sizes(DateSplit.cut(range(100, 100 + dates), **scheme)) == expected


def test_empty_validation_period_preserves_fitting_and_holdout_ranges():
    split = DateSplit.cut([10, 11, 12])
    assert (split.fitting, split.held_out) == (DayRange(10, 11), DayRange(12, 12))


def test_fitting_requires_at_least_three_dates():
    with pytest.raises(InsufficientHistoryError, match="Found 2 labelled dates"):
        DateSplit.for_fitting([1, 2])


def test_expanding_folds_are_trailing_ranges_of_equal_length():
    assert expanding_folds(DayRange(0, 13)) == [
        DayRange(start, start + 1) for start in (4, 6, 8, 10, 12)
    ]
    assert expanding_folds(DayRange(0, 4)) == []


def test_random_split_matches_requested_fractions(spark):
    fractions = {"train": 0.7, "validation": 0.12, "test": 0.18}
    counts = dict(
        spark.range(100_000)
        .groupBy(random_split_column(["id"], fractions))
        .count()
        .collect()
    )
    assert {name: count / 100_000 for name, count in counts.items()} == pytest.approx(
        fractions, abs=0.005
    )


def test_stratified_split_is_proportional_and_independent_of_row_order(spark):
    label_col = (
        when(col("id") < 1, 0)
        .when(col("id") < 8, 1)
        .when(col("id") < 300, 2)
        .otherwise(3)
    )
    df = spark.range(200_000).withColumn("label", label_col)
    split_df = df.withColumn("part", stratified_split_column(df, ["id"], "label"))
    for _, class_size, test_count in (
        split_df.groupBy("label")
        .agg(F.count("*"), count_if(col("part") == "test"))
        .collect()
    ):
        assert abs(test_count - 0.2 * class_size) <= 1 + 0.0001 * class_size
    assert split_df.filter(
        col("part") != stratified_split_column(df.repartition(3), ["id"], "label")
    ).isEmpty()
