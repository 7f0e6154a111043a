"""Point-in-time lookups match direct window aggregation and never leak future data."""

import math
import random
import statistics

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.calendar import DayRange
from shelfcast.operators.history import History, explode_as_of_dates
from tests.builders import day, make_epoch_day

SALES_HISTORY = History("sales")


def lookup_as_of(spark, values: dict[int, float], *columns):
    """Evaluate the columns on each of 60 as-of dates for a single key, given its values by day offset."""
    rows = [(1, day(offset), value, value * value) for offset, value in values.items()]
    events_df = spark.createDataFrame(
        rows, "key int, order_date date, q double, q_squared double"
    )
    history_df = SALES_HISTORY.collect(
        events_df, ["key"], states=["q"], sums=["q", "q_squared"], listed=["q"]
    )
    return (
        explode_as_of_dates(history_df, DayRange(make_epoch_day(0), make_epoch_day(59)))
        .orderBy("day")
        .select(*columns)
        .collect()
    )


@pytest.mark.parametrize("seed", range(3))
def test_windows_match_brute_force_on_decimal_fractions(spark, seed):
    rng = random.Random(seed)
    values = {
        offset: rng.randrange(-500, 900) / 10 for offset in rng.sample(range(5, 55), 30)
    }
    actual = lookup_as_of(
        spark,
        values,
        SALES_HISTORY.sum_of("q", -7),
        SALES_HISTORY.sum_of("q", 1, 14),
        SALES_HISTORY.daily_max("q", 7),
        SALES_HISTORY.daily_std("q", 7),
    )
    for as_of_day, (trailing_sum, forward_sum, daily_max, daily_std) in enumerate(
        actual
    ):
        past_week = [
            values.get(offset, 0.0)
            for offset in range(max(as_of_day - 7, min(values)), as_of_day)
        ]
        future_values = [values.get(as_of_day + step, 0.0) for step in range(1, 15)]
        assert (trailing_sum, forward_sum) == pytest.approx(
            (math.fsum(past_week), math.fsum(future_values)), rel=1e-15, abs=1e-20
        )
        assert daily_max == max(past_week, default=0.0)
        assert daily_std == pytest.approx(
            statistics.stdev(past_week) if len(past_week) > 1 else 0.0, rel=1e-10
        )


def test_purchase_and_return_cancel_exactly(spark):
    actual = lookup_as_of(
        spark,
        {0: 1234.1, 1: 0.7, 20: 1000.3, 21: -1000.3},
        SALES_HISTORY.sum_of("q", -7),
    )
    assert actual[22][0] == 0


def test_old_outlier_causes_no_precision_loss_in_later_windows(spark):
    actual = lookup_as_of(
        spark,
        {0: 3e11, 30: 0.1, 31: 0.2},
        SALES_HISTORY.sum_of("q", -7),
        SALES_HISTORY.daily_std("q", 7),
    )
    assert actual[32] == pytest.approx(
        (0.3, statistics.stdev([0, 0, 0, 0, 0, 0.1, 0.2])), rel=1e-12
    )


def test_constant_values_have_zero_standard_deviation(spark):
    assert {
        row[0]
        for row in lookup_as_of(
            spark, dict.fromkeys(range(60), 0.1), SALES_HISTORY.daily_std("q", 30)
        )
    } == {0}
