"""Test column expressions on edge cases and against brute-force implementations."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions import numbers, profiles
from shelfcast.functions.aggregates import correlation
from shelfcast.functions.dates import parse_order_date
from shelfcast.functions.lead_lag import lagged_correlations
from shelfcast.operators.day_profiles import with_overlap
from tests import brute_force


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_parse_order_date_accepts_only_valid_day_month_year_dates(spark):
    valid = {
        "1/2/2024": date(2024, 2, 1),
        "01/02/2024": date(2024, 2, 1),
        "29/2/2024": date(2024, 2, 29),
    }
    invalid = [
        "29/2/2023",
        "12/25/2023",
        "7/11/23",
        "1/2/2024 ",
        "1/2/2024\n",
        "001/2/2024",
        "१/२/2024",
        "",
        None,
    ]
    expected = [*valid.values()] + [None] * len(invalid)
    assert evaluate(spark, parse_order_date, "string", [*valid, *invalid]) == expected


def test_order_count_rounds_half_even_and_clamps_to_horizon(spark):
    actual = evaluate(
        spark, numbers.order_count, "double", [-0.4, 2.5, 3.5, 15.2, 1e300, None]
    )
    assert actual == [0, 2, 4, 14, 14, None]


def test_demand_buckets_include_their_upper_bound(spark):
    def to_bucket_label(quantity):
        return numbers.demand_bucket_label(numbers.demand_bucket_order(quantity))

    actual = evaluate(
        spark, to_bucket_label, "double", [-1.0, 0.0, 10.0, 10.5, 1000.0, 1001.0]
    )
    assert actual == ["0", "0", "1-10", "11-50", "501-1000", "1000+"]


def test_percent_reached_matches_per_threshold_comparison(spark):
    scores = [
        float(np.nextafter(percent / 100, target))
        for percent in range(101)
        for target in (-1, percent / 100, 2)
    ]
    expected = [
        sum(score >= percent / 100 for percent in range(101)) - 1 for score in scores
    ]
    assert evaluate(spark, numbers.percent_reached, "double", scores) == expected


def test_run_rate_quantity_inverts_log_transform(spark):
    actual = evaluate(
        spark,
        lambda x: numbers.run_rate_quantity(numbers.log_quantity(x)),
        "double",
        [-2.0, 0.0, 1.5],
    )
    assert actual == [0, 0, 21]


@pytest.mark.parametrize("tolerance", [0, 1, 2])
def test_tolerant_jaccard_matches_brute_force(spark, tolerance):
    rng = random.Random(tolerance)

    def make_random_flags():
        density = rng.choice([0, 0.1, 0.3, 0.6, 0.9])
        return [int(rng.random() < density) for _ in range(14)]

    cases_df = spark.createDataFrame(
        [(make_random_flags(), make_random_flags()) for _ in range(3000)],
        "order_days array<int>, predicted_days array<int>",
    )
    for row in with_overlap(cases_df, tolerance).collect():
        assert row.tolerant_jaccard == brute_force.tolerant_jaccard(
            row.order_days, row.predicted_days, tolerance
        )


def test_top_k_breaks_ties_towards_the_later_day(spark):
    rng = random.Random(1)
    cases = [
        ([rng.choice([0.0, -0.0, 0.5, rng.random()]) for _ in range(14)], k % 15)
        for k in range(300)
    ]
    df = spark.createDataFrame(cases, "scores array<double>, k int")
    for scores, k, flags in df.select(
        "*", profiles.top_k_flags(col("scores"), col("k"))
    ).collect():
        assert flags == brute_force.top_k(scores, k)


def test_all_zero_profile_normalizes_to_zeros(spark):
    assert evaluate(
        spark, profiles.normalize, "array<double>", [[0.0, 0.0], [1.0, 3.0]]
    ) == [[0, 0], [0.25, 0.75]]


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(1000, numPartitions=7).withColumn("flat", lit(0.1))
    constant_corr, negated_corr = (
        correlation(col("id"), other) for other in (col("flat"), -col("id"))
    )
    assert df.agg(constant_corr, negated_corr).first() == (None, -1)


def test_lagged_correlations_match_numpy(spark):
    rng = np.random.default_rng(0)
    leader, follower = rng.random(25), rng.random(25)
    constant_tail = np.r_[5.0, np.full(24, 0.1)]
    pairs = [
        (leader.tolist(), follower.tolist()),
        (leader.tolist(), constant_tail.tolist()),
    ]
    df = spark.createDataFrame(pairs, "x array<double>, y array<double>")
    random_corrs, constant_tail_corrs = (
        row[0] for row in df.select(lagged_correlations("x", "y")).collect()
    )
    expected = [
        np.corrcoef(leader[: 25 - lag], follower[lag:])[0, 1] for lag in range(16)
    ]
    assert random_corrs == pytest.approx(expected + [None] * 15, abs=1e-9)
    assert constant_tail_corrs[0] is not None and constant_tail_corrs[1:] == [None] * 30
