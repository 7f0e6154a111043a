"""Order day matching and threshold search use arithmetic expressions that support Spark codegen."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, shiftleft

from shelfcast.functions.profiles import flags_to_bitmask
from shelfcast.operators.day_profiles import tolerant_jaccard
from shelfcast.operators.thresholds import threshold_grid
from shelfcast.terms import HORIZON_DAYS
from tests import brute_force
from tests.query_plans import get_query_plan


@pytest.mark.parametrize("shift", [0, 6])
def test_tolerant_jaccard_matches_brute_force_for_all_eight_day_masks_without_regex(
    spark, shift
):
    actual, predicted = (
        shiftleft(expr(mask).cast("int"), shift) for mask in ("id div 256", "id % 256")
    )
    jaccard_df = spark.range(256 * 256, numPartitions=1).select(
        tolerant_jaccard(actual, predicted)
    )
    day_flags = [[mask >> day & 1 for day in range(8)] for mask in range(256)]
    expected = itertools.starmap(
        brute_force.tolerant_jaccard, itertools.product(day_flags, repeat=2)
    )
    assert jaccard_df.toArrow()[0].to_pylist() == list(expected)
    assert "regexp" not in get_query_plan(jaccard_df)


def test_flags_to_bitmask_accepts_variable_length_arrays(spark):
    flag_arrays = [
        [1, 1, *[0] * (HORIZON_DAYS - 3), 1],
        [0, 1],
        [*[0] * HORIZON_DAYS, 1],
        None,
    ]
    masks_df = spark.range(1).select(
        *(flags_to_bitmask(lit(flags).cast("array<int>")) for flags in flag_arrays)
    )
    assert tuple(masks_df.first()) == (
        3 + 2 ** (HORIZON_DAYS - 1),
        2,
        2**HORIZON_DAYS,
        None,
    )


def test_threshold_grid_avoids_lambdas_and_flags_tied_days_together(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 12, (60, HORIZON_DAYS)) * 5 / 100
    days = (rng.random((60, HORIZON_DAYS)) < 0.2).astype(int)
    schema = "day_scores array<double>, order_days array<int>"
    profiles_df = spark.createDataFrame(
        list(zip(scores.tolist(), days.tolist())), schema
    )
    grid_df = threshold_grid(profiles_df, "day_scores", range(5, 70, 5))
    assert "lambda" not in get_query_plan(grid_df)
    rows = grid_df.collect()
    assert len(rows) == 13
    for percent, jaccard, flagged_count in rows:
        flags = scores >= percent / 100
        assert flagged_count == flags.sum()
        assert jaccard == pytest.approx(
            np.mean(list(map(brute_force.tolerant_jaccard, days, flags))), abs=1e-12
        )
