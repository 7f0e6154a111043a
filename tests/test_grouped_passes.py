"""Boosting aggregates several blocks per scan without changing the histogram sums."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, sqrt

from shelfcast.models import binned, passes
from shelfcast.models.cohorts import FINE_THRESHOLDS, TreeBatch
from shelfcast.models.histograms import STRIDE, CoarseBins, GradientStats
from shelfcast.models.learners import BoostingConfig, Examples, fit
from shelfcast.models.trees import grid_cells
from tests.test_boosting import assert_same_model
from tests.test_histograms import TREES, counted


@pytest.fixture
def sweeps(monkeypatch) -> list[int]:
    """Record the accumulator item size, in bytes, for each scan over the rows."""
    item_sizes = []
    original_by_place = GradientStats._by_place

    def by_place_spy(*args):
        sums = original_by_place(*args)
        item_sizes.append(sums.itemsize)
        return sums

    monkeypatch.setattr(GradientStats, "_by_place", by_place_spy)
    return item_sizes


def test_large_batch_packs_residual_and_count_into_one_value(sweeps):
    np.testing.assert_array_equal(*counted(200_000, 0, 2**24, [2**24]))
    assert sweeps == [8] * TREES


def test_low_cardinality_features_share_one_scan(sweeps):
    rng = np.random.default_rng(0)
    occupied_bins = [
        [7],
        [0, FINE_THRESHOLDS],
        [3, 4, 90],
        [8, 15],
        [0, 7],
        [1, 50, 119],
    ]
    fine_bins = np.array([rng.choice(bins, 1000) for bins in occupied_bins], np.uint8)
    grad_hess = rng.integers(-99, 99, 1000) + 1j * rng.integers(9, size=1000)
    batch = replace(
        TreeBatch.of(1), inputs=np.array([[2]]), borders=np.array([[3]])
    ).with_trials(len(fine_bins), 1, rng)
    actual, expected = np.zeros((2, *batch.shape), complex)
    batch.count(
        actual,
        fine_bins,
        CoarseBins(fine_bins),
        np.arange(len(fine_bins)),
        GradientStats(grad_hess),
    )
    for histogram, feature, offset in zip(
        expected[0], batch.tried[0], batch.offsets[0]
    ):
        np.add.at(
            histogram,
            ((fine_bins[2] > 3).astype(int), (fine_bins[feature] + offset) // STRIDE),
            grad_hess,
        )
    np.testing.assert_array_equal(actual, expected)
    assert len(sweeps) == 1


def test_trees_are_independent_of_block_grouping(spark, monkeypatch):
    row_id = col("id")
    config = BoostingConfig(trees=6, rate=0.2, depth=3, cohort=3)
    examples = Examples.of(spark.range(3000, numPartitions=1), row_id % 5 == 0)
    features = array(row_id % 7, row_id % 2, row_id)
    baseline = fit(config, examples, features, sqrt(row_id) * (row_id % 7))
    monkeypatch.setattr(binned, "BLOCK_ROWS", 40)
    for blocks_per_group in (1, 8):
        monkeypatch.setattr(passes, "BLOCKS_PER_GROUP", blocks_per_group)
        assert_same_model(
            baseline, fit(config, examples, features, sqrt(row_id) * (row_id % 7))
        )


def test_grid_cells_handles_negative_and_positive_values():
    cells = grid_cells(np.array([-np.inf, -1, -0.0, 0, 1, np.inf]))
    assert cells.tolist() == [0x007F, 0x407F, 0x8000, 0x8000, 0xBF80, 0xFF80]
