"""Joint histograms produce exactly the same sums as per-feature histograms, using fewer scans."""

from dataclasses import replace

import numpy as np
import pytest

from shelfcast.models.cohorts import FINE_THRESHOLDS, TreeBatch
from shelfcast.models.histograms import STRIDE, CoarseBins, GradientStats
from shelfcast.models.trees import LARGE_BATCH_ROWS

INPUTS, TREES = 20, 3


def counted(
    num_rows: int, depth: int, max_residual: int, hessians: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree batch's histograms for random rows, and a reference computed with one scan per tree and feature."""
    rng = np.random.default_rng(depth)
    fine_bins = rng.integers(
        FINE_THRESHOLDS + 1, size=(INPUTS, num_rows), dtype=np.uint8
    )
    grad_hess = rng.integers(-max_residual, max_residual, num_rows) + 1j * rng.choice(
        hessians, num_rows
    )
    split_features = rng.integers(INPUTS, size=(TREES, depth))
    thresholds = rng.integers(FINE_THRESHOLDS, size=(TREES, depth))
    batch = replace(
        TreeBatch.of(TREES), inputs=split_features, borders=thresholds
    ).with_trials(INPUTS, 0.2, rng)
    actual, expected = np.zeros((2, *batch.shape), complex)
    batch.count(
        actual,
        fine_bins.astype(np.uint16),
        CoarseBins(fine_bins),
        np.arange(INPUTS),
        GradientStats(grad_hess),
    )
    for (tree, candidate), feature in np.ndenumerate(batch.tried):
        nodes = 2 ** np.arange(depth)[::-1] @ (
            fine_bins[split_features[tree]] > thresholds[tree, :, None]
        )
        np.add.at(
            expected[tree, candidate],
            (nodes, (fine_bins[feature] + batch.offsets[tree, candidate]) // STRIDE),
            grad_hess,
        )
    return actual, expected


@pytest.mark.parametrize("curvatures", [[2**24], [0], [3, 2**24]])
@pytest.mark.parametrize("largest_residual", [2**24, 2**25, 2**36])
@pytest.mark.parametrize("rows", [1, 300, LARGE_BATCH_ROWS, 2 * LARGE_BATCH_ROWS - 1])
def test_histogram_sums_are_exact_at_every_depth(rows, largest_residual, curvatures):
    for depth in range(10):
        np.testing.assert_array_equal(
            *counted(rows, depth, largest_residual, curvatures)
        )


def test_four_features_need_two_scans_with_one_double_per_row(monkeypatch):
    scan_sizes, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda bins, *args: scan_sizes.append(len(bins))
        or original_bincount(bins, *args),
    )
    counted(LARGE_BATCH_ROWS, 5, 2**24, [2**24])
    assert scan_sizes == [LARGE_BATCH_ROWS] * 2 * TREES
