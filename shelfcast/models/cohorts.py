"""Grow batches of symmetric (oblivious) trees level by level from gradient histograms."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.histograms import (
    BINS,
    FINE_BINS,
    STRIDE,
    CoarseBins,
    GradientStats,
)
from shelfcast.models.tiles import assign_nodes
from shelfcast.models.trees import GRID_CELLS, iter_leaf_indices

# Each feature has FINE_THRESHOLDS split points. A level evaluates every STRIDE-th one, from a random offset.
FINE_THRESHOLDS = FINE_BINS - 1
MIN_CANDIDATE_FEATURES = 3
# Selecting more than this fraction of the tiles costs more than scanning them all.
MAX_SELECTED_TILE_FRACTION = 0.85

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TreeBatch:
    """A batch of growing trees: their splits so far, and the candidate features and offsets for the next level."""

    inputs: np.ndarray
    borders: np.ndarray
    gains: np.ndarray
    tried: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, num_trees: int) -> TreeBatch:
        return cls(
            *(
                np.empty((num_trees, 0), dtype)
                for dtype in (int, np.uint16, float, int, int)
            )
        )

    @property
    def depth(self) -> int:
        return self.inputs.shape[1]

    @property
    def shape(self) -> tuple[int, ...]:
        """Shape of the batch's histograms: (tree, candidate feature, node, bin)."""
        return *self.tried.shape, 2**self.depth, BINS

    def with_trials(
        self, num_features: int, feature_fraction: float, rng: np.random.Generator
    ) -> TreeBatch:
        """Sample the candidate features and bin offsets for the next level."""
        num_candidates = max(
            MIN_CANDIDATE_FEATURES, round(num_features * feature_fraction)
        )
        candidates = rng.random((len(self.inputs), num_features)).argsort(axis=1)[
            :, :num_candidates
        ]
        return replace(
            self,
            tried=candidates,
            offsets=rng.integers(STRIDE, size=candidates.shape, dtype=np.uint8),
        )

    def count(
        self,
        histograms: np.ndarray,
        cells: np.ndarray,
        bins: CoarseBins,
        features: np.ndarray,
        gradients: GradientStats,
    ) -> None:
        """Add the gradients to the histograms. ``features`` maps each feature to its row in ``cells`` and ``bins``."""
        sums = gradients.empty(self.shape)
        candidates = features[self.tried].tolist()
        offsets = self.offsets.tolist()
        for tree, nodes in enumerate(
            iter_leaf_indices(cells, features[self.inputs], self.borders)
        ):
            gradients.count(
                sums[tree],
                nodes,
                list(map(bins.at_offset, candidates[tree], offsets[tree])),
            )
        histograms += gradients.unpacked(sums)

    def count_by_tiles(
        self,
        histograms: np.ndarray,
        totals: np.ndarray,
        bins: CoarseBins,
        features: np.ndarray,
        gradients: GradientStats,
    ) -> None:
        """Like `count`, but derive each tree's largest node by histogram subtraction from the gradient ``totals``."""
        sums = gradients.empty(self.shape)
        candidates = features[self.tried].tolist()
        offsets = self.offsets.tolist()
        for tree, (largest_node, tiles) in enumerate(
            bins.tiles.beside_largest(features[self.inputs], self.borders)
        ):
            tree_sums = sums[tree]
            if len(tiles):
                tiles = (
                    tiles
                    if len(tiles) <= MAX_SELECTED_TILE_FRACTION * len(bins.tiles)
                    else None
                )
                nodes = assign_nodes(
                    bins.fine, features[self.inputs[tree]], self.borders[tree], tiles
                )
                bin_codes = [
                    bins.at_offset(*candidate, tiles)
                    for candidate in zip(candidates[tree], offsets[tree])
                ]
                gradients.within(tiles).count(tree_sums, nodes, bin_codes)
            else:
                tree_sums[:] = 0
            tree_sums[:, largest_node] += totals[
                self.tried[tree], offsets[tree]
            ] - tree_sums.sum(axis=1)
        histograms += gradients.unpacked(sums)

    def split(
        self, histograms: np.ndarray, fine_thresholds: np.ndarray, prior: float
    ) -> tuple[TreeBatch, np.ndarray]:
        """Add the highest-gain split to each tree. Return the deeper batch and the gradient sums of its leaves."""

        def compute_score(sums: np.ndarray) -> np.ndarray:
            return (sums.real**2 / (sums.imag + prior + 1)).sum(axis=2)

        left_sums = histograms.cumsum(axis=-1)
        right_sums = left_sums[..., -1:] - left_sums
        scores = compute_score(left_sums) + compute_score(right_sums)
        # The last bin leaves the right child empty, so it serves as the no-split baseline.
        gains = (scores - scores[..., -1:]).reshape(len(scores), -1)
        tree_idx, (best_candidate, best_bin) = np.arange(len(gains)), np.divmod(
            gains.argmax(axis=1), BINS
        )
        feature = self.tried[tree_idx, best_candidate]
        fine_idx = (best_bin + 1) * STRIDE - self.offsets[tree_idx, best_candidate] - 1
        threshold = np.where(
            best_bin < BINS - 1,
            fine_thresholds[feature, np.minimum(fine_idx, FINE_THRESHOLDS - 1)],
            GRID_CELLS - 1,
        )
        deeper_batch = replace(
            self,
            inputs=np.column_stack([self.inputs, feature]),
            borders=np.column_stack([self.borders, threshold]),
            gains=np.column_stack([self.gains, gains.max(axis=1)]),
        )
        child_sums = [
            side[tree_idx, best_candidate, :, best_bin]
            for side in (left_sums, right_sums)
        ]
        return deeper_batch, np.stack(child_sums, axis=-1).reshape(len(tree_idx), -1)


def compute_leaf_values(leaf_sums: np.ndarray, prior: float) -> np.ndarray:
    """Compute each leaf's Newton step, shrunk towards its parent's. An empty leaf inherits its parent's value."""
    values = np.zeros((len(leaf_sums), 1))
    while True:
        node_sums = leaf_sums.reshape(*values.shape, -1).sum(axis=-1)
        values = (node_sums.real + (prior + 1) * values) / (node_sums.imag + prior + 1)
        if values.shape == leaf_sums.shape:
            return values
        values = values.repeat(2, axis=1)
