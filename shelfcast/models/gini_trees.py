"""Classification trees with an independent split at each node, stored as sorted node arrays.

A node's ``id`` holds the tree index in its high bits and the heap position in its low bits: 1 for the
root, 2n and 2n + 1 for the children of n. All randomness comes from hashing a node id or a row, and
all aggregates are counts, so splits are deterministic regardless of task placement or execution order.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.trees import GRID_CELLS, Bins

BINS = 32
TREE_SHIFT = 32
NODE_POSITION_MASK = (1 << TREE_SHIFT) - 1
# Split threshold that marks a leaf. No quantized feature value exceeds it.
LEAF_SENTINEL = GRID_CELLS - 1
# Number of tree levels between compactions, which drop rows that have reached a leaf from the active set.
LEVELS_PER_COMPACTION = 4
NODE_DTYPE = np.dtype(
    [("id", "<i8"), ("input", "<i2"), ("border", "<u2"), ("rows", "<i8", 2)]
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Poisson(1) CDF: the probability that a full-size bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = np.array(
    list(itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
)
# Nearly all bootstrap counts are below this value, where direct comparisons are faster than a binary search.
COMMON_BOOTSTRAP_COUNT = 4

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RandomForest:
    """Settings for a random forest (Breiman, 2001). Each tree is trained on its own bootstrap sample.

    A node uses the split with the lowest weighted Gini impurity among ``inputs_tried`` random features,
    unless it is at ``depth`` or has fewer than ``least_rows`` samples. For a node with at most
    ``task_rows`` rows, a single task builds the whole subtree; this affects performance but not the result.
    """

    trees: int
    depth: int = 20
    inputs_tried: int = 4
    least_rows: int = 10
    task_rows: int = 1 << 20


def uniform_from_seeds(seeds: np.ndarray, index: int | np.ndarray) -> np.ndarray:
    """Return the value at ``index`` in each seed's deterministic sequence of uniform draws in [0, 1)."""
    state = seeds.astype(np.uint64) + (np.atleast_1d(index) + 1).astype(
        np.uint64
    ) * np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), MIXERS):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) * 2.0**-53


def bootstrap_counts(seeds: np.ndarray, tree_index: int) -> np.ndarray:
    """Return the number of times each row appears in the tree's bootstrap sample."""
    draws = uniform_from_seeds(seeds, tree_index)
    counts = sum(
        (draws > cumulative_prob).view(np.uint8)
        for cumulative_prob in POISSON_CDF[:COMMON_BOOTSTRAP_COUNT]
    )
    tail_indices = np.flatnonzero(counts == COMMON_BOOTSTRAP_COUNT)
    counts[tail_indices] = np.searchsorted(POISSON_CDF, draws[tail_indices])
    return counts


def make_root_nodes(tree_indices: range) -> np.ndarray:
    return make_leaf_nodes(np.array(tree_indices, np.int64) << TREE_SHIFT | 1, 0)


def make_leaf_nodes(ids: np.ndarray, class_counts: np.ndarray | int) -> np.ndarray:
    nodes = np.zeros(len(ids), NODE_DTYPE)
    nodes["id"], nodes["border"], nodes["rows"] = ids, LEAF_SENTINEL, class_counts
    return nodes


def node_depths(nodes: np.ndarray) -> np.ndarray:
    return np.frexp(nodes["id"] & NODE_POSITION_MASK)[1] - 1


def merge_nodes_by_id(*node_arrays: np.ndarray) -> np.ndarray:
    nodes = np.concatenate(node_arrays)
    return nodes[np.argsort(nodes["id"])]


@dataclass(frozen=True)
class TreeRouter:
    """Routes rows through the trees in a sorted node array. A leaf's first child points to the leaf itself."""

    roots: np.ndarray
    first_children: np.ndarray
    inputs: np.ndarray
    borders: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray) -> TreeRouter:
        ids = nodes["id"].copy()
        heap_positions = nodes["id"] & NODE_POSITION_MASK
        left_children = np.searchsorted(
            ids, ids + heap_positions * (nodes["border"] != LEAF_SENTINEL)
        ).astype(np.int32)
        depth = int(node_depths(nodes).max(initial=0))
        return cls(
            np.flatnonzero(heap_positions == 1),
            left_children,
            nodes["input"].copy(),
            nodes["border"].copy(),
            depth,
        )

    def leaves(
        self, root: int, features: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index reached from ``root`` for ``row_indices`` (default: all) of the (row, feature) matrix."""
        row_offsets = (
            np.arange(len(features)) if row_indices is None else row_indices
        ) * features.shape[1]
        leaf_indices, current_nodes, active_rows = (
            np.empty_like(row_offsets),
            np.full(len(row_offsets), root),
            np.arange(len(row_offsets)),
        )
        for level in range(self.depth):
            thresholds = self.borders.take(current_nodes)
            if level and level % LEVELS_PER_COMPACTION == 0:
                leaf_indices[active_rows], remaining = current_nodes, np.flatnonzero(
                    thresholds != LEAF_SENTINEL
                )
                active_rows, current_nodes, row_offsets, thresholds = (
                    array.take(remaining)
                    for array in (active_rows, current_nodes, row_offsets, thresholds)
                )
            goes_right = (
                features.take(row_offsets + self.inputs.take(current_nodes))
                > thresholds
            )
            current_nodes = (
                self.first_children.take(current_nodes) + goes_right
            ).astype(np.intp)
        leaf_indices[active_rows] = current_nodes
        return leaf_indices


@dataclass(frozen=True)
class NodeSplitter:
    """Splits nodes according to the forest settings, using fixed bins and class weights for labels 0 and 1."""

    settings: RandomForest
    bins: Bins
    class_weights: np.ndarray

    def is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are eligible for splitting."""
        has_min_samples = nodes["rows"].sum(axis=1) >= self.settings.least_rows
        return (
            has_min_samples
            & nodes["rows"].all(axis=1)
            & (node_depths(nodes) < self.settings.depth)
        )

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's candidate split features without replacement."""
        draws = uniform_from_seeds(
            nodes["id"][:, None], np.arange(len(self.bins.borders))
        )
        return draws.argsort(axis=1)[:, : self.settings.inputs_tried]

    @staticmethod
    def count(
        histograms: np.ndarray,
        candidate_features: np.ndarray,
        node_indices: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        """Accumulate (row, feature) ``bins`` by ``node_indices`` into flattened (node, candidate, label, bin) histograms."""
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        weights = sample_counts.astype(float)
        histogram_offsets = (
            node_indices * (candidate_features.shape[1] * 2 * BINS) + labels * BINS
        )
        for candidate, features in enumerate(candidate_features.T):
            np.add.at(
                histograms,
                histogram_offsets
                + (candidate * 2 * BINS)
                + bins.take(row_offsets + features.take(node_indices)),
                weights,
            )

    def split(
        self, nodes: np.ndarray, candidate_features: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with their class counts and, if eligible and non-constant, best splits, plus the new leaves."""
        left_counts = (
            histograms.reshape(*candidate_features.shape, 2, BINS)
            .cumsum(axis=-1)
            .swapaxes(1, 2)
            .reshape(len(nodes), 2, -1)
        )
        right_counts = left_counts[..., -1:] - left_counts

        def gini_impurity(class_counts: np.ndarray) -> np.ndarray:
            negative = class_counts[:, 0] * self.class_weights[0]
            positive = class_counts[:, 1] * self.class_weights[1]
            total_weight = negative + positive
            return np.divide(
                negative * positive,
                total_weight,
                out=np.full(total_weight.shape, np.inf),
                where=total_weight > 0,
            )

        impurities = gini_impurity(left_counts) + gini_impurity(right_counts)
        nodes = make_leaf_nodes(nodes["id"], left_counts[..., -1])
        (parents,) = np.nonzero(
            self.is_open(nodes) & np.isfinite(impurities.min(axis=1))
        )
        best_splits = impurities.argmin(axis=1)[parents]
        nodes["input"][parents] = candidate_features[parents, best_splits // BINS]
        nodes["border"][parents] = self.bins.borders[
            nodes["input"][parents], best_splits % BINS
        ]
        left_child_ids = nodes["id"][parents] + (
            nodes["id"][parents] & NODE_POSITION_MASK
        )
        child_counts = np.stack(
            [
                left_counts[parents, :, best_splits],
                right_counts[parents, :, best_splits],
            ],
            axis=1,
        )
        return nodes, make_leaf_nodes(
            (left_child_ids[:, None] + [0, 1]).ravel(), child_counts.reshape(-1, 2)
        )

    def finish(
        self,
        root_id: int,
        bins: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
    ) -> np.ndarray:
        """Build the full subtree rooted at ``root_id`` from the (row, feature) bins of all its rows."""
        frontier, node_indices, subtree_nodes = (
            make_leaf_nodes(np.array([root_id]), 0),
            np.zeros(len(labels), np.intp),
            [],
        )
        while len(frontier):
            candidate_features = self.tried(frontier)
            histograms = np.zeros(candidate_features.size * 2 * BINS)
            self.count(
                histograms,
                candidate_features,
                node_indices,
                bins,
                labels,
                sample_counts,
            )
            frontier, children = self.split(frontier, candidate_features, histograms)
            is_splittable = self.is_open(children)
            has_split = frontier["border"] != LEAF_SENTINEL
            subtree_nodes += frontier, children[~is_splittable]

            child_indices = np.full((len(frontier), 2), -1)
            child_indices[has_split] = np.where(
                is_splittable, is_splittable.cumsum() - 1, -1
            ).reshape(-1, 2)
            split_bins = (
                self.bins.borders[frontier["input"]] < frontier["border"][:, None]
            ).sum(axis=1)
            goes_right = (
                bins[np.arange(len(node_indices)), frontier["input"][node_indices]]
                > split_bins[node_indices]
            )
            node_indices = child_indices.take(2 * node_indices + goes_right)
            frontier, active_rows = children[is_splittable], np.flatnonzero(
                node_indices >= 0
            )
            node_indices, bins, labels, sample_counts = (
                array.take(active_rows, axis=0)
                for array in (node_indices, bins, labels, sample_counts)
            )
        return merge_nodes_by_id(*subtree_nodes)
