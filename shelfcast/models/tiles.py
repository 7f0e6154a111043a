"""Cluster similar rows into small tiles so that tree training can skip the largest node.

Most splits separate a few high-volume keys from many low-volume ones, so one node holds most rows.
Its histogram is the total minus the other nodes' histograms, so tiles entirely within it need not be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.trees import iter_leaf_indices

TILE_ROWS = 32
# Maximum number of rows or tiles sampled by heuristics that only affect performance.
ORDERING_SAMPLE_SIZE = 2048
# Baseline added to each feature's label correlation, since an uncorrelated feature may still be useful.
MIN_CORRELATION = 0.05

register_pickle_by_value(__name__)


def cluster_row_order(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a row permutation that clusters similar (feature, row) ``bins``. Only affects performance.

    Segments are recursively bisected down to tile size, each on its highest-variance feature.
    Features correlated with the labels get a higher weight, because trees split on them more often.
    """
    num_rows = len(labels)
    weights = _feature_weights(bins, labels)
    num_levels = (num_rows // TILE_ROWS).bit_length()
    # Pad with copies of the first rows so that all segments have equal length. The padding is dropped at the end.
    bins = np.hstack([bins, bins[:, : -num_rows % 2**num_levels]])
    order = np.arange(bins.shape[1])
    for level in range(num_levels):
        segments = order.reshape(2**level, -1)
        length = segments.shape[1]
        sample = bins.take(segments[:, :: int(length**0.5)].T, axis=1)
        split_features = (
            sample.astype(np.float32).var(axis=1) * weights[:, None]
        ).argmax(axis=0)
        indices = bins.take(
            segments + split_features[:, None] * len(order), mode="wrap"
        ).argsort(axis=1, kind="stable")
        indices += np.arange(0, len(order), length)[:, None]
        order = order.take(indices.ravel(), mode="wrap")
    return order[order < num_rows]


def assign_nodes(
    bins: np.ndarray,
    features: np.ndarray,
    borders: np.ndarray,
    tiles: np.ndarray | None,
) -> np.ndarray:
    """Apply one tree's splits and return the node index of each row in ``tiles`` (see `rows_of`)."""
    num_rows = bins.shape[1] if tiles is None else len(tiles) * TILE_ROWS
    nodes = np.zeros(num_rows, np.min_scalar_type(2 ** len(features) - 1))
    for feature, border in zip(features.tolist(), borders.tolist()):
        nodes += nodes
        nodes += (rows_of(bins[feature], tiles) > border).view(np.uint8)
    return nodes


def rows_of(values: np.ndarray, tiles: np.ndarray | None) -> np.ndarray:
    """Select the per-row values in the given tiles, or all values if ``tiles`` is None."""
    return (
        values
        if tiles is None
        else values.reshape(-1, TILE_ROWS).take(tiles, axis=0, mode="wrap").ravel()
    )


class TileBounds:
    """Min and max bin of each feature in each tile. The (feature, row) bins must fill whole tiles."""

    def __init__(self, bins: np.ndarray):
        self._ends = [
            np.array([_reduce_by_tile(op, values) for values in bins])
            for op in (np.minimum, np.maximum)
        ]

    def __len__(self) -> int:
        return self._ends[0].shape[1]

    def beside_largest(
        self, features: np.ndarray, borders: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per tree, the node estimated to hold the most whole tiles and the tiles not entirely within it."""
        for min_nodes, max_nodes in zip(
            *(iter_leaf_indices(bounds, features, borders) for bounds in self._ends)
        ):
            sample = slice(None, None, 1 + len(min_nodes) // ORDERING_SAMPLE_SIZE)
            largest_node = int(
                np.bincount(
                    min_nodes[sample], min_nodes[sample] == max_nodes[sample]
                ).argmax()
            )
            yield largest_node, np.flatnonzero(
                (min_nodes != largest_node) | (max_nodes != largest_node)
            )


def _reduce_by_tile(op: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce each tile by applying ``op`` to shifted slices, which is faster than reducing many short axes."""
    for shift in (2**power for power in range(TILE_ROWS.bit_length() - 1)):
        values = op(values[:-shift], values[shift:])
    return values[::TILE_ROWS].copy()


def _feature_weights(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    step = 1 + len(labels) // ORDERING_SAMPLE_SIZE
    ranks = np.sort(labels[::step]).searchsorted(labels[::step])
    features, ranks = (
        values - values.mean(axis=-1, keepdims=True)
        for values in (bins[:, ::step], ranks)
    )
    norms = np.sqrt((features**2).sum(axis=1) * (ranks**2).sum())
    return (
        np.abs((features * ranks).sum(axis=1)) / np.maximum(norms, 1) + MIN_CORRELATION
    )
