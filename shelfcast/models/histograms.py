"""Aggregate gradient statistics by node and bin in as few passes over the rows as possible.

The statistics are integer-valued, so the sums are exact regardless of aggregation order.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.tiles import TileBounds, rows_of
from shelfcast.models.wide_sums import MAX_EXACT_INTEGER

# Each tree level evaluates every STRIDE-th split point of a feature, giving BINS coarse bins.
BINS, STRIDE = 16, 8
FINE_BINS = (BINS - 1) * STRIDE + 1
# Maximum cells in a joint histogram. Adjacent rows are similar, so the active cells stay in the CPU cache.
MAX_JOINT_CELLS = 1 << 19
# Histogram indices are upcast in batches of this many rows so that they also stay in the cache.
UPCAST_BATCH_SIZE = 1 << 14
# Features with at most this many distinct fine bins, such as flags or weekdays, are rank-encoded.
MAX_RANK_ENCODED_BINS = 9

register_pickle_by_value(__name__)


class BinCodes(NamedTuple):
    """Per-row codes in [0, ``size``). ``layout`` is a (code, bin) indicator matrix, or None if the codes are bins."""

    values: np.ndarray
    size: int
    layout: np.ndarray | None = None

    def joined(self, low_order: BinCodes) -> BinCodes:
        """Combine each row's two codes into one joint code, using the smallest dtype that fits."""
        if self.size == 1:
            return low_order
        values = (
            self.values.astype(
                np.min_scalar_type(self.size * low_order.size - 1), copy=False
            )
            * low_order.size
        )
        values += low_order.values
        return BinCodes(values, self.size * low_order.size)


class CoarseBins:
    """Per-row coarse bins by (feature, split point offset), encoded with as few distinct codes as needed."""

    def __init__(self, fine_bins: np.ndarray):
        self.fine, self._ranked = fine_bins, {}

    @cached_property
    def tiles(self) -> TileBounds:
        return TileBounds(self.fine)

    def at_offset(
        self, feature: int, offset: int, tiles: np.ndarray | None = None
    ) -> BinCodes:
        """Return the feature's bin codes at ``offset`` for the rows in ``tiles`` (default: all rows)."""
        if rank_codes := self._ranks(feature):
            return rank_codes[offset]._replace(
                values=rows_of(rank_codes[offset].values, tiles)
            )
        bins = rows_of(self.fine[feature], tiles) + offset
        bins //= STRIDE
        return BinCodes(bins, BINS)

    def at_every_offset(self, feature: int) -> BinCodes:
        """Return codes whose layout concatenates the bins of every offset."""
        if rank_codes := self._ranks(feature):
            return rank_codes[0]._replace(
                layout=np.hstack([codes.layout for codes in rank_codes])
            )
        return BinCodes(
            self.fine[feature],
            FINE_BINS,
            np.hstack(_build_bin_layouts(range(FINE_BINS))),
        )

    def _ranks(self, feature: int) -> list[BinCodes]:
        if feature not in self._ranked:
            self._ranked[feature] = _rank_encode_bins(self.fine[feature])
        return self._ranked[feature]


class GradientStats:
    """Per-row gradient statistics, with residuals as the real part and Hessians as the imaginary part.

    If the Hessian is constant, its sums reduce to row counts. Both statistics are then packed into one
    number, provided it stays exact: the residual in the high bits and the count in the low bits.
    ``padding`` extra rows of zeros are appended and do not affect the sums.
    """

    def __init__(self, gradients: np.ndarray, padding: int = 0):
        self._curvature = gradients.imag[0]
        self._count_bits = len(gradients).bit_length()
        max_abs_sum = (np.abs(gradients.real).sum() + abs(gradients.real.sum())) / 2
        packed_bound = (max_abs_sum + 1) * 2.0**self._count_bits
        self._terms = gradients
        if (
            packed_bound < np.iinfo(np.int64).max
            and (gradients.imag == self._curvature).all()
        ):
            packed = (gradients.real.astype(np.int64) << self._count_bits) + 1
            self._terms = (
                packed.astype(float) if packed_bound < MAX_EXACT_INTEGER else packed
            )
        self._terms = np.pad(self._terms, (0, padding))

    def within(self, tiles: np.ndarray | None) -> GradientStats:
        """Return the statistics for the rows in ``tiles``."""
        subset = copy.copy(self)
        subset._terms = rows_of(self._terms, tiles)
        return subset

    def totals(self, bins: CoarseBins, features: Sequence[int]) -> np.ndarray:
        """Return the (feature, offset, bin) histograms from `count`, treating all rows as a single node."""
        histograms = self.empty((len(features), 1, STRIDE * BINS))
        self.count(
            histograms,
            np.zeros(len(self._terms), np.uint8),
            list(map(bins.at_every_offset, features)),
        )
        return histograms.reshape(-1, STRIDE, BINS)

    def empty(self, shape: tuple[int, ...]) -> np.ndarray:
        """Allocate an uninitialised output buffer for `count`."""
        return np.empty(shape, self._terms.dtype)

    def count(
        self, histograms: np.ndarray, node_indices: np.ndarray, bins: Sequence[BinCodes]
    ) -> None:
        """Fill the (feature, node, bin) ``histograms`` for one tree.

        A single pass builds the joint histogram of several features, whose marginals are the per-feature
        histograms. This is only worthwhile while the joint histogram has no more values than there are rows.
        """
        num_nodes = histograms.shape[1]
        values_per_cell = 2 if np.iscomplexobj(histograms) else 1
        max_cells = (
            min(MAX_JOINT_CELLS, len(node_indices) // values_per_cell) // num_nodes
        )
        for group in _group_features(
            [codes.size for codes in bins], max(max_cells, BINS)
        ):
            joint = self._by_place(
                _combine_codes(
                    [
                        BinCodes(node_indices, num_nodes),
                        *(bins[feature] for feature in group),
                    ]
                )
            )
            for feature in group:
                marginal, joint = _marginal_histograms(
                    joint.reshape(num_nodes, bins[feature].size, -1)
                )
                histograms[feature] = (
                    marginal
                    if bins[feature].layout is None
                    else marginal @ bins[feature].layout
                )

    def unpacked(self, histograms: np.ndarray) -> np.ndarray:
        """Unpack the output of `count` into complex sums of residuals and Hessians."""
        if np.iscomplexobj(histograms):
            return histograms
        complex_sums = np.empty(histograms.shape, complex)
        packed = histograms.astype(np.int64, copy=False)
        complex_sums.real = packed >> self._count_bits
        complex_sums.imag = (packed & (1 << self._count_bits) - 1) * self._curvature
        return complex_sums

    def _by_place(self, codes: BinCodes) -> np.ndarray:
        if self._terms.dtype == float:
            return np.bincount(codes.values, self._terms, codes.size)
        sums = np.zeros(codes.size, self._terms.dtype)
        for start in range(0, len(self._terms), UPCAST_BATCH_SIZE):
            batch = slice(start, start + UPCAST_BATCH_SIZE)
            np.add.at(sums, codes.values[batch].astype(np.intp), self._terms[batch])
        return sums


def _rank_encode_bins(fine_bins: np.ndarray) -> list[BinCodes]:
    """Return the fine bins' dense ranks for each offset, or an empty list if over `MAX_RANK_ENCODED_BINS` are distinct."""
    if (
        len(set(fine_bins[:: 1 + len(fine_bins) // FINE_BINS].tolist()))
        > MAX_RANK_ENCODED_BINS
    ):
        return []
    distinct_bins = [fine_bins.min()]
    max_bin = fine_bins.max()
    while distinct_bins[-1] < max_bin:
        if len(distinct_bins) == MAX_RANK_ENCODED_BINS:
            return []
        # Unsigned byte subtraction wraps around, so bins already found become the largest values.
        distinct_bins.append(
            (fine_bins - (distinct_bins[-1] + 1)).min() + distinct_bins[-1] + 1
        )
    ranks = sum(
        (
            (fine_bins >= lower_bound).view(np.uint8)
            for lower_bound in distinct_bins[1:]
        ),
        np.zeros_like(fine_bins),
    )
    return [
        BinCodes(ranks, len(distinct_bins), layout)
        for layout in _build_bin_layouts(distinct_bins)
    ]


def _build_bin_layouts(fine_bins: Sequence[int]) -> np.ndarray:
    """Return a one-hot (fine bin, coarse bin) mapping for each offset."""
    return np.eye(BINS, dtype=np.uint8)[
        (np.arange(STRIDE)[:, None] + fine_bins) // STRIDE
    ]


def _group_features(cardinalities: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily pack features into a few balanced groups, each with a joint cardinality of at most ``max_cells``."""
    sorted_features = sorted(
        range(len(cardinalities)), key=cardinalities.__getitem__, reverse=True
    )
    for num_groups in range(1, len(cardinalities) + 1):
        groups, cell_counts = [[] for _ in range(num_groups)], [1] * num_groups
        for feature in sorted_features:
            smallest_group = cell_counts.index(min(cell_counts))
            groups[smallest_group].append(feature)
            cell_counts[smallest_group] *= cardinalities[feature]
        if max(cell_counts) <= max_cells:
            break
    # Put the highest-cardinality feature last so that marginals are summed along long axes.
    return [group[::-1] for group in groups if group]


def _combine_codes(components: Sequence[BinCodes]) -> BinCodes:
    """Build joint codes, first combining adjacent components that fit in one byte, where arithmetic is cheapest."""
    byte_codes = [components[0]]
    for codes in components[1:]:
        byte_codes.append(
            byte_codes.pop().joined(codes)
            if byte_codes[-1].size * codes.size <= 256
            else codes
        )
    return reduce(BinCodes.joined, byte_codes)


def _marginal_histograms(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (node, code) and (node, other codes) marginals of a (node, code, other codes) histogram."""
    if np.iscomplexobj(joint):
        marginal = joint.reshape(-1, joint.shape[2]) @ np.ones(joint.shape[2], complex)
        return marginal.reshape(joint.shape[:2]), np.einsum(
            "nco->no", joint.view(float)
        ).view(complex)
    return np.einsum("nco->nc", joint), np.einsum("nco->no", joint)
