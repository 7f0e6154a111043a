"""An ensemble of symmetric (oblivious) trees, in which all nodes of a level share the same split.

A row's leaf index is its split outcomes read as a binary number. This is cheap enough to recompute
in every training pass, so node assignments do not have to be stored per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfcast.functions.arrow import register_pickle_by_value

GRID_CELLS = 1 << 16
TREE_BATCH_SIZE = 16
# At or above this row count, trees are evaluated one at a time to avoid copying cells and stay in the CPU cache.
LARGE_BATCH_ROWS = 1 << 14

register_pickle_by_value(__name__)


def grid_cells(values: np.ndarray) -> np.ndarray:
    """Quantize values to cells of a fixed, order-preserving grid: sign, exponent and eight significant bits."""
    bits = ((values.astype(np.float32) + np.float32(0)).view(np.int32) >> 16).astype(
        np.int16, order="C"
    )
    # Flip all bits of negative values, and only the sign bit of the others.
    return (bits ^ (bits >> 15 | -0x8000)).view(np.uint16)


def stack_inputs(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Stack arrays into one (feature, row) matrix, flattening (item, feature, row) arrays in item-major order."""
    if len(arrays) == 1 and arrays[0].ndim == 2:
        return arrays[0]
    num_items = max(len(array) if array.ndim == 3 else 1 for array in arrays)
    return np.vstack(
        [
            np.hstack(array) if array.ndim == 3 else np.tile(array, num_items)
            for array in arrays
        ]
    )


@dataclass(frozen=True)
class Bins:
    """Up to 255 ascending ``borders`` per feature. A cell's bin index is the number of borders below it."""

    borders: np.ndarray

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        cells_per_bin = np.diff(
            self.borders.astype(int), prepend=-1, append=GRID_CELLS - 1
        )
        return [
            np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes)
            for sizes in cells_per_bin
        ]

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Map (feature, row) or (item, feature, row) cells to bin indices."""
        if cells.ndim == 3:
            return np.array([self.of(item) for item in cells])
        bins = np.empty(cells.shape, np.uint8)
        for lookup_table, feature_cells, feature_bins in zip(self._tables, cells, bins):
            lookup_table.take(feature_cells, out=feature_bins, mode="wrap")
        return bins

    def of_borders(self, features: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Return the bin ending at each feature's border, so ``cell > border`` equals ``bin > border_bin``."""
        return (self.borders[features] < borders[..., None]).sum(
            axis=-1, dtype=np.uint8
        )


def iter_leaf_indices(
    cells: np.ndarray, features: np.ndarray, borders: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield every row's leaf index, per tree. ``cells`` is (feature, row) and the splits are (tree, level)."""
    dtype = np.min_scalar_type(2 ** features.shape[1] - 1)
    if cells.shape[1] >= LARGE_BATCH_ROWS:
        for splits in zip(features.tolist(), borders.tolist()):
            leaves = np.zeros(cells.shape[1], dtype)
            for feature, border in zip(*splits):
                leaves += leaves
                leaves += (cells[feature] > border).view(np.uint8)
            yield leaves
        return
    for start in range(0, len(features), TREE_BATCH_SIZE):
        batch = slice(start, start + TREE_BATCH_SIZE)
        leaves = np.zeros((len(features[batch]), cells.shape[1]), dtype)
        for feature, border in zip(features[batch].T, borders[batch].T):
            leaves += leaves
            leaves += (cells[feature] > border[:, None]).view(np.uint8)
        yield from leaves


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive model: a constant plus one leaf value from each tree.

    Each level tests whether a feature (``inputs``) is above a threshold cell (``borders``), and ``gains``
    holds the split's reduction in training loss. ``values`` and ``covers`` (training weight) are per leaf.
    """

    constant: float
    inputs: np.ndarray
    borders: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    covers: np.ndarray

    @classmethod
    def none(cls, constant: float, depth: int) -> TreeEnsemble:
        """Create an ensemble with no trees."""
        levels = np.empty((0, depth))
        leaves = np.empty((0, 2**depth))
        return cls(
            constant,
            levels.astype(np.int32),
            levels.astype(np.uint16),
            levels,
            leaves,
            leaves,
        )

    def __len__(self) -> int:
        return len(self.values)

    @property
    def depth(self) -> int:
        return self.inputs.shape[1]

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the array fields, each with one row per tree."""
        return {
            name: values for name, values in vars(self).items() if name != "constant"
        }

    def first(self, num_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to its first ``num_trees`` trees."""
        return TreeEnsemble(
            self.constant,
            **{name: values[:num_trees] for name, values in self.arrays().items()},
        )

    def extended(self, **new_trees: np.ndarray) -> TreeEnsemble:
        """Return a copy with ``new_trees`` appended, keyed by field name as in `arrays`."""
        stacked = {
            name: np.vstack([arr, *new_trees[name]]).astype(arr.dtype)
            for name, arr in self.arrays().items()
        }
        return TreeEnsemble(self.constant, **stacked)

    def to_row(self) -> pa.Table:
        """Serialize the ensemble to a single-row Arrow table."""
        dtype = pa.list_(pa.list_(pa.float64()))
        arrays = {
            name: pa.array([values.astype(float).tolist()], dtype)
            for name, values in self.arrays().items()
        }
        return pa.table({"constant": [self.constant], "depth": [self.depth]} | arrays)

    @classmethod
    def from_row(cls, row: dict) -> TreeEnsemble:
        """Deserialize an ensemble from a row produced by `to_row`."""
        empty = cls.none(row["constant"], row["depth"])
        return empty.extended(**{name: row[name] for name in empty.arrays()})

    def steps(
        self, cells: np.ndarray, initial_output: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield staged predictions: ``initial_output`` or the constant, then the output after each tree.

        The same array is updated in place and yielded each time.
        """
        output = (
            np.full(cells.shape[1], self.constant)
            if initial_output is None
            else initial_output
        )
        yield output
        for values, leaves in zip(
            self.values, iter_leaf_indices(cells, self.inputs, self.borders)
        ):
            output += values.take(leaves, mode="wrap")
            yield output

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row of a (row, feature) matrix."""
        *_, final_output = self.steps(grid_cells(features.T))
        return final_output
