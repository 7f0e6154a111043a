"""Shared training table for multiple tree models, with features quantized to grid cells and stored in row blocks.

Models may differ in their features, label and weight, and in which rows are used for training, used
for validation or excluded. Shared columns are stored once. Rows are grouped into blocks by their data
split in every model, so a pass filters whole blocks rather than individual rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from shelfcast.functions.arrow import rows_last, register_pickle_by_value
from shelfcast.models.passes import BLOCK_SCHEMA, serialize_block
from shelfcast.models.tiles import cluster_row_order
from shelfcast.models.trees import Bins, TreeEnsemble, grid_cells, stack_inputs

BLOCK_ROWS = 32_768
TRAINS, VALIDATES, UNUSED = range(3)

# A model's features, as (shared array index, slice) pairs.
FeatureSlices = Sequence[tuple[int, slice]]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """Training spec for one of several models fitted on the same rows. Feature arrays are shared by name.

    If ``picks`` has an entry for an array, the model uses only that slice. Rows where ``is_validation``
    is true are used only for validation, and rows where it is null are excluded. If ``label`` is an
    array, each row is a group with one item per label. A feature array then holds either group-level
    features or one nested array per item. If ``start`` is given, boosting warm-starts from its trees
    and must use the same depth.
    """

    arrays: Mapping[str, Column]
    label: Column
    weight: Column = field(default_factory=lambda: lit(1.0))
    is_validation: Column = field(default_factory=lambda: col("is_validation"))
    picks: Mapping[str, slice] = field(default_factory=dict)
    start: TreeEnsemble | None = None

    @property
    def inputs(self) -> Column:
        arrays = dict(self.arrays)
        for name, feature_slice in self.picks.items():
            arrays[name] = F.slice(
                arrays[name],
                feature_slice.start + 1,
                feature_slice.stop - feature_slice.start,
            )
        return concat(*arrays.values())


def deduplicate_feature_arrays(
    specs: Sequence[ModelSpec],
) -> tuple[list[Column], list[FeatureSlices]]:
    """Return the feature arrays deduplicated by name, and each model's slices of them."""
    arrays = {name: array for spec in specs for name, array in spec.arrays.items()}
    slices = [
        [
            (list(arrays).index(name), spec.picks.get(name, slice(None)))
            for name in spec.arrays
        ]
        for spec in specs
    ]
    return list(arrays.values()), slices


@dataclass(frozen=True)
class BlockLayout:
    """Indices of one model's features, label, weight and data split within a block."""

    picks: FeatureSlices
    label: int
    weight: int
    part: int


@dataclass
class Block:
    """A block of rows, indexed along the last axis.

    ``outputs`` holds the cached predictions of each model that uses the rows, and is initially empty.
    """

    parts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    arrays: Sequence[np.ndarray]

    @classmethod
    def of(cls, stored: Sequence[np.ndarray]) -> Block:
        return cls(*stored[:4], stored[4:])

    def with_outputs(self, outputs: np.ndarray) -> list[np.ndarray]:
        """Return the block in its storage format, with the given ``outputs``."""
        return [self.parts, self.labels, self.weights, outputs, *self.arrays]

    @cached_property
    def cells(self) -> np.ndarray:
        """Feature matrix of shape (feature, row), with each group exploded into one row per item."""
        return stack_inputs(self.arrays)


def build_binned_blocks(
    rows: DataFrame, specs: Sequence[ModelSpec]
) -> tuple[DataFrame, list[BlockLayout]]:
    """Build the blocks shared by all ``specs``, and return them with each model's column layout."""
    arrays, feature_slices = deduplicate_feature_arrays(specs)
    labels, label_indices = _deduplicate_columns(spec.label for spec in specs)
    weights, weight_indices = _deduplicate_columns(spec.weight for spec in specs)
    split_cols, split_indices = _deduplicate_columns(
        spec.is_validation for spec in specs
    )
    projected_df = rows.select(
        F.array(
            *(coalesce(split_col.cast("int"), lit(UNUSED)) for split_col in split_cols)
        ).alias("parts"),
        F.array(*labels).alias("labels"),
        F.array(*weights).alias("weights"),
        *(array.alias(f"inputs_{i}") for i, array in enumerate(arrays)),
    )
    return projected_df.mapInArrow(_batches_to_blocks, BLOCK_SCHEMA), list(
        map(BlockLayout, feature_slices, label_indices, weight_indices, split_indices)
    )


def regroup_blocks(
    blocks: Iterable[Block], bins: Sequence[Bins], as_bins: bool
) -> Iterator[list[np.ndarray]]:
    """Redistribute rows into the same number of stored blocks, clustering similar training rows together.

    ``bins`` has one entry per feature array. If ``as_bins`` is set, bin indices replace the grid cells,
    which halves their storage size.
    """
    chunks_by_split = defaultdict(list)
    for block in blocks:
        chunks_by_split[tuple(block.parts.tolist())].append(
            [block.labels, block.weights, *block.arrays]
        )
    for split_key, chunks in chunks_by_split.items():
        labels, weights, *cells = _concat_pieces(chunks)
        fine_bins, order = list(map(Bins.of, bins, cells)), np.arange(labels.shape[-1])
        if TRAINS in split_key:
            first_item_bins = np.vstack(
                [array[0] if array.ndim == 3 else array for array in fine_bins]
            )
            order = cluster_row_order(
                first_item_bins, labels.reshape(-1, len(order)).sum(axis=0)
            )
        columns = labels, weights, *(fine_bins if as_bins else cells)
        for indices in np.array_split(order, len(chunks)):
            block_labels, block_weights, *arrays = (
                column.take(indices, axis=-1, mode="wrap") for column in columns
            )
            yield [
                np.array(split_key),
                block_labels,
                block_weights,
                np.empty(0),
                *arrays,
            ]


def compute_split_points(counts: np.ndarray, num_points: int) -> np.ndarray:
    """Return ``num_points`` ascending split points per feature, as grid cells, from (feature, cell) counts.

    The points are quantiles weighted by the square root of the counts. This keeps some of them in a
    long tail, where squared error is concentrated.
    """
    quantiles = np.arange(1, num_points + 1) / (num_points + 1)
    points = []
    for feature_counts in counts:
        cells = np.flatnonzero(feature_counts != 0)
        cumulative_mass = np.sqrt(feature_counts[cells]).cumsum()
        points.append(
            cells[np.searchsorted(cumulative_mass, quantiles * cumulative_mass[-1])]
        )
    return np.array(points, np.uint16)


def _deduplicate_columns(columns: Iterable[Column]) -> tuple[list[Column], list[int]]:
    """Return the distinct column expressions, and the index of each input column among them."""
    keyed_columns = [(str(column), column) for column in columns]
    distinct = dict(keyed_columns)
    return list(distinct.values()), [
        list(distinct).index(key) for key, _ in keyed_columns
    ]


def _concat_pieces(chunks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column, axis=-1) for column in zip(*chunks)]


def _batches_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_block(split_key: tuple[int, ...]) -> pa.RecordBatch:
        labels, weights, *arrays = _concat_pieces(buffers.pop(split_key))
        return serialize_block(
            np.array(split_key),
            to_compact_dtype(labels),
            to_compact_dtype(weights),
            np.empty(0),
            *arrays,
        )

    buffers = defaultdict(list)
    for batch in batches:
        data_splits, labels, weights, *arrays = map(rows_last, batch.columns)
        columns, items_per_row = [labels, weights, *map(grid_cells, arrays)], labels[
            0
        ].size // len(batch)
        split_codes = np.ravel_multi_index(data_splits, [UNUSED + 1] * len(data_splits))
        for row_indices in (
            np.flatnonzero(split_codes == code) for code in np.unique(split_codes)
        ):
            split_key = tuple(data_splits[:, row_indices[0]].tolist())
            for chunk_indices in np.array_split(
                row_indices, 1 + len(row_indices) * items_per_row // BLOCK_ROWS
            ):
                buffers[split_key].append(
                    [column.take(chunk_indices, axis=-1) for column in columns]
                )
                if (
                    sum(chunk[0][0].size for chunk in buffers[split_key])
                    >= BLOCK_ROWS / 2
                ):
                    yield flush_block(split_key)
    yield from map(flush_block, list(buffers))


def to_compact_dtype(values: np.ndarray) -> np.ndarray:
    """Cast to int8 if all values are integers from 0 to 127, such as flags or small counts, else to float64."""
    downcast = values.clip(0, 127).astype(np.int8)
    return downcast if (downcast == values).all() else values.astype(float)
