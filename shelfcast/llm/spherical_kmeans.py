"""Spherical k-means over a vector column, running one Spark job per iteration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import to_list_array, flatten_lists

# Maximum number of cosine similarities held in memory at once.
PANEL_VALUES = 1 << 22
# Vectors are summed as fixed-point integers so that the result does not depend on summation order.
FIXED_POINT_SCALE = 1 << 24


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors into a float64 matrix. They must be finite, non-zero and of equal dimension."""
    rows = flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _iter_cosine_panels(
    rows: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between normalized rows and the centroids, one chunk of rows at a time."""
    chunk_size = max(1, PANEL_VALUES // len(centroids))
    return (
        rows[start : start + chunk_size].astype(centroids.dtype) @ centroids.T
        for start in range(0, len(rows), chunk_size)
    )


def find_nearest_cells(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the most similar centroid for each normalized row."""
    return np.concatenate(
        [cosines.argmax(axis=1) for cosines in _iter_cosine_panels(rows, centroids)]
    )


def find_cells_within_margin(
    rows: np.ndarray, centroids: np.ndarray, margin: float
) -> list[np.ndarray]:
    """Return each normalized row's nearest cell, its neighbour count, and the flattened neighbour cells.

    A neighbour is another cell whose boundary with the nearest cell is within ``margin`` of the row.
    """
    centroids_f64 = centroids.astype(np.float64)
    results = []
    squared_norms = (centroids_f64 * centroids_f64).sum(axis=1)
    for cosines in _iter_cosine_panels(rows, centroids_f64):
        nearest = cosines.argmax(axis=1)
        cells, inverse = np.unique(nearest, return_inverse=True)
        distances = np.sqrt(
            np.maximum(
                squared_norms[cells, None]
                + squared_norms
                - 2 * centroids_f64[cells] @ centroids_f64.T,
                0,
            )
        )
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines <= margin * distances[inverse]
        )
        is_near[np.arange(len(nearest)), nearest] = False
        results.append((nearest, is_near.sum(axis=1), np.nonzero(is_near)[1]))
    return [np.concatenate(parts) for parts in zip(*results)]


def deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid is at least ``threshold``."""
    match_masks = (
        cosines >= threshold for cosines in _iter_cosine_panels(centroids, centroids)
    )
    first_match = np.concatenate(
        [
            np.where(mask.any(axis=1), mask.argmax(axis=1), len(centroids))
            for mask in match_masks
        ]
    )
    return centroids[first_match >= np.arange(len(centroids))]


def update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration on the ``vector`` column. Centroids of empty clusters are left unchanged."""
    shape = centroids.shape
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(
        chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for cells, values in chunks:
            np.add.at(totals, cells, values)
        cells = np.flatnonzero(totals.any(axis=1))
        offsets = np.arange(len(cells) + 1) * shape[1]
        yield pa.record_batch(
            {"cell": cells, "total": to_list_array(totals[cells].ravel(), offsets)}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (normalize_rows(batch["vector"]) for batch in batches)
        return sum_by_cell(
            (
                find_nearest_cells(rows, centroids_bc.value),
                np.int64(rows * FIXED_POINT_SCALE),
            )
            for rows in normalized
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_by_cell(
            (
                batch["cell"].to_numpy(),
                flatten_lists(batch["total"]).reshape(-1, shape[1]),
            )
            for batch in batches
        )

    schema = "cell long, total array<long>"
    partial_sums_df = vectors_df.select("vector").mapInArrow(
        compute_partial_sums, schema
    )
    totals = (
        partial_sums_df.repartition("cell")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    centroids_bc.unpersist()
    new_centroids = centroids.copy()
    if len(totals):
        new_centroids[totals["cell"].to_numpy()] = normalize_rows(totals["total"])
    return new_centroids
