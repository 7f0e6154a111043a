"""Embedding near-duplicate detection using spherical k-means cells and blocked cosine similarity within each cell."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfcast.llm import batches, links
from shelfcast.llm.links import min_reachable_labels
from shelfcast.llm.scratch import settle
from shelfcast.llm.spherical_kmeans import (
    find_cells_within_margin,
    update_centroids,
    normalize_rows,
    deduplicate_centroids,
)
from shelfcast.operators.ranking import uniform_from_keys, sample_rows
from shelfcast.operators.tables import LookupTable
from shelfcast.runtime import spread

BLOCK_ROWS = 512
# A vector is shuffled once per tile, so each side of a tile holds enough rows for several matrix products.
PRODUCTS_PER_TILE = 8
# Cell boundary margin, in standard deviations of the distance a matching pair spans across a boundary.
MARGIN_DEVIATIONS = 1.25
# Tolerance well above the rounding error of a distance. It can only add neighbor cell assignments.
MARGIN_SLACK = 1e-6
# The centroids are broadcast, so they are limited to 32 MB.
MAX_CENTROID_VALUES = 1 << 23
LLOYD_STEPS = 3


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    exact: bool = False,
    fit_rows_per_cell: int = 32,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group rows with ``embedding`` cosine similarity of at least ``threshold`` and flag one per group to keep.

    Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated to
    every neighboring cell whose boundary is within a margin. Within a cell, home vectors are
    compared with each other and with the replicas in double precision, so there are no false
    positives. A pair is missed only if its vectors lie beyond the margin on opposite sides of a
    boundary. With ``exact``, the margin is half the maximum match distance, which guarantees full
    recall but prunes little in high dimensions. Otherwise it is sized for randomly oriented pairs,
    and a few per thousand of the pairs right at the threshold are missed. Centroids are fitted on
    about ``fit_rows_per_cell`` vectors each. Large cells are split into tiles, in which
    ``block_rows`` vectors are multiplied at a time.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether that is the row's own id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other. ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = col("embedding")
    members = vectors.select(
        "vec_id",
        links.rank_by("vec_id"),
        when(_is_finite_nonzero(vector), xxhash64(vector)).alias("node"),
        xxhash64(lit("check"), vector).alias("check"),
        vector.alias("vector"),
    )
    nodes = links.collapse_exact_duplicates(members, "vector")
    centroids = _fit_centroids(nodes, threshold, fit_rows_per_cell)
    cells = _assign_cells(
        nodes, centroids, _compute_boundary_margin(centroids, threshold, exact)
    )
    assigned = settle(nodes.select("node", "copies", "vector", inline(array(cells))))
    edges = _compare_tiles(
        _explode_to_tiles(assigned, block_rows * PRODUCTS_PER_TILE),
        threshold,
        block_rows,
    )
    grouped = links.with_duplicate_groups(members.drop("vector"), nodes, edges)
    return grouped.selectExpr(
        "vec_id",
        "n_links",
        "`first`.id AS component_id",
        "`first`.id <=> vec_id AS kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that cosine similarity is defined for the vector. Spark orders NaN above infinity."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, isnull)


def _fit_centroids(
    nodes: DataFrame, threshold: float, rows_per_cell: int
) -> np.ndarray:
    """Fit centroids on the vectors with the most common dimension.

    The centroid count grows with the square root of the row count, which balances assignment cost
    against comparison cost. Centroids that meet the similarity threshold are merged, so a dense
    cluster of near-duplicates falls in one cell and is not split by a boundary.
    """
    dim_counts = nodes.groupBy(size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.zeros((1, 0), np.float32)
    dim, num_rows = most_common
    num_centroids = max(
        1, min(math.ceil(math.sqrt(num_rows)), MAX_CENTROID_VALUES // dim)
    )

    same_dim = nodes.filter(size("vector") == dim).select("node", "vector")
    centroids = normalize_rows(
        sample_rows(same_dim, ["node"], num_centroids).toArrow()["vector"]
    ).astype(np.float32)
    sample = settle(
        same_dim.filter(
            uniform_from_keys(["node"]) < num_centroids * rows_per_cell / num_rows
        ).hint("rebalance")
    )
    for _ in range(LLOYD_STEPS):
        centroids = update_centroids(
            sample, deduplicate_centroids(centroids, threshold)
        )
    return deduplicate_centroids(centroids, threshold)


def _compute_boundary_margin(
    centroids: np.ndarray, threshold: float, exact: bool
) -> float:
    """Return the distance from a boundary within which a vector is replicated to the neighboring cell.

    The lower the intrinsic dimension, the more of a pair's distance can lie across a boundary. That
    dimension is estimated by the participation ratio of the centroid covariance, which tends to underestimate it.
    """
    max_distance = math.sqrt(2 - 2 * threshold)
    variances = (
        np.linalg.svd(centroids - centroids.mean(axis=0), compute_uv=False).astype(
            float
        )
        ** 2
    )
    fraction = (
        MARGIN_DEVIATIONS * np.linalg.norm(variances) / variances.sum()
        if variances.any() and not exact
        else 1
    )
    return max_distance * min(fraction, 0.5) + MARGIN_SLACK


def _assign_cells(nodes: DataFrame, centroids: np.ndarray, margin: float) -> Column:
    """Return a struct of each ``vector``'s nearest cell (``home``) and neighboring cells within the margin (``visits``).

    Vectors whose dimension differs from the centroids' share one cell per dimension, with a negative id.
    """
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    centroid_dim = centroids.shape[1]

    def assign_batch(vectors: pa.Array) -> pa.Array:
        dims = batches.list_lengths(vectors)
        dim_matches = dims == centroid_dim
        home_cells = -dims.astype(np.int32)
        counts = np.zeros(len(vectors), int)
        neighbors = np.empty(0, np.int32)
        if dim_matches.any():
            unit_vectors = normalize_rows(vectors.filter(dim_matches))
            home_cells[dim_matches], counts[dim_matches], neighbors = (
                find_cells_within_margin(
                    unit_vectors, broadcast_centroids.value, margin
                )
            )
        neighbor_lists = batches.to_list_array(
            neighbors.astype(np.int32), batches.lengths_to_offsets(counts)
        )
        return pa.StructArray.from_arrays(
            [home_cells, neighbor_lists], ["home", "visits"]
        )

    return arrow_udf(assign_batch, "home int, visits array<int>")("vector")


def _explode_to_tiles(assigned: DataFrame, rows_per_side: int) -> DataFrame:
    """Emit one row per vector and tile. A tile is a ``cell``, a ``left`` block of home vectors and a ``right`` block.

    A cell's home vectors are hash-partitioned into blocks, and its replicas into additional blocks.
    Each home block is paired with itself and every later block.
    """
    cell_rows = assigned.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home = col("cell") == col("home")
    block_counts = cell_rows.groupBy("cell").agg(
        ceil(count_if(is_home) / rows_per_side).alias("resident_blocks"),
        ceil(count_if(~is_home) / rows_per_side).alias("visitor_blocks"),
    )
    home_blocks = col("resident_blocks")
    replica_blocks = col("visitor_blocks")
    node_hash = xxhash64("node")
    block = when(is_home, pmod(node_hash, home_blocks)).otherwise(
        home_blocks + pmod(node_hash, replica_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_home, home_blocks + replica_blocks).otherwise(home_blocks) - 1
    )
    blocked = (
        LookupTable.of(block_counts, "cell")
        .attach(cell_rows, salt_by=["node"])
        .filter(home_blocks > 0)
        .withColumn("block", block)
    )
    tile_cols = least("block", "partner").alias("left"), greatest(
        "block", "partner"
    ).alias("right")
    return blocked.withColumn("partner", explode(paired_blocks)).select(
        *cell_rows.columns, "block", *tile_cols
    )


def _compare_tiles(tiles: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Find matches like `links.compare_tiles`, holding the pairs of only ``block_rows`` vectors in memory at a time."""

    def compare_tile(rows):
        is_left = rows["block"].to_numpy() == rows["left"].to_numpy()
        rows = rows.take(np.argsort(~is_left))
        num_left = is_left.sum()
        unit_vectors = normalize_rows(rows["vector"])
        node_ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        peers = node_ids
        is_seen_pair = _make_seen_pair_check(rows)
        for start in range(0, num_left, block_rows):
            right_start = start if rows["left"][0] == rows["right"][0] else num_left
            is_match = (
                unit_vectors[start : min(start + block_rows, num_left)]
                @ unit_vectors[right_start:].T
                >= threshold
            )
            left_idx, right_idx = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            left_idx = left_idx + start
            right_idx = right_idx + right_start
            is_new = (left_idx < right_idx) & ~is_seen_pair(left_idx, right_idx)
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            peers = min_reachable_labels(peers, left_idx, right_idx)
        return pa.table({"node": node_ids, "peer": peers, "links": link_counts}).filter(
            link_counts > 0
        )

    by_tile = spread(tiles, "cell", "left", "right").groupBy("cell", "left", "right")
    return settle(
        by_tile.applyInArrow(compare_tile, "node long, peer long, links long")
    )


def _make_seen_pair_check(
    rows: pa.Table,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate for whether a home vector and another row are already counted as a pair in a lower-numbered cell."""
    home_cells, home_idx = np.unique(rows["home"].to_numpy(), return_inverse=True)
    row_idx = batches.lengths_to_row_indices(batches.list_lengths(rows["visits"]))
    neighbors = batches.flatten_lists(rows["visits"])
    is_earlier_home = np.isin(neighbors, home_cells) & (
        neighbors < rows["cell"][0].as_py()
    )
    is_replicated = np.zeros((len(rows), len(home_cells)), bool)
    is_replicated[
        row_idx[is_earlier_home],
        np.searchsorted(home_cells, neighbors[is_earlier_home]),
    ] = True
    return lambda left_idx, right_idx: is_replicated[left_idx, home_idx[right_idx]]
