"""Build duplicate groups from blocks of similar rows without materializing a row per pair.

Exact duplicates share a 128-bit fingerprint in the ``node`` and ``check`` columns and are
collapsed into one node before comparison. Nodes are partitioned into blocks of bounded size.
A tile compares two blocks and emits only a link count and one spanning-forest edge per node,
so a group of any size is split into many evenly sized tasks with small outputs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.scratch import settle
from shelfcast.runtime import spread

# Takes the rows of two blocks and returns the left and right row indices of the matching pairs.
PairFinder = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]

TREE_BRANCHES, TREE_LEVELS = 16, 8


def rank_by(id_col: str, *tiebreakers: Column) -> Column:
    """Build the ``rank`` sort key that orders rows within a group by ascending id, nulls last."""
    return struct(
        isnull(id_col).alias("unknown"), col(id_col).alias("id"), *tiebreakers
    ).alias("rank")


def collapse_exact_duplicates(members: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per fingerprint with its row count (``copies``), minimum rank (``first``) and ``content_cols``."""
    by_fingerprint = members.filter(isnotnull("node")).groupBy("node", "check")
    content_aggs = (first(name).alias(name) for name in content_cols)
    return settle(
        by_fingerprint.agg(
            F.count("*").alias("copies"), F.min("rank").alias("first"), *content_aggs
        )
    )


def with_block_id(nodes: DataFrame, group_col: str, load: Column) -> DataFrame:
    """Add a ``block`` id that hash-partitions each group into blocks with a total ``load`` of about 1 or less."""
    block_counts = settle(
        nodes.groupBy(group_col)
        .agg(ceil(F.sum(load)).alias("parts"))
        .filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    return (
        nodes.join(block_counts, group_col, "left")
        .withColumn("block", xxhash64(group_col, salt))
        .drop("parts")
    )


def spanning_tiles(blocks: DataFrame) -> DataFrame:
    """Return the n - 1 tiles that connect the n blocks of each ``hub`` in a spanning tree.

    Blocks are bucketed by id into nested bands, and each band's leader is its block with the most
    ``rows``. Each block is paired with the leader of the narrowest band that it does not lead,
    which limits the number of tiles that any one block appears in.
    """
    band_counts = (TREE_BRANCHES**level for level in range(TREE_LEVELS))
    bands = array(*(pmod("block", lit(count)) + count for count in band_counts))
    banded_blocks = settle(blocks.withColumn("band", explode(bands)))
    leaders = settle(
        banded_blocks.groupBy("hub", "band").agg(
            max_by("block", struct("rows", "block")).alias("leader")
        )
    )
    non_leaders = banded_blocks.join(leaders, ["hub", "band"]).filter(
        col("block") != col("leader")
    )
    pairs = non_leaders.groupBy("block").agg(max_by("leader", "band").alias("leader"))
    return pairs.select(
        least("block", "leader").alias("left"),
        greatest("block", "leader").alias("right"),
    )


def compare_tiles(
    nodes: DataFrame, tiles: DataFrame, find_pairs: PairFinder
) -> DataFrame:
    """Run ``find_pairs`` on each tile, which is a pair of blocks with ``left`` <= ``right``.

    Returns one row per tile and matched ``node``. ``links`` is the number of rows it matches in
    that tile, and ``peer`` is the representative of its connected component within the tile.
    """

    def compare_tile(rows):
        is_left = rows["block"].to_numpy() == rows["left"].to_numpy()
        left_indices = np.flatnonzero(is_left)
        if is_left.all():
            src, dst = find_pairs(rows, rows)
            src, dst = src[src < dst], dst[src < dst]
        else:
            right_indices = np.flatnonzero(~is_left)
            src, dst = find_pairs(rows.take(left_indices), rows.take(right_indices))
            src, dst = left_indices[src], right_indices[dst]
        node_ids = rows["node"].to_numpy()
        copy_counts = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        np.add.at(link_counts, src, copy_counts[dst])
        np.add.at(link_counts, dst, copy_counts[src])
        peers = min_reachable_labels(node_ids, src, dst)
        return pa.table({"node": node_ids, "peer": peers, "links": link_counts}).filter(
            link_counts > 0
        )

    tile_blocks = settle(
        tiles.select(
            "left",
            "right",
            explode(array_distinct(array("left", "right"))).alias("block"),
        )
    )
    by_tile = spread(nodes.join(tile_blocks, "block"), "left", "right").groupBy(
        "left", "right"
    )
    return settle(
        by_tile.applyInArrow(compare_tile, "node long, peer long, links long")
    )


def min_reachable_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest label in each label's connected component. ``src`` and ``dst`` index into ``labels``."""
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    src = inverse[src]
    dst = inverse[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return unique_labels[root[inverse]]


def with_duplicate_groups(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each member's link count (``n_links``) and the minimum rank in its connected component (``first``).

    Exact duplicates count as linked to each other. A member with a null ``node`` has no links.
    """
    link_totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_root = settle(
        nodes.select("node", "check", "copies", "first")
        .join(link_totals, "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    linked_nodes = nodes_with_root.filter(isnotnull("links"))
    min_ranks = settle(linked_nodes.groupBy("root").agg(F.min("first").alias("first")))
    groups = (
        linked_nodes.drop("first")
        .join(min_ranks, "root")
        .unionByName(nodes_with_root.filter(isnull("links")))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    groups = groups.select("node", "check", n_links.alias("n_links"), "first")
    null_node_members = members.filter(isnull("node")).withColumns(
        {"n_links": lit(0).cast("long"), "first": col("rank")}
    )
    return members.join(groups, ["node", "check"]).unionByName(null_node_members)
