"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfcast.llm.scratch import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given edges between ``node`` and ``peer``.

    The root is the smallest node in the component and has no row of its own. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees, until no edges remain.
    The node count at least halves every two iterations. Both sides of each join are materialized,
    so Spark can split partitions skewed by high-degree nodes.
    """
    edges = edges.select("node", "peer").filter(col("node") != col("peer"))
    levels = []
    while not edges.isEmpty():
        edges_by_node = edges.groupBy(greatest("node", "peer").alias("node"))
        roots = _compress_paths(
            settle(edges_by_node.agg(F.min(least("node", "peer")).alias("root")))
        )
        levels.append(roots)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "peer", roots
        )
        edges = settle(contracted.filter(col("node") != col("peer")).distinct())

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level in reversed(levels):
        roots = settle(_replace_with_roots(level, "root", roots).unionByName(roots))
    return roots


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping. Each iteration halves the tree depth."""
    while not forest.join(
        forest.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        forest = settle(_replace_with_roots(forest, "root", forest))
    return forest


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes without one unchanged."""
    joined = df.join(roots.toDF(column, "above"), column, "left")
    return joined.withColumn(column, coalesce("above", column)).select(*df.columns)
