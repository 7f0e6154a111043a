"""Exact n-gram Jaccard self-join, computed as a blocked sparse product of the incidence matrix with itself.

If A is the document-by-shingle matrix, A @ A.T holds the overlap of every pair. For a threshold t,
three bounds derived from set sizes prune nearly all of that product:

1. A column with one entry contributes to no pair. A row of size n needs t * n entries in the other columns.
2. Prefix and positional filtering: with columns sorted by ascending frequency, a pair's overlap is at
   most the length of each row's suffix from their first common column. That bounds the size of a match
   at each column. Two row blocks are multiplied only if they share a column where their sizes allow a match.
3. Within a product, a pair matches when its overlap reaches t / (1 + t) of the sum of its two sizes.

Rows of equal size that differ only in columns unique to them are equivalent, such as one page with a
million different timestamps. They have the same overlap with every other row, so only one representative
is multiplied. When link counts are not needed, a large cluster of near-duplicates is first connected
using one product per block, and then multiplied only with the rows outside it.

None of the bounds causes false negatives. Shingles and rows are identified by 64-bit hashes, and exact
duplicates by 128 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.llm import batches, links
from shelfcast.llm.components import connected_components
from shelfcast.llm.scratch import settle
from shelfcast.llm.shingles import (
    compute_set_fingerprints,
    count_overlaps,
    build_shingle_sets,
)
from shelfcast.llm.words import mix64
from shelfcast.runtime import get_shuffle_partitions

# Matrix entries that a task sorts at once, and bytes of text whose entries are shuffled as one batch.
BUCKET_ENTRIES = 1_500_000
SHUFFLE_BATCH_TEXT_BYTES = 2_300_000
# Row block size, in entries and in rows.
BLOCK_ENTRIES = 1 << 17
BLOCK_ROWS = 512
# Hot columns are detected by sampling one in PROBE_EVERY entries. This only affects where they are counted.
PROBE_EVERY = 128
HOT_COLUMN_PROBES = 8
MAX_HOT_COLUMNS = 1 << 17
# Look for a dense cluster when more than this many blocks share a column. This only affects execution order.
CROWD_BLOCKS = 64
NO_HUB = 0

NODE_SALT, CHECK_SALT, TEMPLATE_SALT = 1, 2, 3
# Grouping key for equivalent rows: the fingerprint of their shared shingles, and their set size.
EQUIVALENCE_KEY = ["template", "n_shingles"]


def find_jaccard_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    block_entries: int = BLOCK_ENTRIES,
    count_links: bool = True,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_size``
    words is a single shingle. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the connected component) and, with ``count_links``,
    ``n_links``. Counting links is quadratic in the size of a cluster of distinct near-duplicates.

    Null or blank texts match nothing. Texts are never truncated. Repeated rows and rows that share an
    id are treated as separate documents. Rows with a null id are included, but ``component_id`` is null
    only if every id in the component is null. Other columns are ignored, and empty input produces
    empty output.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_size, threshold, block_entries, count_links
    )
    output_cols = "doc_id", "n_shingles", col("first.id").alias("component_id")
    return (
        grouped.select(*output_cols, "n_links")
        if count_links
        else grouped.select(*output_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_jaccard_duplicates` group, with all its columns.

    Ties on id are broken by a hash of the text. Rows with the same id and text are kept once.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_size, threshold, BLOCK_ENTRIES, count_links=False
    )
    # Join on JSON: a struct read back from Parquet would need a cast in the join, which would reshuffle the texts.
    canonical_ranks = settle(
        grouped.filter(col("rank") == col("first")).select(
            to_json("rank").alias("rank")
        )
    )
    ranked = docs.select(
        to_json(_dedup_rank()).alias("rank"), struct("*").alias("row")
    ).dropDuplicates(["rank"])
    return ranked.join(canonical_ranks, "rank", "left_semi").select("row.*")


def _dedup_rank():
    return links.rank_by("doc_id", xxhash64("text").alias("digest"))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    block_entries: int,
    count_links: bool,
) -> DataFrame:
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)

    members = _summarize_shingle_sets(docs, shingle_size)
    nodes = links.collapse_exact_duplicates(members, "n_shingles")
    num_entries = members.agg(F.sum("n_shingles")).first()[0] or 0
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(docs.sparkSession),
    )
    num_buckets = max(math.ceil(num_entries / BUCKET_ENTRIES), parallelism)

    shared = _find_shared_entries(
        docs, shingle_size, num_buckets, _find_hot_columns(members)
    )
    candidates = settle(_select_candidate_rows(shared, nodes, num_buckets, ratio))
    representatives = _collapse_equivalent_rows(candidates)
    edges = _find_similar_pairs(
        representatives.drop("template", "twins"), ratio, block_entries, count_links
    )
    edges = edges.unionByName(
        _expand_equivalent_edges(candidates, representatives, edges, ratio)
    )
    grouped = links.with_duplicate_groups(members.drop("probes"), nodes, edges)
    return grouped if count_links else grouped.drop("n_links")


def _find_similar_pairs(
    rows: DataFrame, ratio: Fraction, block_entries: int, count_links: bool
) -> DataFrame:
    """Find the edges among ``rows``: each exactly once with ``count_links``, otherwise enough to connect every group."""
    row_weight = greatest(size("shingles") / block_entries, lit(1 / BLOCK_ROWS))

    def match_pairs(left, right):
        overlap = count_overlaps(left["shingles"], right["shingles"])
        union_size = (
            left["n_shingles"].to_numpy()[:, None]
            + right["n_shingles"].to_numpy()
            - overlap
        )
        return np.nonzero(overlap * ratio.denominator >= union_size * ratio.numerator)

    blocks = links.with_block_id(rows, "anchor", row_weight)
    prefix_index = _build_prefix_index(blocks, ratio)
    if count_links or (hubs := _find_high_fanout_columns(prefix_index)).isEmpty():
        return links.compare_tiles(
            blocks, _find_candidate_block_pairs(prefix_index), match_pairs
        )

    cluster_edges = links.compare_tiles(
        blocks,
        links.spanning_tiles(_assign_block_hubs(prefix_index, hubs)),
        match_pairs,
    )
    clusters = (
        cluster_edges.select("node")
        .distinct()
        .join(connected_components(cluster_edges), "node", "left")
    )
    rows = rows.join(
        clusters.select("node", coalesce("root", "node").alias("crowd")), "node", "left"
    )
    cluster_cols = {
        "anchor": coalesce("crowd", "anchor"),
        "crowd": coalesce("crowd", lit(NO_HUB)),
    }
    blocks = links.with_block_id(
        settle(rows.withColumns(cluster_cols)), "anchor", row_weight
    )
    return cluster_edges.unionByName(
        links.compare_tiles(
            blocks,
            _find_candidate_block_pairs(_build_prefix_index(blocks, ratio, "crowd")),
            match_pairs,
        )
    )


def _summarize_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each document's shingle count, set fingerprint and a small sample of its shingles (``probes``)."""

    def summarize(texts):
        shingles, offsets = build_shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        nodes = compute_set_fingerprints(shingles, offsets, NODE_SALT)
        # Include the batch position in the hash so that duplicate documents do not all sample the same shingles.
        sampled_idx = np.flatnonzero(
            _hash_entries(shingles, np.arange(len(shingles))) % PROBE_EVERY == 0
        )
        fields = {
            "n_shingles": sizes,
            "node": pa.array(nodes, mask=sizes == 0),
            "check": compute_set_fingerprints(shingles, offsets, CHECK_SALT),
            "probes": batches.to_list_array(
                shingles[sampled_idx], np.searchsorted(sampled_idx, offsets)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    summary = batches.apply_text_udf(
        summarize, "n_shingles long, node long, check long, probes array<long>"
    )
    return settle(
        docs.select("doc_id", _dedup_rank(), summary.alias("set")).select(
            "doc_id", "rank", "set.*"
        )
    )


def _find_hot_columns(members: DataFrame) -> pa.Table:
    """Return the most frequent shingles with their estimated document frequency."""
    sample_counts = (
        members.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    most_frequent = (
        sample_counts.filter(col("count") >= HOT_COLUMN_PROBES)
        .orderBy(desc("count"), "shingle")
        .limit(MAX_HOT_COLUMNS)
    )
    return most_frequent.select(
        "shingle", (col("count") * PROBE_EVERY).alias("rows")
    ).toArrow()


def _find_shared_entries(
    docs: DataFrame, shingle_size: int, num_buckets: int, hot_columns: pa.Table
) -> DataFrame:
    """Return the entries of columns shared by multiple rows, with each column's log-scaled frequency, bucketed by row.

    A column's entries are shuffled to one bucket to be counted. Hot columns are already known to be
    shared, so their entries are salted across all buckets to avoid skew.
    """
    broadcast_hot = docs.sparkSession.sparkContext.broadcast(hot_columns)

    def bucket_by_column(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for texts in batches.iter_text_slices(
                batch["text"], SHUFFLE_BATCH_TEXT_BYTES
            ):
                shingles, offsets = build_shingle_sets(texts, shingle_size)
                nodes, first_idx = np.unique(
                    compute_set_fingerprints(shingles, offsets, NODE_SALT),
                    return_index=True,
                )
                sizes = np.diff(offsets)[first_idx]
                shingles = shingles[batches.concat_ranges(offsets[first_idx], sizes)]
                nodes = np.repeat(nodes, sizes)
                is_hot = pc.is_in(shingles, broadcast_hot.value["shingle"]).to_numpy(
                    zero_copy_only=False
                )
                partition_key = np.where(
                    is_hot, _hash_entries(shingles, nodes), shingles
                )
                yield _pack_by_bucket(
                    partition_key % num_buckets, shingles=shingles, nodes=nodes
                )

    def filter_shared(packed_entries):
        shingles = batches.flatten_lists(packed_entries["shingles"])
        order = np.argsort(shingles)
        offsets = batches.find_run_offsets(shingles[order])
        columns = shingles[order[offsets[:-1]]]
        estimated_freq = (
            broadcast_hot.value["rows"]
            .take(pc.index_in(columns, broadcast_hot.value["shingle"]))
            .fill_null(0)
            .to_numpy()
        )
        shared_idx = np.flatnonzero((np.diff(offsets) > 1) | (estimated_freq > 0))
        lengths = np.diff(offsets)[shared_idx]
        estimated_freq = estimated_freq[shared_idx]
        order = order[batches.concat_ranges(offsets[shared_idx], lengths)]
        column_idx = batches.lengths_to_row_indices(lengths)
        shingles = shingles[order]
        nodes = batches.flatten_lists(packed_entries["nodes"])[order]
        # Deduplicate entries: exact duplicates read in different batches emit the same ones.
        _, keep_idx = np.unique(_hash_entries(shingles, nodes), return_index=True)
        doc_freq = np.where(
            estimated_freq > 0,
            estimated_freq,
            np.bincount(column_idx[keep_idx], minlength=len(shared_idx)),
        )[column_idx]
        keep_idx = keep_idx[doc_freq[keep_idx] > 1]
        keep_idx = keep_idx[np.argsort(nodes[keep_idx])]
        log_freq = np.round(2 * np.log2(doc_freq[keep_idx])).astype(np.int8)
        by_row = _pack_by_bucket(
            nodes[keep_idx] % num_buckets,
            shingles=shingles[keep_idx],
            nodes=nodes[keep_idx],
            commonness=log_freq,
        )
        return pa.Table.from_batches([by_row])

    entry_schema = "bucket int, shingles array<long>, nodes array<long>"
    by_column = batches.map_texts(
        docs.select(batches.valid_utf8_text()), bucket_by_column, entry_schema
    )
    return _group_by_bucket(by_column, num_buckets).applyInArrow(
        filter_shared, f"{entry_schema}, commonness array<byte>"
    )


def _select_candidate_rows(
    shared: DataFrame, nodes: DataFrame, num_buckets: int, ratio: Fraction
) -> DataFrame:
    """Return the rows with enough shared shingles to match, with those shingles sorted by ascending frequency.

    ``anchor`` is the blocking key: the smallest of a row's shingles whose frequency is near the row's median.
    Near-duplicates usually have the same anchor despite edits and boilerplate, so they land in the same blocks.
    """

    def assemble_rows(packed_entries, rows):
        shingles = batches.flatten_lists(packed_entries["shingles"])
        log_freq = batches.flatten_lists(packed_entries["commonness"])
        row_idx = pc.index_in(
            pc.list_flatten(packed_entries["nodes"]), rows["node"]
        ).to_numpy()
        counts = np.bincount(row_idx, minlength=len(rows))
        is_candidate = (
            counts * ratio.denominator
            >= rows["n_shingles"].to_numpy() * ratio.numerator
        )
        order = np.flatnonzero(is_candidate[row_idx])
        order = order[np.lexsort((shingles[order], log_freq[order], row_idx[order]))]
        shingles = shingles[order]
        log_freq = log_freq[order]
        counts = counts[is_candidate]
        offsets = batches.lengths_to_offsets(counts)
        is_near_median = (
            np.abs(log_freq - np.repeat(log_freq[offsets[:-1] + counts // 2], counts))
            <= 2
        )
        anchors = np.minimum.reduceat(
            np.where(is_near_median, shingles, np.iinfo(np.int64).max), offsets[:-1]
        )
        candidates = (
            rows.drop_columns("bucket")
            .filter(is_candidate)
            .append_column("anchor", pa.array(anchors))
        )
        candidates = candidates.append_column(
            "template",
            pa.array(compute_set_fingerprints(shingles, offsets, TEMPLATE_SALT)),
        )
        return candidates.append_column(
            "shingles", batches.to_list_array(shingles, offsets)
        )

    rows = nodes.select(
        pmod("node", lit(num_buckets)).cast("int").alias("bucket"),
        "node",
        "copies",
        "n_shingles",
    )
    schema = "node long, copies long, n_shingles long, anchor long, template long, shingles array<long>"
    return (
        _group_by_bucket(shared, num_buckets)
        .cogroup(_group_by_bucket(rows, num_buckets))
        .applyInArrow(assemble_rows, schema)
    )


def _collapse_equivalent_rows(rows: DataFrame) -> DataFrame:
    """Return one representative per equivalence class, with its smallest node, total copies and size (``twins``)."""
    common_cols = (first(name).alias(name) for name in ("anchor", "shingles"))
    aggregates = (
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        count("*").alias("twins"),
    )
    return settle(rows.groupBy(*EQUIVALENCE_KEY).agg(*aggregates, *common_cols))


def _expand_equivalent_edges(
    rows: DataFrame, representatives: DataFrame, edges: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the edges missing from ``edges``: those within each equivalence class and those inherited from its representative.

    Two equivalent rows overlap in exactly their shared shingles, which may not be enough to match.
    """
    overlap = size("shingles").cast("long")
    is_clique = (
        overlap * ratio.denominator
        >= (2 * col("n_shingles") - overlap) * ratio.numerator
    )
    classes = representatives.filter(col("twins") > 1).select(
        *EQUIVALENCE_KEY,
        col("node").alias("peer"),
        when(is_clique, col("copies")).alias("clique"),
    )
    external_links = edges.groupBy(col("node").alias("peer")).agg(
        F.sum("links").alias("outside")
    )
    class_members = rows.select(*EQUIVALENCE_KEY, "node", "copies").join(
        settle(classes.join(external_links, "peer", "left")), EQUIVALENCE_KEY
    )
    internal_links = coalesce(col("clique") - col("copies"), lit(0))
    inherited_links = coalesce(when(col("node") != col("peer"), col("outside")), lit(0))
    return settle(
        class_members.select(
            "node", "peer", (internal_links + inherited_links).alias("links")
        ).filter(col("links") > 0)
    )


def _build_prefix_index(
    blocks: DataFrame, ratio: Fraction, *block_cols: str
) -> DataFrame:
    """For each block and shingle, count the ``rows`` with that shingle in their prefix and compute the size bounds for a match."""
    numerator = ratio.numerator
    denominator = ratio.denominator
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    prefix = F.slice("shingles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    entries = blocks.withColumn("shared", size("shingles").cast("long")).select(
        "block",
        *block_cols,
        "n_shingles",
        "shared",
        posexplode(prefix).alias("position", "shingle"),
    )
    prefix_index = entries.groupBy("shingle", "block", *block_cols).agg(
        count("*").alias("rows"),
        F.min("n_shingles").alias("smallest"),
        F.max(
            expr(
                f"(shared - position) * {numerator + denominator} div {numerator} - n_shingles"
            )
        ).alias("largest_partner"),
    )
    return settle(prefix_index)


def _filter_smaller_side(prefix_index: DataFrame) -> DataFrame:
    """Keep the entries that can be the smaller side of a pair, which must allow a match of at least its own size."""
    return prefix_index.filter(col("smallest") <= col("largest_partner"))


def _find_high_fanout_columns(prefix_index: DataFrame) -> DataFrame:
    block_counts = (
        _filter_smaller_side(prefix_index)
        .groupBy("shingle")
        .agg(count("*").alias("blocks"))
    )
    return settle(block_counts.filter(col("blocks") > CROWD_BLOCKS))


def _assign_block_hubs(prefix_index: DataFrame, hubs: DataFrame) -> DataFrame:
    """For each block with a high-fanout column, choose the one with the highest fanout as its ``hub``."""
    by_block = _filter_smaller_side(prefix_index).join(hubs, "shingle").groupBy("block")
    return by_block.agg(
        max_by("shingle", struct("blocks", "shingle")).alias("hub"),
        F.max("rows").alias("rows"),
    )


def _find_candidate_block_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return block pairs that share a prefix shingle and pass the size filter, excluding pairs within one cluster (``crowd``)."""
    smaller_side = _filter_smaller_side(prefix_index)
    join_keys = ["shingle"]
    if "crowd" in prefix_index.columns:
        join_keys.append("crowd")
        replicated = smaller_side.withColumnRenamed("crowd", "own").join(
            settle(prefix_index.select(*join_keys).distinct()), "shingle"
        )
        smaller_side = replicated.filter(
            (col("own") != col("crowd")) | (col("own") == NO_HUB)
        )
    sizes_compatible = expr(
        "a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner"
    )
    has_pairs = expr("a.block != b.block OR a.rows > 1")
    pairs = (
        smaller_side.alias("a")
        .join(prefix_index.alias("b"), join_keys)
        .filter(sizes_compatible & has_pairs)
    )
    tile_cols = least("a.block", "b.block").alias("left"), greatest(
        "a.block", "b.block"
    ).alias("right")
    return pairs.select(*tile_cols).distinct()


def _hash_entries(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix64(shingles.view(np.uint64) + mix64(rows.view(np.uint64))).view(np.int64)


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket. One Spark row per entry would be several times larger."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = batches.find_run_offsets(bucket[order])
    list_arrays = {
        name: batches.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **list_arrays}
    )


def _group_by_bucket(rows: DataFrame, num_buckets: int) -> GroupedData:
    return rows.repartitionById(
        min(num_buckets, get_shuffle_partitions(rows.sparkSession)), "bucket"
    ).groupBy("bucket")
