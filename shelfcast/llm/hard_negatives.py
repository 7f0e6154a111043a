"""Hard negative mining: for each anchor-positive pair, find rows with other labels that score almost as high.

Anchors and candidates are split into blocks of bounded size. Each tile (one anchor block and one
candidate block) is searched by `segment_search` and emits only its local top k, so neither side is
broadcast or collected. Skew, such as a label or duplicate cluster with a third of the rows, only adds tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    concat_ranges,
)
from shelfcast.llm.scratch import settle
from shelfcast.llm.segment_basis import fit_rotations
from shelfcast.llm.segment_search import (
    NO_MATCH,
    SCORE_LIMIT,
    EligibilityFn,
    QuantizedVectors,
    top_k_in_ranges,
    summarize_segments,
)
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.tables import LookupTable
from shelfcast.runtime import spread


@dataclass(frozen=True)
class Mining:
    """Configuration for hard negative mining.

    Each component x is quantized to floor(``scale`` * x). A negative must score between ``least_percent``
    and ``most_percent`` of its positive's score: lower ones give little training signal, and higher
    ones are probably mislabelled. ``segment_lengths`` (coarse to fine), ``block_values`` (the block
    size) and ``sample_values`` (the size of the sample used to fit `segment_basis`) affect performance
    only. Setting ``sample_values`` to 0 disables rotation.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    segment_lengths: Sequence[int] = (32, 8, 2)
    block_values: int = 1 << 20
    sample_values: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and ascending percentages from 0 to 100."
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Mine triplets from ``vec_id``, ``embedding`` and an integer ``label``. Results match a brute-force search.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with ties
    broken by the smaller id. An anchor's positives are the top-ranked other rows with the same label.
    A positive's negatives are the top-ranked rows with a different label within its score range. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives without negatives are omitted, including all that score below 0.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or if
    its scaled norm reaches 2^30, beyond which scores could overflow. Vectors of any dimension are
    accepted, but are compared only with vectors of the same dimension. Rows are deduplicated by id,
    keeping the smallest label and vector. Other columns are used only by ``is_anchor``, and empty
    input produces empty output.
    """
    candidates = _quantize_and_summarize(vectors, is_anchor, config)
    anchors = candidates.filter("is_anchor")

    def is_positive(queries: QuantizedVectors, corpus: QuantizedVectors) -> np.ndarray:
        return queries.ids[:, None] != corpus.ids

    def is_negative(queries: QuantizedVectors, corpus: QuantizedVectors) -> np.ndarray:
        return queries.labels[:, None] != corpus.labels

    full_range = {
        "lowest": array(lit(1 - SCORE_LIMIT)),
        "highest": array(lit(SCORE_LIMIT)),
    }
    nearest = _search_top_k(
        anchors.withColumns(full_range),
        candidates,
        ["width", "label"],
        is_positive,
        config.positives,
        config,
    )
    positives = settle(
        nearest.selectExpr(
            "anchor_id",
            "rank AS band",
            "found_id AS positive_id",
            "score AS positive_score",
        )
    )

    scores = sort_array(collect_list("positive_score"), asc=False)
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        transform(
            scores,
            lambda score: ceil(_percent_of(score, config.least_percent)).cast("long"),
        ).alias("lowest"),
        transform(
            scores,
            lambda score: floor(_percent_of(score, config.most_percent)).cast("long"),
        ).alias("highest"),
    )
    negatives = _search_top_k(
        anchors.join(bands, "vec_id"),
        candidates,
        ["width"],
        is_negative,
        config.negatives,
        config,
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _percent_of(score: Column, percent: int) -> Column:
    return score.cast("decimal(19, 0)") * percent / 100


def _quantize_and_summarize(
    vectors: DataFrame, is_anchor: Column, config: Mining
) -> DataFrame:
    """Materialize the valid, deduplicated rows with their quantized ``codes`` and segment ``summaries``."""
    scale = config.scale
    segment_lengths = config.segment_lengths
    non_null = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & isnotnull("embedding")
    )
    rotations = fit_rotations(non_null, segment_lengths, config.sample_values)

    def encode(embeddings: pa.Array) -> pa.Array:
        dims = list_lengths(embeddings)
        values = embeddings.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
        with np.errstate(over="ignore"):
            values = np.floor(scale * values)
            is_usable = (
                np.bincount(np.repeat(np.arange(len(dims)), dims), values**2, len(dims))
                < SCORE_LIMIT / 4
            )
        codes = np.where(np.repeat(is_usable, dims), values, 0).astype(np.int32)
        code_offsets = lengths_to_offsets(dims)
        summary_sizes = sum(2 * -(-dims // length) for length in segment_lengths)
        summaries = np.empty(summary_sizes.sum(), np.float16)
        summary_offsets = lengths_to_offsets(summary_sizes)
        for dim in np.unique(dims[dims > 0]):
            row_idx = np.flatnonzero(dims == dim)
            matrix = codes[concat_ranges(code_offsets[row_idx], dims[row_idx])].reshape(
                len(row_idx), dim
            )
            rotated = matrix @ rotations[dim] if dim in rotations else matrix
            summaries[
                concat_ranges(summary_offsets[row_idx], summary_sizes[row_idx])
            ] = summarize_segments(rotated, segment_lengths).ravel()
        # Spark has no half-precision type, so store the float16 bits as shorts.
        summary_bits = to_list_array(summaries.view(np.int16), summary_offsets)
        fields = {
            "is_usable": is_usable,
            "codes": to_list_array(codes, code_offsets),
            "summaries": summary_bits,
        }
        return pa.record_batch(fields).to_struct_array()

    encoded = arrow_udf(
        encode, "is_usable boolean, codes array<int>, summaries array<short>"
    )("embedding")
    keys = (col(name).cast("long").alias(name) for name in ("vec_id", "label"))
    usable = non_null.select(
        *keys, is_anchor.alias("is_anchor"), inline(array(encoded))
    ).filter("is_usable")
    min_row = F.min(struct("label", "codes", "summaries")).alias("row")
    deduplicated = usable.groupBy("vec_id").agg(
        min_row, bool_or("is_anchor").alias("is_anchor")
    )
    return settle(
        deduplicated.select(
            "vec_id", "row.*", "is_anchor", size("row.codes").alias("width")
        )
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    is_eligible: EligibilityFn,
    k: int,
    config: Mining,
) -> DataFrame:
    """Return the top ``k`` eligible candidates with matching ``join_keys`` for each anchor and score ``band``."""
    segment_lengths = config.segment_lengths

    def search_tile(anchor_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        matches = np.empty((4, 0), np.int64)
        if len(anchor_rows) and len(candidate_rows):
            queries = _table_to_vectors(anchor_rows)
            corpus = _table_to_vectors(candidate_rows.sort_by("vec_id"))
            min_scores = _pad_band_limits(anchor_rows["lowest"], 1)
            max_scores = _pad_band_limits(anchor_rows["highest"], 0)
            indices, scores = top_k_in_ranges(
                queries, corpus, is_eligible, min_scores, max_scores, k, segment_lengths
            )
            anchor_idx, band_idx, _ = hits = np.nonzero(indices != NO_MATCH)
            matches = (
                queries.ids[anchor_idx],
                band_idx + 1,
                corpus.ids[indices[hits]],
                scores[hits],
            )
        return pa.table(list(matches), ["anchor_id", "band", "found_id", "score"])

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("width") + 1)) / config.block_values)

    block_counts = candidates.groupBy(*join_keys).agg(
        count_blocks(col("is_anchor")).alias("anchor_blocks"),
        count_blocks(lit(True)).alias("row_blocks"),
    )
    block_lookup = LookupTable.of(block_counts.dropna(), *join_keys)
    tile_keys = [*join_keys, "anchor_block", "row_block"]

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        blocked = block_lookup.attach(df, salt_by=["vec_id"]).withColumn(
            block_col, pmod(xxhash64("vec_id"), col(f"{block_col}s"))
        )
        replicated = blocked.withColumn(
            other_block_col, explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return spread(
            replicated.select(*(col(name).alias(name) for name in replicated.columns)),
            *tile_keys,
        ).groupBy(*tile_keys)

    tiles = group_by_tile(anchors, "anchor_block", "row_block").cogroup(
        group_by_tile(candidates, "row_block", "anchor_block")
    )
    tile_top_k = tiles.applyInArrow(
        search_tile, "anchor_id long, band long, found_id long, score long"
    )
    return top_n_per_group(
        tile_top_k, [desc("score"), "found_id"], k, "rank", by=["anchor_id", "band"]
    )


def _table_to_vectors(table: pa.Table) -> QuantizedVectors:
    codes, summaries = (
        flatten_lists(table[name]).reshape(len(table), -1)
        for name in ("codes", "summaries")
    )
    codes = codes.astype(np.int64)
    summaries = summaries.view(np.float16).astype(np.float32)
    norms = np.linalg.norm(codes, axis=1)
    return QuantizedVectors(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), codes, norms, summaries
    )


def _pad_band_limits(limits: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Return a matrix with one row of band limits per anchor, padding shorter rows with ``fill_value``."""
    band_counts = list_lengths(limits)
    matrix = np.full((len(band_counts), band_counts.max()), fill_value, np.int64)
    matrix[np.arange(band_counts.max()) < band_counts[:, None]] = flatten_lists(limits)
    return matrix
