"""Exact top-k inner product search within score ranges, pruned using summaries of vector segments.

Over a segment of n components, the inner product of two vectors is n times the product of their
means, plus or minus at most n times the product of their standard deviations. Summing over segments
gives lower and upper bounds on the score, which tighten as the segments get shorter. A pair is
scored exactly only if it survives pruning at every level, from coarse to fine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Half-precision summaries can shift a bound by 2 ** -10 of the product of the norms, so widen it by twice that.
ROUNDING_TOLERANCE = 2.0**-9
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 512
# When fewer than one in this many pairs are candidates, scoring them individually is cheaper than a matrix product.
SPARSE_THRESHOLD = 48
# Exclusive upper bound on the absolute value of any score.
SCORE_LIMIT = 1 << 62
EXACT_DOUBLE_LIMIT = 1 << 52
NO_MATCH = -1


def summarize_segments(codes: np.ndarray, segment_lengths: Sequence[int]) -> np.ndarray:
    """Return each row's segment means followed by its standard deviations, for each of ``segment_lengths`` in turn.

    Values are divided by the row's norm, so they fit in half precision regardless of its magnitude.
    """
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    stats = []
    for length in segment_lengths:
        padded = np.pad(codes.astype(float), ((0, 0), (0, -codes.shape[1] % length)))
        segments = padded.reshape(len(codes), padded.shape[1] // length, length)
        stats += segments.mean(axis=2), segments.std(axis=2)
    return (np.hstack(stats) / np.where(norms > 0, norms, 1)).astype(np.float16)


@dataclass(frozen=True)
class QuantizedVectors:
    """Integer vectors of the same dimension, with their segment ``summaries``."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    summaries: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(values[rows] for values in vars(self).values()))

    def level(self, segment_lengths: Sequence[int], level: int) -> list[np.ndarray]:
        """Return the means and standard deviations of the segments of length ``segment_lengths[level]``."""
        segment_counts = [
            -(-self.codes.shape[1] // length) for length in segment_lengths
        ]
        normalized_stats = self.summaries[
            :, 2 * sum(segment_counts[:level]) : 2 * sum(segment_counts[: level + 1])
        ]
        return np.hsplit(normalized_stats * self.norms.astype(np.float32)[:, None], 2)


# Takes anchors and rows, and returns a boolean (anchor, row) mask of the eligible pairs.
EligibilityFn = Callable[[QuantizedVectors, QuantizedVectors], np.ndarray]


def compute_score_bounds(
    anchors: QuantizedVectors,
    rows: QuantizedVectors,
    segment_lengths: Sequence[int],
    level: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the score of each (anchor, row) pair, using one level's summaries."""

    def get_bound_factors(vectors: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        means, deviations = vectors.level(segment_lengths, level)
        margin = (
            vectors.norms * (ROUNDING_TOLERANCE / segment_lengths[level]) ** 0.5
        ).astype(np.float32)
        return means, np.column_stack([deviations, margin])

    estimate, max_error = (
        (segment_lengths[level] * anchor_factor) @ row_factor.T
        for anchor_factor, row_factor in zip(
            get_bound_factors(anchors), get_bound_factors(rows)
        )
    )
    return estimate - max_error, estimate + max_error


def top_k_in_ranges(
    anchors: QuantizedVectors,
    rows: QuantizedVectors,
    eligibility_fn: EligibilityFn,
    lowest: np.ndarray,
    highest: np.ndarray,
    k: int,
    segment_lengths: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``k`` highest-scoring eligible rows in each score range of each anchor.

    ``lowest`` and ``highest`` are inclusive bounds of shape (anchor, range). Returns the row indices
    (`NO_MATCH` for empty slots) and their scores, both of shape (anchor, range, rank). Ties go to the
    earlier row, so once a top-k list is full, a candidate must strictly exceed its last score.
    """
    top_indices = np.full((*lowest.shape, k), NO_MATCH)
    top_scores = np.repeat(lowest[..., None] - 1, k, axis=2)
    for anchor_start in range(0, len(anchors), ANCHORS_AT_ONCE):
        anchor_slice = slice(anchor_start, anchor_start + ANCHORS_AT_ONCE)
        anchor_batch = anchors[anchor_slice]
        range_maxes = highest[anchor_slice]
        for row_start in range(0, len(rows), ROWS_AT_ONCE):
            row_batch = rows[row_start : row_start + ROWS_AT_ONCE]
            range_mins = top_scores[anchor_slice, :, -1] + 1
            min_score = range_mins.min(
                axis=1, where=range_mins <= range_maxes, initial=SCORE_LIMIT
            )
            max_score = range_maxes.max(
                axis=1, where=range_mins <= range_maxes, initial=-SCORE_LIMIT
            )
            anchor, row = _prune_candidates(
                anchor_batch,
                row_batch,
                eligibility_fn(anchor_batch, row_batch),
                min_score,
                max_score,
                segment_lengths,
            )
            scores = exact_scores(anchor_batch, row_batch, anchor, row)
            in_bounds = np.flatnonzero(
                (scores >= min_score[anchor]) & (scores <= max_score[anchor])
            )
            anchor = anchor[in_bounds]
            row = row[in_bounds]
            scores = scores[in_bounds]
            pair_idx, range_idx = np.nonzero(
                (scores[:, None] >= range_mins[anchor])
                & (scores[:, None] <= range_maxes[anchor])
            )
            list_ids = anchor[pair_idx] * lowest.shape[1] + range_idx
            _merge_top_k(
                top_indices[anchor_slice],
                top_scores[anchor_slice],
                list_ids,
                row_start + row[pair_idx],
                scores[pair_idx],
            )
    return top_indices, top_scores


def _prune_candidates(
    anchors: QuantizedVectors,
    rows: QuantizedVectors,
    is_candidate: np.ndarray,
    min_score: np.ndarray,
    max_score: np.ndarray,
    segment_lengths: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose bounds overlap the anchor's score range.

    Each level evaluates only the anchors and rows that still have candidates.
    """
    active_anchors = np.arange(len(anchors))
    active_rows = np.arange(len(rows))
    min_score = min_score.astype(np.float32)
    max_score = max_score.astype(np.float32)
    for level in range(len(segment_lengths)):
        has_row = is_candidate.any(axis=1)
        has_anchor = is_candidate.any(axis=0)
        active_anchors = active_anchors[has_row]
        active_rows = active_rows[has_anchor]
        is_candidate = is_candidate[has_row].compress(has_anchor, axis=1)
        lower_bound, upper_bound = compute_score_bounds(
            anchors[active_anchors], rows[active_rows], segment_lengths, level
        )
        is_candidate &= (upper_bound >= min_score[active_anchors, None]) & (
            lower_bound <= max_score[active_anchors, None]
        )
    anchor, row = np.nonzero(is_candidate)
    return active_anchors[anchor], active_rows[row]


def exact_scores(
    anchors: QuantizedVectors,
    rows: QuantizedVectors,
    anchor: np.ndarray,
    row: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner products of the pairs indexed by ``anchor`` and ``row``."""
    is_sparse = len(anchor) * SPARSE_THRESHOLD < len(anchors) * len(rows)
    if is_sparse or anchors.norms.max() * rows.norms.max() >= EXACT_DOUBLE_LIMIT:
        chunks = np.array_split(np.arange(len(anchor)), 1 + len(anchor) // ROWS_AT_ONCE)
        return np.concatenate(
            [
                np.einsum(
                    "ij,ij->i", anchors.codes[anchor[chunk]], rows.codes[row[chunk]]
                )
                for chunk in chunks
            ]
        )
    return (anchors.codes.astype(float) @ rows.codes.astype(float).T)[
        anchor, row
    ].astype(np.int64)


def _merge_top_k(
    top_indices: np.ndarray,
    top_scores: np.ndarray,
    list_ids: np.ndarray,
    new_indices: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge candidates in place into the top-k lists identified by ``list_ids``."""
    updated_ids = np.unique(list_ids)
    k = top_indices.shape[-1]
    top_indices = top_indices.reshape(-1, k)
    top_scores = top_scores.reshape(-1, k)
    all_list_ids = np.concatenate([np.repeat(updated_ids, k), list_ids])
    all_indices = np.append(top_indices[updated_ids], new_indices)
    all_scores = np.append(top_scores[updated_ids], new_scores)
    order = np.lexsort((all_indices, -all_scores, all_list_ids))
    top_k = order[
        np.searchsorted(all_list_ids[order], updated_ids)[:, None] + np.arange(k)
    ]
    top_indices[updated_ids], top_scores[updated_ids] = (
        all_indices[top_k],
        all_scores[top_k],
    )
