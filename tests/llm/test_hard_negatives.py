"""Test hard negative mining with segment-bound pruning against brute-force scoring of all pairs."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import segment_search
from shelfcast.llm.hard_negatives import Mining, mine_hard_negatives
from shelfcast.llm.segment_basis import fit_rotations, compute_rotation
from shelfcast.llm.segment_search import (
    SCORE_LIMIT,
    QuantizedVectors,
    top_k_in_ranges,
    compute_score_bounds,
    summarize_segments,
)
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

LABELLED_VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
SEGMENT_LENGTHS = Mining().segment_lengths


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized_rows if row[0] % anchor_stride == 0
    ):
        candidates = (
            row
            for row in quantized_rows
            if row[0] != anchor_id and len(row[1]) == len(anchor)
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, codes)), vec_id, label)
            for vec_id, codes, label in candidates
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(hard_negatives[:3], 1)
            ]
    return triplets


def make_summarised_vectors(codes: np.ndarray) -> QuantizedVectors:
    ids = np.arange(len(codes))
    return QuantizedVectors(
        ids,
        ids,
        codes,
        np.linalg.norm(codes, axis=1),
        summarize_segments(codes, SEGMENT_LENGTHS),
    )


@pytest.mark.parametrize(
    ("width", "size", "block_values"),
    [(64, 0.1, 1 << 19), (5, 0.01, 200), (33, 3e5, 3000)],
)
def test_triplets_match_brute_force(spark, width, size, block_values):
    rng = np.random.default_rng(width)
    vectors = size * rng.normal(size=(1500, width))
    labels = rng.choice(6, 1500, p=[0.5, 0.3, 0.1, 0.097, 0.002, 0.001])
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist(), labels.tolist()))
    df = spark.createDataFrame(rows, LABELLED_VECTOR_SCHEMA)
    result_df = mine_hard_negatives(
        df, col("vec_id") % 20 == 0, Mining(block_values=block_values)
    )
    expected = brute_force_triplets(rows, 20)
    assert (
        to_sorted_tuples(result_df) == to_sorted_tuples(expected)
        and len(expected) > 500
    )


def test_mining_handles_edge_cases_and_excludes_invalid_or_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [0.5, 0.0], 2),
        (3, [0.95, 0.0], 2),
        (4, [0.96, 0.0], 2),
    ]
    valid_rows += [
        (5, [0.0, 0.0], 1),
        (6, [-1.0, 0.0], 1),
        (7, [0.0, 1.0], 3),
        (8, [0.49, 0.0], 3),
    ]
    valid_rows += [(10, [], 1), (11, [], 1), (12, [], 2)]
    valid_rows += [
        (-13, [0.1] * 5000, 1),
        (14, [0.1] * 5000, 1),
        (15, [0.08] * 5000, 2),
    ]
    excluded_rows = [
        (20, None, 2),
        (21, [0.9, None], 2),
        (22, [0.9, math.nan], 2),
        (23, [math.inf, 0.0], 1),
    ]
    excluded_rows += [
        (24, [1e308, 0.0], 1),
        (25, [0.9, 0.0], None),
        (None, [0.9, 0.0], 2),
        valid_rows[1],
        (2, [0.7, 0.0], 9),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(valid_rows + excluded_rows, LABELLED_VECTOR_SCHEMA),
        "codes",
        "rank",
        "is_anchor",
        "row",
    )
    triplets = to_sorted_tuples(mine_hard_negatives(df, lit(True)))
    assert triplets == to_sorted_tuples(brute_force_triplets(valid_rows, 1))
    assert [row[3] for row in triplets if row[:2] == (0, 1)] == [3, 2] and (
        10,
        11,
        1,
        12,
        0,
        0,
    ) in triplets
    assert mine_hard_negatives(df, lit(False)).count() == 0
    assert mine_hard_negatives(df.limit(0), lit(True)).count() == 0


@pytest.mark.parametrize("size", [3, 10**7])
def test_bounds_contain_exact_score_and_tighten_at_each_level(size):
    rng = np.random.default_rng(6)
    vectors = make_summarised_vectors(
        rng.integers(-size, size, (200, 70)) + rng.integers(-size, size, (200, 1))
    )
    scores = vectors.codes @ vectors.codes.T
    interval_widths = []
    for level in range(len(SEGMENT_LENGTHS)):
        lower, upper = compute_score_bounds(vectors, vectors, SEGMENT_LENGTHS, level)
        assert (lower <= scores).all() and (scores <= upper).all()
        interval_widths.append((upper - lower).mean())
    assert interval_widths == sorted(interval_widths, reverse=True)


@pytest.mark.parametrize("width", [2, 64, 6000])
def test_tight_bounds_contain_exact_score_despite_summary_rounding(width):
    rng = np.random.default_rng(9)
    magnitudes = 10 ** rng.integers(0, 8, (150, width // 2))
    vectors = make_summarised_vectors(
        np.vstack([rng.integers(-magnitudes, magnitudes), 0 * magnitudes[:1]]).repeat(
            2, axis=1
        )
    )
    lower, upper = compute_score_bounds(
        vectors, vectors, SEGMENT_LENGTHS, len(SEGMENT_LENGTHS) - 1
    )
    scores = vectors.codes @ vectors.codes.T
    assert (lower <= scores).all() and (scores <= upper).all()


def measure_exact_scoring_fraction(monkeypatch, vectors: QuantizedVectors) -> float:
    """Run a top-3 search, verify its scores and return the fraction of pairs that were scored exactly."""
    anchors = vectors[:50]
    original_exact_scores = segment_search.exact_scores
    pair_counts = []

    def exact_scores_spy(anchor_batch, candidates, anchor_indices, candidate_indices):
        pair_counts.append(len(anchor_indices))
        return original_exact_scores(
            anchor_batch, candidates, anchor_indices, candidate_indices
        )

    monkeypatch.setattr(segment_search, "exact_scores", exact_scores_spy)
    limit = np.full((50, 1), SCORE_LIMIT)
    _, top_scores = top_k_in_ranges(
        anchors,
        vectors,
        lambda a, b: np.ones((len(a), len(b)), bool),
        -limit,
        limit,
        3,
        SEGMENT_LENGTHS,
    )
    assert (top_scores[:, 0] == -np.sort(-anchors.codes @ vectors.codes.T)[:, :3]).all()
    return sum(pair_counts) / (len(anchors) * len(vectors))


def make_anisotropic_vectors(num_rows: int, width: int) -> np.ndarray:
    """Generate unit vectors whose variance decreases across successive random orthogonal axes."""
    rng = np.random.default_rng(8)
    axes, _ = np.linalg.qr(rng.normal(size=(width, width)))
    vectors = (
        rng.normal(size=(num_rows, width)) / np.sqrt(np.arange(1, width + 1)) @ axes
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_bounds_prune_most_pairs_for_smooth_vectors(monkeypatch):
    vectors = make_summarised_vectors(
        np.random.default_rng(7).integers(-9, 10, (20_000, 64)).cumsum(axis=1)
    )
    assert measure_exact_scoring_fraction(monkeypatch, vectors) < 0.05


def test_long_segment_pruning_requires_rotation_when_adjacent_dimensions_are_uncorrelated(
    monkeypatch,
):
    unrotated = make_summarised_vectors(
        np.floor(256 * make_anisotropic_vectors(20_000, 128)).astype(np.int64)
    )
    rotated = replace(
        unrotated,
        summaries=summarize_segments(
            unrotated.codes @ compute_rotation(unrotated.codes[:2000], SEGMENT_LENGTHS),
            SEGMENT_LENGTHS,
        ),
    )
    third_best_scores = np.sort(unrotated.codes[:50] @ unrotated.codes.T)[:, -3:-2]
    prune_rate_before, prune_rate_after = (
        (
            compute_score_bounds(vectors[:50], vectors, SEGMENT_LENGTHS, 1)[1]
            < third_best_scores
        ).mean()
        for vectors in (unrotated, rotated)
    )
    assert prune_rate_before < 0.05 and prune_rate_after > 0.7
    assert measure_exact_scoring_fraction(monkeypatch, rotated) < 0.05


@pytest.mark.parametrize("width", [1, 7, 70])
def test_rotation_is_orthogonal_for_any_sample(width):
    valid_vectors = make_anisotropic_vectors(5, width)
    degenerate_vectors = np.array(
        [[0.0], [math.nan], [math.inf], [1e308], [1e-320]]
    ).repeat(width, axis=1)
    for sample in (
        valid_vectors,
        valid_vectors[:0],
        degenerate_vectors,
        np.vstack([valid_vectors, degenerate_vectors, valid_vectors]),
    ):
        rotation = compute_rotation(sample, SEGMENT_LENGTHS)
        np.testing.assert_allclose(rotation @ rotation.T, np.eye(width), atol=1e-12)


def test_rotation_is_fitted_only_for_most_common_width_within_limit(spark):
    rows = [
        (vec_id, [1.0] * width, 0)
        for vec_id, width in enumerate([0, 0, 0, 0, 2, 9, 9, 9])
    ]
    df = spark.createDataFrame(rows, LABELLED_VECTOR_SCHEMA)
    assert [
        list(fit_rotations(df, SEGMENT_LENGTHS, max_width)) for max_width in (100, 8, 0)
    ] == [[9], [2], []]
