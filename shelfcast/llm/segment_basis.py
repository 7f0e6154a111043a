"""Fit a rotation that concentrates as much of a vector's energy as possible in its segment means.

Adjacent components of a learned embedding are uncorrelated, so its segment means are near zero and
give no useful bounds. However, most of its norm usually lies along a few principal directions. The
rotation maps the strongest of these onto the means of the longest segments, the next onto those of
shorter segments, and so on, leaving only the weakest in the standard deviations. Rotations preserve
inner products, so the bounds hold regardless of the sample used for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, desc

from shelfcast.llm.batches import flatten_lists
from shelfcast.operators.ranking import uniform_from_keys

# The rotation matrix is serialized with the tasks and takes 32 MB at this dimension.
MAX_ROTATION_DIM = 2048


def fit_rotations(
    vectors: DataFrame, segment_lengths: Sequence[int], max_sample_values: int
) -> dict[int, np.ndarray]:
    """Return ``{dimension: rotation}`` for only the most common ``embedding`` dimension up to `MAX_ROTATION_DIM`.

    The rotation is fitted on rows sampled by ``vec_id``, with at most ``max_sample_values`` components in total.
    """
    dim = array_size("embedding").alias("width")
    eligible_dims = vectors.select(dim).filter(
        col("width").between(1, min(MAX_ROTATION_DIM, max_sample_values))
    )
    most_common = (
        eligible_dims.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    if most_common is None:
        return {}
    max_rows = max_sample_values // most_common.width
    sampled_vectors = vectors.filter(
        (dim == most_common.width)
        & (uniform_from_keys(["vec_id"]) < max_rows / most_common["count"])
    )
    sample = (
        sampled_vectors.select(col("embedding").cast("array<double>"))
        .limit(max_rows)
        .toArrow()["embedding"]
    )
    return {
        most_common.width: compute_rotation(
            flatten_lists(sample).reshape(-1, most_common.width), segment_lengths
        )
    }


def compute_rotation(sample: np.ndarray, segment_lengths: Sequence[int]) -> np.ndarray:
    """Fit a rotation matrix for row vectors on ``sample``, ignoring rows without a finite, positive norm."""
    with np.errstate(over="ignore"):
        norms = np.linalg.norm(sample, axis=1)
    is_valid = np.isfinite(norms) & (norms > 0)
    unit_vectors = sample[is_valid] / norms[is_valid, None]
    _, ascending_eigenvectors = np.linalg.eigh(unit_vectors.T @ unit_vectors)
    return (
        ascending_eigenvectors[:, ::-1]
        @ _build_multiscale_basis(sample.shape[1], segment_lengths).T
    )


def _build_multiscale_basis(dim: int, segment_lengths: Sequence[int]) -> np.ndarray:
    """Build an orthonormal basis whose columns are piecewise constant on segments, from longest to shortest."""
    starts = list(
        dict.fromkeys(
            start for length in (*segment_lengths, 1) for start in range(0, dim, length)
        )
    )
    step_functions = np.arange(dim)[:, None] >= starts
    return np.linalg.qr(step_functions.astype(float))[0]
