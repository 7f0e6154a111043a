"""Build rows of the document-by-shingle incidence matrix and multiply blocks of them to count overlaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import (
    lengths_to_offsets,
    distinct_per_row,
    flatten_lists,
    list_lengths,
    lengths_to_row_indices,
    concat_ranges,
    iter_row_spans,
)
from shelfcast.llm.words import GOLDEN_GAMMA, WHITESPACE, TokenizedTexts, mix64

# A column that contributes to more than this fraction of a tile's pairs is cheaper to multiply densely.
DENSE_THRESHOLD = 1 / 64
# Maximum number of values held in memory by one step of a matrix product.
PANEL_VALUES = 1 << 20


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of 64-bit hashes, plus the row offsets.

    A text with fewer than ``shingle_words`` words yields a single shingle. A text with no words yields none.
    """
    words = TokenizedTexts.of(texts, WHITESPACE)
    word_counts = np.diff(words.bounds)
    padding = shingle_words - 1
    padded_offsets = lengths_to_offsets(word_counts + padding)
    padded_word_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
    padded_word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = (
            hashes * GOLDEN_GAMMA + padded_word_hashes[offset : offset + len(hashes)]
        )
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    return distinct_per_row(
        mix64(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]).view(
            np.int64
        ),
        lengths_to_offsets(shingle_counts),
    )


def compute_set_fingerprints(
    shingles: np.ndarray, offsets: np.ndarray, salt: int
) -> np.ndarray:
    """Compute a 64-bit hash of each shingle set. Different salts give independent hashes."""
    prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix64(shingles.view(np.uint64) + np.uint64(salt)), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets]).view(np.int64)


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the shingles that each left row shares with each right row, as the sparse product ``A @ B.T``."""
    left_values = flatten_lists(left)
    shingles, columns = np.unique(
        np.concatenate([left_values, flatten_lists(right)]), return_inverse=True
    )
    a = _CscBlock(columns[: len(left_values)], list_lengths(left), len(shingles))
    b = _CscBlock(columns[len(left_values) :], list_lengths(right), len(shingles))
    product = np.zeros((a.height, b.height), np.int64)
    pair_counts = a.counts * b.counts
    is_dense = pair_counts > DENSE_THRESHOLD * product.size

    dense_columns = np.flatnonzero(is_dense)
    panel_width = max(1, PANEL_VALUES // max(product.shape))
    for start in range(0, len(dense_columns), panel_width):
        panel = dense_columns[start : start + panel_width]
        product += (a.matrix(panel) @ b.matrix(panel).T).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start, stop in iter_row_spans(
        lengths_to_offsets(pair_counts[sparse_columns]), PANEL_VALUES
    ):
        panel = sparse_columns[start:stop]
        entry_columns = np.repeat(panel, a.counts[panel])
        flat_indices = np.repeat(
            a.rows(panel), b.counts[entry_columns]
        ) * b.height + b.rows(entry_columns)
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


class _CscBlock:
    """A block of the incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_lengths: np.ndarray, width: int):
        self.height = len(row_lengths)
        self.counts = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = lengths_to_row_indices(row_lengths)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the nonzero entries in each of ``columns``."""
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return ``columns`` as a dense 0/1 matrix."""
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[self.rows(columns), lengths_to_row_indices(self.counts[columns])] = 1
        return matrix
