"""Forward and backward passes of a byte-level convolutional text classifier.

Each byte is embedded together with a repeat flag, which is set if the 4-gram starting at that byte
also occurred shortly before. The flag lets filters detect repetition regardless of content. A narrow
convolution runs over every byte, followed by average pooling of size 8 and a wide convolution.
Global max pooling of each wide filter over the text gives the features for the logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.batches import (
    PAD_BYTE,
    lengths_to_offsets,
    lengths_to_row_indices,
    pad_texts,
    concat_ranges,
    text_bytes,
)
from shelfcast.llm.training import Weights, sigmoid

EMBEDDING_DIM = 8
NUM_FILTERS = 16
NARROW, POOL, WIDE = 4, 8, 8
MAX_REPEAT_DISTANCE = 32

# A wide filter covers RECEPTIVE_FIELD bytes. Chunks overlap so that each window fits entirely in one chunk.
RECEPTIVE_FIELD = WIDE * POOL + NARROW - 1
WINDOWS_PER_CHUNK = 56
CHUNK_STRIDE = WINDOWS_PER_CHUNK * POOL
CHUNK_OVERLAP = RECEPTIVE_FIELD - POOL
CHUNKS_PER_BATCH = 8


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random filters. The output weights start negative, so that filters learn to detect defects."""
    weights = {
        "bytes": rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        "echo": rng.normal(0, 1, EMBEDDING_DIM),
        "narrow": rng.normal(
            0, (NARROW * EMBEDDING_DIM) ** -0.5, (NARROW * EMBEDDING_DIM, NUM_FILTERS)
        ),
        "wide": rng.normal(
            0, (WIDE * NUM_FILTERS) ** -0.5, (WIDE * NUM_FILTERS, NUM_FILTERS)
        ),
        "wide_bias": np.zeros(NUM_FILTERS),
        "output": np.full(NUM_FILTERS, -0.25),
        "bias": np.ones(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class _ChunkedTexts:
    """Texts stored as one padded symbol array and split into overlapping chunks. An empty text has one chunk."""

    symbols: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _ChunkedTexts:
        data, offsets = text_bytes(texts)
        window_counts = np.maximum(1, -(-np.diff(offsets) // POOL))
        chunk_counts = -(-window_counts // WINDOWS_PER_CHUNK)
        padded_lengths = chunk_counts * CHUNK_STRIDE + CHUNK_OVERLAP
        padded = pad_texts(data, offsets, padded_lengths)
        text_idx = lengths_to_row_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        starts = lengths_to_offsets(padded_lengths)[text_idx] + chunk_idx * CHUNK_STRIDE
        symbols = padded + (_compute_repeat_flags(padded).astype(np.uint16) << 8)
        return cls(
            symbols,
            starts,
            window_counts[text_idx] - chunk_idx * WINDOWS_PER_CHUNK,
            lengths_to_offsets(chunk_counts),
        )

    def responses(self, weights: Weights) -> np.ndarray:
        """Return the wide filter activations for every window of every chunk, masked to -inf past the end of a text."""
        chunks = sliding_window_view(self.symbols, CHUNK_STRIDE + CHUNK_OVERLAP)
        batches = (
            self.starts[i : i + CHUNKS_PER_BATCH]
            for i in range(0, len(self.starts), CHUNKS_PER_BATCH)
        )
        layers = _ConvLayers(weights)
        activations = np.concatenate([layers(chunks[starts])[-1] for starts in batches])
        activations[np.arange(WINDOWS_PER_CHUNK) >= self.windows[:, None]] = -np.inf
        return activations


def _compute_repeat_flags(padded: np.ndarray) -> np.ndarray:
    """Flag bytes whose 4-gram also starts at most `MAX_REPEAT_DISTANCE` bytes earlier.

    The padding between texts is longer than that distance, so matches never cross texts.
    """
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    is_repeat = np.zeros(len(padded), bool)
    for distance in range(1, MAX_REPEAT_DISTANCE + 1):
        is_repeat[distance : len(ngrams)] |= ngrams[distance:] == ngrams[:-distance]
    return is_repeat & (padded != PAD_BYTE)


def _extract_patches(values: np.ndarray, width: int) -> np.ndarray:
    """Flatten each sliding window of ``width`` positions in a (row, position, channel) array (im2col)."""
    num_rows, num_positions, num_channels = values.shape
    patches = np.ndarray(
        (num_rows, num_positions - width + 1, width * num_channels),
        values.dtype,
        values,
        strides=values.strides,
    )
    return np.ascontiguousarray(patches)


class _ConvLayers:
    """The two convolution layers. Calling this on rows of symbols returns the inputs and outputs of both.

    Each row uses its own small matrix multiplication, which is faster in BLAS than parallelizing one large one.
    """

    def __init__(self, weights: Weights):
        self._weights = weights
        self._embeddings = np.concatenate(
            [weights["bytes"], weights["bytes"] + weights["echo"]]
        )
        self._averaging = np.tile(
            np.eye(NUM_FILTERS, dtype=np.float32) / POOL, (POOL, 1)
        )

    def __call__(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        narrow_in = _extract_patches(np.take(self._embeddings, symbols, axis=0), NARROW)
        narrow_out = narrow_in @ self._weights["narrow"]
        narrow_out *= narrow_out > 0
        pooled = (
            narrow_out.reshape(len(symbols), -1, POOL * NUM_FILTERS) @ self._averaging
        )
        wide_in = _extract_patches(pooled, WIDE)
        return narrow_in, narrow_out, wide_in, wide_in @ self._weights["wide"]


def _apply_output_layer(
    weights: Weights, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(max_activations + weights["wide_bias"], 0)
    return features, features @ weights["output"] + weights["bias"]


def compute_logits(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the log odds of label 1 for each text, without truncation."""
    chunks = _ChunkedTexts.of(texts)
    return _apply_output_layer(
        weights,
        np.maximum.reduceat(chunks.responses(weights).max(axis=1), chunks.bounds[:-1]),
    )[1]


def compute_gradients(
    weights: Weights, texts: pa.Array, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax window."""
    chunks = _ChunkedTexts.of(texts)
    activations_by_text = np.split(chunks.responses(weights), chunks.bounds[1:-1])
    argmax_windows = np.stack(
        [
            activations.reshape(-1, NUM_FILTERS).argmax(axis=0)
            for activations in activations_by_text
        ]
    )
    starts = chunks.starts[chunks.bounds[:-1], None] + argmax_windows * POOL
    symbols = sliding_window_view(chunks.symbols, RECEPTIVE_FIELD)[starts.ravel()]
    narrow_in, narrow_out, wide_in, wide_out = _ConvLayers(weights)(symbols)
    features, logit = _apply_output_layer(
        weights,
        wide_out.reshape(-1, NUM_FILTERS, NUM_FILTERS).diagonal(axis1=1, axis2=2),
    )

    d_logit = (sigmoid(logit) - targets.astype(logit.dtype)) / len(targets)
    d_features = d_logit[:, None] * weights["output"] * (features > 0)
    d_wide = (d_features[:, :, None] * np.eye(NUM_FILTERS, dtype=logit.dtype)).reshape(
        -1, 1, NUM_FILTERS
    )
    d_pooled = (d_wide @ weights["wide"].T).reshape(-1, WIDE, NUM_FILTERS)
    d_narrow = np.repeat(d_pooled / POOL, POOL, axis=1) * (narrow_out > 0)
    d_patches = (d_narrow @ weights["narrow"].T).reshape(
        len(symbols), -1, NARROW, EMBEDDING_DIM
    )
    d_embedded = np.zeros((*symbols.shape, EMBEDDING_DIM), logit.dtype)
    for offset in range(NARROW):
        d_embedded[:, offset : offset + WIDE * POOL] += d_patches[:, :, offset]
    channels = d_embedded.reshape(-1, EMBEDDING_DIM).T
    d_symbols = np.stack(
        [np.bincount(symbols.ravel(), channel, 512) for channel in channels], axis=1
    )
    return {
        "bytes": d_symbols[:256] + d_symbols[256:],
        "echo": d_symbols[256:].sum(axis=0),
        "narrow": (narrow_in.swapaxes(1, 2) @ d_narrow).sum(axis=0),
        "wide": np.einsum("wpi,wpf->if", wide_in, d_wide),
        "wide_bias": d_features.sum(axis=0),
        "output": d_logit @ features,
        "bias": d_logit.sum(keepdims=True),
    }
