"""Conversions between Arrow batches of strings or lists and flat NumPy arrays.

Ragged data is stored as a flat array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the text length. This caps the number of rows in a slice.
ROW_BYTES = 64
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their offsets. Sorts ``values`` in place."""
    offset_list = offsets.tolist()
    for start, stop in zip(offset_list, offset_list[1:]):
        values[start:stop].sort()
    run_starts = find_run_offsets(values, lengths_to_row_indices(np.diff(offsets)))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)


def iter_row_spans(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row spans of at most ``max_values`` values. An oversized row gets its own span."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten all lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating null as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_texts(
    data: np.ndarray, offsets: np.ndarray, padded_lengths: np.ndarray
) -> np.ndarray:
    """Right-pad each text with `PAD_BYTE`, so that text ``i`` occupies ``padded_lengths[i]`` bytes."""
    lengths = np.diff(offsets)
    is_text = np.repeat(
        np.tile([True, False], len(padded_lengths)),
        np.stack([lengths, padded_lengths - lengths], axis=1).ravel(),
    )
    padded = np.full(len(is_text), PAD_BYTE, np.uint8)
    padded[is_text] = data
    return padded


def iter_text_spans(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row spans of about ``max_bytes`` bytes, without splitting any text."""
    return iter_row_spans(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES),
        max_bytes,
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the slice of ``texts`` for each span from `iter_text_spans`."""
    return (texts[start:stop] for start, stop in iter_text_spans(texts, max_bytes))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, about ``max_bytes`` bytes of whole texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
            )
        pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(valid_utf8_text())


def apply_sharded_text_udf(
    func: Callable[[pa.Array], Iterator[pa.Array]], return_type: str, max_bytes: int
) -> Column:
    """Like `apply_text_udf`, but a shard of ``max_bytes`` bytes may span batches and yield multiple result arrays."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remainder = None
        for texts in batches:
            *full_shards, remainder = iter_text_slices(
                texts if remainder is None else pa.concat_arrays([remainder, texts]),
                max_bytes,
            )
            for shard in full_shards:
                yield from func(shard)
        if remainder is not None:
            yield from func(remainder)
        pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(valid_utf8_text())


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches. Python workers are reused, so each task releases unused Arrow memory."""

    def apply(batches):
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from the 64 MB default unless already set. Each batch has several off-heap copies."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")
