"""Arrays of compensated sums that stay exact far beyond 64 bits and serialize to sparse chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.functions.arrow import (
    serialize_arrays,
    register_pickle_by_value,
    deserialize_arrays,
)

# A double represents every integer below this value exactly.
MAX_EXACT_INTEGER = 2.0**53
CELLS_PER_CHUNK = 1 << 19

register_pickle_by_value(__name__)


class CompensatedSums:
    """Integer sums that are exact up to 2^100 and therefore independent of summation order.

    Each sum is stored as a leading double plus a remainder holding its rounding error (Knuth's two-sum).
    Remainders are only tracked once a sum reaches 2^53. Non-integer terms add up as ordinary doubles.
    """

    def __init__(self, size: int):
        self.leading = np.zeros(size)
        self.remainders = None

    def add(self, terms: np.ndarray, indices: np.ndarray | slice = slice(None)) -> None:
        """Add ``terms`` to the sums at ``indices`` (all by default). The indices must be unique."""
        previous = self.leading[indices]
        total = previous + terms
        if (
            self.remainders is not None
            or max(total.max(initial=0), -total.min(initial=0)) >= MAX_EXACT_INTEGER
        ):
            if self.remainders is None:
                self.remainders = np.zeros_like(self.leading)
            error = self.remainders[indices] + _two_sum_error(previous, terms, total)
            total, self.remainders[indices] = total + error, _two_sum_error(
                total, error, total + error
            )
        self.leading[indices] = total

    def parcels(self) -> Iterator[tuple[int, bytes]]:
        """Yield serialized sparse chunks that add up to exactly these sums."""
        yield from iter_sparse_chunks(self.leading)
        if self.remainders is not None:
            yield from iter_sparse_chunks(self.remainders)

    def add_parcel(self, offset: int, payload: bytes) -> None:
        nonzero_bitmap, terms = deserialize_arrays(payload)
        self.add(
            terms, offset + np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
        )


def iter_sparse_chunks(terms: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Serialize the nonzero terms in chunks of bounded size, yielding ``(offset, payload)`` pairs."""
    for offset in range(0, len(terms), CELLS_PER_CHUNK):
        chunk = terms[offset : offset + CELLS_PER_CHUNK]
        if (nonzero_mask := chunk != 0).any():
            yield offset, serialize_arrays(
                np.packbits(nonzero_mask), chunk.compress(nonzero_mask)
            )


def _two_sum_error(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> np.ndarray:
    b_virtual = total - a
    return (a - (total - b_virtual)) + (b - b_virtual)
