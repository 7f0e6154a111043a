"""Tokenize batches of texts and hash the words without allocating a string per word."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import text_bytes

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPACE_BYTE = ord(" ")
# Hashing is vectorized across words, eight bytes at a time. Words longer than this are hashed individually.
LONG_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, with ASCII letters lowercased. ``bounds`` holds each text's word offsets."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        """Tokenize on ASCII ``separators``, which must include the space character. Null texts have no words."""
        data, offsets = text_bytes(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators)).lower()
        )
        in_word = np.concatenate(
            [[False], np.frombuffer(normalized, np.uint8) != SPACE_BYTE, [False]]
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        stops = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            normalized + bytes(8),
            starts,
            stops - starts,
            np.searchsorted(starts, offsets),
        )

    def leading_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(
            self.lengths.astype(np.uint64) * GOLDEN_GAMMA ^ mix64(self.leading_bytes())
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            next_bytes = self._eight_bytes(
                self.starts[pending] + offset, self.lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[self.lengths[pending] > offset + 8]
        for word_idx, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            digest = hashlib.blake2b(
                self.folded[start : start + length], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest, "little")
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.folded) - 7, "<u8", self.folded, strides=(1,)
        )
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
