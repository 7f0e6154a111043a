"""A bit-packed file format that stores token ids at the minimum fixed bit width.

All numbers are little-endian. The file layout is:

1. Blocks of ``block_tokens`` ids; the last may be shorter. Ids are packed least significant bit
   first, and each block is byte-aligned.
2. The byte offset of each block, plus the end offset, as 64-bit integers.
3. The token offset of each document, plus the end offset, as 64-bit integers.
4. Document ids as 64-bit integers, followed by a null mask of one byte per document (1 if null).
5. The trailer (see `TRAILER_FORMAT`).
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import lengths_to_offsets

MAGIC = b"TOKBITS1"
# Bit width, ids per block, block count, document count, byte offset of the index (section 2), magic bytes.
TRAILER_FORMAT = "<5q8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
BLOCK_TOKENS = 1 << 16
OFFSET_DTYPE = np.dtype("<i8")


def required_bits(max_id: int) -> int:
    """Return the minimum bit width needed to store ids up to ``max_id``."""
    if not 0 <= max_id < 1 << 32:
        raise ValueError("Token ids must be unsigned 32-bit integers.")
    return max(1, max_id.bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, zero-padded to a byte boundary."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"An id does not fit in {bits} bits.")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids starting at ``bit_offset``."""
    # Eight ids span a whole number of bytes, so every eighth id has the same bit offset within its byte.
    n_groups = -(-count // 8)
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), np.uint32)
    for i in range(8):
        byte_offset, shift = divmod(bit_offset + i * bits, 8)
        ids[:, i] = np.ndarray(
            n_groups, "<u8", padded, byte_offset, (bits,)
        ) >> np.uint64(shift)
    return ids.ravel()[:count] & np.uint32((1 << bits) - 1)


class TokenFileWriter:
    """Streaming token file writer that buffers only the index and less than one block of ids."""

    def __init__(
        self, stream: pa.NativeFile, bits: int, block_tokens: int = BLOCK_TOKENS
    ):
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._waiting = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush buffered ids, write the index and trailer, and return the document and token counts."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (self._block_offsets, doc_offsets, doc_ids.fill_null(0)):
            self._stream.write(np.asarray(section, OFFSET_DTYPE).tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        sizes = (
            self._bits,
            self._block_tokens,
            len(self._block_offsets) - 1,
            len(doc_ids),
        )
        self._stream.write(
            struct.pack(TRAILER_FORMAT, *sizes, self._block_offsets[-1], MAGIC)
        )
        return len(doc_ids), int(doc_offsets[-1])

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_tokens])
        self._block_offsets.append(
            self._block_offsets[-1] + self._stream.write(pack_ids(block, self._bits))
        )


class TokenFile:
    """Random-access reader. Document ``i`` has id ``doc_ids[i]`` and spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - TRAILER_BYTES
        trailer = source.read_at(TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        self.bits, self._block_tokens, n_blocks, n_docs, index_offset, _ = (
            struct.unpack(TRAILER_FORMAT, trailer)
        )
        index = source.read_at(index_end - index_offset, index_offset)
        index_values = np.frombuffer(index, OFFSET_DTYPE, n_blocks + 2 * n_docs + 2)
        self._block_offsets, self.bounds, doc_ids = np.split(
            index_values, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, n_docs, index_values.nbytes)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the bytes that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The file has no tokens {start} to {stop}.")
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block, offset_in_block = divmod(int(start), self._block_tokens)
            count = min(int(stop - start), self._block_tokens - offset_in_block)
            byte_offset, bit_offset = divmod(offset_in_block * self.bits, 8)
            packed = self._source.read_at(
                -(-(bit_offset + count * self.bits) // 8),
                self._block_offsets[block] + byte_offset,
            )
            chunks.append(unpack_ids(packed, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def document(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the file."""
        return self.tokens(self.bounds[position], self.bounds[position + 1])
