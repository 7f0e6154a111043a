"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.errors import SparkConfigError
from shelfcast.llm.batches import (
    PAD_BYTE,
    lengths_to_offsets,
    flatten_lists,
    list_lengths,
    text_bytes,
    iter_text_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Batch sizes, in bytes of text, for calls to an `Encoder` and for its calls to the tokenizer.
ENCODER_BATCH_BYTES = 1_500_000
TOKENIZER_BATCH_BYTES = 1 << 18
# Size limit for each task's cache of encoded segments.
MEMORY_BYTES = 24 << 20

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# A segment the byte-level regex does not split: Latin or Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*$"
WORDS_PER_CALL = 32
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from 256 up.
IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~IS_VISIBLE_BYTE)
).astype("<u2")


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """Load an encoder from a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SparkConfigError(
            f"Give the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_TOKENIZER_FILE}."
        )
    return Encoder(
        spark,
        Tokenizer.from_file(
            path
            or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        ),
    )


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)`` inside Spark tasks.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    task caches the ids of distinct segments. Other tokenizers receive unsplit texts.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._cuts_words = _supports_word_splitting(tokenizer)
        self._divider_id = _divider_id(tokenizer) if self._cuts_words else None
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, text_offsets = text_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            flatten_lists(ids),
            lengths_to_offsets(list_lengths(ids))[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        cache_indices = np.full(len(distinct_segments), -1)
        input_indices = pc.index_in(self._pieces, distinct_segments)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        uncached = distinct_segments.take(cache_misses)
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode, iter_text_slices(uncached, TOKENIZER_BATCH_BYTES)),
            ]
        )
        return self._ids.take(cache_indices)

    def _encode(self, segments: pa.Array) -> pa.Array:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._divider_id is None:
            return self._encode_each(segments)
        is_plain = pc.match_substring_regex(segments, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = self._encode_each(segments.filter(~is_plain)), self._encode_together(
            segments.filter(is_plain)
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode plain words in bulk with the BPE model directly, joined by a separator byte that never merges."""
        data, offsets = text_bytes(words)
        joined = (
            BYTE_TO_UNICODE[np.insert(data, offsets[1:], PAD_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_offsets = [
            *(offsets + np.arange(len(offsets)))[::WORDS_PER_CALL],
            len(joined),
        ]
        chunks = [
            joined[start:stop] for start, stop in zip(chunk_offsets, chunk_offsets[1:])
        ]
        encodings = Tokenizer(self._tokenizer.value.model).encode_batch_fast(chunks)
        ids = flatten_lists(
            pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
        )
        separators = np.flatnonzero(ids == self._divider_id)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.diff(separators, prepend=-1) - 1),
            np.delete(ids, separators),
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        encodings = self._tokenizer.value.encode_batch_fast(
            segments.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], TOKEN_IDS_TYPE
        )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether texts can be split with `_find_word_boundaries` without changing their token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    for token in tokenizer.get_added_tokens_decoder().values():
        spans_words = _find_word_boundaries(
            np.frombuffer(token.content.encode(), np.uint8)
        ).any()
        if spans_words or token.lstrip or token.rstrip or token.single_word:
            return False
    return pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space


def _divider_id(tokenizer: Tokenizer) -> int | None:
    """Return the token id of `PAD_BYTE`, or None if it is unsafe to use as a word separator.

    It is safe when BPE merges alone determine a plain word's ids and no merge includes that byte.
    """
    model = tokenizer.model
    separator = chr(BYTE_TO_UNICODE[PAD_BYTE])
    if (
        not isinstance(model, BPE)
        or model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if any(
        re.match(PLAIN_WORD_PATTERN, token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    is_merged = any(
        separator in token and token != separator for token in tokenizer.get_vocab()
    )
    return None if is_merged else tokenizer.token_to_id(separator)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex is guaranteed to split.

    Boundaries fall before a space or newline that follows a visible character, before a comma or
    period that follows an ASCII letter, and after a single newline that precedes an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (prev_bytes == ord("\n")) & is_letter[1:]
    return is_boundary
