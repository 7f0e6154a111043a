"""A counting Bloom filter over a table's 64-bit keys, used to rule out most unique keys as duplicates.

Each key increments a few of the 64 counters in one word. Counters saturate at 2 and are stored as two
bit planes, ``once`` and ``twice``, so sketches of any partitions merge into the sketch of the whole table.
A key with any counter below 2 is guaranteed unique. The filter grows with the table, in fixed-size shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.batches import find_run_offsets
from shelfcast.llm.scratch import resolve_filesystem, settle
from shelfcast.llm.words import mix64
from shelfcast.operators.tables import BROADCAST_LIMIT_BYTES
from shelfcast.runtime import new_scratch_path, spread
from shelfcast.sources import files

COUNTERS_PER_WORD = 64
# These settings give a false positive rate of about 1 in 200 unique keys.
COUNTERS_PER_KEY, PROBES = 16, 5
SHARD_WORDS = 1 << 16
# Number of words a task buffers before merging them and emitting them to the shuffle.
SHUFFLE_BATCH_WORDS = 1 << 20

SKETCH_DTYPE = np.dtype([("word", "<i8"), ("once", "<u8"), ("twice", "<u8")])


def build_sketch(keys: np.ndarray, num_words: int) -> np.ndarray:
    """Build an unmerged sketch with one entry per key, for a filter of ``num_words`` words."""
    keys = keys.view(np.uint64)
    sketch = np.zeros(len(keys), SKETCH_DTYPE)
    hashes = mix64(keys)
    sketch["word"] = keys % np.uint64(num_words)
    for _ in range(PROBES):
        hashes, counter = np.divmod(hashes, np.uint64(COUNTERS_PER_WORD))
        sketch["once"] |= np.uint64(1) << counter
    return sketch


def merge_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """Sum sketches into one entry per used word, sorted by word. Adjacent entries are reduced pairwise."""
    merged = np.concatenate(sketches)
    merged = merged[np.argsort(merged["word"])]
    while len(offsets := find_run_offsets(merged["word"])) <= len(merged):
        is_right = (
            np.arange(len(merged)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) % 2 == 1
        right = merged[is_right]
        left_idx = np.flatnonzero(is_right) - 1
        merged["twice"][left_idx] |= right["twice"] | (
            merged["once"][left_idx] & right["once"]
        )
        merged["once"][left_idx] |= right["once"]
        merged = merged[~is_right]
    return merged


def _may_be_duplicate(
    keys: np.ndarray, num_words: int, twice: np.ndarray, word_offset: int = 0
) -> np.ndarray:
    sketch = build_sketch(keys, num_words)
    return twice[sketch["word"] - word_offset] & sketch["once"] == sketch["once"]


def _pack_by_shard(sketches: list[np.ndarray], shard_words: int) -> pa.RecordBatch:
    merged = merge_sketches(sketches)
    shards = merged["word"] // shard_words
    shard_starts = find_run_offsets(shards)[:-1]
    payloads = [chunk.tobytes() for chunk in np.split(merged, shard_starts[1:])]
    return pa.record_batch({"shard": shards[shard_starts], "sketch": payloads})


def _read_cleared_keys(uri: str, partition_id: int) -> np.ndarray:
    filesystem, path = resolve_filesystem(f"{uri}/home={partition_id}")
    if filesystem.get_file_info(path).type == FileType.NotFound:
        return np.empty(0, np.int64)
    return np.sort(
        pq.read_table(path, columns=["key"], filesystem=filesystem)["key"].to_numpy()
    )


@dataclass(frozen=True)
class CountingBloomFilter:
    """A filter over the ``key`` column of ``keys``, materialized as one row per ``shard`` with its ``twice`` plane.

    ``keys`` also has a ``home`` column, the ID of the partition from which each row was read.
    """

    keys: DataFrame
    shards: DataFrame
    words: int
    shard_words: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        counters_per_key: float = COUNTERS_PER_KEY,
        shard_words: int = SHARD_WORDS,
    ) -> CountingBloomFilter:
        """Build the filter. Tasks pre-aggregate their keys, so even a hot key shuffles only one word per flush."""
        num_words = max(
            1, math.ceil(keys.count() * counters_per_key / COUNTERS_PER_WORD)
        )

        def sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(build_sketch(batch["key"].to_numpy(), num_words))
                if sum(map(len, buffer)) >= SHUFFLE_BATCH_WORDS:
                    yield _pack_by_shard(buffer, shard_words)
                    buffer = []
            if buffer:
                yield _pack_by_shard(buffer, shard_words)

        def merge_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard = key[0].as_py()
            once, twice = np.zeros(
                (2, min(shard_words, num_words - shard * shard_words)), np.uint64
            )
            for payload in (
                payload for batch in batches for payload in batch["sketch"]
            ):
                sketch = np.frombuffer(payload.as_py(), SKETCH_DTYPE)
                word_idx = sketch["word"] % shard_words
                twice[word_idx] |= sketch["twice"] | (once[word_idx] & sketch["once"])
                once[word_idx] |= sketch["once"]
            yield pa.record_batch({"shard": [shard], "twice": [twice.tobytes()]})

        partial_sketches = spread(
            keys.select("key").mapInArrow(sketch_keys, "shard long, sketch binary"),
            "shard",
        )
        shards = partial_sketches.groupBy("shard").applyInArrow(
            merge_shard, "shard long, twice binary"
        )
        return cls(keys, settle(shards), num_words, shard_words)

    def possible_repeats(
        self, df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` may be a duplicate. Every key must already be in the filter.

        A filter of up to ``limit_bytes`` is broadcast. A larger one stays sharded, and only the keys are
        shuffled to probe it. Keys proven unique are written to shared storage, partitioned by ``home``, so each
        task reads only its own. Neither strategy shuffles ``df``. A row whose ``home`` has changed is kept as
        a possible duplicate.
        """
        can_broadcast = self.words * COUNTERS_PER_WORD // 8 <= limit_bytes
        return df.filter(
            self._probe_in_place() if can_broadcast else self._look_up_at_home()
        )

    def _look_up_at_home(self) -> Column:
        spark = self.keys.sparkSession
        path = new_scratch_path(spark, "cleared")
        self._cleared_in_shards().repartition("home").write.partitionBy("home").parquet(
            path
        )
        uri = files.get_qualified_uri(spark, path)
        cache = {}

        def may_be_duplicate(keys: pa.Array, partition_ids: pa.Array) -> pa.Array:
            keys, partition_ids, is_candidate = (
                keys.to_numpy(),
                partition_ids.to_numpy(),
                np.ones(len(keys), bool),
            )
            for partition_id in np.unique(partition_ids).tolist():
                if partition_id not in cache:
                    cache.clear()
                    cache[partition_id] = _read_cleared_keys(uri, partition_id)
                partition_keys = keys[partition_ids == partition_id]
                is_candidate[partition_ids == partition_id] = cache[
                    partition_id
                ].searchsorted(partition_keys) == cache[partition_id].searchsorted(
                    partition_keys, "right"
                )
            return pa.array(is_candidate)

        return arrow_udf(may_be_duplicate, "boolean")("key", "home")

    def _probe_in_place(self) -> Column:
        num_words = self.words
        bit_plane = np.zeros(self.words, np.uint64)
        for shard, twice in zip(*self.shards.toArrow().to_pydict().values()):
            bit_plane[shard * self.shard_words :][: self.shard_words] = np.frombuffer(
                twice, np.uint64
            )
        broadcast_plane = self.shards.sparkSession.sparkContext.broadcast(bit_plane)

        def may_be_duplicate(keys: pa.Array) -> pa.Array:
            return pa.array(
                _may_be_duplicate(keys.to_numpy(), num_words, broadcast_plane.value)
            )

        return arrow_udf(may_be_duplicate, "boolean")("key")

    def _cleared_in_shards(self) -> DataFrame:
        num_words = self.words
        shard_words = self.shard_words

        def get_shard_ids(keys: pa.Array) -> pa.Array:
            return pa.array(
                build_sketch(keys.to_numpy(), num_words)["word"] // shard_words
            )

        def probe_shard(probe_keys: pa.Table, shard: pa.Table) -> pa.Table:
            twice = np.frombuffer(shard["twice"][0].as_py(), np.uint64)
            word_offset = shard["shard"][0].as_py() * shard_words
            is_unique = ~_may_be_duplicate(
                probe_keys["key"].to_numpy(), num_words, twice, word_offset
            )
            return probe_keys.select(["key", "home"]).filter(is_unique)

        # Keys duplicated within their own partition need no probe. Skipping them keeps hot keys from skewing the shards.
        locally_unique = (
            self.keys.groupBy("key", "home").count().filter("count = 1").drop("count")
        )
        keys_by_shard = locally_unique.withColumn(
            "shard", arrow_udf(get_shard_ids, "long")("key")
        ).groupBy("shard")
        return keys_by_shard.cogroup(self.shards.groupBy("shard")).applyInArrow(
            probe_shard, "key long, home int"
        )
