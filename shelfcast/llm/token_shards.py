"""Write a corpus as bit-packed token shards in ``doc_id`` order, and read it back.

The output directory contains one file per id range and a Parquet ``manifest`` that lists them. Each
task writes to a temporary file and renames it on completion. Readers rely on the manifest, which
Spark commits last, so failed or retried tasks cannot cause partial or duplicate reads.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from shelfcast.llm.batches import (
    map_texts,
    iter_row_spans,
    iter_text_spans,
    valid_utf8_text,
)
from shelfcast.llm.scratch import resolve_filesystem
from shelfcast.llm.token_files import (
    BLOCK_TOKENS,
    TokenFile,
    TokenFileWriter,
    required_bits,
)
from shelfcast.llm.tokenizing import ENCODER_BATCH_BYTES, load_encoder
from shelfcast.runtime import get_shuffle_partitions
from shelfcast.sources import files

MANIFEST_DIR = "manifest"
MANIFEST_SCHEMA = "shard int, file string, n_docs long, n_tokens long"
TOKENS_PER_READ = 1 << 20


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shards: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    ``output_dir`` must be accessible from every executor and must not already contain a manifest.
    At most ``shards`` files are written, by default one per shuffle partition.

    A null or empty text is written as just ``eos_id``. No rows are dropped: duplicate ids are
    ordered by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    encode = load_encoder(spark, tokenizer_path)
    uri = files.get_qualified_uri(spark, output_dir)
    bits = max(required_bits(encode.largest_id), required_bits(eos_id))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}.tokens"
        fs, path = resolve_filesystem(f"{uri}/{filename}")
        fs.create_dir(posixpath.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(temp_path) as stream:
            writer = TokenFileWriter(stream, bits, block_tokens)
            for batch in chain([first_batch], batches):
                for start, stop in iter_text_spans(batch["text"], ENCODER_BATCH_BYTES):
                    ids, offsets = encode(batch["text"][start:stop])
                    writer.add(
                        batch["doc_id"][start:stop],
                        np.insert(ids, offsets[1:], eos_id),
                        np.diff(offsets) + 1,
                    )
            n_docs, n_tokens = writer.finish()
        fs.move(temp_path, path)
        yield pa.record_batch(
            {
                "shard": np.int32([shard_id]),
                "file": [filename],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts_df = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    sorted_df = texts_df.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    map_texts(sorted_df, write_shard, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/{MANIFEST_DIR}"
    )


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return one row per shard file, adding ``start``, the total token count of all preceding shards."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{shard_dir}/{MANIFEST_DIR}"
    )
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the EOS token.
    """
    uri = files.get_qualified_uri(spark, shard_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = resolve_filesystem(f"{uri}/{entry['file']}")
            with fs.open_input_file(path) as source:
                yield from _iter_document_batches(TokenFile(source), entry["start"])

    manifest_df = read_manifest(spark, shard_dir).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    return manifest_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    shard: TokenFile, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in iter_row_spans(shard.bounds, TOKENS_PER_READ):
        offsets = shard.bounds[start : stop + 1]
        ids = shard.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False)
        byte_offsets = ((offsets - offsets[0]) * ids.itemsize).astype(np.int32)
        binary_ids = pa.Array.from_buffers(
            pa.binary(),
            stop - start,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        global_offsets = shard_offset + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": global_offsets,
                "n_tokens": np.diff(offsets),
                "ids": binary_ids,
            }
        )
