"""Tests that a BlockStore task holds only a few blocks in memory at a time, regardless of partition size."""

from pyspark.sql.functions import col, rpad

from shelfcast.models.passes import BlockStore

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


def count_blocks_per_batch(spark, max_batch_bytes: int | None) -> list[int]:
    def get_batch_sizes(batches):
        return (batch.from_pydict({"blocks": [len(batch)]}) for batch in batches)

    def set_max_batch_bytes(value) -> None:
        if value is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, value)

    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    block_col = rpad(col("id").cast("string"), MEGABYTE, "x").cast("binary")
    set_max_batch_bytes(max_batch_bytes)
    try:
        with BlockStore(
            spark.range(24, numPartitions=1).select(block_col.alias("block"))
        ) as store:
            return [
                row.blocks
                for row in store.blocks.mapInArrow(
                    get_batch_sizes, "blocks long"
                ).collect()
            ]
    finally:
        set_max_batch_bytes(original_limit)


def test_arrow_batch_size_is_bounded_by_default(spark):
    batch_sizes = count_blocks_per_batch(spark, None)
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 5


def test_respects_session_arrow_batch_size(spark):
    assert count_blocks_per_batch(spark, 32 * MEGABYTE) == [24]
