"""Tests that a network training task sorts and holds only one full shard, regardless of the total row count."""

import numpy as np
from pyspark.sql.functions import array, col, spark_partition_id

from shelfcast.models import descent
from shelfcast.models.layers import Dense


def test_full_shards_get_one_partition_each_without_changing_weights(
    spark, two_partitions, monkeypatch
):
    def fit_network() -> tuple[list[int], np.ndarray]:
        row_id = col("id")
        columns = (
            row_id,
            array(row_id % 7, row_id / 100),
            row_id % 2,
            (row_id % 5 == 0).cast("int"),
        )
        with descent.Shards(spark.range(800), 800, *columns, width=2) as shards:
            block_counts = [
                row["count"]
                for row in shards.blocks.groupBy(spark_partition_id()).count().collect()
            ]
            return (
                block_counts,
                shards.fit(
                    descent.NetworkTrainer([Dense(3)], epochs=1, rate=0.01)
                ).best.flat_weights(),
            )

    monkeypatch.setattr(descent, "LEAST_VECTORS", 100)
    small_shard_counts, expected_weights = fit_network()
    monkeypatch.setattr(descent, "MOST_VECTORS", 100)
    full_shard_counts, actual_weights = fit_network()
    assert small_shard_counts == [4, 4] and full_shard_counts == [1] * 8
    np.testing.assert_array_equal(actual_weights, expected_weights)
