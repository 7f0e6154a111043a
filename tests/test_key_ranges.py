"""Key range lookups return every matching row, and table maintenance does not read unrelated history."""

import random

import pyarrow.parquet as pq
import pytest
from shelfcast.sources import files
from shelfcast.sources.stored import KeyedTable

pytestmark = pytest.mark.usefixtures("two_partitions")

INT64_EDGE_VALUES = [-(2**63), -1, 0, 2**63 - 1]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id long")


def test_upsert_path_checks_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value int", ["id"], snapshot_every=3
    )
    original_exists, call_counts = files.exists, []

    def exists_spy(session, path):
        call_counts[-1] += 1
        return original_exists(session, path)

    with monkeypatch.context() as patch:
        patch.setattr(files, "exists", exists_spy)
        patch.delattr(files, "matching")
        for batch_id in range(12):
            call_counts.append(0)
            table.upsert(
                batch_id,
                spark.range(1).selectExpr(
                    f"id + {batch_id % 5} AS id", f"{batch_id} AS value"
                ),
            )
    assert call_counts[9:] == call_counts[6:9] == call_counts[3:6]
    assert dict(table.read().collect()) == {0: 10, 1: 11, 2: 7, 3: 8, 4: 9}
    assert dict(table.as_of(6).read().collect()) == {0: 5, 1: 6, 2: 2, 3: 3, 4: 4}
