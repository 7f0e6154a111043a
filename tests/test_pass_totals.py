"""Tests that large histograms are reduced on the executors, so the driver collects one copy rather than one per task."""

import numpy as np

from shelfcast.models.passes import BlockStore
from tests.test_passes import make_blocks_df


def test_driver_collects_large_aggregate_once_even_with_few_tasks(spark, monkeypatch):
    def add_to_every_hundredth(arrays, sums):
        sums[::100] += arrays[0]

    blocks_df = make_blocks_df(spark, [[value] for value in range(1, 41)], 4)
    size = 3_000_000
    collected, to_arrow = [], type(blocks_df).toArrow
    monkeypatch.setattr(
        type(blocks_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    with BlockStore(blocks_df) as store:
        sums = store.add_up(add_to_every_hundredth, size)
    assert (sums[::100] == 820).all() and np.count_nonzero(sums) == size // 100
    bytes_per_copy = size // 8 + 8 * size // 100
    assert (
        bytes_per_copy
        <= sum(table.nbytes for table in collected)
        < 1.1 * bytes_per_copy
    )
