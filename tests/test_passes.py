"""Tests that sums across tasks are exact at any magnitude and that BlockStore cleans up the shared directory."""

import itertools
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from shelfcast.functions.arrow import serialize_arrays
from shelfcast.models.passes import BLOCK_SCHEMA, DIRECT_TASKS, BlockStore
from shelfcast.models.wide_sums import CELLS_PER_CHUNK, CompensatedSums
from shelfcast.runtime import get_shared_dir

# Each integer is exactly representable as a float64, but summing them loses precision in float64 and overflows int64.
SUMMANDS = [2**62, 2**62, 2**62 + 1024, 3, 2**80, -(2**80), 2**53 - 1]


def make_blocks_df(spark, values: list[list[float]], num_partitions: int):
    return spark.createDataFrame(
        [(serialize_arrays(np.array(block, float)),) for block in values], BLOCK_SCHEMA
    ).repartition(num_partitions)


def test_compensated_sums_are_exact_in_any_order_after_merging_chunks():
    for terms in itertools.islice(itertools.permutations(SUMMANDS), 0, None, 97):
        partial_sums, total = [CompensatedSums(2), CompensatedSums(2)], CompensatedSums(
            2
        )
        for i, term in enumerate(terms):
            partial_sums[i % 2].add(np.array([term, -term], float))
        for chunk in (*partial_sums[0].parcels(), *partial_sums[1].parcels()):
            total.add_parcel(*chunk)
        assert [
            int(high) + int(low) for high, low in zip(total.leading, total.remainders)
        ] == [sum(SUMMANDS), -sum(SUMMANDS)]
        assert total.leading[0] == float(sum(SUMMANDS))


@pytest.mark.parametrize("tasks", [1, 5, DIRECT_TASKS + 4])
def test_partial_sums_beyond_64_bits_are_added_correctly(spark, tasks):
    def add_to_first_and_last(arrays, sums):
        sums[[0, -1]] += arrays[0]

    values = (
        [[term, term] for term in SUMMANDS * 6]
        + [[0, -(2**62)]] * 18
        + [[0, -(2**53)]] * 6
    )
    with BlockStore(make_blocks_df(spark, values, tasks)) as store:
        sums = store.add_up(add_to_first_and_last, CELLS_PER_CHUNK + 9, carry_every=1)
    assert (
        sums[0] == float(6 * sum(SUMMANDS)) > 2**66
        and sums[-1] == 6 * (1024 + 3 - 1)
        and not sums[1:-1].any()
    )


def test_rewrite_is_visible_to_next_pass_and_stale_blocks_are_deleted(spark):
    def accumulate_and_double(arrays, sums):
        sums += arrays[0]
        return [2 * arrays[0]]

    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    initial_paths = set(shared_dir.iterdir())
    with BlockStore(make_blocks_df(spark, [[1], [2], [4]], 2)) as store:
        assert [store.rewrite(accumulate_and_double, 1).item() for _ in range(3)] == [
            7,
            14,
            28,
        ]
        assert (
            store.add_up(accumulate_and_double, 1)
            == store.add_up(accumulate_and_double, 1)
            == 56
        )
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
