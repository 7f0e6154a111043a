"""Aggregation passes for iterative training: each task computes partial sums over its blocks, and Spark merges them."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.functions.arrow import (
    serialize_arrays,
    register_pickle_by_value,
    deserialize_arrays,
)
from shelfcast.models.wide_sums import (
    CELLS_PER_CHUNK,
    CompensatedSums,
    iter_sparse_chunks,
)
from shelfcast.runtime import ScratchTable, limit_arrow_batch_size

# Partial sums from up to DIRECT_TASKS tasks are collected directly. Beyond that, they are tree-aggregated first.
DIRECT_TASKS, FAN_IN = 16, 128
# Tree aggregation is also used for fewer tasks if their partial sums total more than this many values.
MAX_DIRECT_SUM_CELLS = 1 << 23
# A task accumulates this many blocks in plain float64 before flushing into its compensated sums.
BLOCKS_PER_CARRY = 64
# A grouped pass buffers blocks until it reaches either this block count or this size in bytes.
BLOCKS_PER_GROUP, GROUP_BYTES = 32, 48 << 20

BLOCK_SCHEMA = "block binary"
PASS_OUTPUT_SCHEMA = f"{BLOCK_SCHEMA}, first_cell long, parcel binary"

# Adds a block's statistics to the sums in place. In a rewrite pass, it also returns the block's new arrays.
BlockVisitor = Callable[[list[np.ndarray], np.ndarray], Sequence[np.ndarray] | None]
# Like BlockVisitor, but processes several blocks per call.
BlockGroupVisitor = Callable[
    [list[list[np.ndarray]], np.ndarray], Iterable[Sequence[np.ndarray] | None]
]

register_pickle_by_value(__name__)


def serialize_block(*arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into a single row of a `BlockStore` table."""
    return pa.record_batch({"block": [serialize_arrays(*arrays)]})


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the arrays of each row written by `serialize_block`."""
    return (
        deserialize_arrays(block.as_buffer())
        for batch in batches
        for block in batch["block"]
    )


class BlockStore:
    """A context manager that materializes blocks of arrays in a scratch table read by every pass.

    Nothing is cached, so losing an executor only loses its running tasks.
    """

    def __init__(self, blocks: DataFrame):
        limit_arrow_batch_size(blocks.sparkSession)
        self._table = ScratchTable(blocks)

    def __enter__(self) -> BlockStore:
        return self

    def __exit__(self, *_) -> None:
        self._table.discard()

    @property
    def blocks(self) -> DataFrame:
        return self._table.rows.filter("block IS NOT NULL")

    def first(self) -> list[np.ndarray] | None:
        """Return the arrays of one block, or None if the store is empty."""
        row = self.blocks.first()
        return row and deserialize_arrays(row.block)

    def add_up(
        self, visit: BlockVisitor, size: int, carry_every: int = BLOCKS_PER_CARRY
    ) -> np.ndarray:
        """Apply ``visit`` to every block and return the ``size`` aggregated sums.

        Integers are summed exactly and rounded once, provided the sums over ``carry_every`` blocks stay below 2^53.
        """
        return self._pass(_as_group_visitor(visit), size, 1, carry_every, rewrite=False)

    def rewrite(self, visit: BlockVisitor, size: int) -> np.ndarray:
        """Like `add_up`, but replace each block with what ``visit`` returns. Old blocks are dropped after the write."""
        return self._pass(
            _as_group_visitor(visit), size, 1, BLOCKS_PER_CARRY, rewrite=True
        )

    def in_groups(
        self, visit: BlockGroupVisitor, size: int, rewrite: bool
    ) -> np.ndarray:
        """Run `add_up` or `rewrite` on groups of blocks, for work that is cheaper per row in larger batches."""
        return self._pass(
            visit, size, BLOCKS_PER_GROUP, BLOCKS_PER_CARRY // BLOCKS_PER_GROUP, rewrite
        )

    def _pass(
        self,
        visit: BlockGroupVisitor,
        size: int,
        group_size: int,
        carry_every: int,
        rewrite: bool,
    ) -> np.ndarray:
        output_df = self._visited(visit, size, group_size, carry_every, rewrite)
        if not rewrite:
            return _total(output_df, self._table.tasks, size)
        previous_table, self._table = self._table, ScratchTable(output_df)
        previous_table.discard()
        return _total(
            self._table.rows.filter("parcel IS NOT NULL"), previous_table.tasks, size
        )

    def _visited(
        self,
        visit: BlockGroupVisitor,
        size: int,
        group_size: int,
        carry_every: int,
        rewrite: bool,
    ) -> DataFrame:
        def process_partition(batches):
            # Workers run GC after every task. Freeze imported objects, as scanning them costs more than a small pass.
            if not gc.get_freeze_count():
                gc.freeze()
            sums, compensated_sums = np.zeros(size), None
            for group_number, group in enumerate(
                _group_blocks(deserialize_blocks(batches), group_size), start=1
            ):
                updated_blocks = visit(group, sums)
                if rewrite:
                    yield from (
                        _make_output_row(serialize_arrays(*arrays), None, None)
                        for arrays in updated_blocks
                    )
                # Release this group now, or it would stay in memory while the next one is read.
                group.clear()
                del updated_blocks
                if group_number % carry_every == 0:
                    compensated_sums = compensated_sums or CompensatedSums(size)
                    compensated_sums.add(sums)
                    sums[:] = 0
            for chunk in (
                *iter_sparse_chunks(sums),
                *(compensated_sums.parcels() if compensated_sums else ()),
            ):
                yield _make_output_row(None, *chunk)

        return self.blocks.mapInArrow(process_partition, PASS_OUTPUT_SCHEMA)


def _as_group_visitor(visit: BlockVisitor) -> BlockGroupVisitor:
    return lambda group, sums: [visit(arrays, sums) for arrays in group]


def _group_blocks(
    blocks: Iterator[list[np.ndarray]], size: int
) -> Iterator[list[list[np.ndarray]]]:
    group, buffered_bytes = [], 0
    for arrays in blocks:
        group.append(arrays)
        buffered_bytes += sum(array.nbytes for array in arrays)
        if len(group) == size or buffered_bytes >= GROUP_BYTES:
            yield group
            group, buffered_bytes = [], 0
    if group:
        yield group


def _make_output_row(
    block: bytes | None, first_cell: int | None, parcel: bytes | None
) -> pa.RecordBatch:
    schema = pa.schema(
        {"block": pa.binary(), "first_cell": pa.int64(), "parcel": pa.binary()}
    )
    return pa.record_batch([[block], [first_cell], [parcel]], schema=schema)


def _merge_partial_sums(
    batches: Iterable[pa.RecordBatch], size: int
) -> CompensatedSums:
    total = CompensatedSums(size)
    for batch in batches:
        for offset, chunk in zip(batch["first_cell"], batch["parcel"]):
            total.add_parcel(offset.as_py(), chunk.as_buffer())
    return total


def _total(output: DataFrame, num_tasks: int, size: int) -> np.ndarray:
    def merge_partition(batches):
        return (
            _make_output_row(None, *chunk)
            for chunk in _merge_partial_sums(batches, size).parcels()
        )

    while num_tasks > DIRECT_TASKS or (
        num_tasks > 1 and num_tasks * size > MAX_DIRECT_SUM_CELLS
    ):
        num_tasks = math.ceil(num_tasks / FAN_IN)
        salt = pmod(xxhash64("parcel"), lit(num_tasks))
        num_partitions = num_tasks * math.ceil(size / CELLS_PER_CHUNK)
        output = output.repartition(num_partitions, "first_cell", salt).mapInArrow(
            merge_partition, PASS_OUTPUT_SCHEMA
        )
    return _merge_partial_sums(output.toArrow().to_batches(), size).leading
