"""Helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.runtime import ScratchTable


def start_foreach_batch(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    **trigger: bool | str,
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query. After a restart, ``apply_batch`` may receive the last batch again."""
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def with_materialized_batch(
    apply_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``apply_batch`` so that it receives a materialized copy of each micro-batch.

    Evaluating a stateful stream's batch is what updates its state. That must happen exactly once,
    even on a replay in which every write is skipped.
    """

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        scratch_table = ScratchTable(batch_df)
        try:
            apply_batch(scratch_table.rows, batch_id)
        finally:
            scratch_table.discard()

    return materialize_and_apply


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
