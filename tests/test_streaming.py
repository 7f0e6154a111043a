"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest

from shelfcast.plans.streams import jobs
from shelfcast.streaming.purchase_days import PurchaseDayPipeline
from tests.brute_force import read_output_csv
from tests.builders import make_arrow_table, make_edge_case_feed
from tests.comparison import assert_same_rows, run_sql_definition

NUM_FILES = 4

# Maps each job to its input table and the stored table whose write is followed by an injected failure.
STREAMS = {
    "stream_purchase_days": ("line_feed", "changes"),
    "stream_pair_features": ("line_feed", "pair_features"),
    "stream_customer_state": ("order_headers", "changes"),
}


def write_stream_files(
    input_dir,
    table: str,
    rows: list[dict],
    file_indices: Iterable[int],
    files: int = NUM_FILES,
) -> None:
    """Split ``rows`` into ``files`` Parquet files and write those in ``file_indices``, with mtimes in index order."""
    (input_dir / table).mkdir(exist_ok=True)
    for i in file_indices:
        path = input_dir / table / f"{i}.parquet"
        pq.write_table(
            make_arrow_table(
                table, rows[i * len(rows) // files : (i + 1) * len(rows) // files]
            ),
            path,
        )
        os.utime(path, (1_700_000_000 + i,) * 2)


@pytest.mark.parametrize("name", ["stream_purchase_days", "stream_pair_features"])
def test_message_counts_reconcile_when_file_arrives_out_of_order(
    spark, awkward, tmp_path, name
):
    rows = pq.read_table(awkward / "line_feed.parquet").to_pylist()
    for file_indices in ((0, 2, 3), (1,)):
        write_stream_files(tmp_path, "line_feed", rows, file_indices)
        result_df = getattr(jobs, name)(spark, tmp_path, tmp_path / "out")
    status_counts = dict(
        PurchaseDayPipeline(spark, str(tmp_path / "out")).ledger().collect()
    )
    assert sum(status_counts.values()) == len(rows) and status_counts["repeated"] > 0
    if name == "stream_purchase_days":
        assert_same_rows(result_df.toArrow(), run_sql_definition(awkward, name))
        assert status_counts["counted"] == result_df.toPandas().line_count.sum()
    else:
        assert status_counts["day_closed"] > 0


def test_purchase_days_reads_only_batches_with_relevant_messages(
    spark, awkward, tmp_path
):
    rows = pq.read_table(awkward / "line_feed.parquet").to_pylist()
    write_stream_files(tmp_path, "line_feed", rows, range(10), files=12)
    jobs.stream_purchase_days(spark, tmp_path, tmp_path / "out", files_per_batch=9)
    # Deliberately corrupt the messages of batch 0 so that any later batch that reads them fails.
    for path in tmp_path.glob("out/messages/batch=0/*/*.parquet"):
        path.write_text("cut off")
    write_stream_files(tmp_path, "line_feed", rows, (10, 11), files=12)
    result_df = jobs.stream_purchase_days(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        result_df.toArrow(), run_sql_definition(awkward, "stream_purchase_days")
    )


def test_late_and_invalid_messages_are_quarantined_by_utc_date(
    spark, awkward, tmp_path
):
    complete_messages = [
        message
        for message in make_edge_case_feed()
        if None not in (message["order_date"], message["item_name"])
    ]
    delays = [
        (message["received_at"].date() - message["order_date"]).days
        for message in complete_messages
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        jobs.stream_pair_features(spark, awkward, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    dropped_counts = dict(
        read_output_csv(tmp_path / "reports" / "dropped_messages").values
    )
    assert dropped_counts["late"] == sum(delay > 2 for delay in delays)
    assert dropped_counts["dated_ahead"] == sum(delay < 0 for delay in delays)
    valid_count = sum(0 <= delay <= 2 for delay in delays)
    assert (
        PurchaseDayPipeline(spark, str(tmp_path)).set_aside().count()
        == len(make_edge_case_feed()) - valid_count
    )
