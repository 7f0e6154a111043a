"""Streaming jobs that process all available input files and return the stored result.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.readers import Source, read_stream
from shelfcast.sources.sinks import JobOutput
from shelfcast.streaming.customer_state import CustomerStatePipeline
from shelfcast.streaming.pair_features import (
    NUM_CUSTOMER_BUCKETS,
    NUM_ITEM_SHARDS,
    PairFeaturePipeline,
)
from shelfcast.streaming.purchase_days import PurchaseDayPipeline
from shelfcast.streaming.queries import await_termination


def stream_purchase_days(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily purchase fact table from a feed with late and duplicate messages.

    Files may arrive in any order.
    """
    feed = read_stream(spark, data, "line_feed", files_per_batch)
    pipeline = PurchaseDayPipeline(
        spark, JobOutput(spark, "stream_purchase_days", output_dir).folder
    )
    await_termination(pipeline.start(feed, availableNow=True))
    return pipeline.purchase_days()


def stream_pair_features(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    lanes: int = NUM_ITEM_SHARDS,
    customer_groups: int = NUM_CUSTOMER_BUCKETS,
) -> DataFrame:
    """Emit daily customer-item features from a feed of order lines as each day is finalized.

    ``lanes`` is the number of state shards for each customer's items. ``customer_groups`` is the
    number of customer buckets; aim for fewer than a few thousand customers per bucket. Reports how
    many messages were dropped as late or invalid.
    """
    feed = read_stream(spark, data, "line_feed", files_per_batch)
    output = JobOutput(spark, "stream_pair_features", output_dir)
    pipeline = PairFeaturePipeline(
        spark, output.folder, lanes=lanes, customer_groups=customer_groups
    )
    await_termination(pipeline.start(feed, availableNow=True))
    output.report(dropped_messages=pipeline.set_aside().groupBy("reason").count())
    return pipeline.features.read()


def stream_customer_state(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's order statistics from a stream of orders, including backdated ones."""
    orders = read_stream(spark, data, "order_headers", files_per_batch)
    pipeline = CustomerStatePipeline(
        spark, JobOutput(spark, "stream_customer_state", output_dir).folder
    )
    await_termination(pipeline.start(orders, availableNow=True))
    return pipeline.habits()
