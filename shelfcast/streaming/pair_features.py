"""Streaming pipeline that appends daily pair features once per day, as the order line feed finalizes that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_millis,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfcast.runtime import run_concurrently
from shelfcast.sources.stored import BatchTable
from shelfcast.streaming.messages import (
    GRACE_DAYS,
    MESSAGE_COLUMNS,
    MessageLog,
    get_rejection_reason,
)
from shelfcast.streaming.pair_state import (
    FINALIZED_ROWS_SCHEMA,
    MILLIS_PER_DAY,
    SHARD_STATE_SCHEMA,
    group_by_state_key,
    close_days,
    build_pair_features,
    preaggregate_by_shard,
)
from shelfcast.streaming.queries import with_materialized_batch, start_foreach_batch

NUM_ITEM_SHARDS = 4
NUM_CUSTOMER_BUCKETS = 512


class PairFeaturePipeline(MessageLog):
    """Appends each as-of date to ``features`` once all earlier days are past their grace period.

    Spark's state store holds the individual messages of open days, for deduplication, and each
    customer's item state. Items are hashed into ``lanes`` shards to spread a high-volume customer over
    several keys. Customers are hashed into ``customer_groups`` buckets, and a task holds one key's
    state at a time. The watermark marks the first open day. When it advances, an event-time timeout
    fires for every shard, so inactive pairs also emit rows. The only data read from earlier batches is
    the progress row that records that day, however long the stream has run. The shard and bucket
    counts must not change for a given folder.

    Emitted rows are never updated, so a file that arrives after its days are finalized is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_days: int = GRACE_DAYS,
        lanes: int = NUM_ITEM_SHARDS,
        customer_groups: int = NUM_CUSTOMER_BUCKETS,
    ):
        super().__init__(spark, folder, grace_days)
        self.lanes = lanes
        self.customer_groups = customer_groups
        self.progress = BatchTable(spark, f"{folder}/progress", "first_open_day int")
        schema = build_pair_features(
            spark.createDataFrame([], FINALIZED_ROWS_SCHEMA)
        ).schema
        self.features = BatchTable(spark, f"{folder}/pair_features", schema)

    def start(self, feed_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        classified_df = feed_df.withColumn(
            "reason", get_rejection_reason(self.grace_days)
        )
        # Use noon as the event time so that the watermark falls on midnight and never equals an event time.
        day = unix_date("order_date")
        event_time = timestamp_millis(
            day.cast("long") * MILLIS_PER_DAY + MILLIS_PER_DAY // 2
        )
        # Add zero to normalize -0.0, which the state store would treat as distinct from 0.0.
        events_df = classified_df.where(isnull("reason")).withColumns(
            {"noon": event_time, "quantity": col("quantity") + 0.0}
        )
        deduped_df = events_df.withWatermark(
            "noon", f"{24 * self.grace_days + 12} hours"
        ).dropDuplicates([*MESSAGE_COLUMNS, "noon"])
        shards = group_by_state_key(
            preaggregate_by_shard(deduped_df.withColumn("day", day), self.lanes),
            self.customer_groups,
        )
        timeout = GroupStateTimeout.EventTimeTimeout
        finalized_df = shards.applyInPandasWithState(
            close_days, FINALIZED_ROWS_SCHEMA, SHARD_STATE_SCHEMA, "append", timeout
        )
        # Also send the messages directly to the sink, since the stateful operators silently drop late rows.
        combined_df = classified_df.unionByName(finalized_df, allowMissingColumns=True)
        return start_foreach_batch(
            combined_df,
            with_materialized_batch(self.apply_batch),
            f"{self.folder}/checkpoints/pair_features",
            **trigger,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of messages and finalized features. Completed writes are skipped on replay."""
        first_open_day = (
            self.progress.read_batches([batch_id - 1]).first().first_open_day
            if batch_id
            else 0
        )
        day = unix_date("order_date")

        def write_messages_and_progress() -> None:
            reason = coalesce("reason", when(day < first_open_day, "day_closed"))
            accepted_df = self.file(
                batch_df.where(isnull("closing"))
                .drop("closing")
                .withColumn("reason", reason),
                batch_id,
            )
            new_first_open_day = greatest(
                F.max(day) - self.grace_days, lit(first_open_day)
            )
            self.progress.append(
                batch_id, accepted_df.agg(new_first_open_day.alias("first_open_day"))
            )

        features_df = build_pair_features(batch_df.where(isnotnull("closing")))
        run_concurrently(
            self.spark,
            write_messages_and_progress,
            lambda: self.features.append(batch_id, features_df),
        )
