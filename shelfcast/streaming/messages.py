"""Validation rules for ordering app messages, and the tables that store accepted and rejected messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, isnull, unix_date, when

from shelfcast.functions.dates import to_utc_epoch_day
from shelfcast.runtime import run_concurrently
from shelfcast.sources.schemas import LINE_FEED_SCHEMA, to_ddl
from shelfcast.sources.stored import BatchTable

# Allowed lateness: a message is accepted if it arrives at most this many days after its order date.
GRACE_DAYS = 2
DAYS_PER_PARTITION = 7

# Deduplication key: deliveries that match on these columns are the same message.
MESSAGE_COLUMNS = [name for name in LINE_FEED_SCHEMA if name != "received_at"]


def get_rejection_reason(grace_days: int = GRACE_DAYS) -> Column:
    """Return the rejection reason, or null if valid. The result depends only on the message, never on batching."""
    delay_days = to_utc_epoch_day("received_at") - unix_date("order_date")
    return (
        when(col("order_date").isNull(), "no_date")
        .when(col("item_name").isNull(), "no_item")
        .when(delay_days > grace_days, "late")
        .when(delay_days < 0, "dated_ahead")
    )


class MessageLog:
    """Stores accepted messages in ``kept``, partitioned by week, and rejected messages in ``aside``.

    ``folder`` must be accessible from every executor.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = GRACE_DAYS):
        self.spark = spark
        self.folder = folder
        self.grace_days = grace_days
        week = floor(unix_date("order_date") / DAYS_PER_PARTITION)
        self.kept = BatchTable(
            spark, f"{folder}/messages", to_ddl(LINE_FEED_SCHEMA), part=week
        )
        self.aside = BatchTable(
            spark,
            f"{folder}/set_aside",
            to_ddl(LINE_FEED_SCHEMA | {"reason": "string"}),
        )

    def file(self, classified_df: DataFrame, batch_id: int) -> DataFrame:
        """Split a batch by ``reason``, write both tables idempotently, and return the accepted messages."""
        run_concurrently(
            self.spark,
            lambda: self.aside.append(
                batch_id, classified_df.filter(isnotnull("reason"))
            ),
            lambda: self.kept.append(
                batch_id, classified_df.filter(isnull("reason")).drop("reason")
            ),
        )
        return self.kept.read_batches([batch_id])

    def set_aside(self) -> DataFrame:
        """Return the rejected messages, each with its ``reason``."""
        return self.aside.read()

    def ledger(self) -> DataFrame:
        """Count ``messages`` by outcome: 'counted', 'repeated' or a rejection reason. Counts sum to the feed total."""
        delivery_counts = self.kept.read().groupBy(*MESSAGE_COLUMNS).count()
        accepted_counts = delivery_counts.agg(
            count("*").alias("counted"), F.sum(col("count") - 1).alias("repeated")
        ).fillna(0)
        return accepted_counts.unpivot([], None, "outcome", "messages").union(
            self.set_aside().groupBy("reason").count()
        )
