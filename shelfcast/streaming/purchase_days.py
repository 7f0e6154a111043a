"""The daily purchase fact table, updated incrementally from the ordering app's order line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, struct
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numbers import null_to_zero
from shelfcast.sources.schemas import to_ddl
from shelfcast.sources.stored import KeyedTable
from shelfcast.streaming.messages import (
    GRACE_DAYS,
    MESSAGE_COLUMNS,
    MessageLog,
    get_rejection_reason,
)
from shelfcast.streaming.queries import start_foreach_batch
from shelfcast.terms import PAIR_DAY_KEY

PURCHASE_DAY_SCHEMA = {
    "customer_id": "bigint",
    "item_name": "string",
    "order_date": "date",
    "quantity": "double",
    "line_count": "bigint",
    "warehouse_id": "bigint",
    "batches": "array<bigint>",
}


def aggregate_purchase_days(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and total them by purchase day, recording the ``batches`` in which they first arrived."""
    deduped_df = messages_df.groupBy(*MESSAGE_COLUMNS).agg(
        F.min("batch").alias("batch")
    )
    return deduped_df.groupBy(*PAIR_DAY_KEY).agg(
        F.sum(null_to_zero("quantity")).alias("quantity"),
        count("*").alias("line_count"),
        F.max(struct("order_id", "warehouse_id"))["warehouse_id"].alias("warehouse_id"),
        collect_set("batch").alias("batches"),
    )


class PurchaseDayPipeline(MessageLog):
    """Upserts changed purchase days into ``purchases``.

    A watermark would silently drop a file that arrives out of order, so messages are stored in a
    table instead of in streaming state. Each batch recomputes the purchase days it affects, and reads
    only the earlier batches that those days reference.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = GRACE_DAYS):
        super().__init__(spark, folder, grace_days)
        self.purchases = KeyedTable(
            spark,
            f"{folder}/purchase_days",
            to_ddl(PURCHASE_DAY_SCHEMA),
            PAIR_DAY_KEY,
            part=self.kept.part,
        )

    def start(self, feed_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return start_foreach_batch(
            feed_df,
            self.apply_batch,
            f"{self.folder}/checkpoints/purchase_days",
            **trigger,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Completed steps are skipped on replay."""
        accepted_df = self.file(
            batch_df.withColumn("reason", get_rejection_reason(self.grace_days)),
            batch_id,
        )
        if batch_id:
            weeks = self.kept.parts_in(accepted_df)
            affected_df = (
                self.purchases.as_of(batch_id - 1)
                .read(weeks)
                .join(accepted_df, list(PAIR_DAY_KEY), "left_semi")
            )
            if prior_batch_ids := [
                prior_id
                for (prior_id,) in affected_df.select(explode("batches"))
                .distinct()
                .collect()
            ]:
                accepted_df = accepted_df.unionByName(
                    self.kept.read_batches(prior_batch_ids, weeks).join(
                        accepted_df, list(PAIR_DAY_KEY), "left_semi"
                    )
                )
        self.purchases.upsert(batch_id, aggregate_purchase_days(accepted_df))

    def purchase_days(self) -> DataFrame:
        """Return the fact table without the ``batches`` lineage column."""
        return self.purchases.read().drop("batches")
