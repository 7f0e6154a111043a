"""Storage for the purchase fact table, where each batch replaces entire date partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, unix_date

from shelfcast.operators.fact_changes import diff_facts, apply_changes
from shelfcast.sources.schemas import PURCHASE_DAYS_SCHEMA, to_ddl
from shelfcast.sources.stored import BatchTable


class PurchaseFact:
    """A `BatchTable` partitioned by epoch day. Each partition is read from the latest batch that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, to_ddl(PURCHASE_DAYS_SCHEMA), part=unix_date("order_date")
        )

    def read(
        self, days: Collection[int] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the given epoch days (default: all) as of ``batch_id`` (default: latest)."""
        return (
            self.table.as_of(batch_id).read_latest(days).filter(isnotnull("quantity"))
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply changes from `diff_facts` as ``batch_id``, rewriting only the affected date partitions."""
        updated_rows = apply_changes(self.read(self.table.parts_in(changes)), changes)
        # A row with a null quantity marks each partition as rewritten, even if all its rows were deleted.
        partition_markers = changes.select("order_date").distinct()
        self.table.append(
            batch_id,
            updated_rows.unionByName(partition_markers, allowMissingColumns=True),
        )

    def rewritten_since(self, batch_id: int) -> set[int]:
        """Return the epoch days whose partitions were rewritten after ``batch_id``."""
        return self.table.parts_in(self.table.read_after(batch_id))

    def changes_since(
        self, batch_id: int, days: Collection[int] | None = None
    ) -> DataFrame:
        """Diff the table as of ``batch_id`` against its current state, for ``days`` (default: all rewritten days)."""
        days = self.rewritten_since(batch_id) if days is None else days
        return diff_facts(self.read(days, batch_id), self.read(days))
