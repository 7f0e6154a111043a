"""Parquet tables written idempotently in numbered batches.

Each batch is written to its own directory and becomes visible only once it is committed with a
``_SUCCESS`` marker. Committed batches are immutable, so a job that fails at any point can safely
be rerun.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from shelfcast.operators.ranking import latest_rows
from shelfcast.sources import files


class BatchTable:
    """An append-only table. Batches may be partitioned by an integer expression, ``part``, such as a week number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self._through: int | None = None

    def as_of(self, batch_id: int | None) -> BatchTable:
        """Return a view for reading the table as of ``batch_id``, inclusive."""
        view = copy.copy(self)
        view._through = batch_id
        return view

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.matching(self.spark, self.path, "batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id
            for batch_id in batch_ids
            if self._through is None or batch_id <= self._through
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(
            self.spark, f"{self.path}/batch={batch_id}/{files.SUCCESS_MARKER}"
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as ``batch_id`` unless already committed. An earlier partial write is moved to ``_unfinished/``."""
        batch_path = f"{self.path}/batch={batch_id}"
        if self.has(batch_id):
            return
        if files.exists(self.spark, batch_path):
            files.move(
                self.spark,
                batch_path,
                f"{self.path}/_unfinished/{batch_id}-{uuid.uuid4().hex}",
            )
        if self.part is None:
            df.write.parquet(batch_path)
        else:
            df.withColumn("part", self.part).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(batch_path)
        files.write_success_marker(self.spark, batch_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_after(self, after_batch_id: int) -> DataFrame:
        """Read all committed batches with an ID greater than ``after_batch_id``."""
        return self.read_batches(
            [batch_id for batch_id in self.batches() if batch_id > after_batch_id]
        ).drop("batch")

    def read_batches(
        self, batch_ids: Sequence[int], partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given batches, optionally filtered by partition. Adds a ``batch`` column unless ``batch_ids`` is empty."""
        if not batch_ids:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._scan(batch_ids, partitions)
        return df if self.part is None else df.drop("part")

    def read_latest(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read each of the given partitions (default: all) from the latest committed batch that contains it."""
        if not (batch_ids := self.batches()):
            return self.read_batches([])
        df = self._scan(batch_ids, partitions)
        if not (latest_batches := _get_latest_batch_by_partition(df)):
            return self.read_batches([])
        latest_batch_map = create_map(
            *(
                lit(value).cast("long")
                for entry in latest_batches.items()
                for value in entry
            )
        )
        return df.filter(col("batch") == latest_batch_map[col("part")]).drop(
            "batch", "part"
        )

    def latest_of_parts(
        self, partitions: Collection[int] | None = None
    ) -> dict[int, int]:
        """Map each partition to the ID of the latest committed batch that contains it."""
        batch_ids = self.batches()
        return (
            _get_latest_batch_by_partition(self._scan(batch_ids, partitions))
            if batch_ids
            else {}
        )

    def parts_in(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values in ``df``. The result is bounded by the date range or bucket count."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def _scan(
        self, batch_ids: Sequence[int], partitions: Collection[int] | None
    ) -> DataFrame:
        schema = self.schema
        if self.part is not None:
            # An empty batch has no partition directories from which Spark could infer these columns.
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            schema = StructType(list(fields)).add("batch", "long").add("part", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )
        if isinstance(partitions, range) and partitions.step == 1:
            return df.filter(col("part").between(partitions.start, partitions.stop - 1))
        return (
            df if partitions is None else df.filter(col("part").isin(list(partitions)))
        )


def _get_latest_batch_by_partition(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("part").agg(F.max("batch")).collect())


class KeyedTable:
    """A merge-on-read table in which an upserted row replaces all earlier rows with the same key.

    An upsert writes only the changed rows, and reads merge them with the latest full snapshot.
    Every ``snapshot_every`` upserts, changes are compacted into a new snapshot to keep reads fast.
    Superseded rows are no longer read; deleting their files is left to the storage retention policy.

    With a ``part`` expression derived from the key, reads scan only the requested partitions, and a
    snapshot rewrites only those changed since the previous one. An ``ordered`` table instead sorts
    its snapshots by key, so that a filter on the key skips most files. Batch IDs increase from 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        part: Column | None = None,
        ordered: bool = False,
    ):
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema, part)
        self.changes = BatchTable(spark, f"{path}/changes", schema, part)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.ordered = ordered
        self._through: int | None = None

    def as_of(self, batch_id: int) -> KeyedTable:
        """Return a view for reading the table as of ``batch_id``, inclusive."""
        view = copy.copy(self)
        view.snapshots, view.changes = self.snapshots.as_of(
            batch_id
        ), self.changes.as_of(batch_id)
        view._through = batch_id
        return view

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        return max(self.snapshots.batches() + self.changes.batches(), default=None)

    def create(self, df: DataFrame, batch_id: int = 0) -> None:
        """Write the initial snapshot unless the table already exists. Duplicate keys are allowed."""
        if self.last_batch() is None:
            self._write_snapshot(batch_id, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a committed batch is idempotent."""
        self.changes.append(batch_id, df)
        _, pending_batch_ids = self._back_from(batch_id)
        if len(pending_batch_ids) >= self.snapshot_every:
            partitions = (
                None
                if self.changes.part is None
                else self.changes.parts_in(self.changes.read_batches(pending_batch_ids))
            )
            self._write_snapshot(batch_id, self.as_of(batch_id).read(partitions))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current state of the given partitions (default: all). Later writes do not affect the result."""
        snapshot_ids, pending_batch_ids = self._back_from(
            (self.last_batch() or 0) if self._through is None else self._through
        )
        is_partitioned = self.snapshots.part is not None
        snapshot = (
            self.snapshots.read_latest(partitions)
            if is_partitioned
            else self.snapshots.read_batches(snapshot_ids).drop("batch")
        )
        if not pending_batch_ids:
            return snapshot
        changes = self.changes.read_batches(pending_batch_ids, partitions)
        if len(pending_batch_ids) > 1:
            changes = latest_rows(changes, self.keys, ["batch"])
        changes = changes.drop("batch")
        return (
            changes.unionByName(snapshot.join(changes, self.keys, "left_anti"))
            if snapshot_ids
            else changes
        )

    def _write_snapshot(self, batch_id: int, df: DataFrame) -> None:
        self.snapshots.append(batch_id, df.orderBy(*self.keys) if self.ordered else df)

    def _back_from(self, batch_id: int) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and later changes up to ``batch_id``. Older batches are not checked."""
        snapshot_id = next(filter(self.snapshots.has, range(batch_id, -1, -1)), -1)
        return [snapshot_id] if snapshot_id >= 0 else [], list(
            filter(self.changes.has, range(snapshot_id + 1, batch_id + 1))
        )
