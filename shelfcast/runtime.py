"""Utilities for Spark sessions, checkpointing and parallelism."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.errors import SparkConfigError
from shelfcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A job with many models has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state grows with the number of pairs, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a call site for every Column operation dominates the cost of building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{posixpath.normpath(urlparse(configured_dir).path)}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise SparkConfigError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling column pruning, predicate pushdown and size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTable:
    """A materialized DataFrame that owns its checkpoint and can delete it, for short-lived results in a loop."""

    def __init__(self, df: DataFrame):
        self.rows = materialize(df)
        checkpoint_rdd = self.rows._jdf.logicalPlan().rdd()
        self.tasks = checkpoint_rdd.getNumPartitions()
        self._folder = checkpoint_rdd.getCheckpointFile().get()

    def discard(self) -> None:
        """Delete the checkpoint files. ``rows`` cannot be read afterwards."""
        fs, checkpoint_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        fs.delete(checkpoint_path, True)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB unless explicitly set, as each task holds several batches off-heap."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str | Column, least_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a row-expanding or compute-heavy step.

    Adaptive query execution sizes partitions by input bytes, so it would coalesce a small table
    into a single partition even if it is about to grow a hundredfold.
    """
    return df.repartition(
        max(least_tasks, get_shuffle_partitions(df.sparkSession)), *keys
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
