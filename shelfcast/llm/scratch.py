"""Materialize intermediate tables to shared storage and free their shuffle files once they are written."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from shelfcast.runtime import store

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to storage that survives executor loss, and let Spark clean up its shuffle files.

    Shuffle files otherwise remain until the next garbage collection and accumulate over a long job.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return store(frame)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
