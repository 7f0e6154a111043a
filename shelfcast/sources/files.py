"""Path utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Written last to mark a directory as committed.
SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version-"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves to the same location in every process."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or []


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` file to mark ``folder`` as committed."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version under ``folder``, or None if there is none."""
    markers = matching(spark, folder, f"{VERSION_PREFIX}*/{SUCCESS_MARKER}")
    return max(markers).removesuffix(f"/{SUCCESS_MARKER}") if markers else None


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version path under ``folder``, numbered after all existing versions, committed or not."""
    versions = (
        int(path.rpartition(VERSION_PREFIX)[2])
        for path in matching(spark, folder, f"{VERSION_PREFIX}{'[0-9]' * 8}")
    )
    return f"{folder}/{VERSION_PREFIX}{max(versions, default=0) + 1:08d}"


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {to}.")
