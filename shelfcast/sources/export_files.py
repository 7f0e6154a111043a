"""Read a directory of raw CSV exports as the ``export_rows`` table.

Files are named ``orders-<id>.csv`` or ``lines-<id>.csv``, and a higher id means a newer file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
)

from shelfcast.errors import InputError
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources import files

FILE_GLOB = "{orders,lines}-[0-9]*.csv*"
FILE_NAME_PATTERN = r"^(orders|lines)-([0-9]+)"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all export lines with per-file line numbers. Large files are split across tasks."""
    if not files.has_glob_match(spark, export_dir, FILE_GLOB):
        raise InputError(
            f"Input export_rows is missing: no orders-<id>.csv or lines-<id>.csv in {export_dir}."
        )
    file_name = col("_metadata.file_name")
    lines = spark.read.text(export_dir, pathGlobFilter=FILE_GLOB).select(
        regexp_extract(file_name, FILE_NAME_PATTERN, 2).cast("bigint").alias("file_id"),
        regexp_extract(file_name, FILE_NAME_PATTERN, 1).alias("file_kind"),
        ltrim("value", lit(BYTE_ORDER_MARK)).alias("line_text"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_block"),
    )
    numbered_lines = with_row_number(
        lines, ["block", "order_in_block"], "line_no", by=["file_id", "file_kind"]
    )
    return numbered_lines.drop("block", "order_in_block")
