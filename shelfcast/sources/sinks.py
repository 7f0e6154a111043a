"""Write a job's tables, CSV files and reports to a single output directory."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.errors import InputError
from shelfcast.functions.dates import epoch_day_to_iso
from shelfcast.runtime import run_concurrently, new_scratch_path
from shelfcast.sources import files
from shelfcast.terms import HORIZON_DAYS

log = logging.getLogger(__name__)

REPORTS_DIR = "reports"

# By default Spark trims whitespace and escapes with backslashes; item names must be preserved exactly.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class JobOutput:
    """A job's output directory, by default a new one under the shared checkpoint directory.

    Each output is a subdirectory named by the job, and each run adds a numbered version to it.
    The current version is the highest with a ``_SUCCESS`` marker, which is written last.
    A rerun therefore replaces an output atomically without moving or copying files, and earlier
    versions remain available. For sorted outputs, part file names follow the sort order.
    """

    def __init__(
        self, spark: SparkSession, job: str, output_dir: str | os.PathLike | None = None
    ):
        self.spark = spark
        self.folder = (
            os.fspath(output_dir) if output_dir else new_scratch_path(spark, job)
        )
        log.info("%s delivers to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the base path of the named output."""
        return f"{self.folder}/{name}"

    def current(self, name: str) -> str | None:
        """Return the path of the output's latest committed version, or None if there is none."""
        return files.get_latest_version_path(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self._deliver(name, df.write.parquet)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the latest committed version written by `table`. Raises `InputError` if there is none."""
        if not (version_path := self.current(name)):
            raise InputError(f"{self.path(name)} has no complete version.")
        return self.spark.read.parquet(version_path)

    def tables(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Write several related Parquet tables and commit them atomically as one output version."""

        def write_all(version_path: str) -> None:
            writes = (
                partial(df.write.parquet, f"{version_path}/{table}")
                for table, df in tables.items()
            )
            run_concurrently(self.spark, *writes)

        self._deliver(name, write_all)

    def read_tables(self, name: str, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read the latest committed version written by `tables`."""
        version_path = self.current(name)
        return {
            table: self.spark.read.parquet(f"{version_path}/{table}")
            for table in tables
        }

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV with a header row."""
        self._deliver(name, df.write.options(**CSV_WRITE_OPTIONS).csv)

    def report(self, **reports: DataFrame) -> None:
        """Write the reports concurrently as CSV under ``reports/``."""
        writes = (
            partial(self.csv, f"{REPORTS_DIR}/{name}", df)
            for name, df in reports.items()
        )
        run_concurrently(self.spark, *writes)

    def forecast_csv(self, name: str, df: DataFrame, as_of_day: int) -> None:
        """Write a forecast as CSV, renaming ``predicted_quantity`` to include the forecast date range."""
        period = f"{epoch_day_to_iso(as_of_day + 1)}_to_{epoch_day_to_iso(as_of_day + HORIZON_DAYS)}"
        self.csv(
            name, df.withColumnRenamed("predicted_quantity", f"predicted_qty_{period}")
        )

    def calendar_csv(self, name: str, profiles: DataFrame, as_of_day: int) -> None:
        """Write each customer's ``predicted_days`` as one flag column per ISO date."""
        flag_columns = (
            col("predicted_days")[offset].alias(
                epoch_day_to_iso(as_of_day + 1 + offset)
            )
            for offset in range(HORIZON_DAYS)
        )
        self.csv(name, profiles.select("customer_id", *flag_columns))

    def _deliver(self, name: str, write_fn: Callable[[str], None]) -> str:
        version_path = files.get_next_version_path(self.spark, self.path(name))
        write_fn(version_path)
        files.write_success_marker(self.spark, version_path)
        return version_path
