"""Read input tables by column name with their declared types.

Jobs specify their input with a `Source`: either a directory containing ``<table>.parquet``,
``<table>.csv`` or ``<table>/``, or a mapping from table name to a path or to
``table:<catalog name>``. Another job's output is read at its latest committed version.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.sources import files
from shelfcast.sources.export_files import read_export_files
from shelfcast.sources.purchase_fact import PurchaseFact
from shelfcast.sources.schemas import READABLE_TABLE_SCHEMAS, to_ddl

Source = str | os.PathLike | Mapping[str, str]

CATALOG_PREFIX = "table:"
CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")

# Quotes are escaped by doubling. An unquoted empty field is null and "" is an empty string, which Spark
# only distinguishes when nullValue is non-empty. Mismatched headers across files raise an error.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": "false",
}


def resolve_table_location(spark: SparkSession, data: Source, table: str) -> str:
    """Resolve ``table`` to a path or catalog reference in ``data``. Raises `InputError` if it is missing."""
    if not isinstance(data, Mapping):
        candidates = [
            f"{os.fspath(data)}/{table}{suffix}"
            for suffix in (".parquet", *CSV_SUFFIXES, "")
        ]
    elif table in data:
        candidates = [os.fspath(data[table])]
    else:
        raise InputError(f"Input {table} is missing: no path was given for it.")
    for location in candidates:
        if location.startswith(CATALOG_PREFIX):
            if spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX)):
                return location
        elif files.exists(spark, location):
            return files.get_latest_version_path(spark, location) or location
    raise InputError(
        f"Input {table} is missing: found nothing at {' or '.join(candidates)}."
    )


def read_table(
    spark: SparkSession, data: Source, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (default: all declared columns)."""
    return conform_to_schema(read_raw_table(spark, data, table), table, columns)


def read_raw_table(spark: SparkSession, data: Source, table: str) -> DataFrame:
    """Read an input table as stored, without applying its declared schema."""
    location = resolve_table_location(spark, data, table)
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if (
        table == "purchase_days"
        and (purchase_fact := PurchaseFact(spark, location)).table.batches()
    ):
        return purchase_fact.read()
    if not _is_csv(spark, location):
        return spark.read.parquet(location)
    return (
        read_export_files(spark, location)
        if table == "export_rows"
        else read_csv(spark, location)
    )


def read_stream(
    spark: SparkSession, data: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table's Parquet files as a stream, oldest first, with the declared schema."""
    location = resolve_table_location(spark, data, table)
    if location.startswith(CATALOG_PREFIX) or _is_csv(spark, location):
        raise InputError(
            f"Input {table} must be Parquet files to be read as a stream: {location}."
        )
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = location.rpartition("/")
        location = (
            f"{files.escape_glob(parent_dir or '.')}/{{{files.escape_glob(file_name)}}}"
        )
    reader = spark.readStream.schema(to_ddl(READABLE_TABLE_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row, loading every column as a string."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` by name and cast them to the table's declared types.

    Date columns are left unchanged, so the typed tables written by the ingestion jobs
    are valid input for all other jobs.
    """
    declared_types = READABLE_TABLE_SCHEMAS[table]
    actual_types = dict(df.dtypes)
    columns = columns or tuple(declared_types)
    missing_columns = [name for name in columns if name not in actual_types]
    if missing_columns:
        raise InputError(
            f"Input {table} lacks the columns {', '.join(missing_columns)}."
        )
    return df.selectExpr(
        *(
            (
                name
                if actual_types[name] in (declared_types[name], "date")
                else f"cast({name} as {declared_types[name]})"
            )
            for name in columns
        )
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return False
    return path.lower().endswith(CSV_SUFFIXES) or files.has_glob_match(
        spark, path, "*.csv*"
    )
