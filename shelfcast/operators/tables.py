"""Helpers for creating, reshaping, unioning and joining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.runtime import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
LOOKUP_SALTS = 64


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the value once per row at this point in the query plan.

    The optimizer inlines a plain projection into later filters and lambdas, and collapses adjacent
    projections. It does neither across a generator, so a single-element explode acts as a barrier.
    """
    return df.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], name_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows with the column name in ``name_col`` and its ``value`` as a double."""
    value_cols = [col(column).cast("double").alias(column) for column in columns]
    return df.unpivot(list(id_cols), value_cols, name_col, "value")


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows of literals, such as model parameters, without starting Python workers."""
    arrays = (
        lit(list(values)).alias(name) for name, values in zip(columns, zip(*rows))
    )
    return spark.range(1, numPartitions=1).select(inline(arrays_zip(*arrays)))


def small_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Like `literal_table`, but use Arrow to support thousands of rows, such as a learning curve. NaN becomes null."""
    parsed_schema = StructType.fromDDL(schema)
    columns = [pa.array(values, from_pandas=True) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, parsed_schema.names), parsed_schema
    ).coalesce(1)


def name_table(spark: SparkSession, column: str, names: Sequence[str]) -> DataFrame:
    """Create one row per name, as the left side of a join for summaries that must include names with no data."""
    return literal_table(spark, [column], zip(names))


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key, joined to much larger tables with a strategy based on its estimated size."""

    table: DataFrame
    keys: Sequence[str]
    fits_in_memory: bool

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
    ) -> LookupTable:
        """Materialize ``df`` and estimate its size to decide whether it can be broadcast."""
        materialized_df = materialize(df)
        row_bytes = lit(16 * len(materialized_df.columns))
        for name, dtype in materialized_df.dtypes:
            if dtype == "string":
                row_bytes += coalesce(octet_length(name), lit(0))
            elif dtype.startswith("array"):
                row_bytes += 8 * coalesce(array_size(name), lit(0))
        estimated_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
        return cls(materialized_df, keys, estimated_bytes <= limit_bytes)

    def attach(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Left-join the lookup table onto ``df``.

        A small table is broadcast. A large one uses a sort-merge join, with the join key salted
        by a hash of ``salt_by`` so that a hot key is spread across tasks.
        """
        if self.fits_in_memory:
            return df.join(broadcast(self.table), list(self.keys), "left")
        salted_df = df.withColumn(
            "salt", pmod(xxhash64(*salt_by), lit(LOOKUP_SALTS)).cast("int")
        )
        replicated_lookup = self.table.withColumn(
            "salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*self.keys, "salt"], "left"
        ).drop("salt")
