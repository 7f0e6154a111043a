"""Running totals, ranking and top-N selection without sorting an entire group in one task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    max_by,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfcast.runtime import materialize
from shelfcast.terms import SEED

Ordering = Sequence[str | Column]

LARGE_SAMPLE_SIZE = 100


def with_running_totals(
    df: DataFrame, order_by: Ordering, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total ``<measure>_so_far`` and the group total ``<measure>_overall``.

    A window partitioned by group would process each group in one task. Instead, the rows are
    range-partitioned, and each partition's running total is offset by the totals of the preceding
    partitions. Only those totals, one row per partition and group, go through a single task. Range
    boundaries are sampled, so the partitioned data is materialized to keep both passes consistent.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"range_id": spark_partition_id(), "range_group": struct(lit(0), *by)}
        )
    )
    range_keys = ["range_id", "range_group"]
    group_window = Window.partitionBy("range_group").orderBy("range_id")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *range_keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(local_window)
        for name in measures
    }
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumns(running_totals)
        .drop(*range_keys)
    )


def with_row_number(
    df: DataFrame, order_by: Ordering, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    numbered_df = with_running_totals(
        df.withColumn(output_col, lit(1)), order_by, [output_col], by
    )
    return numbered_df.select(
        *df.columns, col(f"{output_col}_so_far").alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, order_by: Ordering, n: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Each task shuffles only its local top ``n``."""
    candidates_df = df if by else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def flag_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the top ``n`` rows and false for the rest."""
    top_df = df.orderBy(*order_by).limit(n).select(*keys, lit(True).alias(flag_col))
    return df.join(top_df, list(keys), "left").fillna({flag_col: False})


def rows_with_max_value(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows where ``value_col`` equals its maximum."""
    return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key according to ``order_by``, using map-side aggregation."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*non_key_cols), struct(*order_by)).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def uniform_from_keys(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash a row's keys and the seed to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic regardless of row order and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement by taking the lowest `uniform_from_keys` values."""
    candidates_df = df.withColumn("draw", uniform_from_keys(keys, seed))
    if n > LARGE_SAMPLE_SIZE:
        # Prefilter with a cutoff from a log2 histogram; otherwise every task would emit its own lowest n rows.
        log2_bucket = ceil(log2(greatest("draw", lit(2.0**-53))))
        bucket_counts = sorted(candidates_df.groupBy(log2_bucket).count().collect())
        cumulative_counts = itertools.accumulate(count for _, count in bucket_counts)
        cutoff = next(
            (
                bucket
                for (bucket, _), total in zip(bucket_counts, cumulative_counts)
                if total >= n
            ),
            0,
        )
        candidates_df = candidates_df.filter(log2_bucket <= cutoff)
    return candidates_df.orderBy("draw", *keys).limit(n).drop("draw")
