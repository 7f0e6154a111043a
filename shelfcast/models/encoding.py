"""Encode DataFrame columns as model features, using statistics fitted on training rows only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from shelfcast.errors import InsufficientSamplesError
from shelfcast.functions.aggregates import has_multiple_values
from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.profiling import feature_summary
from shelfcast.operators.tables import LookupTable, literal_table
from shelfcast.runtime import run_concurrently, materialize
from shelfcast.terms import HORIZON_DAYS

DAYS_PER_WEEK = 7

# Lower bound on class frequency, so that weights stay positive and finite when a class is absent.
MIN_CLASS_RATE = 1e-6


@dataclass(frozen=True)
class Scaler:
    """Standardises features by their mean and population standard deviation, which is set to 1 for constant features."""

    statistics: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        stddev = when(has_multiple_values("value"), stddev_pop("value")).otherwise(1.0)
        return cls.from_table(
            feature_summary(
                df, features, [], mean=null_to_zero(avg("value")), deviation=stddev
            )
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Restore a scaler from the output of `to_table`."""
        return cls(
            {row.feature: (row.mean, row.deviation) for row in stats_df.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = ((name, *moments) for name, moments in self.statistics.items())
        return literal_table(spark, ["feature", "mean", "deviation"], rows)

    def columns(self) -> dict[str, Column]:
        """Return a z-score expression for each feature."""
        return {
            name: (col(name) - mean) / stddev
            for name, (mean, stddev) in sorted(self.statistics.items())
        }

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as the smoothed ratio of its mean label to the global mean, or 1 if it is unseen.

    This lets a tree distinguish any number of items using one numeric feature. To prevent target
    leakage, a row's encoding uses only training weeks whose labels were complete before its date.
    The encodings are kept in DataFrames because their cardinality grows with the product
    catalogue.
    """

    lookups: Sequence[LookupTable]
    last_training_day: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dates: DayRange,
        categorical_cols: Sequence[str],
        label_col: str,
        prior_rows: int = 100,
    ) -> TargetEncoder:
        """Fit on the training rows in ``dates``, smoothing toward the global mean with a weight of ``prior_rows``."""
        by_week = df.groupBy(*categorical_cols, _weeks_before(dates.last).alias("age"))
        category_stats_df = materialize(
            by_week.agg(F.sum(label_col).alias("total"), count("*").alias("size"))
        )
        weekly_totals = (
            category_stats_df.groupBy("age")
            .agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
            .collect()
        )

        def build_encoding(min_age: int) -> Column:
            eligible_weeks = [week for week in weekly_totals if week.age >= min_age]
            global_mean = math.fsum(week.total for week in eligible_weeks) / max(
                1, sum(week.size for week in eligible_weeks)
            )
            label_sum, row_count = (
                null_to_zero(F.sum(when(col("age") >= min_age, col(name))))
                for name in ("total", "size")
            )
            return (
                (label_sum / global_mean + prior_rows) / (row_count + prior_rows)
                if global_mean
                else lit(1.0)
            )

        encodings = array(
            *map(build_encoding, range(len(dates.days) // DAYS_PER_WEEK + 1))
        )
        tables = {
            name: category_stats_df.groupBy(name).agg(encodings.alias(f"{name}_codes"))
            for name in categorical_cols
        }
        lookup_builders = (
            partial(LookupTable.of, table, name) for name, table in tables.items()
        )
        return cls(run_concurrently(df.sparkSession, *lookup_builders), dates.last)

    def to_tables(self) -> dict[str, DataFrame]:
        """Return one DataFrame per categorical column, from which `from_tables` restores the encoder."""
        last_day = lit(self.last_training_day)
        return {
            lookup.keys[0]: lookup.table.withColumn("last_training_day", last_day)
            for lookup in self.lookups
        }

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> TargetEncoder:
        lookups = [
            LookupTable.of(table.drop("last_training_day"), name)
            for name, table in tables.items()
        ]
        return cls(lookups, next(iter(tables.values())).first().last_training_day)

    def attach(self, df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        """Join the encoding arrays that `columns` needs onto ``df``, whose rows are identified by ``row_keys``."""
        for lookup in self.lookups:
            df = lookup.attach(df, salt_by=row_keys)
        return df

    def columns(self) -> dict[str, Column]:
        """Return each categorical column's encoding as of the row's ``as_of_date``, keyed by column name."""
        min_age = greatest(
            _weeks_before(self.last_training_day)
            + 1
            + math.ceil(HORIZON_DAYS / DAYS_PER_WEEK),
            lit(0),
        )
        names = (name for lookup in self.lookups for name in lookup.keys)
        return {
            name: coalesce(get(f"{name}_codes", min_age), lit(1.0)) for name in names
        }


def _weeks_before(day: int) -> Column:
    return floor((day - unix_date("as_of_date")) / DAYS_PER_WEEK).cast("int")


def require_both_classes(split_name: str, class_counts: Sequence[float]) -> None:
    """Raise `InsufficientSamplesError` unless the split's ``class_counts`` for labels 0 and 1 are both nonzero."""
    if not all(class_counts):
        num_negative, num_positive = map(int, class_counts)
        raise InsufficientSamplesError(
            f"The {split_name} rows hold {num_positive} order days and {num_negative} idle ones, but both are needed."
        )


def balanced_weight(label: Column, positive_rate: float) -> Column:
    """Return sample weights that balance the two classes: total rows / (2 * rows in the class)."""
    return try_divide(
        lit(0.5), when(label == 1, positive_rate).otherwise(1 - positive_rate)
    )


def positive_weight(label: Column, weight: float) -> Column:
    """Return sample weights of ``weight`` for positives and 1 for all other rows."""
    return when(label == 1, float(weight)).otherwise(1.0)


def negative_to_positive_ratio(positive_rate: float) -> float:
    """Return the number of negatives per positive."""
    return max(1 - positive_rate, MIN_CLASS_RATE) / max(positive_rate, MIN_CLASS_RATE)
