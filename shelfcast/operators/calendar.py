"""Date ranges, and helpers that densify sparse data into gap-free daily rows and arrays."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.runtime import spread
from shelfcast.terms import HORIZON_DAYS


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of epoch days from ``first`` to ``last``; empty if ``last < first``."""

    first: int
    last: int

    @classmethod
    def of(cls, rows: DataFrame, date_col: str = "order_date") -> DayRange:
        """Return the range from the earliest to the latest date in ``rows``."""
        first, last = rows.agg(
            unix_date(F.min(date_col)), unix_date(F.max(date_col))
        ).first()
        return cls.over(() if first is None else (first, last))

    @classmethod
    def over(cls, days: Sequence[int]) -> DayRange:
        """Return the range covering ``days``, which must be epoch days in ascending order."""
        return cls(days[0], days[-1]) if days else cls(1, 0)

    @property
    def days(self) -> range:
        return range(self.first, self.last + 1)

    def labelled(self, horizon: int = HORIZON_DAYS) -> DayRange:
        """Return the days whose full label horizon falls within this range."""
        return DayRange(self.first, self.last - horizon)

    def extended(self, days: int) -> DayRange:
        """Return this range with its end extended by ``days`` days."""
        return DayRange(self.first, self.last + days)

    def tail(self, days: int = 1) -> DayRange:
        """Return the last ``days`` days of this range."""
        return DayRange(max(self.first, self.last - days + 1), self.last)

    def after_earliest(self, rows: DataFrame, epoch_day: Column) -> DayRange:
        """Return the part of this range after the minimum ``epoch_day`` in ``rows``; empty if there is none."""
        earliest = rows.agg(F.min(epoch_day)).first()[0]
        return (
            DayRange.over([])
            if earliest is None
            else DayRange(max(self.first, earliest + 1), self.last)
        )

    def union(self, later: DayRange) -> DayRange:
        """Return the range covering this one and a later one, including any gap between them."""
        return DayRange.over(
            [*self.days[:1], *self.days[-1:], *later.days[:1], *later.days[-1:]]
        )

    def holds(self, date_col: str) -> Column:
        """Return a predicate that is true where ``date_col`` falls within this range."""
        return col(date_col).between(
            epoch_day_to_date(self.first), epoch_day_to_date(self.last)
        )

    def rows_of(self, panel: DataFrame) -> DataFrame:
        """Filter to the rows whose ``as_of_date`` falls within this range."""
        return panel.filter(self.holds("as_of_date"))


def distinct_days(rows: DataFrame, date_col: str = "as_of_date") -> list[int]:
    """Collect the distinct epoch days in ``rows``, ascending. The result size is bounded by the date range."""
    return sorted(
        row[0] for row in rows.select(unix_date(date_col)).distinct().collect()
    )


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a per-key window ordered by date. For daily rows, partition size is bounded by the date range."""
    return Window.partitionBy(*keys).orderBy("order_date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a per-key window over all rows up to and including the current one."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def filter_lookback(rows: DataFrame, days: int) -> DataFrame:
    """Keep the rows dated at most ``days`` days before the latest ``order_date``."""
    return rows.filter(DayRange.of(rows).tail(days + 1).holds("order_date"))


def densify(
    daily_df: DataFrame,
    keys: Sequence[str],
    first: int | None = None,
    last: int | None = None,
    fill: float | None = 0,
    min_tasks: int = 1,
) -> DataFrame:
    """Add a row of ``fill`` values for each missing day from ``first`` to ``last`` (default: each key's date range).

    ``daily_df`` must have one row per key and ``order_date``, all within those bounds. Each row is exploded
    over the gap up to the next one, which avoids a calendar join and shuffles only the sparse rows.
    """
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "order_date")
    ]
    row_day = unix_date("order_date")
    is_first_row = lag(row_day).over(date_ordered_window(*keys)).isNull()
    start = row_day if first is None else when(is_first_row, first).otherwise(row_day)
    stop = coalesce(
        lead(row_day).over(date_ordered_window(*keys)) - 1,
        row_day if last is None else lit(last),
    )
    intervals_df = spread(daily_df, *keys, least_tasks=min_tasks).withColumns(
        {"start": start, "stop": stop}
    )
    return intervals_df.withColumn("day", explode(sequence("start", "stop"))).select(
        *keys,
        epoch_day_to_date(col("day")).alias("order_date"),
        *(
            when(col("day") == row_day, col(name)).otherwise(fill).alias(name)
            for name in value_cols
        ),
    )


def build_timelines(
    rows: DataFrame, keys: Sequence[str], day_range: DayRange, **values: str
) -> DataFrame:
    """Return one row per key with a dense array of daily sums over ``day_range`` for each of ``values``.

    Rows are aggregated per day before they are collected, so hot keys do not produce larger arrays.
    """
    daily_df = (
        rows.filter(day_range.holds("order_date"))
        .groupBy(*keys, "order_date")
        .agg(
            *(
                F.sum(column).cast("double").alias(name)
                for name, column in values.items()
            )
        )
    )
    return _collect_events(daily_df, keys, values).select(
        *keys,
        *(
            _dense_timeline_column(name, day_range.first, day_range.last)
            for name in values
        ),
    )


def build_timelines_from_first_order(
    daily_df: DataFrame, keys: Sequence[str], day_range: DayRange
) -> DataFrame:
    """Return each key's ``order_days`` count and daily ``quantity`` from its first date to the end of ``day_range``."""
    return _collect_events(daily_df, keys, ["quantity"]).select(
        *keys,
        size("events").alias("order_days"),
        _dense_timeline_column("quantity", "events[0].day", day_range.last),
    )


def build_timelines_over_key_range(
    daily_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each key's ``first_day`` and, for each of ``values``, a dense array from its first to its last day."""
    first_day = "events[0].day"
    last_day = "element_at(events, -1).day"
    timelines = (_dense_timeline_column(name, first_day, last_day) for name in values)
    return _collect_events(daily_df, keys, values).select(
        *keys, expr(first_day).alias("first_day"), *timelines
    )


def _collect_events(
    daily_df: DataFrame, keys: Sequence[str], values: Iterable[str]
) -> DataFrame:
    event = struct(unix_date("order_date").alias("day"), *values)
    return daily_df.groupBy(*keys).agg(sort_array(collect_list(event)).alias("events"))


def _dense_timeline_column(
    value_col: str, first_day: int | str, last_day: int | str
) -> Column:
    gap_days = f"event.day - coalesce(get(events, i - 1).day + 1, {first_day})"
    segments = f"transform(events, (event, i) -> concat(array_repeat(0d, {gap_days}), array(event.{value_col})))"
    trailing_zeros = f"array_repeat(0d, {last_day} - element_at(events, -1).day)"
    return expr(f"concat(flatten({segments}), {trailing_zeros})").alias(value_col)
