"""Point-in-time lookups of a key's history on any as-of date.

Feature tables have a row for every key and date, ten to twenty times more rows than the
underlying facts. Sorting those rows and evaluating sliding windows over them is what makes such
tables slow, so all window functions here run on the sparse daily facts instead. Each key is then
aggregated into one row of arrays (its state and running totals after each event, and an index
from date to event), and that row is exploded over the requested dates. Every feature takes one or
two array lookups in generated code, regardless of window length, and the dense rows are never
shuffled or sorted.

A key has at most one event per day, so array sizes are bounded by the date range, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.functions.numbers import clamped_ratio
from shelfcast.operators.calendar import (
    DayRange,
    date_ordered_window,
    cumulative_window,
)
from shelfcast.terms import HORIZON_DAYS

# Relative threshold below which a window's variance is just rounding error in its sum of squares.
ROUNDING_TOLERANCE = 2e-15


def explode_as_of_dates(
    histories: DataFrame, dates: DayRange | Sequence[int], start: Column | None = None
) -> DataFrame:
    """Explode each history into one row per epoch day in ``dates``, from its own ``start`` day on.

    Rows where ``start`` is null are dropped. Adds ``as_of_date`` and its epoch day ``day``, which
    `History` lookups depend on.
    """
    if isinstance(dates, DayRange):
        first_day = (
            lit(dates.first)
            if start is None
            else when(start < dates.first, dates.first).otherwise(start)
        )
        days = when(first_day <= dates.last, sequence(first_day, lit(dates.last)))
    else:
        days = lit(list(dates)).cast("array<int>")
        days = days if start is None else F.filter(days, lambda day: day >= start)
    exploded_df = histories.withColumn("day", explode(days))
    return exploded_df.withColumn("as_of_date", epoch_day_to_date(col("day")))


@dataclass(frozen=True)
class History:
    """Builds and queries the history array columns for one type of key, all prefixed with ``name``.

    Lookups take inclusive day offsets relative to the as-of date: ``(-7, -1)`` is the previous
    7 days and ``(1, 14)`` is the next 14. A start of None leaves the window unbounded::

        sales = History("sales")
        histories = sales.collect(daily, ["item_name"], sums=["quantity"])
        explode_as_of_dates(histories, span).select("item_name", "as_of_date", sales.sum_of("quantity", -7))

    ``<name>_states`` holds an empty initial state followed by the state after each event.
    ``<name>_index`` holds, for each day from ``<name>_first`` on, the number of earlier events,
    which is also the array index of the state in effect on that day.
    """

    name: str

    def collect(
        self,
        events: DataFrame,
        keys: Sequence[str],
        states: Sequence[str] = (),
        counts: Sequence[str] = (),
        sums: Sequence[str] = (),
        listed: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``events``, which has one row per key and ``order_date``, into one row per key.

        ``states`` columns are stored unchanged for `latest` and `on`; those also in ``listed`` get
        their own array for `values`. Running totals are stored for the integer columns in
        ``counts`` (read by `count_of`) and the double columns in ``sums`` (read by `sum_of`).
        """
        total_cols = [f"{name}_total" for name in (*counts, *sums)] + [
            f"{name}_lost" for name in sums
        ]
        event = struct(unix_date("order_date").alias("day"), *states, *total_cols)
        initial_state = [f"null as {name}" for name in ("day", *states)] + [
            f"0 as {name}" for name in total_cols
        ]
        histories = (
            _with_running_totals(events, keys, counts, sums)
            .groupBy(*keys)
            .agg(sort_array(collect_list(event)).alias("events"))
            .selectExpr(
                *keys,
                f"events.day as {self.name}_days",
                f"concat(array(struct({', '.join(initial_state)})), events) as {self.name}_states",
                *(f"events.{state} as {self.name}_{state}" for state in listed),
            )
        )
        return self.indexed(histories)

    def indexed(self, histories: DataFrame) -> DataFrame:
        """Add an index of the number of events before each calendar day, built from the sorted event days."""
        days_col = f"{self.name}_days"
        return histories.selectExpr(
            "*",
            f"date_from_unix_date({days_col}[0]) as {self.name}_first",
            f"element_at({days_col}, -1) - {days_col}[0] + 1 as {self.name}_length",
            f"concat(array(0), {self._runs('array_repeat(i + 1, {gap})')}) as {self.name}_index",
        )

    def flagged(self, histories: DataFrame) -> DataFrame:
        """Add a 0/1 event flag per calendar day for `coming_flags`, zero-padded by one horizon on each side."""
        padding = f"array_repeat(0, {HORIZON_DAYS})"
        flags = self._runs("concat(array(1), array_repeat(0, {gap} - 1))")
        return histories.selectExpr(
            "*", f"concat({padding}, {flags}, {padding}) as {self.name}_flags"
        )

    @property
    def first_day(self) -> Column:
        """The epoch day of the key's first event, regardless of the as-of date."""
        return unix_date(self.column("first"))

    def column(self, field: str) -> Column:
        """Return the ``<name>_<field>`` column, such as the full array of a ``listed`` state."""
        return col(f"{self.name}_{field}")

    def events(self, start: int | None = None, stop: int = -1) -> Column:
        """Count the event days in the window."""
        return expr(_window_delta_sql(self._count_before, start, stop))

    def events_after(self, day: Column) -> Column:
        """Count the event days strictly between ``day``, which must be an event day, and the as-of date."""
        return self.events() - self.column("index")[day + 1 - self.first_day]

    def coming_flags(self) -> Column:
        """Return an array with one flag per day of the horizon: 1 if the day has an event, otherwise 0."""
        start = f"least(greatest({self._age(HORIZON_DAYS + 2)}, 1), {self.name}_length + {HORIZON_DAYS + 1})"
        return expr(f"slice({self.name}_flags, {start}, {HORIZON_DAYS})")

    def latest(self, state: str, back: int = 1) -> Column:
        """Return ``state`` at the ``back``-th most recent event before the as-of date, or null."""
        if back == 1:
            return expr(f"{self._state_before(0)}.{state}")
        return expr(
            f"get({self.name}_states, {self._count_before(0)} - {back - 1}).{state}"
        )

    def days_since(self, state: str = "day", back: int = 1) -> Column:
        """Return the days from the epoch day in ``state`` (by default the event day) to the as-of date."""
        return datediff("as_of_date", epoch_day_to_date(self.latest(state, back)))

    def on(self, state: str, offset: int) -> Column:
        """Return ``state`` on the day at ``offset``, or 0 if that day has no event."""
        state_sql = self._state_before(offset + 1)
        return expr(
            f"if({state_sql}.day = unix_date(date_add(as_of_date, {offset})), {state_sql}.{state}, 0)"
        )

    def values(self, state: str, start: int, stop: int) -> Column:
        """Return the values of a ``listed`` state for the events in the window, oldest first."""
        return expr(self._values(state, start, stop))

    def values_by_day(self, state: str, start: int, stop: int) -> Column:
        """Return an array of `values` results, one per day from the key's first event to its last."""
        dates = f"sequence({self.name}_first, date_add({self.name}_first, {self.name}_length - 1))"
        return expr(
            f"transform({dates}, as_of_date -> {self._values(state, start, stop)})"
        )

    def count_of(
        self, count_col: str, start: int | None = None, stop: int = -1
    ) -> Column:
        """Sum a ``counts`` column over the window."""
        return expr(self._accrued(f"{count_col}_total", start, stop))

    def sum_of(self, measure: str, start: int | None = None, stop: int = -1) -> Column:
        """Sum a ``sums`` column over the window, returning 0 if the window has no events."""
        total, compensation = (
            self._accrued(f"{measure}_{suffix}", start, stop)
            for suffix in ("total", "lost")
        )
        return expr(f"{total} + {compensation}")

    def growth(self, measure: str, days: int) -> Column:
        """Return the clamped ratio of the sum over the last ``days`` days to that of the preceding period."""
        return clamped_ratio(
            self.sum_of(measure, -days), self.sum_of(measure, -2 * days, -days - 1)
        )

    def days_covered(self, days: int, origin: Column | int | None = None) -> Column:
        """Return the length of a trailing window truncated at ``origin`` (by default the first event)."""
        return least(
            lit(days), col("day") - (self.first_day if origin is None else origin)
        )

    def daily_max(self, state: str, days: int) -> Column:
        """Return the daily maximum over the last ``days`` days; inactive days after the first event count as 0."""
        event_max = array_max(self.values(state, -days, -1))
        zero_if_inactive = when(
            self.events(-days) < greatest(self.days_covered(days), lit(1)), 0.0
        )
        return greatest(event_max, zero_if_inactive)

    def daily_std(
        self, measure: str, days: int, origin: Column | int | None = None
    ) -> Column:
        """Return the sample standard deviation of daily values over the last ``days`` days.

        Inactive days count as 0. Requires both ``measure`` and ``<measure>_squared`` in ``sums``.
        Returns 0 for a single day or constant values.
        """
        n_days = self.days_covered(days, origin)
        total = self.sum_of(measure, -days)
        scaled_sum_sq = self.sum_of(f"{measure}_squared", -days) * n_days
        variance_numerator = scaled_sum_sq - total * total
        has_variance = (variance_numerator > scaled_sum_sq * ROUNDING_TOLERANCE) & (
            n_days > 1
        )
        return when(
            has_variance, sqrt(variance_numerator / (n_days * (n_days - 1)))
        ).otherwise(0.0)

    def _age(self, offset: int) -> str:
        """Build SQL for the number of days from the first event to the as-of date plus ``offset``."""
        return f"datediff(date_add(as_of_date, {offset}), {self.name}_first)"

    def _count_before(self, offset: int) -> str:
        return f"get({self.name}_index, least(greatest({self._age(offset)}, 0), {self.name}_length))"

    def _state_before(self, offset: int) -> str:
        return f"get({self.name}_states, {self._count_before(offset)})"

    def _accrued(self, total_field: str, start: int | None, stop: int) -> str:
        return _window_delta_sql(
            lambda offset: f"{self._state_before(offset)}.{total_field}", start, stop
        )

    def _values(self, state: str, start: int, stop: int) -> str:
        count = _window_delta_sql(self._count_before, start, stop)
        return f"slice({self.name}_{state}, {self._count_before(start)} + 1, {count})"

    def _runs(self, template: str) -> str:
        """Build SQL that concatenates one array per event ``i``; ``{gap}`` is the days until the next event."""
        gap = f"coalesce(get({self.name}_days, i + 1) - day, 1)"
        return f"flatten(transform({self.name}_days, (day, i) -> {template.format(gap=gap)}))"


def _window_delta_sql(
    total_before: Callable[[int], str], start: int | None, stop: int
) -> str:
    """Build SQL for the change in a running total over a window."""
    end_total = total_before(stop + 1)
    return end_total if start is None else f"({end_total} - {total_before(start)})"


def _with_running_totals(
    events: DataFrame, keys: Sequence[str], counts: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Add the running total ``<name>_total`` and, for doubles, its rounding error ``<name>_lost``.

    The difference of two naive running totals includes rounding error from the entire history, so a
    purchase and its return would not cancel. Compensated summation (Knuth's two-sum) corrects this.
    """
    preceding_window = date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = events.withColumns(
        {
            f"{name}_total": F.sum(name).over(cumulative_window(*keys))
            for name in (*counts, *sums)
        }
        | {f"{name}_earlier": F.sum(name).over(preceding_window) for name in sums}
    )

    def rounding_error(name: str) -> Column:
        increment = f"({name}_total - {name}_earlier)"
        return expr(
            f"coalesce(({name}_earlier - ({name}_total - {increment})) + ({name} - {increment}), 0d)"
        )

    return totals_df.withColumns(
        {
            f"{name}_lost": F.sum(rounding_error(name)).over(cumulative_window(*keys))
            for name in sums
        }
    )


def standing(frequency: Column, last_seen_day: Column) -> Column:
    """Return a single sort key that orders candidates by frequency, then by recency."""
    return shiftleft(frequency.cast("long"), 32) + last_seen_day


def with_running_mode(
    events: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running mode of ``value_col`` per key, breaking ties by the most recent value."""
    counted_df = events.withColumn(
        "times_seen", row_number().over(date_ordered_window(*keys, value_col))
    )
    mode = max_by(value_col, standing(col("times_seen"), unix_date("order_date")))
    return counted_df.withColumn(output_col, mode.over(cumulative_window(*keys))).drop(
        "times_seen"
    )
