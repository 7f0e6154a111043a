"""Date parsing, calendar features and conversions for epoch days (days since 1970-01-01)."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    least,
    lit,
    month,
    try_to_date,
    unix_seconds,
    weekday,
    when,
)

# Source exports use day-first dates, with or without zero padding.
ORDER_DATE_FORMAT = "d/M/yyyy"
ORDER_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

SECONDS_PER_DAY = 86_400
SATURDAY = 5


def parse_order_date(text: Column) -> Column:
    """Parse ``text`` as a day/month/year date, returning null if it is malformed."""
    return when(text.rlike(ORDER_DATE_PATTERN), try_to_date(text, ORDER_DATE_FORMAT))


def epoch_day_to_date(epoch_day: int | Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(lit(epoch_day))


def epoch_day_to_iso(epoch_day: int) -> str:
    """Format an epoch day as YYYY-MM-DD."""
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=epoch_day)).isoformat()


def to_utc_epoch_day(timestamp: str | Column) -> Column:
    """Convert a timestamp to its UTC epoch day, regardless of the session time zone."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY)


def calendar_features(date: str | Column) -> dict[str, Column]:
    """Return the day of week (Monday is 0), the month and a 0/1 weekend flag."""
    return {
        "day_of_week": weekday(date),
        "month": month(date),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
    }


def weekday_distance(weekday_a: Column, weekday_b: Column) -> Column:
    """Return the circular distance between two weekdays, from 0 to 3."""
    abs_diff = F.abs(weekday_a - weekday_b)
    return least(abs_diff, 7 - abs_diff)
