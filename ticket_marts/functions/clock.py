"""Elapsed time and calendar attributes.

Helpdesk timestamps are timezone-naive. Subtracting them as intervals preserves microsecond
precision and is independent of the session time zone and daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_format,
    lit,
    make_dt_interval,
    month,
    sequence,
    weekday,
    when,
    year,
)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: Column) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(hours=hours)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def interval_to_hours(interval: Column) -> Column:
    """Convert an interval to hours without rounding."""
    return interval_to_seconds(interval) / 3600


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return elapsed minutes to two decimal places, or null if `end` precedes `start`."""
    return when(end >= start, interval_to_seconds(end - start) / 60).cast(
        "decimal(12,2)"
    )


def trailing_window_end_dates(day: Column, window_days: Column) -> Column:
    """Return the end dates of all trailing windows of `window_days` days that contain `day`."""
    return sequence(day, date_add(day, window_days - 1))


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def is_business_day(weekend: Column, holiday: Column) -> Column:
    """Return true if neither flag is set, treating null flags as false."""
    return ~coalesce(weekend | holiday, lit(False))


def date_parts(day: Column) -> dict[str, Column]:
    """Return a date's full English day name, month number and year."""
    return {
        "day_of_week": date_format(day, "EEEE"),
        "month_num": month(day),
        "year_num": year(day),
    }
