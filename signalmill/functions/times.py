"""Packed log timestamps, strict date parsing and calendar features.

A packed time is an integer in ``DDHHMMSS`` format. Multiply minute-resolution values (``DDHHMM``) by 100 first.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    lit,
    month,
    quarter,
    replace,
    timestamp_add,
    timestamp_diff,
    weekday,
    when,
    year,
)

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.functions.numeric import int_div

PACKED_DAY_MULTIPLIER = 1_000_000


def packed_day(time: ColumnLike) -> Column:
    """Extract the day from a packed time."""
    return int_div(time, PACKED_DAY_MULTIPLIER).try_cast("int")


def packed_hour(time: ColumnLike) -> Column:
    """Extract the hour from a packed time."""
    return (int_div(time, 10_000) % 100).cast("int")


def packed_minute(time: ColumnLike) -> Column:
    """Extract the minute from a packed time."""
    return (int_div(time, 100) % 100).cast("int")


def packed_seconds(time: ColumnLike) -> Column:
    """Convert a packed time to seconds since the start of day 0, so that times can be subtracted."""
    seconds_of_day = (
        packed_hour(time) * 3600 + packed_minute(time) * 60 + as_column(time) % 100
    )
    return int_div(time, PACKED_DAY_MULTIPLIER) * 86_400 + seconds_of_day


def is_valid_packed_time(time: ColumnLike) -> Column:
    """Check that a packed time is non-negative with a valid hour, minute and second. Returns false for null."""
    time = as_column(time)
    return (
        time.isNotNull()
        & (time >= 0)
        & (packed_hour(time) < 24)
        & (packed_minute(time) < 60)
        & (time % 100 < 60)
    )


def parse_date_strict(text: ColumnLike) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"\A\d{4}([-/])\d\d\1\d\d\z"),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def parse_timestamp_strict(text: ColumnLike) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return timestamp_add("SECOND", seconds, start_of_day(date(1970, 1, 1)))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal, which allows predicate pushdown."""
    return lit(datetime(day.year, day.month, day.day).isoformat()).cast("timestamp_ntz")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return timestamp_diff("HOUR", start, end)


def calendar_features(time: ColumnLike) -> dict[str, Column]:
    """Return a timestamp's calendar features by name. Monday is weekday 0 and ``day_part`` is a six-hour bucket."""
    day = as_column(time).cast("date")
    hour = F.hour(time)
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "day": dayofmonth(day),
        "day_of_year": dayofyear(day),
        "weekday": weekday(day),
        "weekend": weekday(day) >= 5,
        "hour": hour,
        "day_part": int_div(hour, 6).cast("int"),
    }
