"""Strict date and timestamp parsing, and calendar helpers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    make_date,
    month,
    substring_index,
    unix_seconds,
    weekday,
    when,
    year,
)

from wardlens.functions.columns import ColumnOrName, as_column, is_true

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; return null if invalid."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return concat(
        _null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), lit("Z")
    ).try_cast("timestamp")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z`` format; return null if invalid."""
    return _null_unless_matches(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?Z"
    ).try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(as_column(date).cast("string"), "-", 2)


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` index."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday; return false for null."""
    return is_true(dayofweek(date).isin(1, 7))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for use with ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds (``unix_micros``) to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_to_micros(duration)} microseconds"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null.

    Spark's casts are lenient, so the format is validated before casting.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)
