"""Event-time expressions.

Everything is computed from epoch offsets, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Timestamps outside this range are zero placeholders or were logged in the wrong unit.
VALID_FROM = datetime(2000, 1, 1, tzinfo=timezone.utc)
VALID_UNTIL = datetime(2100, 1, 1, tzinfo=timezone.utc)


class TimeUnit(Enum):
    """The unit of a source's epoch timestamps."""

    SECONDS = SECOND
    MILLISECONDS = MILLISECOND


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds, the finest event-time resolution."""
    millis, remainder = divmod(duration, MILLISECOND)
    if remainder:
        raise ValueError(f"{duration} is not a whole number of milliseconds")
    return millis


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_millis(duration)} milliseconds"


def is_valid_epoch(epoch: Column, unit: TimeUnit) -> Column:
    """Check whether an epoch value falls in the years 2000 to 2099."""
    return (epoch >= (VALID_FROM - EPOCH) // unit.value) & (
        epoch < (VALID_UNTIL - EPOCH) // unit.value
    )


def from_epoch(epoch: Column, unit: TimeUnit) -> Column:
    """Convert an epoch value to a timestamp, or null if it is outside the valid range."""
    return when(
        is_valid_epoch(epoch, unit), timestamp_millis(epoch * to_millis(unit.value))
    )


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add a duration, which may be negative, to a timestamp."""
    return timestamp_millis(unix_millis(ts) + to_millis(duration))


def is_within(start_ts: Column | str, end_ts: Column | str, limit: timedelta) -> Column:
    """Check whether ``end_ts - start_ts`` is strictly less than ``limit``; null if either timestamp is null."""
    return unix_millis(end_ts) - unix_millis(start_ts) < to_millis(limit)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the seconds between two timestamps, after truncating each to whole seconds."""
    return unix_seconds(end_ts) - unix_seconds(start_ts)


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods since the epoch."""
    return call_function("div", unix_millis(ts), lit(to_millis(period)))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other period."""
    epoch_ms = unix_millis(ts)
    return timestamp_millis(epoch_ms - pmod(epoch_ms, lit(to_millis(period))))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def from_utc_ntz(ts_ntz: Column) -> Column:
    """Convert a whole-second ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((ts_ntz - _epoch_ntz()).cast("bigint"))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if nonzero."""
    return timestamp_add("MILLISECOND", unix_millis(ts), _epoch_ntz()).cast("string")


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
