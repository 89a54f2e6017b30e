"""Timestamp, duration and log time helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Datetime format and regex for the timestamp at the start of a cluster service log line.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
LOG_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"

# Either a fixed timedelta or a column of microseconds.
Duration = timedelta | Column


def utc(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def micros(duration: Duration) -> Column:
    """Convert a duration to a column of microseconds."""
    if isinstance(duration, timedelta):
        return F.lit(duration // MICROSECOND).cast("long")
    return duration


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round ``number`` down to a multiple of ``step``, towards negative infinity."""
    return number - F.pmod(number, F.lit(step))


def period_start(time: Column | str, duration: Duration) -> Column:
    """Return the start of the epoch-aligned period that contains ``time``."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(time), micros(duration)))


def add_duration(time: Column | str, duration: Duration) -> Column:
    """Add an exact duration to ``time``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + micros(duration))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, clamped to about 285,000 years from the epoch.

    If out-of-range values must stay distinct, also keep the raw column and pass it as the
    timeline's ``millis``.
    """
    limit = 9 * 10**15
    clamped = (
        F.when(millis < -limit, -limit).when(millis > limit, limit).otherwise(millis)
    )
    return F.timestamp_millis(clamped)


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[,SSS]`` as UTC, returning null for an invalid date or time."""
    return F.concat(F.replace(text, F.lit(","), F.lit(".")), F.lit("Z")).try_cast(
        "timestamp"
    )


def leading_log_time(line: Column) -> Column:
    """Parse a log line's leading timestamp; null if it is missing or not followed by a space."""
    prefix = F.substring(line, 1, len(LOG_TIME_FORMAT) + 1)
    return F.when(
        prefix.rlike(rf"\A{LOG_TIME_PATTERN} "), parse_log_time(F.rtrim(prefix))
    )


def format_utc(time: Column | str, time_format: str = LOG_TIME_FORMAT) -> Column:
    """Format a timestamp in UTC."""
    options = {"timestampFormat": time_format, "timeZone": "UTC", "sep": "\x01"}
    return F.when(F.isnotnull(time), F.to_csv(F.struct(time), options))
