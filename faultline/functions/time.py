"""Time helpers that behave the same under any session time zone.

Event and load times are stored as TIMESTAMP_NTZ holding UTC; log tables
carry TIMESTAMP instants. These helpers keep the two apart explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from 'YYYY-MM-DD HH:MM:SS' or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def instant(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_wall(ts: Column) -> Column:
    """TIMESTAMP instant -> TIMESTAMP_NTZ wall clock in UTC."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a TIMESTAMP instant."""
    return F.to_date(utc_wall(ts))


def hour_bucket(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, keeping the NTZ type."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds (fractional) from start to end, both TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a TIMESTAMP_NTZ, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from start to end: truncate both, then subtract."""
    return F.timestamp_diff("HOUR", hour_bucket(start), hour_bucket(end))


def days_since_epoch(d: Column) -> Column:
    return F.unix_date(d)
