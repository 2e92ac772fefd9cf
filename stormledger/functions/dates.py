"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate the timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def has_sub_millis_precision(timestamp: Column | str) -> Column:
    """Return whether `truncate_to_millis` would change the timestamp."""
    return F.unix_micros(timestamp) % 1000 != 0


def utc_month(timestamp: Column | str) -> Column:
    """Extract the calendar month (1 to 12) in UTC."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return F.month(F.date_from_unix_date(epoch_day))


def timestamp_from_nanos(nanos: Column, with_zone: bool = True) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, rounding down to microsecond precision."""
    micros = F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast("int")
    return (
        F.timestamp_micros(micros)
        if with_zone
        else to_utc_ntz(F.timestamp_micros(micros))
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert the timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
