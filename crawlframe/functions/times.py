"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

from crawlframe.functions.columns import ColumnOrName, as_column

SECOND_US = 1_000_000
DAY_S = 86_400
DAY_US = DAY_S * SECOND_US

_LOCAL_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
RFC_3339 = rf"({_LOCAL_TIME})(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"

# Options that preserve microsecond precision in `to_json` and `from_json`.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# The start of the year 3001 in epoch seconds. Values at or above it are treated as milliseconds.
_EPOCH_MILLIS_THRESHOLD = 32_535_216_000


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division without converting to floating point."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(time), DAY_US).cast("int"))


def utc_text(time: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp in UTC."""
    since_epoch = make_dt_interval(secs=floor_div(unix_micros(time), SECOND_US))
    return date_format(
        expr("timestamp_ntz'1970-01-01 00:00:00'") + since_epoch, pattern
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def from_rfc_3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats such as a date-only string."""
    local_time, offset = (
        regexp_extract(text, rf"\A{RFC_3339}\z", group) for group in (1, 2)
    )
    # Apply the offset manually, since a timestamp cast rejects offsets beyond 18 hours.
    offset_interval = replace(offset, lit("Z"), lit("0:0")).try_cast(
        "interval hour to minute"
    )
    local_time_us = unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
    return timestamp_micros(
        local_time_us - offset_interval.cast("long") * 60 * SECOND_US
    )


def from_epoch_number(number: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, inferring the unit from magnitude."""
    unit_us = when(number >= _EPOCH_MILLIS_THRESHOLD, 1000).otherwise(SECOND_US)
    return timestamp_micros(try_multiply(number, unit_us))
