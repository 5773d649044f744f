"""Date and timestamp helpers. All timestamps are ``timestamp_ntz`` values in UTC.

Spark does not use Parquet statistics for that type, so data skipping requires a filter on a
partition column or a date.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_trunc,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from tallylake.defaults import BUSINESS_OFFSET_HOURS
from tallylake.functions.columns import ColumnOrName, as_column

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_ISO_WITH_ZONE_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (value - (value.utcoffset() or timedelta())).replace(tzinfo=None)


def timestamp_lit(value: datetime) -> Column:
    """Build a UTC timestamp literal that is independent of the driver's time zone."""
    return lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def business_day(
    ts: ColumnOrName, offset_hours: float = BUSINESS_OFFSET_HOURS
) -> Column:
    """Return the local date of ``ts`` in a time zone ``offset_hours`` ahead of UTC."""
    return (as_column(ts) + lit(timedelta(hours=offset_hours))).cast("date")


def on_business_day(
    ts: ColumnOrName, day: date, offset_hours: float = BUSINESS_OFFSET_HOURS
) -> Column:
    """Check whether ``ts`` falls on ``day``, using a range filter to avoid per-row conversion."""
    start = datetime.combine(day, time()) - timedelta(hours=offset_hours)
    return in_time_range(ts, start, start + timedelta(days=1))


def in_time_range(ts: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether ``ts`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (as_column(ts) >= timestamp_lit(start)) & (
        as_column(ts) < timestamp_lit(end)
    )


def hour_start(ts: ColumnOrName) -> Column:
    return date_trunc("hour", ts).cast("timestamp_ntz")


def minute_start(ts: ColumnOrName) -> Column:
    return date_trunc("minute", ts).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(ts: ColumnOrName) -> Column:
    return unix_micros(as_column(ts).cast("timestamp"))


def from_epoch_micros(value: ColumnOrName) -> Column:
    return timestamp_micros(value).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def whole_intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Floor-divide ``end - start`` by ``interval``. Negative results also round down."""
    elapsed_us = micros_between(start, end)
    interval_us = lit(to_micros(interval))
    return call_function("div", elapsed_us - pmod(elapsed_us, interval_us), interval_us)


def format_iso(ts: ColumnOrName) -> Column:
    return date_format(ts, ISO_UTC_FORMAT)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a valid ISO 8601 timestamp with ``Z`` or an offset to UTC; otherwise return null."""
    text = as_column(text)
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    parsed = with_seconds.try_cast("timestamp").cast("timestamp_ntz")
    return when(text.rlike(_ISO_WITH_ZONE_PATTERN), parsed)
