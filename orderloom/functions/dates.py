"""Date and ``timestamp_ntz`` helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

# The time zone used for accounting.
BUSINESS_TIME_ZONE = "America/Boise"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret a datetime in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_local_time(utc_timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the business time zone, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_TIME_ZONE), utc_timestamp)


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the month number counted from year 0, so that consecutive calendar months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``YYYY-MM``, or return ``unknown`` for null."""
    return F.coalesce(F.date_format(date_of(timestamp), "yyyy-MM"), F.lit("unknown"))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact interval from ``start`` to ``end``, which can be compared with a ``timedelta``."""
    return as_column(end) - as_column(start)


def interval_seconds(interval: ColumnOrName) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    return F.floor(as_column(interval).cast("decimal(20,6)")).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = elapsed(timestamp_literal(date(1970, 1, 1)), timestamp).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``bucket_size`` is truncated to whole seconds."""
    seconds = elapsed(timestamp_literal(date.min), timestamp).cast("bigint")
    return F.call_function("div", seconds, F.lit(int(bucket_size.total_seconds())))


def parse_period(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYYMM`` string to the first day of that month, or null if invalid."""
    period = as_column(text)
    is_valid = period.rlike(r"\A(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z")
    iso_month = F.concat_ws("-", period.substr(1, 4), period.substr(5, 2))
    return F.when(is_valid, iso_month.try_cast("date"))


def combine_date_and_time(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Combine a date and an ``HHMMSScc`` integer into a timestamp, dropping hundredths of a second.

    Return null for a negative or out-of-range time, such as hour 24.
    """
    packed_time = as_column(time_col)
    hours = (packed_time / 1_000_000).cast("int")
    minutes = (packed_time / 10_000).cast("int") % 100
    seconds = (packed_time / 100).cast("int") % 100
    is_valid = (packed_time >= 0) & (hours < 24) & (minutes < 60) & (seconds < 60)
    since_midnight = F.make_dt_interval(hours=hours, mins=minutes, secs=seconds)
    return F.when(is_valid, as_column(date_col).cast("timestamp_ntz") + since_midnight)
