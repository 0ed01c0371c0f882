"""Time arithmetic and formatting on epoch milliseconds, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.numbers import floor_div, floor_to_multiple

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

# The stock exchanges' time zone, also used for display.
EXCHANGE_ZONE = "+08:00"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(milliseconds=1)


def epoch_ms_to_date(ms: int) -> date:
    """Convert epoch milliseconds to a Python date in UTC."""
    return (EPOCH + timedelta(milliseconds=ms)).date()


def valid_ms_or_null(ms: Column) -> Column:
    """Return the value if it falls within the years 1970 to 9999, otherwise null."""
    return when(ms.between(0, MAX_EPOCH_MS), ms)


def period_start_ms(timestamp: Column | str, length_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing a timestamp, in milliseconds."""
    return floor_to_multiple(unix_millis(timestamp), length_ms)


def wall_clock_ms(ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to wall-clock milliseconds since 1970-01-01 00:00 in ``zone``."""
    if zone == "UTC":
        return ms
    return unix_millis(from_utc_timestamp(timestamp_millis(ms), zone))


def date_of_ms(ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to the calendar date in ``zone``."""
    return date_from_unix_date(floor_div(wall_clock_ms(ms, zone), DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_ms(unix_millis(timestamp))


def format_ms(ms: Column, pattern: str, zone: str = "UTC") -> Column:
    """Format epoch milliseconds in ``zone``.

    The pattern must have its date fields first, and any time fields must start with ``HH``.

    Spark formats in the session time zone, where some local times of another zone do not exist
    (DST gaps). The date is therefore formatted separately, and the time of day is formatted on a
    reference day with no offset transitions.
    """
    date_pattern, hour_pattern, pattern_suffix = pattern.partition("HH")
    formatted_date = date_format(date_of_ms(ms, zone), date_pattern)
    if not hour_pattern:
        return formatted_date
    base_midnight_ms = unix_millis(lit("1970-01-02").cast("timestamp"))
    time_of_day = timestamp_millis(
        base_midnight_ms + pmod(wall_clock_ms(ms, zone), lit(DAY_MS))
    )
    return concat(
        formatted_date, date_format(time_of_day, hour_pattern + pattern_suffix)
    )
