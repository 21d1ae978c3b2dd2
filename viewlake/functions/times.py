"""UTC date arithmetic and strict timestamp parsing, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_format,
    date_from_unix_date,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
)

from viewlake.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
# Matches an ISO 8601 date with an optional time. The time may include a zone.
ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)){_ZONE_PATTERN}?\z"
)
# Requires every part except fractional seconds. In both patterns, group 1 captures all but the zone.
ZONED_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?){_ZONE_PATTERN}\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Raise ``ValueError`` if it has no time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} needs a time zone")
    return timestamp_micros(lit((dt - EPOCH) // MICROSECOND))


def now(clock: datetime | None) -> Column:
    """Return ``clock`` if provided, otherwise the start time of the query or micro-batch."""
    return current_timestamp() if clock is None else timestamp_literal(clock)


def within(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open range ``[start, end)``."""
    return (col(timestamp_col) >= timestamp_literal(start)) & (
        col(timestamp_col) < timestamp_literal(end)
    )


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be subject to DST changes."""
    return timestamp_micros(unix_micros(timestamp) + delta // MICROSECOND)


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch (negative for earlier timestamps)."""
    return floor_div(unix_micros(timestamp), period // MICROSECOND)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(periods_since_epoch(timestamp, HOUR) * 3600)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * 86400)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_timestamp_sql(column: str, pattern: str = ISO_TIMESTAMP_PATTERN) -> str:
    """Build a SQL expression that parses an ISO 8601 string column as a timestamp.

    The result is null if the string does not match ``pattern`` or is not a valid timestamp. The time
    defaults to midnight and the zone to UTC. Spark's cast is both too lenient (``2025``,
    ``10:30:00``) and too strict (``2025-01-15T10:30Z``, offsets beyond 18 hours), so it is only
    applied to fully specified timestamps.
    """
    direct_cast = f"if({column} RLIKE r'{ZONED_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp), NULL)"
    local_time = (
        f"overlay('0000-00-00T00:00:00', regexp_extract({column}, r'{pattern}', 1), 1)"
    )
    offset = rf"regexp_substr({column}, r'[+-]\d\d:\d\d\z')"
    normalized_cast = f"""timestamp_micros(
        unix_micros(try_cast({local_time} || 'Z' AS timestamp))
        - coalesce(bigint(try_cast({offset} AS interval hour to minute)), 0) * 60000000)"""
    return f"coalesce({direct_cast}, {normalized_cast})"


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string with microseconds and UTC offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
