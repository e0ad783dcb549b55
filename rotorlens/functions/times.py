"""Event-time parsing and UTC timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000
MILLIS_PER_HOUR = 3_600_000

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp truncated to milliseconds, returning null for invalid input.

    Strings without an offset are treated as UTC. The patterns reject formats that Spark's cast would otherwise
    accept, such as date-only or padded strings.
    """
    text_with_offset = when(text.rlike(rf"{_DATE_AND_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z"))
    )
    return truncate_to_millis(text_with_offset.try_cast("timestamp"))


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate the timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(timestamp))


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(window_seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, truncating both to milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def is_clock_skew_acceptable() -> Column:
    """Check that a reading's event time is within a day of its arrival time, to detect controller clock resets."""
    return F.abs(micros_between("event_time", "arrived_at")) <= DAY * MICROS_PER_SECOND
