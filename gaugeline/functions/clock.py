"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_TIMESTAMP_NTZ_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


def now() -> datetime:
    return datetime.now(UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def add_duration(timestamp: Column | str, span: timedelta) -> Column:
    """Add ``span`` to ``timestamp`` as elapsed time, unaffected by DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def ceil_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(interval)))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def in_trailing_window(time_col: str, as_of: datetime, span: timedelta) -> Column:
    """Return whether ``time_col`` is in (as_of - span, as_of]."""
    return (col(time_col) > as_of - span) & (col(time_col) <= as_of)


def in_range(time_col: str, start: datetime, end: datetime) -> Column:
    """Return whether ``time_col`` is in [start, end)."""
    return (col(time_col) >= start) & (col(time_col) < end)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC using a Spark datetime pattern."""
    return to_csv(struct(_to_utc_ntz(timestamp)), {"timestampNTZFormat": pattern})


def to_local_time(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, as ``timestamp_ntz``."""
    return convert_timezone(lit("UTC"), lit(time_zone), _to_utc_ntz(timestamp))


def parse_instant(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 calendar timestamp with ``Z`` or an offset; return null for other input."""
    extended_format = regexp_replace(
        text, _ISO_INSTANT_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    return when(
        text.rlike(_ISO_INSTANT_PATTERN),
        regexp_replace(extended_format, r":(?=[:.])", ":00").try_cast("timestamp"),
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` as ``timestamp_ntz``; return null for other input."""
    return when(text.rlike(_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)
