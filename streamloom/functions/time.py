"""Time helpers: durations, epoch milliseconds and ISO-8601 text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "week": 7 * 86_400_000_000,
}
_DURATION = re.compile(r"^\s*([+-]?\d+)\s*([a-z]+?)s?\s*$")


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as ``"500 milliseconds"`` or ``"-2 minutes"``."""
    m = _DURATION.match(duration.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, rounded down (``toEpochMilli``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole milliseconds, each side first rounded down to milliseconds."""
    return epoch_millis(end) - epoch_millis(start)


def iso_millis_text(ts: Column | str) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (``Instant.toString`` at millisecond precision)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def from_epoch_millis(ms: Column | str) -> Column:
    """Timestamp from epoch milliseconds (``Instant.ofEpochMilli``)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c)


def utc_day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01, whatever the session's time zone."""
    return F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86_400)
