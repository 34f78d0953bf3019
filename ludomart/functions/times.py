"""Date and time arithmetic for the log's timezone-naive UTC timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers
use only intervals and dates, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(value: datetime) -> str:
    """Return a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def date_literal(value: date) -> str:
    """Return a date literal, dropping any time component."""
    return f"DATE '{value:%Y-%m-%d}'"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Add ``seconds`` to ``timestamp``."""
    return f"(({timestamp}) + CAST({seconds} AS INTERVAL SECOND))"


def epoch_seconds(timestamp: str = "event_time") -> str:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return add_seconds(_EPOCH, seconds)


def period_number(period_seconds: int, timestamp: str = "event_time") -> str:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return f"floor({epoch_seconds(timestamp)} / {period_seconds})"


def hour_start(timestamp: str = "event_time") -> str:
    """Truncate ``timestamp`` to the hour."""
    return from_epoch_seconds(f"{period_number(HOUR, timestamp)} * {HOUR}")


def date_of(timestamp: str = "event_time") -> str:
    """Cast ``timestamp`` to a date."""
    return f"CAST({timestamp} AS DATE)"


def week_start(timestamp: str = "event_time") -> str:
    """Return the date of the Monday on or before ``timestamp``."""
    return f"trunc({date_of(timestamp)}, 'week')"


def month_start(timestamp: str = "event_time") -> str:
    """Return the first day of the month containing ``timestamp``."""
    return f"trunc({date_of(timestamp)}, 'month')"


def days_since_install(timestamp: str) -> str:
    """Return the number of full 24-hour periods from ``install_time``, truncated to the hour, to ``timestamp``."""
    return f"floor(({period_number(HOUR, timestamp)} - {period_number(HOUR, 'install_time')}) / 24)"
