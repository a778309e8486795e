"""Date and time functions for UTC values stored as ``timestamp_ntz``.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts them around daylight saving transitions. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
EPOCH = datetime(1970, 1, 1)

# Sentinel end date for open-ended validity periods.
END_OF_TIME = datetime(2099, 12, 31)


def timestamp_literal(ts: datetime) -> str:
    return f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'"


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds. Return null for any other input."""
    return f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def format_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring(cast({ts} AS string), 1, 19)"


def time_of_day(ts: str) -> str:
    """Format a timestamp as ``HH:mm:ss``."""
    return f"substring(cast({ts} AS string), 12, 8)"


def truncate_to_second(ts: str) -> str:
    return f"cast({format_timestamp(ts)} AS timestamp_ntz)"


def truncate_to_hour(ts: str) -> str:
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def week_start(day: str) -> str:
    """Return the Monday on or before a date or timestamp."""
    return f"trunc(cast({day} AS date), 'week')"


def month_start(day: str) -> str:
    return f"trunc(cast({day} AS date), 'month')"


def iso_week(day: str) -> str:
    """Return the ISO week-year and week, e.g. ``2022-W05``."""
    return (
        f"concat(extract(YEAROFWEEK FROM {day}), '-W', lpad(weekofyear({day}), 2, '0'))"
    )


def date_key(day: str) -> str:
    """Convert a date or timestamp to an integer ``yyyymmdd`` key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def date_from_key(key: str) -> str:
    """Convert an integer ``yyyymmdd`` key to a date."""
    return f"make_date(cast({key} DIV 10000 AS int), cast({key} DIV 100 % 100 AS int), {key} % 100)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"cast({end} - {start} AS decimal(20,6))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return f"cast(floor({seconds_between(start, end)}) AS bigint)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of days from ``start`` to ``end``, truncated toward zero."""
    return f"extract(DAY FROM {end} - {start})"


def epoch_seconds(ts: str) -> str:
    """Return the number of seconds since the Unix epoch, rounded down."""
    return whole_seconds_between(timestamp_literal(EPOCH), ts)


def to_utc_time(instant: str) -> str:
    """Convert a timezone-aware timestamp, such as ``current_timestamp()``, to a UTC ``timestamp_ntz``."""
    return f"({timestamp_literal(EPOCH)} + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def to_local_time(ts: str, time_zone: str) -> str:
    """Convert the UTC timestamp ``ts`` to local time in the IANA ``time_zone``."""
    return f"convert_timezone('UTC', {time_zone}, {ts})"
