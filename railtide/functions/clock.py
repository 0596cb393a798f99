"""Wall-clock arithmetic on ``timestamp_ntz`` values and service day helpers.

``timestamp_diff``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which shifts
times that fall in a DST transition. This module avoids them, so results do not depend on the session time zone.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from railtide.functions import Sql
from railtide.functions.logic import quoted
from railtide.network import DAY_START_HOUR, LOCAL_ZONE

SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> Sql:
    """Build a ``DATE`` literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(ts: datetime) -> Sql:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{ts.isoformat()}'"


def timestamp_from_day_seconds(day: Sql, seconds: Sql) -> Sql:
    """Add ``seconds`` to midnight at the start of ``day``; 25:26:00 rolls over to the next date."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + CAST({seconds} AS INTERVAL SECOND))"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return ``end - start`` in signed seconds, truncated toward zero."""
    return f"CAST({end} - {start} AS BIGINT)"


def to_service_day(ts: Sql, day_start_hour: int = DAY_START_HOUR) -> Sql:
    """Return the service day of a local timestamp. Times before ``day_start_hour`` belong to the previous date."""
    return f"date({ts} - INTERVAL {day_start_hour:d} HOURS)"


def format_service_time(ts: Sql, day_start_hour: int = DAY_START_HOUR) -> Sql:
    """Format a timestamp as ``HH:mm:ss`` relative to its service day, so 01:26 becomes ``25:26:00``."""
    hour = f"pmod(hour({ts}) - {day_start_hour:d}, 24) + {day_start_hour:d}"
    hh, mm, ss = (
        f"lpad(string({part}), 2, '0')"
        for part in (hour, f"minute({ts})", f"second({ts})")
    )
    return f"concat({hh}, ':', {mm}, ':', {ss})"


def format_time(ts: Sql) -> Sql:
    """Format a timestamp as 24-hour ``HH:mm:ss``, without fractional seconds."""
    return format_service_time(ts, day_start_hour=0)


def format_day(day: Sql) -> Sql:
    """Format a date as ``yyyyMMdd``."""
    return f"replace(string({day}), '-', '')"


def is_business_day(day: Sql) -> Sql:
    """Check whether a date falls on Monday to Friday. Public holidays are not considered."""
    return f"(weekday({day}) < 5)"


def window_start(ts: Sql, minutes: int) -> Sql:
    """Floor a timestamp to the start of its ``minutes``-long tumbling window, aligned to midnight."""
    return timestamp_from_day_seconds(
        f"date({ts})",
        f"(hour({ts}) * 60 + minute({ts})) DIV {minutes:d} * {minutes * 60:d}",
    )


def utc_to_local(utc_ts: Sql, zone: str = LOCAL_ZONE) -> Sql:
    """Convert a UTC timestamp to local time in ``zone``."""
    return f"convert_timezone('UTC', {quoted(zone)}, {utc_ts})"


def local_now(zone: str = LOCAL_ZONE) -> datetime:
    """Return the current time in ``zone`` as a naive datetime."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def to_epoch_seconds(local_ts: Sql, zone: str = LOCAL_ZONE) -> Sql:
    """Convert a local timestamp in ``zone`` to seconds since the Unix epoch."""
    return seconds_between(
        timestamp_literal(datetime(1970, 1, 1)),
        f"convert_timezone({quoted(zone)}, 'UTC', {local_ts})",
    )
