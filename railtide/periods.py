"""Time-related job arguments: dates, date ranges, service times and snapshot grids."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.functions.clock import day_literal, timestamp_from_day_seconds
from railtide.functions.parsing import SERVICE_TIME_PATTERN
from railtide.relational import with_columns

Day = date | str
Moment = datetime | str


def to_date(day: Day) -> date:
    """Convert a date, datetime, ``yyyyMMdd`` or ``yyyy-MM-dd`` value to a date, or raise ``ValueError``."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", str(day), re.ASCII):
        raise ValueError(f"a day is written yyyyMMdd or yyyy-MM-dd, not {day!r}")
    return date.fromisoformat(str(day))


def to_datetime(timestamp: Moment) -> datetime:
    """Convert a datetime or ISO string to a naive local datetime, rejecting timezone-aware values."""
    parsed = (
        timestamp
        if isinstance(timestamp, datetime)
        else datetime.fromisoformat(timestamp)
    )
    if parsed.tzinfo is not None:
        raise ValueError(
            f"times are local wall-clock times without a zone, not {timestamp!r}"
        )
    return parsed


def to_service_seconds(service_time: str) -> int:
    """Convert ``HH:mm:ss`` to seconds since midnight of the service day. Hours may exceed 23."""
    if not re.fullmatch(SERVICE_TIME_PATTERN, str(service_time), re.ASCII):
        raise ValueError(f"a service time is written HH:mm:ss, not {service_time!r}")
    hours, minutes, seconds = map(int, service_time.split(":"))
    return hours * 3600 + minutes * 60 + seconds


def format_days(days: Iterable[date]) -> list[str]:
    """Format dates as ``yyyyMMdd`` strings."""
    return [day.isoformat().replace("-", "") for day in days]


def to_service_time(day: date, timestamp: datetime) -> str:
    """Format a local timestamp as ``HH:mm:ss`` relative to a service day that started before it."""
    return (
        f"{(timestamp.date() - day).days * 24 + timestamp.hour:02d}:{timestamp:%M:%S}"
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of consecutive service days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the day range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, start: Day, end: Day | None = None) -> DayRange:
        """Create a range from ``start`` to ``end``, or a single-day range if ``end`` is omitted."""
        return cls(to_date(start), to_date(start if end is None else end))

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )

    def as_texts(self) -> list[str]:
        """Return the days as ``yyyyMMdd`` strings."""
        return format_days(self)

    def holds(self, day: Sql) -> Sql:
        """Return a SQL predicate that checks whether ``day`` is in the range."""
        return f"({day} BETWEEN {day_literal(self.first)} AND {day_literal(self.last)})"


@dataclass(frozen=True)
class SnapshotGrid:
    """Snapshot times replayed on each service day, in seconds: ``first``, ``first + step``, ... up to ``last``."""

    first: int
    last: int
    step: int

    @classmethod
    def every(
        cls, minutes: int, begin: str = "00:00:00", end: str = "23:59:00"
    ) -> SnapshotGrid:
        """Create a grid with a snapshot every ``minutes``, starting at ``begin`` and ending no later than ``end``."""
        if not isinstance(minutes, int) or minutes <= 0:
            raise ValueError(
                f"the grid step is a positive number of minutes, not {minutes!r}"
            )
        first = to_service_seconds(begin)
        limit = to_service_seconds(end)
        step = minutes * 60
        if limit < first:
            raise ValueError(f"the grid ends at {end}, before it begins at {begin}")
        return cls(first, limit - (limit - first) % step, step)

    @classmethod
    def at(cls, service_time: str) -> SnapshotGrid:
        """Create a grid with a single snapshot per day."""
        return cls.every(1, service_time, service_time)

    def next_snapshot(self, seconds: Sql) -> Sql:
        """Return SQL for the first snapshot at or after ``seconds``, or ``last + step`` if there is none."""
        return f"""
            CASE WHEN {seconds} <= {self.first} THEN {self.first}
                 WHEN {seconds} > {self.last} THEN {self.last + self.step}
                 ELSE int({seconds} + pmod({self.first} - ({seconds}), {self.step}))
            END"""

    def touches(self, start_s: Sql, end_s: Sql) -> Sql:
        """Return a SQL predicate that checks whether any snapshot falls in ``[start_s, end_s]`` seconds."""
        return (
            f"({start_s} <= {self.last} AND {self.next_snapshot(start_s)} <= {end_s})"
        )

    def spread(self, df: DataFrame, start_s: Sql, end_s: Sql) -> DataFrame:
        """Explode each row into one row per snapshot of its day in ``[start_s, end_s]``, adding ``snapshot_s``.

        This replaces an interval join: each row is copied only to the snapshots within its interval,
        and rows with no such snapshot are dropped by a plain filter, which Spark pushes down towards the scan.
        """
        start = self.next_snapshot(start_s)
        stop = f"int(least({end_s}, {self.last}))"
        overlapping = df.where(self.touches(start_s, end_s))
        return with_columns(
            overlapping, snapshot_s=f"explode(sequence({start}, {stop}, {self.step}))"
        )

    def spread_all(self, df: DataFrame) -> DataFrame:
        """Explode each row across all snapshots of its day. Intended for single snapshots and aggregates."""
        return with_columns(
            df, snapshot_s=f"explode(sequence({self.first}, {self.last}, {self.step}))"
        )


@dataclass(frozen=True)
class SnapshotSubset(SnapshotGrid):
    """A subset of a grid that can vary by day. ``chosen`` holds the selected (service day, seconds) pairs."""

    chosen: frozenset[tuple[date, int]]

    @classmethod
    def of(
        cls, snapshots: Collection[tuple[date, int]], minutes: int
    ) -> SnapshotSubset:
        """Create a subset from one or more snapshots whose times are multiples of ``minutes``."""
        times = [seconds for _, seconds in snapshots]
        return cls(min(times), max(times), minutes * 60, frozenset(snapshots))

    @property
    def days(self) -> set[date]:
        """The service days with at least one snapshot."""
        return {day for day, _ in self.chosen}

    def spread(self, df: DataFrame, start_s: Sql, end_s: Sql) -> DataFrame:
        """Apply ``SnapshotGrid.spread`` and keep only the selected snapshots."""
        return super().spread(df, start_s, end_s).where(self._is_chosen())

    def spread_all(self, df: DataFrame) -> DataFrame:
        """Apply ``SnapshotGrid.spread_all`` and keep only the selected snapshots."""
        return super().spread_all(df).where(self._is_chosen())

    def _is_chosen(self) -> Sql:
        first_day = min(self.days)
        day_stride = self.last + 1
        snapshot_keys = sorted(
            (day - first_day).days * day_stride + seconds
            for day, seconds in self.chosen
        )
        key_expr = f"datediff(service_day, {day_literal(first_day)}) * {day_stride}L + snapshot_s"
        return f"{key_expr} IN ({', '.join(map(str, snapshot_keys))})"


def with_snapshot_ts(df: DataFrame) -> DataFrame:
    """Replace ``snapshot_s`` (seconds since midnight of the service day) with the timestamp ``snapshot_ts``."""
    return with_columns(
        df, snapshot_s=timestamp_from_day_seconds("service_day", "snapshot_s")
    ).withColumnRenamed("snapshot_s", "snapshot_ts")
