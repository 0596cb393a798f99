"""Resolve GTFS calendars and calendar exceptions into the active services for each day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from railtide.functions.clock import day_literal, format_day
from railtide.functions.parsing import parse_day
from railtide.periods import DayRange
from railtide.relational import aggregate, with_columns, select, union_all
from railtide.sources.schemas import WEEKDAYS

# GTFS codes for an enabled weekday flag and the two calendar exception types.
_FLAG_SET = "1"
_ADDED = "1"
_REMOVED = "2"

# A larger gap starts a new range, so an outlier date does not generate rows for the years in between.
_MAX_GAP_DAYS = 31


def get_active_services(
    calendars: DataFrame,
    calendar_dates: DataFrame,
    days: DayRange,
    respect_weekdays: bool = True,
) -> DataFrame:
    """Return one row per ``service_day`` in the range (also as ``yyyyMMdd`` in ``day``) and active ``service_id``.

    A service is active on the flagged weekdays of its date range and on added dates, but never on a
    removed date. ``respect_weekdays=False`` ignores the weekday flags.
    """
    explode_days_expr = (
        f"explode(sequence({day_literal(days.first)}, {day_literal(days.last)}))"
    )
    candidates = with_columns(
        with_columns(_weekly_patterns(calendars), service_day=explode_days_expr),
        day=format_day("service_day"),
    )
    day_strings = days.as_texts()
    exceptions = calendar_dates.where(
        f"exception_date BETWEEN '{day_strings[0]}' AND '{day_strings[-1]}'"
    )
    return select(
        _apply_calendar_rules(candidates, exceptions, respect_weekdays).where("runs"),
        "service_day",
        "service_id",
        "day",
    )


def collect_service_days(
    calendars: DataFrame, calendar_dates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Collect the requested days on which each ``service_id`` is active into ``service_days``. Requires at least one day."""
    active_services = union_all(
        get_active_services(calendars, calendar_dates, day_range)
        for day_range in group_days_into_ranges(days)
    )
    filtered_df = active_services.where(
        f"service_day IN ({', '.join(map(day_literal, sorted(days)))})"
    )
    return aggregate(
        filtered_df,
        ["service_id"],
        service_days="sort_array(collect_list(service_day))",
    )


def group_days_into_ranges(days: Collection[date]) -> list[DayRange]:
    """Group days into ranges, splitting at gaps longer than ``_MAX_GAP_DAYS``."""
    ranges: list[DayRange] = []
    for day in sorted(days):
        within_max_gap = ranges and (day - ranges[-1].last).days <= _MAX_GAP_DAYS
        ranges.append(DayRange(ranges.pop().first if within_max_gap else day, day))
    return ranges


def with_runs_flag(
    df: DataFrame, calendars: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Add a ``runs`` flag indicating whether each row's ``service_id`` is active on its ``service_day`` and ``day``."""
    candidates = df.join(_weekly_patterns(calendars), "service_id", "left")
    return select(
        _apply_calendar_rules(candidates, calendar_dates, respect_weekdays=True),
        *df.columns,
        "runs",
    )


def _weekly_patterns(calendars: DataFrame) -> DataFrame:
    flags = ", ".join(f"{weekday} = '{_FLAG_SET}'" for weekday in WEEKDAYS)
    validity_columns = {
        "valid_from": parse_day("start_date"),
        "valid_until": parse_day("end_date"),
    }
    return select(
        calendars, "service_id", weekdays=f"array({flags})", **validity_columns
    )


def _apply_calendar_rules(
    candidates: DataFrame, calendar_dates: DataFrame, respect_weekdays: bool
) -> DataFrame:
    for flag, exception_type in (("is_added", _ADDED), ("is_removed", _REMOVED)):
        exceptions = calendar_dates.where(f"exception_type = '{exception_type}'")
        exception_flags = select(
            exceptions, "service_id", day="exception_date", **{flag: "true"}
        )
        candidates = candidates.join(exception_flags, ["service_id", "day"], "left")
    is_regular_day = "service_day BETWEEN valid_from AND valid_until"
    if respect_weekdays:
        is_regular_day += " AND weekdays[weekday(service_day)]"
    has_calendar = "weekdays IS NOT NULL"
    return with_columns(
        candidates,
        runs=f"{has_calendar} AND is_removed IS NULL AND (is_added OR {is_regular_day}) IS TRUE",
    )
