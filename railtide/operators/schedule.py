"""Expand the timetable into scheduled stops: where each train should be, and when.

Trip-level attributes are computed once per trip, before trips are expanded by service day, and
denormalized onto every stop. "In progress at T" and "active at T" then become simple predicates on integer
columns, which Spark pushes below the joins instead of applying after a window over every day's rows.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from railtide.columns import BOARD_KEY
from railtide.functions.clock import (
    day_literal,
    timestamp_from_day_seconds,
    is_business_day,
    seconds_between,
)
from railtide.functions.keys import (
    day_train_num,
    station_id_from_stop,
    train_num_from_trip,
)
from railtide.functions.logic import is_in
from railtide.functions.parsing import (
    null_if_unknown,
    parse_integer,
    parse_service_time,
)
from railtide.operators.calendar import (
    collect_service_days,
    group_days_into_ranges,
    get_active_services,
)
from railtide.periods import Day, DayRange, to_date, to_service_seconds
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    join_summary,
    hint_sort_merge_join,
    select,
    union_all,
)
from railtide.sources.warehouse import Timetable

# True on exactly one stop of each run, so that runs can be counted without a distinct count.
IS_FIRST_STOP = "(stop_rank = 0)"


def join_trips_to_routes(timetable: Timetable) -> DataFrame:
    """Return trips whose route and agency exist, with their line, direction and train number."""
    routes = timetable.routes.join(timetable.agencies, "agency_id", "left_semi")
    return select(
        timetable.trips.join(routes, "route_id"),
        "trip_id",
        "service_id",
        "route_id",
        line=null_if_unknown("route_short_name"),
        direction_id=parse_integer("direction_id"),
        train_num=train_num_from_trip("trip_id"),
    )


def filter_to_trip_lines(timetable: Timetable, trip_ids: Sequence[str]) -> Timetable:
    """Filter the timetable to the given trips and all other trips on the same lines."""
    trips = join_trips_to_routes(timetable)
    requested_trips = trips.where(is_in("trip_id", trip_ids))
    lines = [
        line for (line,) in requested_trips.select("line").dropna().distinct().collect()
    ]
    matching_trips = trips.where(
        f"{is_in('trip_id', trip_ids)} OR {is_in('line', lines)}"
    ).select("trip_id")
    filtered_tables = {
        name: getattr(timetable, name).join(matching_trips, "trip_id", "left_semi")
        for name in ("trips", "stop_times")
    }
    return replace(timetable, **filtered_tables)


def expand_trips_by_day(
    timetable: Timetable, days: DayRange, respect_weekdays: bool = True
) -> DataFrame:
    """Expand ``join_trips_to_routes`` to one row per trip and active ``service_day`` (``day`` is its string form)."""
    services = get_active_services(
        timetable.calendars, timetable.calendar_dates, days, respect_weekdays
    )
    return join_trips_to_routes(timetable).join(services, "service_id")


def get_timed_stops(timetable: Timetable) -> DataFrame:
    """Return stop times that have a known stop and a parseable departure time, with trip-level aggregates.

    Columns ending in ``_s`` count seconds from the midnight that starts the service day. ``stop_rank``
    numbers a trip's stops from 0 by departure, then stop id; unlike ``stop_sequence``, it never has gaps.
    """
    parsed_stop_times = evaluate_once(
        timetable.stop_times, scheduled_s=parse_service_time("departure_time")
    )
    trip_window = "PARTITION BY trip_id ORDER BY scheduled_s, stop_id"
    full_trip_window = (
        f"{trip_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return select(
        parsed_stop_times.where("scheduled_s IS NOT NULL").join(
            timetable.stops, "stop_id"
        ),
        "trip_id",
        "stop_id",
        "stop_name",
        "scheduled_s",
        station_id=station_id_from_stop("stop_id"),
        stop_sequence=parse_integer("stop_sequence"),
        stop_rank=f"row_number() OVER ({trip_window}) - 1",
        trip_stop_count=f"count(*) OVER ({full_trip_window})",
        first_departure_s=f"min(scheduled_s) OVER ({full_trip_window})",
        last_departure_s=f"max(scheduled_s) OVER ({full_trip_window})",
    )


def scheduled_stops(
    timetable: Timetable, days: DayRange, respect_weekdays: bool = True
) -> DataFrame:
    """Build the *schedule*: one row per service day, trip running on that day, and stop."""
    return with_columns(
        get_timed_stops(timetable).join(
            hint_sort_merge_join(
                expand_trips_by_day(timetable, days, respect_weekdays)
            ),
            "trip_id",
        ),
        day_train_num=day_train_num("day", "train_num"),
        scheduled_ts=timestamp_from_day_seconds("service_day", "scheduled_s"),
        business_day=is_business_day("service_day"),
    ).drop("day")


def scheduled_days(timetable: Timetable, days: Collection[date]) -> DataFrame:
    """Apply ``scheduled_stops`` to one or more days that need not be consecutive."""
    stops = union_all(
        scheduled_stops(timetable, day_range)
        for day_range in group_days_into_ranges(days)
    )
    return stops.where(f"service_day IN ({', '.join(map(day_literal, sorted(days)))})")


def folded_schedule(timetable: Timetable, days: Collection[date]) -> DataFrame:
    """Return the schedule for one or more days as one row per trip stop, with a ``service_days`` array."""
    services = collect_service_days(timetable.calendars, timetable.calendar_dates, days)
    return get_timed_stops(timetable).join(
        hint_sort_merge_join(
            join_trips_to_routes(timetable).join(services, "service_id")
        ),
        "trip_id",
    )


def summarize_runs(schedule: DataFrame) -> DataFrame:
    """Return one row per run, with its stop count and its first and last departure."""
    return select(
        schedule.where(IS_FIRST_STOP),
        "service_day",
        "trip_id",
        "line",
        "trip_stop_count",
        "first_departure_s",
        "last_departure_s",
        first_departure=timestamp_from_day_seconds("service_day", "first_departure_s"),
        last_departure=timestamp_from_day_seconds("service_day", "last_departure_s"),
    )


def filter_active_trips(
    stops: DataFrame, begun_by: str | None = None, not_arrived_at: str | None = None
) -> DataFrame:
    """Filter to trips that start at or before ``begun_by`` and end at or after ``not_arrived_at``.

    Both bounds are inclusive service times, and either can be omitted.
    """
    if begun_by is not None:
        stops = stops.where(f"first_departure_s <= {to_service_seconds(begun_by)}")
    if not_arrived_at is not None:
        stops = stops.where(f"last_departure_s >= {to_service_seconds(not_arrived_at)}")
    return stops


def with_match_key_count(schedule: DataFrame) -> DataFrame:
    """Add ``key_rows``: the number of scheduled stops with this row's board join key.

    Nearly every key is unique, so only duplicate keys are joined back.
    """
    duplicate_keys = aggregate(schedule, BOARD_KEY, key_rows="count(*)").where(
        "key_rows > 1"
    )
    return with_columns(
        join_summary(schedule, duplicate_keys, BOARD_KEY, "left"),
        key_rows="coalesce(key_rows, 1)",
    )


def resolve_stop_times(stop_times: DataFrame, day: Day) -> DataFrame:
    """Add ``arrival_ts``, ``departure_ts`` and ``dwell_seconds`` for the given service day."""
    service_day = day_literal(to_date(day))
    resolved = with_columns(
        stop_times,
        arrival_ts=timestamp_from_day_seconds(
            service_day, parse_service_time("arrival_time")
        ),
        departure_ts=timestamp_from_day_seconds(
            service_day, parse_service_time("departure_time")
        ),
    )
    return with_columns(
        resolved, dwell_seconds=seconds_between("arrival_ts", "departure_ts")
    )
