"""Reshape the schedule for line diagrams: trajectories, trip-by-stop matrices and shared sections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtide.columns import RUN_KEY
from railtide.functions import Sql
from railtide.functions.clock import to_epoch_seconds, timestamp_from_day_seconds
from railtide.functions.logic import all_of, is_in
from railtide.network import LOCAL_ZONE
from railtide.operators.schedule import expand_trips_by_day, get_timed_stops
from railtide.periods import DayRange
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    join_summary,
    select,
)
from railtide.sources.warehouse import Timetable


def build_trajectories(
    timetable: Timetable, days: DayRange, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row per run with ``begin_time``, ``end_time`` and time-ordered ``stops`` as ``(stop_id, time)``.

    Times are epoch seconds. Each trip's stops are aggregated once, then offset to each of its service days.
    Only runs that span a daylight saving time transition need a per-stop conversion.
    """

    def to_epoch(seconds: Sql) -> Sql:
        return to_epoch_seconds(
            timestamp_from_day_seconds("service_day", seconds), zone
        )

    sorted_stops_expr = (
        "sort_array(collect_list(struct(bigint(scheduled_s) AS seconds, stop_id)))"
    )
    runs = evaluate_once(
        aggregate(
            get_timed_stops(timetable), ["trip_id"], calls=sorted_stops_expr
        ).join(expand_trips_by_day(timetable, days), "trip_id"),
        first_shift=f"{to_epoch('calls[0].seconds')} - calls[0].seconds",
        last_shift=f"{to_epoch('element_at(calls, -1).seconds')} - element_at(calls, -1).seconds",
    )
    epoch_stops_expr = f"sort_array(transform(calls, stop -> struct({to_epoch('stop.seconds')} AS seconds, stop.stop_id)))"
    dst_adjusted_runs = with_columns(
        runs,
        calls=f"if(first_shift = last_shift, calls, {epoch_stops_expr})",
        shift="if(first_shift = last_shift, first_shift, 0)",
    )
    return select(
        dst_adjusted_runs,
        *RUN_KEY,
        "route_id",
        "line",
        begin_time="calls[0].seconds + shift",
        end_time="element_at(calls, -1).seconds + shift",
        stops="transform(calls, stop -> named_struct('stop_id', stop.stop_id, 'time', stop.seconds + shift))",
    )


def build_stop_matrix(runs: DataFrame) -> DataFrame:
    """Align the stop times of each ``build_trajectories`` run with its route's ``stop_ids`` for that day.

    Skipped stops have a null time. Arrays are used instead of a pivot, whose column count would grow with the network.
    """
    route_day_key = ["route_id", "service_day"]
    served_stops = select(
        runs, *route_day_key, stop_id="explode(stops.stop_id)"
    ).distinct()
    route_stops = aggregate(
        served_stops, route_day_key, stop_ids="sort_array(collect_list(stop_id))"
    )
    joined_df = evaluate_once(
        join_summary(runs, route_stops, route_day_key), times="map_from_entries(stops)"
    )
    epochs_expr = "transform(stop_ids, stop_id -> try_element_at(times, stop_id))"
    return select(joined_df, *RUN_KEY, "route_id", "stop_ids", stop_epochs=epochs_expr)


def align_to_longest_itinerary(
    schedule: DataFrame, min_shared_stops: int = 5
) -> DataFrame:
    """Align stops with their line's longest run of the day, keeping runs that share at least ``min_shared_stops`` with it."""
    line_stops = schedule.where("line IS NOT NULL")
    # All stops of a run tie, so rank 1 selects a whole itinerary. Each task shuffles only its local top-ranked rows.
    ranked_df = with_columns(
        line_stops,
        place="rank() OVER (PARTITION BY line, service_day ORDER BY trip_stop_count DESC, trip_id)",
    )
    join_keys = ["stop_id", "line", "service_day"]
    sections = select(
        ranked_df.where("place = 1"),
        *join_keys,
        section_trip_id="trip_id",
        section_position="stop_rank",
    )
    aligned_df = join_summary(line_stops, sections, join_keys)
    counted_df = with_columns(
        aligned_df, shared_stops="count(*) OVER (PARTITION BY trip_id, service_day)"
    )
    return counted_df.where(f"shared_stops >= {min_shared_stops:d}")


def filter_runs_by_stations(
    stops: DataFrame, all_stations: Sequence[str] = (), any_station: Sequence[str] = ()
) -> DataFrame:
    """Keep the stops of runs that serve all of ``all_stations`` and, if given, at least one of ``any_station``."""
    station_groups = [[station] for station in all_stations] + (
        [any_station] if any_station else []
    )
    conditions = (
        f"bool_or({is_in('station_id', group)}) OVER (PARTITION BY trip_id, service_day)"
        for group in station_groups
    )
    return (
        with_columns(stops, is_wanted=all_of(conditions))
        .where("is_wanted")
        .drop("is_wanted")
    )
