"""Point lookups for individual stops. Each table is filtered to the requested keys before it is joined."""

from dataclasses import replace

from pyspark.sql import DataFrame

from railtide.columns import BOARD_KEY, RUN_STOP_KEY
from railtide.functions.clock import format_day, timestamp_from_day_seconds
from railtide.functions.keys import (
    day_train_num,
    station_id_from_stop,
    train_num_from_trip,
)
from railtide.operators.calendar import with_runs_flag
from railtide.operators.matching import (
    match_stops,
    build_match_targets,
    with_observed_seconds,
)
from railtide.pruning import KeySet
from railtide.relational import with_columns, select
from railtide.sources.warehouse import Timetable


def with_board_key(requests: DataFrame) -> DataFrame:
    """Add the departure board join key, derived from ``service_day``, ``trip_id`` and ``stop_id``."""
    train_key = day_train_num(format_day("service_day"), train_num_from_trip("trip_id"))
    return with_columns(
        requests, station_id=station_id_from_stop("stop_id"), day_train_num=train_key
    )


def look_up_departures(
    requests: DataFrame, departures: DataFrame, fail_on_miss: bool = False
) -> DataFrame:
    """Add the stored departure and ``is_found`` to requested ``(service_day, trip_id, stop_id)`` rows.

    The key follows from the ids alone, so the timetable is not consulted. With ``fail_on_miss`` a request
    that finds nothing raises ``LookupError`` at once.
    """
    keyed_requests = with_board_key(requests)
    results = match_stops(
        keyed_requests, KeySet(keyed_requests, BOARD_KEY).narrow(departures)
    )
    results = results.withColumnRenamed("is_matched", "is_found")
    return require_all_found(results) if fail_on_miss else results


def resolve_stop_requests(
    requests: DataFrame, departures: DataFrame, timetable: Timetable
) -> DataFrame:
    """Look up board and timetable data for each requested stop, and flag whether it was passed by its ``asked_ts``.

    ``requests`` must come from ``with_board_key`` and is scanned several times. A stop can appear on the boards
    without being scheduled, and vice versa; columns that depend on the missing source are null.
    """
    estimates = select(
        with_observed_seconds(departures), *BOARD_KEY, "etat", "observed_s"
    )
    timestamped_df = with_columns(
        match_stops(_with_schedule(requests, timetable), estimates),
        observed_ts=timestamp_from_day_seconds("service_day", "observed_s"),
        scheduled_ts=timestamp_from_day_seconds("service_day", "scheduled_s"),
    )
    return select(
        timestamped_df.withColumnRenamed("is_matched", "is_found"),
        *(
            *RUN_STOP_KEY,
            "asked_ts",
            "is_found",
            "etat",
            "observed_ts",
            "line",
            "scheduled_ts",
        ),
        delay="observed_s - scheduled_s",
        passed_schedule="scheduled_ts <= asked_ts",
        passed_realtime="observed_ts <= asked_ts",
    )


def require_all_found(results: DataFrame) -> DataFrame:
    """Return ``results`` unchanged, or raise ``LookupError`` if any request is unmatched."""
    if unmatched_row := select(
        with_board_key(results.where("NOT is_found")), *BOARD_KEY
    ).first():
        raise LookupError(
            f"no departure of train {unmatched_row.day_train_num} at station {unmatched_row.station_id}"
        )
    return results


def _with_schedule(requests: DataFrame, timetable: Timetable) -> DataFrame:
    """Add ``line`` and ``scheduled_s`` where the trip serves the stop that day, without exploding calendars by day."""
    trip_keys = KeySet(requests, ["trip_id"])
    stop_keys = KeySet(requests, ["stop_id"])
    pruned_tables = {
        name: trip_keys.narrow(getattr(timetable, name))
        for name in ("trips", "stop_times")
    }
    match_targets = build_match_targets(
        replace(timetable, **pruned_tables, stops=stop_keys.narrow(timetable.stops))
    )
    joined_df = requests.join(
        match_targets.drop("station_id", "train_num"), ["trip_id", "stop_id"], "left"
    )
    # Unmatched requests have a null service_id, which would skew the calendar joins, so salt it with trip_id.
    salted_df = with_columns(
        joined_df,
        service_id="coalesce(service_id, trip_id)",
        day=format_day("service_day"),
    )
    flagged_df = with_runs_flag(
        salted_df, timetable.calendars, timetable.calendar_dates
    )
    return select(
        flagged_df,
        *requests.columns,
        line="if(runs, line, NULL)",
        scheduled_s="if(runs, scheduled_s, NULL)",
    )
