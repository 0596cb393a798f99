"""Jobs that join the timetable to the stored departures to analyze delays, coverage and delay propagation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import DELAY_COLUMNS, RUN_STOP_KEY
from railtide.network import SERVICE_DAY_CUTOFF
from railtide.operators.delays import (
    coverage,
    line_report,
    station_state,
    summarize_days,
)
from railtide.operators.listings import StopFilter, TripFilter, order_and_limit
from railtide.operators.matching import resolve_trains, with_passed_flags
from railtide.operators.propagation import (
    SAFE_GAP_SECONDS,
    compute_blocking_scores,
    build_section_traversals,
    find_preceding_trains,
    with_previous_stop,
)
from railtide.operators.records import (
    clean_flat_records,
    count_records,
    flatten,
    nest_records,
)
from railtide.operators.schedule import filter_active_trips
from railtide.periods import Day, DayRange, SnapshotGrid
from railtide.plans.defaults import FIRST_DAY, LAST_DAY, NOON, TEMPO
from railtide.plans.inputs import load_day_frame, load_matches
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize


def line_delay_report(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Main report: count scheduled and observed stops, with mean and median delay, per service day and line."""
    return line_report(load_day_frame(spark, data_dir, start, end))


def day_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    as_of: str = SERVICE_DAY_CUTOFF,
) -> DataFrame:
    """Return the day frame: every scheduled stop with its board estimate, delay and passed flags."""
    return with_passed_flags(load_day_frame(spark, data_dir, start, end), as_of).select(
        *DELAY_COLUMNS
    )


def active_stop_times(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Return all stops of the trips active at a given time of day, with delays and passed flags."""
    active_stops = filter_active_trips(
        load_day_frame(spark, data_dir, start, end), begun_by=at, not_arrived_at=at
    )
    return with_passed_flags(active_stops, at).select(
        *RUN_STOP_KEY,
        "line",
        "stop_sequence",
        "scheduled_ts",
        "delay",
        "passed_schedule",
        "passed_realtime",
    )


def departures_trip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored departure to its scheduled stop, identifying unscheduled and ambiguous trains."""
    warehouse = Warehouse(spark, data_dir)
    return resolve_trains(warehouse.read("departures"), warehouse.timetable())


def nested_records(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    line: str | None = None,
    trip_ids: Sequence[str] | None = None,
    active_at: str | None = None,
    station_code: str | None = None,
    level: int = 3,
    matched_only: bool = False,
    limit: object = None,
) -> DataFrame:
    """Return each scheduled stop as a nested record of its stop time, trip, stop and stored departure."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange.of(start, end)
    trip_filter = TripFilter(
        line, trip_ids, begun_by=active_at, not_arrived_at=active_at
    )
    stop_filter = StopFilter(station_code=station_code)
    records = nest_records(
        warehouse.timetable(),
        warehouse.departures(days),
        days,
        trip_filter,
        stop_filter,
        level,
    )
    return order_and_limit(
        records.where("realtime IS NOT NULL") if matched_only else records,
        RUN_STOP_KEY,
        limit,
    )


def timetable_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    line: str | None = None,
    active_at: str | None = None,
    station_code: str | None = None,
    limit: object = None,
) -> DataFrame:
    """Count the trips and stop times that ``nested_records`` returns per day, and how many have an estimate."""
    filters = {
        "line": line,
        "active_at": active_at,
        "station_code": station_code,
        "limit": limit,
    }
    return count_records(
        nested_records(spark, data_dir, start=start, end=end, level=0, **filters)
    )


def flat_records(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    level: int = 3,
    matched_only: bool = True,
) -> DataFrame:
    """Flatten the nested records (matched only by default) into cleaned ``<entity>_<field>`` columns."""
    records = nested_records(
        spark, data_dir, start=start, end=end, level=level, matched_only=matched_only
    )
    return clean_flat_records(
        flatten(records.drop("trip_id", "stop_id") if level else records)
    )


def station_recent_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
    drop_zero: bool = False,
) -> DataFrame:
    """Compute mean and median delay per stop and snapshot, over trains due 30 minutes before to 5 minutes after."""
    return station_state(
        load_day_frame(spark, data_dir, start, end),
        SnapshotGrid.every(tempo),
        drop_zero=drop_zero,
    )


def day_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    as_of: str = NOON,
) -> DataFrame:
    """Summarize each day's trips and its passed and pending stops, both scheduled and observed."""
    return summarize_days(load_day_frame(spark, data_dir, start, end), as_of)


def realtime_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    per: Sequence[str] = ("line", "stop_id"),
) -> DataFrame:
    """Compute the share of scheduled stops with a board estimate, grouped by line, stop or any schedule column."""
    return coverage(load_matches(spark, data_dir, start, end), per)


def previous_stop_delay(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Return each stop with the delay and scheduled time of the same train's previous stop."""
    stops = with_previous_stop(load_day_frame(spark, data_dir, start, end))
    return stops.select(
        *RUN_STOP_KEY,
        "stop_sequence",
        "delay",
        "previous_delay",
        "previous_scheduled_ts",
    )


def preceding_train_delay(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Return each scheduled stop with the delay of the preceding train observed there, to study knock-on delays."""
    columns = (
        *RUN_STOP_KEY,
        "line",
        "direction_id",
        "scheduled_s",
        "observed_s",
        "delay",
    )
    day_frame = materialize(
        load_day_frame(spark, data_dir, start, end).select(*columns), "day-frame"
    )
    return find_preceding_trains(day_frame)


def section_blocking_score(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    safe_gap_seconds: int = SAFE_GAP_SECONDS,
) -> DataFrame:
    """Score each section's potential to block following trains, in seconds of added delay per following train."""
    return compute_blocking_scores(
        build_section_traversals(
            load_day_frame(spark, data_dir, start, end), safe_gap_seconds
        )
    )
