"""Jobs that build the datasets for exploratory plots and line diagrams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import RUN_KEY, RUN_STOP_KEY
from railtide.network import LOCAL_ZONE
from railtide.operators import delays, diagrams, profiles, stations
from railtide.operators.matching import build_day_frame
from railtide.operators.stop_order import order_stops, stop_links
from railtide.periods import Day, DayRange
from railtide.plans.defaults import FIRST_DAY, LAST_DAY
from railtide.plans.inputs import load_day_frame, load_matches, load_schedule
from railtide.relational import select
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize
from railtide.storage.tables import rebalance_for_write, format_partition_name

# Spark omits partition columns from the data files, so partition by a copy of the line column.
_TRAJECTORY_PARTITION_COLUMNS = ("line_name", "service_day")


def station_hourly_stops(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Count scheduled stops per stop, calendar day and hour."""
    return stations.count_hourly_stops(load_schedule(spark, data_dir, start, end))


def peak_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    quantile: float = 0.8,
) -> DataFrame:
    """Return the stops whose peak hourly traffic is above the given quantile across all stops."""
    peaks = materialize(
        stations.compute_hourly_peaks(load_schedule(spark, data_dir, start, end)),
        "peaks",
    )
    return stations.filter_busiest_stops(peaks, quantile)


def station_name_ambiguity(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Count the distinct stops that share a name. Names are not unique, so stops are never selected by name."""
    return stations.summarize_name_ambiguity(load_schedule(spark, data_dir, start, end))


def stops_per_trip_histogram(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Build a histogram of the number of stops per run that matched a board departure."""
    return delays.matched_stops_histogram(load_matches(spark, data_dir, start, end))


def delay_by_hour_line(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Compute mean delay by scheduled hour and line."""
    return delays.mean_delay_by_hour(
        load_day_frame(spark, data_dir, start, end), by="line"
    )


def delay_by_hour_weekday(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Compute mean delay by scheduled hour and weekday."""
    return delays.mean_delay_by_hour(
        load_day_frame(spark, data_dir, start, end), by="weekday"
    )


def delay_sequence_pivot(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Pivot each long run's delays by stop sequence."""
    return profiles.pivot_delays_by_sequence(
        _load_long_trips_frame(spark, data_dir, start, end)
    )


def most_delayed_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    quantile: float = 0.9,
) -> DataFrame:
    """Return the long runs whose mean or maximum delay is above the given quantile across all long runs."""
    runs = materialize(
        profiles.summarize_long_runs(
            _load_long_trips_frame(spark, data_dir, start, end)
        ),
        "long-runs",
    )
    return profiles.flag_most_delayed(runs, quantile).where("high_mean OR high_max")


def delay_profile_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    ordinary: int = 200,
    delayed: int = 50,
) -> DataFrame:
    """Deterministically sample delay profiles for plotting, from ordinary long runs and the most delayed ones."""
    day_frame = _load_long_trips_frame(spark, data_dir, start, end)
    stops = materialize(
        day_frame.select(*RUN_STOP_KEY, "stop_sequence", "delay"), "long-trip-stops"
    )
    sampled = profiles.sample_profiles(
        stops,
        profiles.flag_most_delayed(profiles.summarize_long_runs(stops)),
        ordinary,
        delayed,
    )
    return sampled.select("sample_name", *stops.columns)


def trip_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    zone: str = LOCAL_ZONE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each run's stops and times as JSON records for line diagrams, partitioned by line and service day.

    Partitions outside the date range are left unchanged.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    days = DayRange.of(start, end)
    runs = diagrams.build_trajectories(warehouse.timetable(), days, zone)
    runs = materialize(runs.where("line IS NOT NULL").drop("route_id"), "trajectories")
    json_fields = {
        "begin": "begin_time",
        "end": "end_time",
        "stops": "stops",
        "trip": "trip_id",
        "line": "line",
    }
    records = select(runs, "service_day", line_name="line", **json_fields)
    export_table = warehouse.result(
        "trajectories", _TRAJECTORY_PARTITION_COLUMNS, file_format="json"
    )
    export_table.replace_partitions(
        rebalance_for_write(records, _TRAJECTORY_PARTITION_COLUMNS),
        [format_partition_name(service_day=day) for day in days],
    )
    return runs


def timetable_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build the trip-by-stop matrix of scheduled times for every route and day."""
    runs = diagrams.build_trajectories(
        Warehouse(spark, data_dir).timetable(), DayRange.of(start, end), zone
    )
    return diagrams.build_stop_matrix(
        materialize(runs.select(*RUN_KEY, "route_id", "stops"), "trajectories")
    )


def route_section_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    min_shared_stops: int = 5,
    calling_at_all: Sequence[str] = (),
    calling_at_any: Sequence[str] = (),
) -> DataFrame:
    """Return the runs that overlap their line's longest itinerary, aligned to it for time-distance diagrams.

    Optionally filter to runs calling at all, or any, of the given stations on that itinerary.
    """
    columns = (
        *RUN_STOP_KEY,
        "line",
        "station_id",
        "stop_rank",
        "trip_stop_count",
        "scheduled_ts",
    )
    schedule = materialize(
        load_schedule(spark, data_dir, start, end).select(*columns), "schedule"
    )
    aligned_runs = diagrams.align_to_longest_itinerary(schedule, min_shared_stops)
    filtered_runs = diagrams.filter_runs_by_stations(
        aligned_runs, calling_at_all, calling_at_any
    )
    return filtered_runs.select(
        *RUN_STOP_KEY, "line", "section_trip_id", "section_position", "scheduled_ts"
    )


def route_stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a single stop order per route and direction by merging stopping, express and short trips."""
    warehouse = Warehouse(spark, data_dir)
    return order_stops(
        stop_links(warehouse.read("trips"), warehouse.read("stop_times"))
    )


def _load_long_trips_frame(
    spark: SparkSession, data_dir: str, start: Day, end: Day
) -> DataFrame:
    schedule = profiles.filter_long_trips(load_schedule(spark, data_dir, start, end))
    return build_day_frame(
        schedule, Warehouse(spark, data_dir).departures(DayRange.of(start, end))
    )
