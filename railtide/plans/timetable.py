"""Queries over the stored timetable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import RUN_KEY, RUN_STOP_KEY, SCHEDULE_COLUMNS
from railtide.functions.clock import is_business_day
from railtide.operators import listings
from railtide.operators.audits import audit_timetable
from railtide.operators.calendar import get_active_services
from railtide.operators.listings import StopFilter, TripFilter
from railtide.operators.schedule import (
    filter_active_trips,
    resolve_stop_times,
    summarize_runs,
    with_match_key_count,
)
from railtide.periods import Day, DayRange
from railtide.plans.defaults import (
    CLOCK_CHANGE_DAY,
    FIRST_DAY,
    LAST_DAY,
    NOON,
    SEASON_END,
    SEASON_START,
)
from railtide.plans.inputs import load_schedule
from railtide.relational import select
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize

# Output columns of each listing at its highest level of detail.
_ROUTE_COLUMNS = (
    "route_id",
    "route_short_name",
    "route_long_name",
    "route_color",
    "agency_id",
    "agency_name",
)
_STOP_COLUMNS = (
    "stop_id",
    "station_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "parent_station",
)
_TRIP_COLUMNS = (
    "trip_id",
    "trip_headsign",
    "direction_id",
    "service_id",
    "start_date",
    "end_date",
    "route_id",
    "route_short_name",
    "route_long_name",
    "agency_id",
    "agency_name",
)
_DEPARTURE_COLUMNS = (
    "trip_id",
    "stop_id",
    "departure_time",
    "departure_seconds",
    "stop_sequence",
    "trip_headsign",
)
_STOP_TIME_COLUMNS = (
    *_DEPARTURE_COLUMNS,
    "direction_id",
    "stop_name",
    "route_id",
    "route_short_name",
    "agency_name",
    "service_id",
    "start_date",
    "end_date",
)


def services_on_day(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = SEASON_START,
    end: Day = SEASON_END,
    respect_weekdays: bool = True,
) -> DataFrame:
    """Return the active services for each day in a date range, based on their calendars and exceptions."""
    warehouse = Warehouse(spark, data_dir)
    calendars = warehouse.read("calendars")
    exceptions = warehouse.read("calendar_dates")
    services = get_active_services(
        calendars, exceptions, DayRange.of(start, end), respect_weekdays
    )
    return select(
        services,
        "service_day",
        "service_id",
        business_day=is_business_day("service_day"),
    )


def service_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    day: Day | None = None,
    running_only: bool = False,
    level: int = 1,
) -> DataFrame:
    """List services with their calendars (ids only at level 0), flagging those that run on ``day`` if given.

    ``running_only`` filters the result to the services that run on that day.
    """
    if running_only and day is None:
        raise ValueError("to keep only the services that run, give a day")
    services = listings.list_services(
        Warehouse(spark, data_dir).timetable(), day, level
    )
    return services.where("runs_on_day") if running_only else services


def day_timetable(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Return the scheduled stops for each service day in a date range, with their line and departure time."""
    return load_schedule(spark, data_dir, start, end).select(*SCHEDULE_COLUMNS)


def active_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    begun_by: str | None = NOON,
    not_arrived_at: str | None = NOON,
) -> DataFrame:
    """Return the runs started by ``begun_by`` and not finished at ``not_arrived_at``. Either may be ``None``."""
    runs = filter_active_trips(
        summarize_runs(load_schedule(spark, data_dir, start, end)),
        begun_by,
        not_arrived_at,
    )
    return runs.select(*RUN_KEY, "line", "first_departure", "last_departure")


def timetable_match_keys(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Return each scheduled stop's departure board join key and the number of stops that share it."""
    keys = load_schedule(spark, data_dir, start, end).select(
        *RUN_STOP_KEY, "station_id", "train_num", "day_train_num"
    )
    return with_match_key_count(materialize(keys, "match-keys")).select(
        *keys.columns, "key_rows"
    )


def resolve_service_times(
    spark: SparkSession, data_dir: str, *, day: Day = CLOCK_CHANGE_DAY
) -> DataFrame:
    """Convert arrival and departure times to timestamps on one service day and compute the dwell time."""
    stop_times = resolve_stop_times(Warehouse(spark, data_dir).read("stop_times"), day)
    return stop_times.select(
        "trip_id", "stop_id", "arrival_ts", "departure_ts", "dwell_seconds"
    )


def distinct_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    one_per_line: bool = True,
    level: int = 2,
    limit: object = None,
) -> DataFrame:
    """List routes with their agency, deduplicated by line if ``one_per_line`` is set."""
    routes = listings.list_routes(
        Warehouse(spark, data_dir).timetable(), one_per_line, level
    )
    return _format_listing(routes, _ROUTE_COLUMNS, limit)


def stop_points(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_id: str | None = None,
    line: str | None = None,
    level: int = 1,
    limit: object = None,
) -> DataFrame:
    """List stop points, excluding the stop areas that duplicate them."""
    stops = listings.list_stop_points(
        Warehouse(spark, data_dir).timetable(), stop_id, line, level
    )
    return _format_listing(stops, _STOP_COLUMNS, limit)


def stations_on_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stop points that each line serves."""
    return listings.list_stop_points_by_line(
        Warehouse(spark, data_dir).timetable()
    ).select("line", "stop_id", "stop_name")


def trips_enriched(
    spark: SparkSession,
    data_dir: str,
    *,
    line: str | None = None,
    trip_ids: Sequence[str] | None = None,
    on_day: Day | None = None,
    active_at: str | None = None,
    level: int = 4,
    limit: object = None,
) -> DataFrame:
    """List trips with their calendar, route and agency. A lower ``level`` returns fewer columns (ids only at 0)."""
    trip_filter = TripFilter(
        line, trip_ids, on_day, begun_by=active_at, not_arrived_at=active_at
    )
    return _format_listing(
        listings.list_trips(Warehouse(spark, data_dir).timetable(), trip_filter, level),
        _TRIP_COLUMNS,
        limit,
    )


def stop_times_enriched(
    spark: SparkSession, data_dir: str, *, level: int = 4
) -> DataFrame:
    """List stop times with their trip, stop, route, agency and calendar. ``level`` affects columns, not rows."""
    return _format_listing(
        listings.list_stop_times(Warehouse(spark, data_dir).timetable(), level=level),
        _STOP_TIME_COLUMNS,
    )


def stop_times_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    line: str | None = None,
    trip_ids: Sequence[str] | None = None,
    on_day: Day | None = None,
    active_at: str | None = None,
    stop_id: str | None = None,
    station_code: str | None = None,
    departs_from: str | None = None,
    departs_until: str | None = None,
    limit: object = None,
) -> DataFrame:
    """Filter departures by line, trips, day, stop, station and time. Omitted filters are ignored."""
    trip_filter = TripFilter(
        line, trip_ids, on_day, begun_by=active_at, not_arrived_at=active_at
    )
    stop_filter = StopFilter(stop_id, station_code, departs_from, departs_until)
    stop_times = listings.list_stop_times(
        Warehouse(spark, data_dir).timetable(), trip_filter, stop_filter
    )
    return _format_listing(stop_times, (*_DEPARTURE_COLUMNS, "service_id"), limit)


def timetable_limit(
    spark: SparkSession, data_dir: str, *, limit: object = 100
) -> DataFrame:
    """Return a deterministic first page of stop times, with row counts. A zero or non-numeric limit is ignored."""
    rows = stop_times_enriched(spark, data_dir).select(
        "trip_id", "stop_id", "departure_time", "stop_name"
    )
    page = listings.get_first_page(rows, ["trip_id", "stop_id"], limit)
    return page.select(
        "trip_id",
        "stop_id",
        "row_no",
        "departure_time",
        "stop_name",
        "page_rows",
        "total_rows",
    )


def timetable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored timetable rows that joins and time parsing would silently drop."""
    return audit_timetable(Warehouse(spark, data_dir).timetable())


def _format_listing(
    listing: DataFrame, columns: Sequence[str], limit: object = None
) -> DataFrame:
    """Select the available ``columns``, sort by them and apply ``limit``. Key columns come first in ``columns``."""
    available_columns = [name for name in columns if name in listing.columns]
    return listings.order_and_limit(
        select(listing, *available_columns), available_columns, limit
    )
