"""Timetable queries for routes, stops, services, trips and stop times, with filters and configurable detail.

``level`` selects the columns: 0 returns only ids, and each higher level adds an entity. Every level returns
the same rows, because the inner joins that drop orphan rows are always applied.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.functions.keys import (
    BOARD_CODE_LENGTH,
    STATION_ID_LENGTH,
    station_id_from_stop,
)
from railtide.functions.logic import all_of, is_in, quoted
from railtide.functions.parsing import (
    parse_day,
    parse_decimal,
    parse_integer,
    parse_service_time,
)
from railtide.operators.calendar import get_active_services
from railtide.operators.schedule import (
    IS_FIRST_STOP,
    filter_active_trips,
    get_timed_stops,
)
from railtide.periods import Day, DayRange, to_service_seconds
from railtide.relational import (
    with_columns,
    hint_sort_merge_join,
    with_row_number,
    select,
    top_n_per_key,
)
from railtide.sources.schemas import (
    AGENCIES,
    CALENDARS,
    ROUTES,
    STOP_TIMES,
    STOPS,
    TRIPS,
    TimetableTable,
)
from railtide.sources.warehouse import Timetable

Levels = Sequence[Sequence[TimetableTable]]

# Entities added at each detail level of a listing, starting at level 1.
ROUTE_LEVELS: Levels = ([ROUTES], [AGENCIES])
TRIP_LEVELS: Levels = ([TRIPS], [CALENDARS], [ROUTES], [AGENCIES])
STOP_TIME_LEVELS: Levels = (
    [STOP_TIMES],
    [TRIPS],
    [STOPS],
    [ROUTES, AGENCIES, CALENDARS],
)

# Parsers for columns stored as strings but returned as numbers or dates.
_COLUMN_PARSERS = {
    "direction_id": parse_integer,
    "stop_sequence": parse_integer,
    "start_date": parse_day,
    "end_date": parse_day,
    "stop_lat": parse_decimal,
    "stop_lon": parse_decimal,
}

# Every station also has a "StopArea" record, which no train serves.
_STOP_POINT_PREFIX = "StopPoint"


@dataclass(frozen=True)
class TripFilter:
    """Filter criteria for trips. All conditions are optional and are combined with AND."""

    line: str | None = None
    trip_ids: Sequence[str] | None = None
    on_day: Day | None = None
    begun_by: str | None = None
    not_arrived_at: str | None = None


@dataclass(frozen=True)
class StopFilter:
    """Filter criteria for the stops of the selected trips. Departure bounds are inclusive service times."""

    stop_id: str | None = None
    station_code: str | None = None
    departs_from: str | None = None
    departs_until: str | None = None

    def condition(self) -> Sql:
        """Build the SQL predicate for stop times that have a ``departure_seconds`` column."""
        conditions = []
        if self.stop_id is not None:
            conditions.append(f"stop_id = {quoted(self.stop_id)}")
        if self.station_code is not None:
            code = str(self.station_code)
            if len(code) not in (STATION_ID_LENGTH, BOARD_CODE_LENGTH):
                raise ValueError(
                    f"a station code has 7 or 8 characters, unlike {code!r}"
                )
            conditions.append(f"endswith(stop_id, {quoted(code[:STATION_ID_LENGTH])})")
        if self.departs_from is not None:
            conditions.append(
                f"departure_seconds >= {to_service_seconds(self.departs_from)}"
            )
        if self.departs_until is not None:
            conditions.append(
                f"departure_seconds <= {to_service_seconds(self.departs_until)}"
            )
        return all_of(conditions)


def get_entities_for_level(levels: Levels, level: int) -> list[TimetableTable]:
    """Return the entities included at the given detail level."""
    if level not in range(len(levels) + 1):
        raise ValueError(
            f"the level of detail goes from 0 to {len(levels)}, not {level!r}"
        )
    return [entity for entities in levels[:level] for entity in entities]


def join_trip_details(
    timetable: Timetable, trip_filter: TripFilter = TripFilter()
) -> DataFrame:
    """Join matching trips to their calendar, route and agency, dropping trips that lack any of them."""
    trips_with_routes = timetable.trips.join(timetable.routes, "route_id").join(
        timetable.agencies, "agency_id"
    )
    trips = trips_with_routes.join(timetable.calendars, "service_id")
    if trip_filter.line is not None:
        trips = trips.where(f"route_short_name = {quoted(trip_filter.line)}")
    if trip_filter.trip_ids is not None:
        trips = trips.where(is_in("trip_id", trip_filter.trip_ids))
    if trip_filter.on_day is not None:
        active_services = get_active_services(
            timetable.calendars,
            timetable.calendar_dates,
            DayRange.of(trip_filter.on_day),
        )
        trips = trips.join(active_services, "service_id", "left_semi")
    if trip_filter.begun_by is not None or trip_filter.not_arrived_at is not None:
        active_trips = filter_active_trips(
            get_timed_stops(timetable).where(IS_FIRST_STOP),
            trip_filter.begun_by,
            trip_filter.not_arrived_at,
        )
        trips = trips.join(active_trips, "trip_id", "left_semi")
    return trips


def join_stop_time_details(
    timetable: Timetable,
    trip_filter: TripFilter = TripFilter(),
    stop_filter: StopFilter = StopFilter(),
    services: DataFrame | None = None,
) -> DataFrame:
    """Join matching stop times to ``join_trip_details`` and their stops, and add ``departure_seconds``.

    If given, ``services`` filters the trips and adds its columns. It is joined to the trips rather than the much
    larger stop times. Stops are joined last to avoid shuffling their long string columns with every stop time.
    """
    stop_times = with_columns(
        timetable.stop_times, departure_seconds=parse_service_time("departure_time")
    )
    trips = join_trip_details(timetable, trip_filter)
    filtered_trips = trips if services is None else trips.join(services, "service_id")
    return (
        stop_times.where(stop_filter.condition())
        .join(filtered_trips, "trip_id")
        .join(timetable.stops, "stop_id")
    )


def list_trips(
    timetable: Timetable, trip_filter: TripFilter = TripFilter(), level: int = 4
) -> DataFrame:
    """List trips. Levels 1 to 4 add the trip, calendar, route and agency columns, in that order."""
    return select(
        join_trip_details(timetable, trip_filter),
        **_get_columns_for_level(TRIP_LEVELS, level),
    )


def list_stop_times(
    timetable: Timetable,
    trip_filter: TripFilter = TripFilter(),
    stop_filter: StopFilter = StopFilter(),
    level: int = 4,
) -> DataFrame:
    """List stop times. Levels 1 to 3 add the stop time, trip and stop columns; level 4 adds route, agency and calendar."""
    columns = _get_columns_for_level(STOP_TIME_LEVELS, level) | (
        {"departure_seconds": "departure_seconds"} if level else {}
    )
    return select(
        join_stop_time_details(timetable, trip_filter, stop_filter), **columns
    )


def list_routes(
    timetable: Timetable, one_per_line: bool = True, level: int = 2
) -> DataFrame:
    """List routes with a known agency, by default only the lowest route id per line. Level 2 adds the agency columns."""
    routes = timetable.routes.join(timetable.agencies, "agency_id")
    if one_per_line:
        routes = top_n_per_key(routes, ["route_short_name"], "route_id")
    return select(routes, **_get_columns_for_level(ROUTE_LEVELS, level))


def list_services(
    timetable: Timetable, on_day: Day | None = None, level: int = 1
) -> DataFrame:
    """List all services, with a ``runs_on_day`` flag if ``on_day`` is given. Level 1 adds the calendar columns."""
    columns = _get_columns_for_level([[CALENDARS]], level)
    if on_day is None:
        return select(timetable.calendars, **columns)
    active_services = get_active_services(
        timetable.calendars, timetable.calendar_dates, DayRange.of(on_day)
    )
    return select(
        timetable.calendars.join(active_services, "service_id", "left"),
        **columns,
        runs_on_day="day IS NOT NULL",
    )


def list_stop_points(
    timetable: Timetable,
    stop_id: str | None = None,
    line: str | None = None,
    level: int = 1,
) -> DataFrame:
    """List stop points, optionally filtered by ``stop_id`` or ``line``. Level 1 adds the stop columns and ``station_id``."""
    stop_points = timetable.stops.where(f"startswith(stop_id, '{_STOP_POINT_PREFIX}')")
    if stop_id is not None:
        stop_points = stop_points.where(f"stop_id = {quoted(stop_id)}")
    if line is not None:
        stop_points = stop_points.join(
            _get_served_stops(timetable).where(f"line = {quoted(line)}"),
            "stop_id",
            "left_semi",
        )
    columns = _get_columns_for_level([[STOPS]], level) | (
        {"station_id": station_id_from_stop("stop_id")} if level else {}
    )
    return select(stop_points, **columns)


def list_stop_points_by_line(timetable: Timetable) -> DataFrame:
    """Return one row per line and stop point served by any of its trips."""
    return _get_served_stops(timetable).join(list_stop_points(timetable), "stop_id")


def order_and_limit(
    df: DataFrame, order_by: Sequence[str], limit: object = None
) -> DataFrame:
    """Return the first ``limit`` rows. ``order_by`` must define a total order for the result to be deterministic.

    The limit often comes directly from a request, so a zero or non-numeric value returns ``df`` unchanged.
    """
    row_limit = _parse_limit(limit)
    return df if row_limit is None else df.orderBy(*order_by).limit(row_limit)


def get_first_page(
    df: DataFrame, order_by: Sequence[str], limit: object = None
) -> DataFrame:
    """Apply ``order_and_limit`` and add ``row_no``, ``total_rows`` (before the limit) and ``page_rows`` (after it)."""
    total_rows = df.selectExpr("count(*)").scalar()
    row_limit = _parse_limit(limit)
    if row_limit is None:
        return with_columns(
            with_row_number(df, order_by).withColumn("total_rows", total_rows),
            page_rows="total_rows",
        )
    page = with_columns(
        order_and_limit(df, order_by, row_limit),
        row_no=f"row_number() OVER (ORDER BY {', '.join(order_by)})",
    )
    return with_columns(
        page.withColumn("total_rows", total_rows),
        page_rows=f"least(total_rows, {row_limit})",
    )


def _parse_limit(limit: object) -> int | None:
    try:
        row_limit = int(limit)
    except (TypeError, ValueError, OverflowError):
        return None
    if row_limit < 0:
        raise ValueError(f"a limit cannot be negative, unlike {limit!r}")
    return row_limit or None


def _get_served_stops(timetable: Timetable) -> DataFrame:
    lines = select(timetable.routes, "route_id", line="route_short_name").where(
        "line IS NOT NULL"
    )
    stop_times = hint_sort_merge_join(timetable.stop_times).join(
        timetable.trips.join(lines, "route_id"), "trip_id"
    )
    return select(stop_times, "line", "stop_id").distinct()


def _get_columns_for_level(levels: Levels, level: int) -> dict[str, Sql]:
    names = [
        name
        for entity in get_entities_for_level(levels, level)
        for name in entity.columns
    ] or levels[0][0].key
    return {
        name: _COLUMN_PARSERS[name](name) if name in _COLUMN_PARSERS else name
        for name in names
    }
