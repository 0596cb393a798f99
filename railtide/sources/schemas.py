"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Iterable
from dataclasses import dataclass


def _build_string_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


@dataclass(frozen=True)
class TimetableTable:
    """A GTFS table definition: its source file, columns (all stored as strings) and constraints."""

    name: str
    file_name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    required: bool = True
    # (column, referenced table) pairs.
    foreign_keys: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The stored columns in order, key first."""
        return self.key + self.attributes


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS files and fields loaded into the timetable.
AGENCIES = TimetableTable(
    name="agencies",
    file_name="agency.txt",
    key=("agency_id",),
    attributes=("agency_name", "agency_url", "agency_timezone", "agency_lang"),
    required=False,
)
ROUTES = TimetableTable(
    name="routes",
    file_name="routes.txt",
    key=("route_id",),
    attributes=(
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "route_url",
        "route_color",
        "route_text_color",
    ),
    required=False,
    foreign_keys=(("agency_id", "agencies"),),
)
TRIPS = TimetableTable(
    name="trips",
    file_name="trips.txt",
    key=("trip_id",),
    attributes=("route_id", "service_id", "trip_headsign", "direction_id", "block_id"),
    foreign_keys=(("route_id", "routes"), ("service_id", "calendars")),
)
STOP_TIMES = TimetableTable(
    name="stop_times",
    file_name="stop_times.txt",
    key=("trip_id", "stop_id"),
    attributes=(
        "arrival_time",
        "departure_time",
        "stop_sequence",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
    ),
    foreign_keys=(("trip_id", "trips"), ("stop_id", "stops")),
)
STOPS = TimetableTable(
    name="stops",
    file_name="stops.txt",
    key=("stop_id",),
    attributes=(
        "stop_name",
        "stop_desc",
        "stop_lat",
        "stop_lon",
        "zone_id",
        "stop_url",
        "location_type",
        "parent_station",
    ),
)
CALENDARS = TimetableTable(
    name="calendars",
    file_name="calendar.txt",
    key=("service_id",),
    attributes=(*WEEKDAYS, "start_date", "end_date"),
)
CALENDAR_DATES = TimetableTable(
    name="calendar_dates",
    file_name="calendar_dates.txt",
    key=("service_id", "exception_date", "exception_type"),
    attributes=(),
    foreign_keys=(("service_id", "calendars"),),
)

TIMETABLE_TABLES = {
    table.name: table
    for table in (AGENCIES, ROUTES, TRIPS, STOP_TIMES, STOPS, CALENDARS, CALENDAR_DATES)
}


def get_timetable_tables(names: Iterable[str]) -> list[TimetableTable]:
    """Return the named tables without duplicates. Raise ``ValueError`` if a name is unknown or none is given."""
    requested = set(names)
    if not requested or requested - TIMETABLE_TABLES.keys():
        raise ValueError(
            f"timetable tables are {', '.join(TIMETABLE_TABLES)}, not {sorted(requested)}"
        )
    return [table for name, table in TIMETABLE_TABLES.items() if name in requested]


# The latest board estimate per station, service day and train. All columns are strings.
DEPARTURE_COLUMNS = (
    "station_id",
    "day_train_num",
    "board_date",
    "station_8d",
    "train_num",
    "miss",
    "term",
    "etat",
    "expected_passage_day",
    "expected_passage_time",
    "request_day",
    "request_time",
    "data_freshness",
)

SCHEMAS = {
    **{
        name: _build_string_schema(table.columns)
        for name, table in TIMETABLE_TABLES.items()
    },
    "departures": _build_string_schema(DEPARTURE_COLUMNS),
    "feed_lines": "feed_id bigint, feed_day date, file_name string, line_no bigint, line_text string",
    "board_polls": "poll_id bigint, station_8d string, request_ts timestamp_ntz, payload string",
    "events": "event_id bigint, ts timestamp_ntz",
    "training_rows": """
        trip_id string, stop_id string, service_day date, snapshot_ts timestamp_ntz, tempo int,
        line string, mission string, direction_id int, last_observed_delay bigint,
        line_station_median_delay double, line_median_delay double, sequence_diff int,
        scheduled_trip_time bigint, rolling_trips_on_line bigint, business_day boolean, label bigint
    """,
    "predictors": """
        model_id bigint, created_ts timestamp_ntz, line string, training_set_start string,
        training_set_end string, features array<string>, coefficients array<double>, intercept double,
        library_version string, model_steps string, score_description string, delay_threshold int
    """,
}
