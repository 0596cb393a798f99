"""Build nested records of scheduled stops for serving, and flatten them for analysis."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from railtide.columns import BOARD_KEY, RUN_KEY, RUN_STOP_KEY
from railtide.functions.keys import station_id_from_stop, train_num_from_trip
from railtide.functions.parsing import null_if_unknown, parse_integer
from railtide.operators.calendar import collect_service_days
from railtide.operators.listings import (
    STOP_TIME_LEVELS,
    StopFilter,
    TripFilter,
    get_entities_for_level,
    join_stop_time_details,
)
from railtide.operators.matching import match_stops
from railtide.periods import DayRange
from railtide.relational import aggregate, with_columns, select
from railtide.sources.schemas import DEPARTURE_COLUMNS
from railtide.sources.warehouse import Timetable

# Name of the struct column that holds each table's row in a nested record.
_STRUCT_NAME_BY_TABLE = {
    "stop_times": "stoptime",
    "trips": "trip",
    "stops": "stop",
    "routes": "route",
    "agencies": "agency",
    "calendars": "calendar",
}

_FLAT_ID_COLUMNS = ("trip_id", "stop_id", "stoptime_trip_id", "stoptime_stop_id")
_FLAT_NUMERIC_TYPES = {
    "stoptime_stop_sequence": "int",
    "realtime_data_freshness": "bigint",
}


def nest_records(
    timetable: Timetable,
    departures: DataFrame,
    days: DayRange,
    trip_filter: TripFilter = TripFilter(),
    stop_filter: StopFilter = StopFilter(),
    level: int = 3,
) -> DataFrame:
    """Return one record per scheduled stop: its ids, a struct of raw strings per entity of ``level``, and ``realtime``.

    ``realtime`` is the stored departure, or null if the stop has no matching board entry.
    """
    services = collect_service_days(
        timetable.calendars, timetable.calendar_dates, list(days)
    )
    timed_stops = join_stop_time_details(
        timetable, trip_filter, stop_filter, services
    ).where("departure_seconds IS NOT NULL")
    entities = get_entities_for_level(STOP_TIME_LEVELS, level)
    struct_exprs = {
        _STRUCT_NAME_BY_TABLE[table.name]: f"struct({', '.join(table.columns)})"
        for table in entities
    }

    # Each stop column adds a null field to every departure row in the shuffle, so pack them into structs first.
    # Build the departure struct after the shuffle, so that its key is shuffled only once.
    key_exprs = {
        "station_id": station_id_from_stop("stop_id"),
        "train_num": train_num_from_trip("trip_id"),
    }
    scheduled = select(
        timed_stops, "service_days", "trip_id", "stop_id", **key_exprs, **struct_exprs
    )
    departure_aliases = {
        name if name in BOARD_KEY else f"shown_{name}": name
        for name in DEPARTURE_COLUMNS
    }
    matched = match_stops(scheduled, select(departures, **departure_aliases))
    departure_fields = ", ".join(
        f"{alias} AS {name}" for alias, name in departure_aliases.items()
    )
    return select(
        matched,
        *RUN_STOP_KEY,
        *struct_exprs,
        realtime=f"if(is_matched, struct({departure_fields}), NULL)",
    )


def count_records(records: DataFrame) -> DataFrame:
    """Count ``trips``, ``stop_times`` and ``matched_stop_times`` per service day in nested records."""
    runs = aggregate(
        records, RUN_KEY, stops="count(*)", matched="count(realtime.station_id)"
    )
    count_exprs = {
        "trips": "count(*)",
        "stop_times": "sum(stops)",
        "matched_stop_times": "sum(matched)",
    }
    return aggregate(runs, ["service_day"], **count_exprs)


def flatten(records: DataFrame) -> DataFrame:
    """Recursively flatten structs into ``<struct>_<field>`` columns."""
    field_exprs = {
        "_".join(path): ".".join(f"`{name}`" for name in path)
        for path in _leaves(records.schema)
    }
    return select(records, **field_exprs)


def clean_flat_records(flat_records: DataFrame) -> DataFrame:
    """Replace the upstream missing-value sentinel with null, except in id columns, and cast sequence and freshness to integers."""
    string_columns = [
        field.name
        for field in flat_records.schema
        if isinstance(field.dataType, StringType)
    ]
    null_exprs = {
        name: null_if_unknown(name)
        for name in string_columns
        if name not in _FLAT_ID_COLUMNS
    }
    cast_exprs = {
        name: f"{data_type}({parse_integer(name)})"
        for name, data_type in _FLAT_NUMERIC_TYPES.items()
        if name in string_columns
    }
    return with_columns(flat_records, **(null_exprs | cast_exprs))


def _leaves(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        child_paths = (
            _leaves(field.dataType) if isinstance(field.dataType, StructType) else [()]
        )
        yield from ((field.name, *path) for path in child_paths)
