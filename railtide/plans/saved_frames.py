"""Cached day frames, built once and reused until their inputs change."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from railtide.columns import SCHEDULE_COLUMNS
from railtide.functions.keys import train_num_from_trip
from railtide.network import SERVICE_DAY_CUTOFF
from railtide.operators.calendar import get_active_services
from railtide.operators.features import CONTEXT_COLUMNS, FRAME_COLUMNS
from railtide.operators.lookups import with_board_key
from railtide.operators.matching import build_day_frame, with_passed_flags
from railtide.operators.schedule import (
    folded_schedule,
    join_trips_to_routes,
    get_timed_stops,
)
from railtide.periods import DayRange
from railtide.relational import aggregate, with_columns, union_all
from railtide.sizing import TASK_BYTES, get_source_bytes, estimate_partition_count
from railtide.sources.warehouse import Timetable, Warehouse
from railtide.storage.tables import (
    VersionedTable,
    rebalance_for_write,
    format_partition_name,
)

TABLE = "day_frames"

_PARTITION_COLUMNS = ("service_day",)
_PASSED_FLAGS = ("passed_schedule", "passed_realtime")
_COLUMNS = tuple(
    dict.fromkeys(
        (
            *SCHEDULE_COLUMNS,
            *FRAME_COLUMNS,
            *CONTEXT_COLUMNS,
            "service_id",
            "is_matched",
            *_PASSED_FLAGS,
        )
    )
)

# Each task writes one file per day. Rebalancing is worth the shuffle when the input per file falls below this size,
# and is nearly free when the whole input fits in one task.
_LEAST_FILE_BYTES = 64 << 10

# Hash of every column a scheduled stop takes from the timetable. Its other columns are derived from these.
_STOP_HASH = """
    xxhash64(to_json(struct(trip_id, stop_id, service_id, route_id, line, direction_id, stop_name, stop_sequence,
                            scheduled_s)))"""


def get_frame_table(warehouse: Warehouse) -> VersionedTable:
    """Return the day frame table, partitioned by service day. Its notes record each partition's input versions."""
    return warehouse.result(TABLE, _PARTITION_COLUMNS)


def get_frame_partitions(days: Collection[date]) -> list[str]:
    """Return the partition names for the given days."""
    return [format_partition_name(service_day=day) for day in days]


def repartition_for_daily_write(rows: DataFrame, day_count: int) -> DataFrame:
    """Rebalance the output of ``repartition_by_source_size`` by service day, only if it is worth the shuffle."""
    is_small = get_source_bytes(rows) < max(
        TASK_BYTES, _LEAST_FILE_BYTES * estimate_partition_count(rows) * day_count
    )
    return rebalance_for_write(rows, _PARTITION_COLUMNS) if is_small else rows


def refresh_frames(
    warehouse: Warehouse, days: DayRange, as_of: str = SERVICE_DAY_CUTOFF
) -> list[date]:
    """Build and save all missing or stale frames in one batch, and return the rebuilt days.

    A frame is stale if its day's departures or scheduled stops have changed, so a new feed invalidates only the
    days that its changes affect.
    """
    table = get_frame_table(warehouse)
    saved_versions, current_versions = _get_saved_input_versions(
        table, days
    ), _get_input_versions(warehouse, days)
    current_versions = {
        day: versions | {"as_of": as_of} for day, versions in current_versions.items()
    }
    changed_inputs = {
        day: _find_changed_inputs(saved_versions[day], current_versions[day])
        for day in days
    }
    days_to_check = [day for day in days if changed_inputs[day] == {"timetable"}]
    stale_days = [day for day in days if changed_inputs[day] - {"timetable"}]
    if days_to_check:
        stale_days += _find_rescheduled_days(
            table.read(get_frame_partitions(days_to_check)),
            warehouse.timetable(),
            days_to_check,
        )

    notes = {
        format_partition_name(service_day=day): current_versions[day]
        for day in days
        if changed_inputs[day]
    }
    if stale_days:
        frames = with_passed_flags(_build_frames(warehouse, stale_days), as_of).select(
            *_COLUMNS
        )
        table.replace_partitions(
            repartition_for_daily_write(frames, len(stale_days)),
            get_frame_partitions(stale_days),
            notes,
        )
    elif notes:
        table.amend(notes=notes)
    return sorted(stale_days)


def load_current_frames(warehouse: Warehouse, days: DayRange) -> DataFrame | None:
    """Return the day frame for a date range, or ``None`` if none of its days has an up-to-date cached frame.

    Cached days are read without scanning the timetable or departures. Only the remaining days are built.
    """
    if not (table := warehouse.published(TABLE)):
        return None
    saved_versions = _get_saved_input_versions(table, days)
    current_versions = _get_input_versions(warehouse, days)
    if not (
        fresh_days := [
            day
            for day in days
            if saved_versions[day]
            and not _find_changed_inputs(saved_versions[day], current_versions[day])
        ]
    ):
        return None
    saved_df = with_board_key(
        table.read(get_frame_partitions(fresh_days)).drop(*_PASSED_FLAGS)
    )
    frames = [with_columns(saved_df, train_num=train_num_from_trip("trip_id"))]
    stale_days = set(days) - set(fresh_days)
    return union_all(
        frames + [_build_frames(warehouse, stale_days)] if stale_days else frames
    )


def _build_frames(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    return build_day_frame(
        folded_schedule(warehouse.timetable(), days), warehouse.departures(days)
    )


def _get_input_versions(
    warehouse: Warehouse, days: DayRange
) -> dict[date, dict[str, str]]:
    """Return each day's current input versions. Missing inputs are omitted, so they never invalidate a frame."""
    timetable_version = (
        {"timetable": warehouse.stamp()} if warehouse.has("stop_times") else {}
    )
    if not warehouse.has("departures"):
        return dict.fromkeys(days, timetable_version)
    return {
        day: timetable_version | {"departures": version}
        for day, version in warehouse.departure_stamps(list(days)).items()
    }


def _get_saved_input_versions(
    table: VersionedTable, days: DayRange
) -> dict[date, dict[str, str]]:
    notes = table.notes()
    return {day: notes.get(format_partition_name(service_day=day), {}) for day in days}


def _find_changed_inputs(
    saved_versions: Mapping[str, str], current_versions: Mapping[str, str]
) -> set[str]:
    return {
        name
        for name, version in current_versions.items()
        if saved_versions.get(name) != version
    }


def _find_rescheduled_days(
    saved_df: DataFrame, timetable: Timetable, days: Collection[date]
) -> list[date]:
    """Return the days whose saved stops differ from the timetable, compared by XOR checksum.

    The timetable checksum is pre-aggregated per service to avoid expanding each stop to one row per day.
    """
    stops = get_timed_stops(timetable).join(join_trips_to_routes(timetable), "trip_id")
    service_checksums = aggregate(
        stops, ["service_id"], checksum=f"bit_xor({_STOP_HASH})"
    )
    active_services = get_active_services(
        timetable.calendars, timetable.calendar_dates, DayRange(min(days), max(days))
    )
    checksums = active_services.join(service_checksums, "service_id").select(
        "service_day", "checksum"
    )
    checksums = checksums.union(saved_df.selectExpr("service_day", _STOP_HASH))
    mismatches = (
        aggregate(checksums, _PARTITION_COLUMNS, rest="bit_xor(checksum)")
        .where("rest != 0")
        .collect()
    )
    return [row.service_day for row in mismatches if row.service_day in days]
