"""Data quality checks that substitute for database constraints and help diagnose missing data."""

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.functions.keys import BOARD_CODE_LENGTH, station_id_from_code
from railtide.functions.logic import lookup, is_in, quoted
from railtide.functions.parsing import INTEGER_PATTERN, SERVICE_TIME_PATTERN, full_match
from railtide.relational import (
    aggregate,
    join_summary,
    select,
    create_small_df,
    union_all,
)
from railtide.sources.feeds import DOWNLOAD, record_key
from railtide.sources.schemas import TIMETABLE_TABLES, TimetableTable
from railtide.sources.warehouse import Timetable

# Check name -> (source table, key column, referenced table).
_FOREIGN_KEY_CHECKS = {
    "route_without_agency": ("routes", "agency_id", "agencies"),
    "trip_without_route": ("trips", "route_id", "routes"),
    "trip_without_calendar": ("trips", "service_id", "calendars"),
    "trip_without_stop_times": ("trips", "trip_id", "stop_times"),
    "exception_without_calendar": ("calendar_dates", "service_id", "calendars"),
    "stop_time_without_trip": ("stop_times", "trip_id", "trips"),
    "stop_time_without_stop": ("stop_times", "stop_id", "stops"),
}

# Check name -> predicate that each stop_times row must satisfy.
_FORMAT_CHECKS = {
    "unreadable_departure_time": full_match("departure_time", SERVICE_TIME_PATTERN),
    "unreadable_stop_sequence": full_match("stop_sequence", INTEGER_PATTERN),
}

_DOWNLOAD_TABLE_KEY = [*DOWNLOAD, "table_name"]


def audit_timetable(timetable: Timetable) -> DataFrame:
    """Count checked and failed rows per check. Joins or readers would silently drop the failed rows."""
    # Count both sides of every foreign key per id in a single aggregation. Unlike a join, this
    # pre-aggregates hot keys, such as a busy stop, before the shuffle.
    ids = union_all(
        select(
            getattr(timetable, table),
            check_name=quoted(check),
            id=column,
            is_checked=is_checked,
        )
        for check, (
            source_table,
            column,
            referenced_table,
        ) in _FOREIGN_KEY_CHECKS.items()
        for table, is_checked in ((source_table, "true"), (referenced_table, "false"))
    )
    fk_results = aggregate(
        ids,
        ["check_name", "id"],
        n="count_if(is_checked)",
        fails="bool_and(is_checked) OR id IS NULL",
    )
    format_results = [
        select(
            timetable.stop_times,
            check_name=quoted(check),
            n="1L",
            fails=f"{condition} IS NOT TRUE",
        )
        for check, condition in _FORMAT_CHECKS.items()
    ]
    default_rows = [
        {"check_name": check, "n": 0}
        for check in (*_FOREIGN_KEY_CHECKS, *_FORMAT_CHECKS)
    ]
    default_results = create_small_df(
        ids.sparkSession, default_rows, "check_name string, n bigint, fails boolean"
    )
    results = union_all([fk_results.drop("id"), *format_results, default_results])
    return aggregate(
        results,
        ["check_name"],
        rows_checked="sum(n)",
        rows_failed="sum(if(fails, n, 0))",
    )


def audit_feeds(feed_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Report file presence and accepted, rejected, duplicate and orphan record counts per download and table."""
    file_structs = ", ".join(
        f"struct({quoted(name)} AS table_name, bool_or(file_name = {quoted(table.file_name)}) AS file_present)"
        for name, table in TIMETABLE_TABLES.items()
    )
    files = aggregate(feed_lines, DOWNLOAD, files=f"array({file_structs})").selectExpr(
        *DOWNLOAD, "inline(files)"
    )

    # Rejected records have a null key, so they are grouped into one row per file.
    counts = aggregate(
        aggregate(records, [*_DOWNLOAD_TABLE_KEY, "key"], n="count(*)"),
        _DOWNLOAD_TABLE_KEY,
        accepted="sum(if(key IS NULL, 0, n))",
        rejected="sum(if(key IS NULL, n, 0))",
        repeated_keys="sum(if(key IS NULL, 0, n - 1))",
    )
    orphans = _count_orphans(records.where("reject_reason IS NULL"))
    return (
        files.join(counts, _DOWNLOAD_TABLE_KEY, "left")
        .join(orphans, _DOWNLOAD_TABLE_KEY, "left")
        .fillna(0)
    )


def audit_polling(
    schedule: DataFrame,
    polling_list: DataFrame,
    boards: DataFrame,
    departures: DataFrame,
) -> DataFrame:
    """Report whether each scheduled station is listed for polling, with its poll, response and stored departure counts.

    The first stage with no data explains why a station has no observations.
    """
    polls = boards.where(f"length(station_8d) = {BOARD_CODE_LENGTH}")
    station_events = [
        select(schedule, "station_id", kind="'scheduled'"),
        select(polling_list, "station_id", kind="'listed'"),
        select(
            polls,
            station_id=station_id_from_code("station_8d"),
            kind="if(reason IS NULL, 'answered', 'rejected')",
        ),
        select(departures, "station_id", kind="'stored'"),
    ]
    return aggregate(
        union_all(station_events),
        ["station_id"],
        scheduled_stops="count_if(kind = 'scheduled')",
        listed="bool_or(kind = 'listed')",
        polls="count_if(kind IN ('answered', 'rejected'))",
        answered_polls="count_if(kind = 'answered')",
        stored_departures="count_if(kind = 'stored')",
    ).where("scheduled_stops > 0")


def _count_orphans(accepted_df: DataFrame) -> DataFrame:
    """Count records with a foreign key that matches no accepted record in the same download."""
    fk_exprs = {
        name: _foreign_keys(table)
        for name, table in TIMETABLE_TABLES.items()
        if table.foreign_keys
    }
    # Group records with identical foreign keys first, so duplicate lines add no rows to the join.
    record_refs = select(
        accepted_df, *_DOWNLOAD_TABLE_KEY, pointers=lookup("table_name", fk_exprs)
    )
    ref_counts = aggregate(record_refs, record_refs.columns, records="count(*)")
    exploded_refs = ref_counts.selectExpr("*", "inline(pointers)").where(
        "id IS NOT NULL"
    )

    parent_tables = sorted(
        {
            target
            for table in TIMETABLE_TABLES.values()
            for _, target in table.foreign_keys
        }
    )
    parent_keys = select(
        accepted_df.where(is_in("table_name", parent_tables)),
        *DOWNLOAD,
        target="table_name",
        id="key",
    )
    unmatched_refs = join_summary(
        exploded_refs, parent_keys.distinct(), parent_keys.columns, "left_anti"
    )
    return aggregate(
        select(unmatched_refs, *ref_counts.columns).distinct(),
        _DOWNLOAD_TABLE_KEY,
        orphans="sum(records)",
    )


def _foreign_keys(table: TimetableTable) -> Sql:
    values = {
        target: f"field_values[{table.columns.index(column)}]"
        for column, target in table.foreign_keys
    }
    fk_structs = (
        f"struct({quoted(target)} AS target, if({value} IS NULL, NULL, {record_key([value])}) AS id)"
        for target, value in values.items()
    )
    return f"array({', '.join(fk_structs)})"
