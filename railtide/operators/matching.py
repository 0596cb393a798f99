"""Match scheduled stops to departure board entries and compute delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtide.columns import BOARD_KEY
from railtide.functions.clock import (
    SECONDS_PER_DAY,
    format_day,
    timestamp_from_day_seconds,
    is_business_day,
)
from railtide.functions.keys import (
    service_day_from_key,
    day_string_from_key,
    day_train_num,
    train_num_from_key,
)
from railtide.functions.parsing import (
    INTEGER_PATTERN,
    null_if_unknown,
    full_match,
    parse_day,
    parse_integer,
    parse_service_time,
)
from railtide.network import SERVICE_DAY_CUTOFF
from railtide.operators.calendar import with_runs_flag
from railtide.operators.schedule import join_trips_to_routes, get_timed_stops
from railtide.periods import to_service_seconds
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    hint_sort_merge_join,
    select,
)
from railtide.sizing import repartition_by_source_size
from railtide.sources.warehouse import Timetable

_TRAIN_STATION_WINDOW = """
    PARTITION BY train_num, station_id ORDER BY entry_day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"""


def match_stops(stops: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join stops to board entries and add ``is_matched``. All stops that share a join key are matched.

    Stops may instead have a ``train_num`` and a ``service_days`` array, which is exploded to one row per day.
    """
    if "service_days" in stops.columns:
        return _match_and_explode(stops, entries)
    joined = stops.join(
        hint_sort_merge_join(with_columns(entries, is_matched="true")),
        list(BOARD_KEY),
        "left",
    )
    return with_columns(joined, is_matched="is_matched IS NOT NULL")


def _match_and_explode(stops: DataFrame, entries: DataFrame) -> DataFrame:
    """Collect each stop's entries before exploding its service days, so it is shuffled once rather than per day."""
    entry_columns = [name for name in entries.columns if name not in BOARD_KEY]
    key_exprs = {
        "train_num": train_num_from_key("day_train_num"),
        "entry_day": service_day_from_key("day_train_num"),
    }
    entry_structs = select(
        entries,
        "station_id",
        **key_exprs,
        entry=f"struct({', '.join([*entry_columns, 'true AS is_matched'])})",
    )
    collected = with_columns(
        repartition_by_source_size(
            stops.unionByName(entry_structs, allowMissingColumns=True), ["train_num"]
        ),
        entry_days=f"collect_list(entry_day) OVER ({_TRAIN_STATION_WINDOW})",
        entries=f"collect_list(if(entry_day IS NULL, NULL, entry)) OVER ({_TRAIN_STATION_WINDOW})",
    )
    first_match_index = "int(array_position(entry_days, service_day))"
    match_count = "size(entry_days) - size(array_remove(entry_days, service_day))"
    exploded = with_columns(collected, service_day="explode(service_days)")
    matched = with_columns(
        exploded,
        entry=f"explode_outer(slice(entries, greatest({first_match_index}, 1), {match_count}))",
    )
    return select(
        matched,
        "station_id",
        day_train_num=day_train_num(format_day("service_day"), "train_num"),
        **{
            name: name
            for name in stops.columns
            if name not in ("station_id", "service_days")
        },
        service_day="service_day",
        **{name: f"entry.{name}" for name in entry_columns},
        is_matched="entry.is_matched IS NOT NULL",
    )


def with_observed_seconds(departures: DataFrame) -> DataFrame:
    """Add ``observed_s``, the passage time in seconds of the key's service day; null if an input is unparseable."""
    # The passage day nearly always equals the key's day, in which case date parsing is skipped.
    key_day = day_string_from_key("day_train_num")
    day_offset = f"datediff({parse_day('expected_passage_day')}, {parse_day(key_day)})"
    day_offset_s = f"if(expected_passage_day = {key_day}, 0, bigint({day_offset}) * {SECONDS_PER_DAY})"
    passage_s = f"{day_offset_s} + {parse_service_time('expected_passage_time')}"
    return evaluate_once(
        departures,
        observed_s=f"if({full_match('data_freshness', INTEGER_PATTERN)}, {passage_s}, NULL)",
    )


def build_day_frame(
    schedule: DataFrame, departures: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the *day frame*: every scheduled stop with its stored board estimate, if any.

    The last estimate stored for a stop is treated as the actual passage time. It is ignored if its day, time
    or freshness is unparseable. ``delay`` is in seconds and negative for an early train. ``passthrough_columns``
    are copied unchanged from the departures. For multiple days, passing a ``folded_schedule`` is much cheaper.
    """
    estimates = select(
        with_observed_seconds(departures),
        *BOARD_KEY,
        *passthrough_columns,
        "observed_s",
        mission=null_if_unknown("miss"),
        data_freshness=f"bigint({parse_integer('data_freshness')})",
    )
    matched = match_stops(schedule, estimates)
    if "service_days" in schedule.columns:
        date_exprs = {
            "scheduled_ts": timestamp_from_day_seconds("service_day", "scheduled_s"),
            "business_day": is_business_day("service_day"),
        }
        board_columns = {
            name: name for name in (*estimates.drop(*BOARD_KEY).columns, "is_matched")
        }
        matched = select(
            matched,
            *matched.drop(*board_columns).columns,
            **date_exprs,
            **board_columns,
        )
    return with_columns(
        matched,
        observed_ts=timestamp_from_day_seconds("service_day", "observed_s"),
        delay="observed_s - scheduled_s",
    )


def with_passed_flags(
    day_frame: DataFrame, as_of: str = SERVICE_DAY_CUTOFF
) -> DataFrame:
    """Flag whether each stop was passed by service time ``as_of``, as scheduled and as observed (null if unobserved)."""
    as_of_s = to_service_seconds(as_of)
    return with_columns(
        day_frame,
        passed_schedule=f"scheduled_s <= {as_of_s}",
        passed_realtime=f"observed_s <= {as_of_s}",
    )


def build_match_targets(timetable: Timetable) -> DataFrame:
    """Return the scheduled stops that board entries can match, without expanding them by service day."""
    stops = get_timed_stops(timetable).join(join_trips_to_routes(timetable), "trip_id")
    return select(
        stops,
        "station_id",
        "train_num",
        "service_id",
        "trip_id",
        "stop_id",
        "line",
        "scheduled_s",
    )


def match_entries(
    entries: DataFrame, targets: DataFrame, timetable: Timetable
) -> DataFrame:
    """Left join board entries to stops by train and station; ``runs`` flags the stops active on the entry's day.

    The calendar is checked only for the day in each entry's key, so no calendar expansion or day range
    is needed. Entries without a candidate stop are retained with ``runs`` set to false.
    """
    parsed_entries = with_columns(
        entries,
        day=day_string_from_key("day_train_num"),
        train_num=train_num_from_key("day_train_num"),
    )
    candidates = hint_sort_merge_join(parsed_entries).join(
        targets, ["station_id", "train_num"], "left"
    )
    # Salt the null service_id of unmatched entries with the train number to avoid skew in the calendar joins.
    salted = with_columns(
        candidates,
        service_id="coalesce(service_id, train_num)",
        service_day=service_day_from_key("day_train_num"),
    )
    return with_columns(
        with_runs_flag(salted, timetable.calendars, timetable.calendar_dates),
        runs="runs AND scheduled_s IS NOT NULL AND service_day IS NOT NULL",
        scheduled_ts=timestamp_from_day_seconds("service_day", "scheduled_s"),
    )


def resolve_trains(departures: DataFrame, timetable: Timetable) -> DataFrame:
    """Count the candidate scheduled stops for each departure, and return the stop's details if the match is unique."""
    # Trips that share a train number and a service run on the same days, so they can be pre-aggregated into one row.
    targets = aggregate(
        build_match_targets(timetable),
        ["station_id", "train_num", "service_id"],
        stops="count(*)",
        **{name: f"min({name})" for name in ("trip_id", "stop_id", "scheduled_s")},
    )
    candidate_count = "sum(if(runs, stops, 0))"
    detail_columns = ("trip_id", "stop_id", "scheduled_ts")
    return aggregate(
        match_entries(select(departures, *BOARD_KEY), targets, timetable),
        [*BOARD_KEY, "train_num"],
        candidates=candidate_count,
        match_status=f"CASE {candidate_count} WHEN 0 THEN 'unscheduled' WHEN 1 THEN 'matched' ELSE 'ambiguous' END",
        **{
            name: f"if({candidate_count} = 1, min({name}) FILTER (WHERE runs), NULL)"
            for name in detail_columns
        },
    ).drop("train_num")
