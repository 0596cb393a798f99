"""Parse polled departure boards from XML payloads into trains, observations and rejected polls.

An invalid payload never fails a job; it is returned with a rejection reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from railtide.functions.clock import (
    format_day,
    seconds_between,
    to_service_day,
    format_service_time,
)
from railtide.functions.keys import (
    BOARD_CODE_LENGTH,
    day_train_num,
    station_id_from_code,
)
from railtide.functions.parsing import (
    parse_validated_board_time,
    full_match,
    null_if_empty,
    parse_board_time,
)
from railtide.relational import with_columns, evaluate_once, select
from railtide.sources.board_xml import parse_trains

_POLL_COLUMNS = ("poll_id", "station_8d", "request_ts")
_BLANK_PATTERN = r"\s*"

REJECT_SCHEMA = "poll_id bigint, station_8d string, request_ts timestamp_ntz, reason string, payload string"
OBSERVATION_SCHEMA = """
    poll_id bigint, day_train_num string, station_id string, station_8d string, train_pos int,
    train_num string, miss string, term string, etat string, board_date string, request_ts timestamp_ntz,
    expected_ts timestamp_ntz, expected_passage_day date, expected_passage_time string, data_freshness bigint
"""


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse polls into *boards*: one row per poll with its ``trains`` and, if rejected, ``reason`` and ``payload``.

    Polls are deduplicated by ``poll_id`` first. That shuffle also balances the parsing work when payload sizes
    are skewed by station.
    """
    parsed = evaluate_once(
        polls.dropDuplicates(["poll_id"]), trains=parse_trains("payload")
    )
    reason = f"""
        CASE WHEN length(station_8d) <> {BOARD_CODE_LENGTH} THEN 'bad_station'
             WHEN trains IS NULL THEN if(NOT {full_match("payload", _BLANK_PATTERN)}, 'malformed', 'no_payload')
             WHEN size(trains) = 0 THEN 'no_trains'
             WHEN exists(trains, train -> train.num = '' OR {parse_board_time("train.date")} IS NULL) THEN 'bad_train'
        END"""
    validated = evaluate_once(parsed, reason=reason)
    return select(
        validated,
        *_POLL_COLUMNS,
        "trains",
        "reason",
        payload="if(reason IS NULL, NULL, payload)",
    )


def explode_trains(boards: DataFrame) -> DataFrame:
    """Explode well-formed boards into one row per train, with a 0-based ``train_pos`` and unvalidated text fields."""
    return select(
        boards.selectExpr(*_POLL_COLUMNS, "inline(trains)"),
        "poll_id",
        train_pos="pos",
        station_8d="station_8d",
        request_ts="request_ts",
        board_date=null_if_empty("date"),
        date_mode="mode",
        train_num=null_if_empty("num"),
        **{name: null_if_empty(name) for name in ("miss", "term", "etat")},
    )


def get_rejected_polls(boards: DataFrame) -> DataFrame:
    """Return the rejected polls in ``REJECT_SCHEMA``. One invalid train rejects its whole poll."""
    return select(
        boards.where("reason IS NOT NULL"), *_POLL_COLUMNS, "reason", "payload"
    )


def deduplicate_trains(boards: DataFrame) -> DataFrame:
    """Keep the first entry per train and service day on each accepted board, leaving rejected boards unchanged.

    Sorting a board's array makes its duplicates adjacent, so this needs no shuffle.
    """
    dedup_key = f"concat(train.num, '_', unix_date({to_service_day(parse_validated_board_time('train.date'))}))"
    sorted_entries = f"sort_array(transform(trains, train -> struct({dedup_key} AS name, train.pos AS pos)))"
    may_have_duplicates = (
        "reason IS NULL AND size(array_distinct(trains.num)) < size(trains)"
    )
    sorted_boards = evaluate_once(
        boards, by_name=f"if({may_have_duplicates}, {sorted_entries}, NULL)"
    )
    first_entries = "filter(by_name, (entry, place) -> entry.name IS DISTINCT FROM get(by_name, place - 1).name)"
    unique_trains = (
        f"coalesce(transform({first_entries}, entry -> trains[entry.pos]), trains)"
    )
    return with_columns(
        evaluate_once(sorted_boards, kept=unique_trains), trains="kept"
    ).drop("by_name", "kept")


def extract_observations(boards: DataFrame) -> DataFrame:
    """Return one row per accepted poll, service day and train, in ``OBSERVATION_SCHEMA``."""
    return extract_estimates(deduplicate_trains(boards))


def extract_estimates(boards: DataFrame) -> DataFrame:
    """Extract rows like ``extract_observations`` but keep duplicates, for callers that deduplicate downstream.

    ``data_freshness`` is the number of seconds between the request and the expected passage.
    """
    trains = evaluate_once(
        explode_trains(boards.where("reason IS NULL")),
        expected_ts=parse_validated_board_time("board_date"),
    )
    estimates = with_columns(
        with_columns(trains, expected_passage_day=to_service_day("expected_ts")),
        day_train_num=day_train_num(format_day("expected_passage_day"), "train_num"),
        station_id=station_id_from_code("station_8d"),
        expected_passage_time=format_service_time("expected_ts"),
        data_freshness=seconds_between("request_ts", "expected_ts"),
    )
    return select(estimates, *StructType.fromDDL(OBSERVATION_SCHEMA).names)
