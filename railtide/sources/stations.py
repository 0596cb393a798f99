"""The hand-kept station files that come with a download, and choosing which stations to poll."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtide.functions.keys import BOARD_CODE_LENGTH, station_id_from_code
from railtide.functions.logic import lookup, is_in, quoted, string_array
from railtide.functions.parsing import full_match
from railtide.network import POLLED_LINES
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    join_summary,
    select,
)
from railtide.sources.feeds import FILE, header_lines
from railtide.storage.scratch import materialize

STATION_LISTS = ("all", "responding", "top", "scheduled")
STATION_LINES_FILE = "station_lines.csv"


def parse_station_lists(
    feed_lines: DataFrame, names: Sequence[str] = STATION_LISTS
) -> DataFrame:
    """The distinct 7- and 8-digit codes on the named lists, each also as a 7-digit ``station_id``."""
    if not names or set(names) - set(STATION_LISTS):
        raise ValueError(
            f"station lists are named {', '.join(STATION_LISTS)}, not {names!r}"
        )
    list_of_file = {f"stations_{name}.csv": quoted(name) for name in names}
    entries = with_columns(
        feed_lines.where(is_in("file_name", list_of_file)),
        entry="explode(split(line_text, ','))",
    )
    codes = select(
        entries, list_name=lookup("file_name", list_of_file), station_code="trim(entry)"
    )
    distinct = codes.where(full_match("station_code", r"\d{7,8}")).distinct()
    return with_columns(distinct, station_id=station_id_from_code("station_code"))


def get_stations_for_lines(
    feed_lines: DataFrame, lines: Sequence[str] = POLLED_LINES
) -> DataFrame:
    """The stations that the station-by-line file flags for any of the lines, with the flagged ones."""
    file_lines = feed_lines.where(f"file_name = '{STATION_LINES_FILE}'")
    headers = with_columns(header_lines(file_lines), names="split(header, ';')")
    body = join_summary(file_lines, headers, FILE).where("line_no <> header_no")
    records = evaluate_once(body, fields="split(line_text, ';')").where(
        "size(fields) = size(names)"
    )
    coded = with_columns(
        records, station_8d="get(fields, int(array_position(names, 'code_uic')) - 1)"
    )
    flags = with_columns(
        coded.where(full_match("station_8d", r"\d{8}")),
        line=f"explode({string_array(lines)})",
    )
    return aggregate(
        flags.where("get(fields, int(array_position(names, line)) - 1) <> ''"),
        ["station_8d"],
        station_id=station_id_from_code("station_8d"),
        line_names="array_join(sort_array(collect_set(line)), ',')",
    )


def validate_board_codes(stations: Sequence[str]) -> list[str]:
    """The distinct codes in order. One of the wrong length raises ``ValueError``."""
    codes = sorted({str(code) for code in stations})
    if wrong := [code for code in codes if len(code) != BOARD_CODE_LENGTH]:
        raise ValueError(
            f"a board's station code has {BOARD_CODE_LENGTH} characters, unlike {wrong}"
        )
    return codes


def filter_polls_by_stations(
    polls: DataFrame, stations: Sequence[str] | DataFrame | None
) -> tuple[DataFrame, str]:
    """The polls of a list of board codes, of a table's distinct ``station_8d``, or of all stations for ``None``.

    Also returns a name for that choice. A stream goes by it, so that with other stations it looks at all polls again.
    """
    if stations is None:
        return polls, "all"
    if isinstance(stations, DataFrame):
        # Written out, the list has a known size before any payload is shuffled to meet it.
        chosen = materialize(select(stations, "station_8d"), "stations")
        (name,) = chosen.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(station_8d)), 0))"
        ).first()
        return polls.join(chosen, "station_8d", "left_semi"), name
    codes = validate_board_codes(stations)
    return (
        polls.where(is_in("station_8d", codes)),
        hashlib.sha256(repr(codes).encode()).hexdigest()[:16],
    )
