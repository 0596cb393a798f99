"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Spark's ``multiLine`` option reads each file in one task, because a task in the middle of a file cannot know whether it
starts inside quotes. Here every block of a file is scanned under both start states. A one-row summary per block then
resolves the actual state, and only the lines of multiline records are grouped and reassembled.
"""

from pyspark.sql import DataFrame, SparkSession

from railtide.functions import Sql
from railtide.functions.csv import ends_in_quotes, is_whole_record
from railtide.functions.logic import quoted
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    join_summary,
    select,
    union_all,
)
from railtide.storage.files import Folder
from railtide.storage.scratch import materialize

MAX_RECORD_CHARACTERS = 1 << 24

_BLOCK_KEY = ("file_name", "block")
_RECORD_KEY = ("file_name", "first_line")


def read_records(
    spark: SparkSession,
    folder: str,
    is_quoted: Sql = "true",
    max_characters: int = MAX_RECORD_CHARACTERS,
) -> DataFrame:
    """Read each record in a folder's files as ``file_name``, ``line_no`` (of its first line) and ``line_text``.

    A file may also be a folder of part files, read in name order. Records end with LF or CRLF; both are preserved
    inside quotes. Quotes are only interpreted where ``is_quoted`` is true.

    A quote that is not closed properly within ``max_characters`` is treated as malformed. Its lines are returned as
    separate records, so one truncated line does not consume the rest of the file.
    """
    lines = materialize(_scan_blocks(_read_lines(spark, folder), is_quoted), "download")
    numbered = select(
        join_summary(lines, _compute_block_start_states(lines), _BLOCK_KEY),
        "file_name",
        "line_text",
        line_no="lines_before + place",
        first_line="coalesce(lines_before + if(starts_inside, first_if_inside, first_if_outside), open_record)",
        is_open="if(starts_inside, open_if_inside, open_if_outside)",
    )
    is_single_line = "first_line = line_no AND NOT is_open"
    fragments = numbered.where(f"NOT ({is_single_line})")
    is_complete = (
        f"any(NOT is_open) AND sum(length(line_text) + 1) <= {max_characters:d}"
    )
    fragments = join_summary(
        fragments, aggregate(fragments, _RECORD_KEY, is_whole=is_complete), _RECORD_KEY
    )
    record_text = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    reassembled = with_columns(
        aggregate(fragments.where("is_whole"), _RECORD_KEY, line_text=record_text),
        line_no="first_line",
    )
    record_dfs = (
        numbered.where(is_single_line),
        fragments.where("NOT is_whole"),
        reassembled,
    )
    return union_all(
        select(
            df, "file_name", "line_no", line_text=_strip_carriage_return("line_text")
        )
        for df in record_dfs
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    folder = Folder(spark, path)
    if not (names := folder.glob("[^._]*")):
        raise FileNotFoundError(f"no files in {path}")
    return union_all(
        select(
            spark.read.text(folder.child(name), lineSep="\n"),
            file_name=quoted(name),
            block="struct(_metadata.file_name AS part, _metadata.file_block_start AS start)",
            serial="monotonically_increasing_id()",
            line_text="value",
        )
        for name in names
    )


def _scan_blocks(lines: DataFrame, is_quoted: Sql) -> DataFrame:
    """Compute each line's position in its block (``place``) and its end state for both possible block start states.

    ``open_if_*`` is true if the record continues on the next line. ``first_if_*`` is the position of the record's first
    line, or null if that is in an earlier block.
    """
    continuation_line = """concat('"', line_text)"""
    has_quote = """contains(line_text, '"')"""
    classified = evaluate_once(
        lines,
        opens=f"{has_quote} AND {is_quoted} AND {ends_in_quotes('line_text')}",
        stays=f"NOT {has_quote} OR {ends_in_quotes(continuation_line)}",
        closes=f"{has_quote} AND {is_whole_record(_strip_carriage_return(continuation_line))}",
    )
    # A line that cannot continue a quoted field starts a new record, regardless of the previous state.
    classified = with_columns(
        classified,
        from_outside="opens",
        from_inside="stays OR opens AND NOT closes",
        fits="stays OR closes",
    )
    block_window = f"PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY serial"
    scanned = with_columns(
        _with_quote_states(classified, block_window),
        place=f"row_number() OVER ({block_window})",
    )
    state_columns = {}
    for state in ("outside", "inside"):
        state_columns[f"open_if_{state}"] = (
            f"if(inside_if_{state}, from_inside, from_outside)"
        )
        state_columns[f"first_if_{state}"] = (
            f"max(if(inside_if_{state} AND fits, NULL, place)) OVER ({block_window})"
        )
    return select(scanned, *_BLOCK_KEY, "place", "line_text", **state_columns)


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each block.

    ``lines_before`` is the block's line offset in its file, ``starts_inside`` is whether it starts inside quotes, and
    ``open_record`` is the first line number of the last record that began before it.
    """
    blocks = aggregate(
        lines,
        _BLOCK_KEY,
        size="max(place)",
        **{
            f"from_{state}": f"max_by(open_if_{state}, place)"
            for state in ("outside", "inside")
        },
        **{
            f"last_if_{state}": f"max(first_if_{state})"
            for state in ("outside", "inside")
        },
    )
    file_window = "PARTITION BY file_name ORDER BY block"
    blocks = with_columns(
        _with_quote_states(blocks, file_window),
        lines_before=f"sum(size) OVER ({file_window}) - size",
    )
    last_record_start = (
        "lines_before + if(inside_if_outside, last_if_inside, last_if_outside)"
    )
    open_record = f"max({last_record_start}) {_over_preceding_rows(file_window)}"
    return select(
        blocks,
        *_BLOCK_KEY,
        "lines_before",
        starts_inside="inside_if_outside",
        open_record=open_record,
    )


def _with_quote_states(transitions: DataFrame, window_spec: Sql) -> DataFrame:
    """Flag whether each line or block starts inside quotes, for both possible initial states.

    Each row is a state transition with end states ``from_outside`` and ``from_inside``. It preserves, toggles or sets
    the state, so the current state is the last one set plus the number of toggles since, modulo 2.
    """
    with_flips = with_columns(
        with_columns(transitions, flip="int(from_outside AND NOT from_inside)"),
        flips=f"sum(flip) OVER ({window_spec})",
    )
    reset_value = "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    with_last_set = with_columns(
        with_flips,
        last_set=f"last({reset_value}, true) {_over_preceding_rows(window_spec)}",
    )
    if_outside, if_inside = (
        f"(coalesce(last_set, {initial_state}) + flips - flip) % 2 = 1"
        for initial_state in (0, 1)
    )
    return with_columns(
        with_last_set, inside_if_outside=if_outside, inside_if_inside=if_inside
    )


def _over_preceding_rows(window_spec: Sql) -> Sql:
    return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _strip_carriage_return(text: Sql) -> Sql:
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
