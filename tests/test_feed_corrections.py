"""Tests for feed re-imports and multiline records. All feeds are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from railtide.sources.text_records import read_records
from railtide.sources.warehouse import Warehouse
from tests.support import HEADER_ONLY_FEED_FILES, collect_sorted_rows, session_settings

ORIGINAL_STOP_NAMES = {"A": "Original A", "B": "Original B"}
MONDAYS = (date(2017, 2, 13), date(2017, 2, 20), date(2017, 2, 27))


def make_feed_files(stop_names):
    """Build feed files from a mapping of stop ID to name. ``None`` omits stops.txt, making the feed incomplete."""
    if stop_names is None:
        return {
            name: lines
            for name, lines in HEADER_ONLY_FEED_FILES.items()
            if name != "stops.txt"
        }
    return HEADER_ONLY_FEED_FILES | {
        "stops.txt": ["stop_id,stop_name", *map(",".join, stop_names.items())]
    }


def read_stop_names(spark, data_dir):
    return dict(
        collect_sorted_rows(
            Warehouse(spark, data_dir).read("stops"), "stop_id", "stop_name"
        )
    )


@pytest.fixture
def stops(network):
    for stop_id, name in ORIGINAL_STOP_NAMES.items():
        network.add("stops", stop_id=stop_id, stop_name=name)
    return network


def test_read_records_round_trips_csv_across_partition_boundaries(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "é😀",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        " ",
        "\\",
        '\n"',
        '",\n',
    ]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(250)
    ]
    rows.insert(100, ["spans many blocks", "line\n" * 400, ""])
    for name, line_ending, quoting in (
        ("unix.txt", "\n", csv.QUOTE_MINIMAL),
        ("dos.txt", "\r\n", csv.QUOTE_ALL),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerows(
                rows
            )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "257"}):
        records = collect_sorted_rows(read_records(spark, str(tmp_path)))
    for name in ("unix.txt", "dos.txt"):
        line_numbers, texts = zip(
            *(
                (line_number, text)
                for file, line_number, text in records
                if file == name
            )
        )
        assert [list(csv.reader(io.StringIO(text, newline=""))) for text in texts] == [
            [row] for row in rows
        ]
        assert line_numbers == (
            1,
            *(
                line_number + text.count("\n") + 1
                for line_number, text in zip(line_numbers, texts[:-1])
            ),
        )


def test_malformed_quote_does_not_affect_other_lines(spark, tmp_path):
    records = [
        '1,st"ray',
        '2,"cut',
        "3,fine",
        '4,"two\nlines"',
        '5,"too',
        "long" * 9,
        'end"',
        '6,"never closed',
        "7,x",
    ]
    (tmp_path / "stops.txt").write_text("\n".join(records))
    (tmp_path / "plain.csv").write_text('"one\ntwo"')
    records_df = read_records(
        spark, str(tmp_path), is_quoted="endswith(file_name, '.txt')", max_characters=30
    )
    assert [text for *_, text in collect_sorted_rows(records_df)] == [
        '"one',
        'two"',
        *records,
    ]
