"""Tests for key lookups and upserts on the departures table."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from railtide.operators.lookups import look_up_departures
from railtide.plans import lookups
from railtide.relational import select, create_small_df
from railtide.sources import departures as stored_departures
from railtide.sources.departures import DepartureTable, with_import_metadata
from railtide.sources.schemas import DEPARTURE_COLUMNS
from railtide.storage import layers
from tests.support import (
    DAY,
    at,
    make_board_payload,
    list_files,
    measured,
    collect_sorted_rows,
    stop_id,
    trip_id,
)

REQUESTS_SCHEMA = (
    "service_day date, trip_id string, stop_id string, asked_ts timestamp_ntz"
)


def make_departures_df(spark, ids, request_time="07:00:00"):
    """Build one departure per ID in the range, with ten stations per train and the same request time."""
    columns = {
        "station_id": "string(1000000 + id % 10)",
        "day_train_num": f"concat('{DAY}_', lpad(id div 10, 6, '0'))",
        **dict.fromkeys(("expected_passage_day", "request_day"), f"'{DAY}'"),
        "expected_passage_time": "'08:00:00'",
        "request_time": f"'{request_time}'",
    }
    ids_df = spark.range(ids.start, ids.stop, ids.step, 1)
    return with_import_metadata(
        select(ids_df, **dict.fromkeys(DEPARTURE_COLUMNS, "'60'") | columns)
    )


def make_departure_table(spark, path, imported=range(0)):
    return DepartureTable(spark, str(path), make_departures_df(spark, imported))


@pytest.mark.parametrize("batch_size", [20, 3000])
def test_upsert_shuffle_does_not_grow_with_partition_size(spark, tmp_path, batch_size):
    rows_shuffled = []
    for partition_size in (10_000, 100_000):
        table = make_departure_table(
            spark, tmp_path / str(partition_size), imported=range(partition_size)
        )
        with measured(spark) as metrics:
            table.upsert(make_departures_df(spark, range(batch_size), "07:02:00"))
        rows_shuffled.append(metrics.rows_shuffled)
        assert (
            sum(pq.read_table(layer_dir).num_rows for layer_dir in table.locations())
            == batch_size
        )
    assert rows_shuffled[1] <= 1.01 * rows_shuffled[0] < 10 * batch_size
    counts_df = table.read().groupBy("request_time").count()
    assert collect_sorted_rows(counts_df) == [
        ("07:00:00", partition_size - batch_size),
        ("07:02:00", batch_size),
    ]


def test_point_lookups_prune_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_departures, "ROW_GROUP_ROWS", 5000)
    table = make_departure_table(spark, tmp_path, imported=range(200_000))
    table.compact([f"day={DAY}"])
    table.upsert(make_departures_df(spark, range(50, 60), "07:02:00"))
    files = [
        str(file)
        for layer_dir in table.locations()
        for file in Path(layer_dir).glob("*.parquet")
    ]
    keys_per_file = [
        pq.read_table(file, partitioning=None)["day_train_num"].to_pylist()
        for file in files
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    probe_sql = f"SELECT count(*), count_if(bloom_filter_excludes) FROM parquet_bloom_probe({files}, 'day_train_num', 'x')"
    [(row_groups, skipped)] = duckdb.sql(probe_sql).fetchall()
    assert skipped == row_groups > 40

    requests = [
        {"service_day": date(2017, 2, 15), "trip_id": trip_id(n), "stop_id": stop_id(3)}
        for n in (5, 9999, 77777)
    ]
    with measured(spark) as metrics:
        result_df = look_up_departures(
            create_small_df(spark, requests, REQUESTS_SCHEMA), table.of_days([DAY])
        )
        assert collect_sorted_rows(result_df, "is_found", "request_time") == [
            (False, None),
            (True, "07:00:00"),
            (True, "07:02:00"),
        ]
    assert metrics.rows_read < 2 * 5000 and metrics.rows_shuffled < 20


def test_upsert_retries_after_concurrent_write(spark, tmp_path, monkeypatch):
    """A concurrent job commits a newer estimate for train 0 between this upsert's read and write."""
    original_append = DepartureTable.append
    concurrent_batches = [make_departures_df(spark, range(10), "07:04:00")]

    def append_after_concurrent_write(table, *args):
        if concurrent_batches:
            make_departure_table(spark, tmp_path).upsert(concurrent_batches.pop())
        original_append(table, *args)

    monkeypatch.setattr(DepartureTable, "append", append_after_concurrent_write)
    table = make_departure_table(spark, tmp_path)
    table.upsert(make_departures_df(spark, range(20), "07:02:00"))
    assert collect_sorted_rows(
        table.rows().groupBy("day_train_num", "request_time").count()
    ) == [
        (f"{DAY}_000000", "07:04:00", 10),
        (f"{DAY}_000001", "07:02:00", 10),
    ]


def test_layer_merge_and_compaction_preserve_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    table, expected = make_departure_table(
        spark, tmp_path, imported=range(30)
    ), dict.fromkeys(range(30), "07:00:00")
    for ids, request_time in (
        (range(20, 40), "07:04:00"),
        (range(0, 50, 3), "07:02:00"),
        (range(25, 60, 2), "07:06:00"),
    ):
        table.upsert(make_departures_df(spark, ids, request_time))
        expected |= {
            row_id: max(request_time, expected.get(row_id, "")) for row_id in ids
        }
    assert len(table.locations()) <= 2

    changed_hours_before = table.changed_hours()
    files_before = list_files(tmp_path)
    table.upsert(make_departures_df(spark, range(30), "06:00:00"))
    assert list_files(tmp_path) == files_before
    for _ in range(2):
        stored_rows = collect_sorted_rows(
            table.read(), "day_train_num", "station_id", "request_time"
        )
        assert [request_time for *_, request_time in stored_rows] == [
            expected[row_id] for row_id in sorted(expected)
        ]
        table.compact([f"day={DAY}"])
    assert (len(table.locations()), table.changed_hours()) == (1, changed_hours_before)


def test_stop_requests_are_served_from_timetable_and_latest_polls(
    spark, network, tmp_path, output_dir
):
    network.service("weekends", flags="0000011")
    network.trip(1, ["08:00:00", "25:10:00"])
    network.trip(2, ["09:00:00"], service="weekends")
    network.seen(1, ["08:01:00", "25:11:00"], etat="late")
    network.seen(2, ["09:00:00"], data_freshness="nan")
    network.poll(
        1, 1, at("01:00", "2017-02-16"), make_board_payload((1, "16/02/2017 01:15"))
    )
    wednesday = date(2017, 2, 15)
    saturday = date(2017, 2, 18)
    next_day = "2017-02-16"
    cases = {
        (wednesday, 1, 0, at("08:00")): (
            True,
            "late",
            at("08:01"),
            "C",
            at("08:00"),
            60,
            True,
            False,
        ),
        (wednesday, 1, 0, at("08:01")): (
            True,
            "late",
            at("08:01"),
            "C",
            at("08:00"),
            60,
            True,
            True,
        ),
        (wednesday, 1, 1, None): (
            True,
            None,
            at("01:15", next_day),
            "C",
            at("01:10", next_day),
            300,
            None,
            None,
        ),
        (wednesday, 2, 0, at("10:00")): (True, *[None] * 7),
        (saturday, 2, 0, at("10:00")): (
            False,
            None,
            None,
            "C",
            at("09:00", "2017-02-18"),
            None,
            False,
            None,
        ),
        (wednesday, 3, 7, at("10:00")): (False, *[None] * 7),
        (None, 1, 0, at("10:00")): (False, *[None] * 7),
    }
    expected = {
        (day, trip_id(train), stop_id(stop), ts, *response)
        for (day, train, stop, ts), response in cases.items()
    }
    spark.createDataFrame(
        [row[:4] for row in expected] * 2, REQUESTS_SCHEMA
    ).write.parquet(str(tmp_path / "requests"))

    job_kwargs = {
        "data_dir": network.write(),
        "requests": str(tmp_path / "requests"),
        "output_dir": output_dir,
    }
    actual = collect_sorted_rows(lookups.serve_stop_requests(spark, **job_kwargs))
    assert (set(actual), len(actual)) == (expected, len(expected))
    with pytest.raises(LookupError):
        lookups.serve_stop_requests(
            spark, **job_kwargs, catch_up=False, fail_on_miss=True
        )
