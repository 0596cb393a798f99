"""Tests for the shuffle volume, output size and task parallelism of jobs."""

import gzip
import random
from datetime import date

import pytest

from railtide import sizing
from railtide.columns import SNAPSHOT_STOP_KEY
from railtide.operators.features import build_predictable_rows
from railtide.operators.matching import build_day_frame
from railtide.operators.propagation import (
    compute_blocking_scores,
    build_section_traversals,
)
from railtide.operators.schedule import folded_schedule, scheduled_days
from railtide.periods import SnapshotGrid
from railtide.plans import (
    boards,
    delays,
    lookups,
    predictions,
    saved_frames,
    training,
    training_sets,
)
from railtide.plans.inputs import load_feature_frame
from railtide.sources.warehouse import Warehouse
from tests.support import (
    HEADER_ONLY_FEED_FILES,
    list_files,
    measured,
    collect_sorted_rows,
    session_settings,
    stop_id,
)

WEEK_RANGE = {"start": "20170213", "end": "20170219"}
TRAINS, CALLS = 6, 30
WEEKLY_STOP_COUNT = TRAINS * CALLS * 7


@pytest.fixture
def week(network):
    """Write a daily timetable of hourly all-stops trains. Only the first is observed, one minute late on Wednesday."""
    for train in range(TRAINS):
        network.trip(
            train,
            [f"{8 + train:02d}:{2 * stop_index:02d}:00" for stop_index in range(CALLS)],
        )
    network.seen(0, [f"08:{2 * stop_index + 1:02d}:00" for stop_index in range(CALLS)])
    return network.write()


def test_stops_are_matched_before_exploding_by_day(spark, week):
    with measured(spark) as metrics:
        actual_delays = collect_sorted_rows(delays.day_delays(spark, week), "delay")
    assert actual_delays == [None] * (WEEKLY_STOP_COUNT - CALLS) + [60] * CALLS
    assert metrics.rows_shuffled < WEEKLY_STOP_COUNT / 2


def test_folded_and_exploded_schedules_produce_same_day_frame(spark, network):
    network.service("weekends", flags="0000011")
    network.trip(1, ["08:00:00", "08:10:00", "25:20:00"])
    network.trip(1, ["08:01:00", "bad"], variant=1, service="weekends")
    network.trip(2, ["09:00:00"])
    for day in ("20170218", "20170215", "20170215", "20170216", "20170601"):
        network.seen(1, ["08:02:00", None, "25:21:00"], day=day)
    network.seen(1, ["08:05:00"], miss=None)
    network.seen(2, ["09:01:00"], day_train_num="20170215-000002")
    network.seen(2, ["09:02:00"], station_id=None)
    for table in ("calendars", "stop_times"):
        network.tables[table].append(network.tables[table][0])
    warehouse = Warehouse(spark, network.write())
    days = [date(2017, 2, 15), date(2017, 2, 18), date(2017, 6, 1)]
    actual_df, expected_df = (
        build_day_frame(
            build_schedule(warehouse.timetable(), days), warehouse.read("departures")
        )
        for build_schedule in (folded_schedule, scheduled_days)
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


@pytest.fixture
def follower(network, week):
    """Add a train to `week` that runs ten minutes behind the observed train with the same delay."""
    minutes = [490 + 2 * stop_index for stop_index in range(CALLS)]
    network.trip(99, [f"{minute // 60:02d}:{minute % 60:02d}:00" for minute in minutes])
    network.seen(
        99, [f"{minute // 60:02d}:{minute % 60 + 1:02d}:00" for minute in minutes]
    )
    network.write()


def test_training_set_does_not_shuffle_unobserved_stops(spark, week, follower):
    feature_df = load_feature_frame(spark, week, **WEEK_RANGE)
    with measured(spark) as metrics:
        labels = collect_sorted_rows(
            build_predictable_rows(feature_df, SnapshotGrid.every(30)), "label"
        )
    assert labels == [60] * 8
    assert metrics.rows_shuffled < WEEKLY_STOP_COUNT / 2


def test_nightly_pipeline_does_not_shuffle_full_frames(
    spark, week, follower, monkeypatch
):
    monkeypatch.setattr(saved_frames, "_LEAST_FILE_BYTES", 1)
    monkeypatch.setattr(saved_frames, "TASK_BYTES", 1)
    with measured(spark) as metrics:
        assert (
            training.nightly_rebuild_and_retrain(
                spark, week, **WEEK_RANGE, output_dir=week
            ).collect()
            == []
        )
    assert (
        collect_sorted_rows(Warehouse(spark, week).read("training_rows"), "label")
        == [60] * 8
    )
    assert metrics.rows_shuffled < WEEKLY_STOP_COUNT


def test_station_state_partition_count_scales_with_input_size(spark, week, monkeypatch):
    baseline_df = delays.station_recent_delay(spark, week)
    monkeypatch.setattr(
        sizing, "TASK_BYTES", sizing.get_source_bytes(baseline_df) // 10
    )
    repartitioned_df = delays.station_recent_delay(spark, week)
    assert (
        len(
            set(
                collect_sorted_rows(
                    repartitioned_df.selectExpr("spark_partition_id() AS task"), "task"
                )
            )
        )
        >= 10
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(baseline_df)


def get_reject_writer_task_ids(output_dir):
    """Return the IDs of the tasks that wrote rejected feed lines, parsed from part file names."""
    files = list_files(f"{output_dir}/rejected_feed_lines")
    return {file.name.split("-")[1] for file in files if file.suffix == ".parquet"}


@pytest.fixture
def faulty_downloads(network, monkeypatch):
    """Write twelve feed downloads, each with one synthetic malformed line."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 1000)
    for feed_id in range(12):
        network.download(
            HEADER_ONLY_FEED_FILES | {"stops.txt": ["stop_id", "one,too many"]},
            feed_id=feed_id,
        )
    return network.write()


def test_nested_records_are_exploded_by_day_after_last_shuffle(spark, week):
    with measured(spark) as metrics:
        records = delays.nested_records(spark, week).collect()
    assert (len(records), sum(record.realtime is not None for record in records)) == (
        WEEKLY_STOP_COUNT,
        CALLS,
    )
    assert metrics.rows_shuffled < WEEKLY_STOP_COUNT / 2


def test_departures_export_is_compressed_by_default(spark, week, tmp_path):
    boards.departures_json_export(spark, week, output_dir=str(tmp_path / "packed"))
    boards.departures_json_export(
        spark, week, compression="uncompressed", output_dir=str(tmp_path / "plain")
    )
    (gzip_file,), (json_file,) = tmp_path.glob(
        "packed/**/part-*.json.gz"
    ), tmp_path.glob("plain/**/part-*.json")
    assert gzip.decompress(gzip_file.read_bytes()) == json_file.read_bytes()
    assert (
        len(json_file.read_text().splitlines()) == CALLS
        and gzip_file.stat().st_size < json_file.stat().st_size / 5
    )


def test_flat_records_do_not_shuffle_stops_per_day(spark, week):
    with measured(spark) as metrics:
        sequences = collect_sorted_rows(
            delays.flat_records(spark, week), "stoptime_stop_sequence"
        )
    assert sequences == list(range(CALLS))
    assert metrics.rows_shuffled < WEEKLY_STOP_COUNT / 2


def test_blocking_backtest_shuffles_traversals_once(spark, week):
    with measured(spark) as metrics:
        assert predictions.blocking_forecast_backtest(spark, week).collect() == []
    assert metrics.rows_shuffled < 2 * WEEKLY_STOP_COUNT


def test_raw_to_training_set_writes_rejects_in_parallel(
    spark, faulty_downloads, output_dir
):
    training_sets.raw_to_training_set(
        spark, faulty_downloads, run_time="2017-02-21 04:00:00", output_dir=output_dir
    )
    assert len(get_reject_writer_task_ids(output_dir)) > 1


def test_compaction_shuffles_once_into_partitions_of_bounded_size(
    spark, week, output_dir, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.get_source_bytes(Warehouse(spark, week).read("departures")) // 5,
    )
    with measured(spark) as metrics:
        counts_df = lookups.compact_departures(
            spark, week, **WEEK_RANGE, output_dir=output_dir
        )
    assert (
        collect_sorted_rows(counts_df) == [("20170215", CALLS)]
        and metrics.rows_shuffled == CALLS
    )
    assert sum(file.suffix == ".parquet" for file in list_files(output_dir)) >= 5


def test_blocking_scores_shuffle_traversals_once(spark, week):
    with measured(spark) as metrics:
        sections = collect_sorted_rows(
            delays.section_blocking_score(spark, week),
            "scheduled_trains",
            "mean_headway",
        )
    assert sections == [(TRAINS * 7, 3600.0)] * (CALLS - 1)
    assert metrics.rows_shuffled < 2 * WEEKLY_STOP_COUNT


@pytest.fixture
def busy_week(network):
    """Write a week of daily all-stops trains at a ten-minute headway, all observed one minute late."""
    for train in range(TRAINS):
        minutes = [480 + 10 * train + 2 * stop_index for stop_index in range(CALLS)]
        network.trip(
            train, [f"{minute // 60:02d}:{minute % 60:02d}:00" for minute in minutes]
        )
        for day in range(13, 20):
            network.seen(
                train,
                [f"{minute // 60:02d}:{minute % 60 + 1:02d}:00" for minute in minutes],
                f"201702{day}",
            )
    return network.write()


def test_nightly_training_row_write_parallelism_scales_with_input_size(
    spark, busy_week, monkeypatch
):
    monkeypatch.setattr(saved_frames, "_LEAST_FILE_BYTES", 1)
    monkeypatch.setattr(saved_frames, "TASK_BYTES", 1)
    expected = collect_sorted_rows(
        build_predictable_rows(
            load_feature_frame(spark, busy_week, **WEEK_RANGE), SnapshotGrid.every(30)
        ),
        *SNAPSHOT_STOP_KEY,
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 << 10)
    models_df = training.nightly_rebuild_and_retrain(
        spark, busy_week, **WEEK_RANGE, output_dir=busy_week
    )
    assert collect_sorted_rows(models_df, "line", "n_new_rows") == [
        ("C", len(expected))
    ]
    assert (
        collect_sorted_rows(
            Warehouse(spark, busy_week).read("training_rows"), *SNAPSHOT_STOP_KEY
        )
        == expected
    )
    files = list_files(f"{busy_week}/training_rows")
    assert (
        len({file.name.split("-")[1] for file in files if file.suffix == ".parquet"})
        > 1
    )


def test_flat_records_do_not_shuffle_stop_descriptions_per_stop_time(
    spark, network, week
):
    # Use synthetic random descriptions so that compression does not hide their shuffle size.
    rng, desc_length = random.Random(1), 4000
    for stop in network.tables["stops"]:
        stop["stop_desc"] = rng.randbytes(desc_length // 2).hex()
    network.write()
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        descriptions = collect_sorted_rows(
            delays.flat_records(spark, week), "stop_stop_id", "stop_stop_desc"
        )
    assert descriptions == [
        (stop["stop_id"], stop["stop_desc"]) for stop in network.tables["stops"]
    ]
    assert metrics.bytes_shuffled < TRAINS * CALLS * desc_length


def test_blocking_scores_reuse_traversal_partitioning(spark, busy_week, monkeypatch):
    feature_df = load_feature_frame(spark, busy_week, **WEEK_RANGE)
    monkeypatch.setattr(sizing, "TASK_BYTES", sizing.get_source_bytes(feature_df) // 4)
    with measured(spark) as traversal_metrics:
        build_section_traversals(feature_df).collect()
    with measured(spark) as scoring_metrics:
        scores = collect_sorted_rows(
            compute_blocking_scores(build_section_traversals(feature_df)),
            "followers",
            "mean_headway",
            "blocking_score",
        )
    assert scores == [((TRAINS - 1) * 7, 600.0, 0.0)] * (CALLS - 1)
    assert scoring_metrics.rows_shuffled == traversal_metrics.rows_shuffled
