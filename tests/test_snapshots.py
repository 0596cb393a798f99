from datetime import date

import pytest

from railtide.columns import MODEL_FEATURES, RUN_STOP_KEY
from railtide.operators.features import CONTEXT_COLUMNS, DATASETS
from railtide.plans import delays, snapshots, training_sets
from railtide.sources.warehouse import Warehouse
from tests.support import (
    SINGLE_DAY_RANGE,
    assert_same_rows,
    at,
    collect_sorted_rows,
    stop_id,
    trip_id,
)


def test_lookback_window_excludes_twenty_minute_boundary(spark, network):
    for train, observed in enumerate(["11:40:00", "11:40:01", "12:00:00", "12:00:01"]):
        network.trip(train, ["11:40:00"])
        network.seen(train, [observed])
    medians_df = snapshots.line_median_delay(spark, network.write(), **SINGLE_DAY_RANGE)
    assert collect_sorted_rows(
        medians_df, "snapshot_ts", "observations", "line_median_delay"
    ) == [(at("12:00"), 2, 600.5)]


def test_rolling_trips_interval_includes_first_departure_and_excludes_last(
    spark, network
):
    network.trip(1, ["12:00:00", "13:00:00"])
    network.trip(2, ["12:30:00"])
    trip_counts_df = snapshots.rolling_trips_on_line(
        spark, network.write(), **SINGLE_DAY_RANGE
    )
    assert collect_sorted_rows(
        trip_counts_df, "snapshot_ts", "rolling_trips_on_line"
    ) == [(at("12:00"), 1), (at("12:30"), 1)]


def test_last_observed_stop_is_selected_by_sequence_not_timestamp(spark, network):
    network.trip(
        1,
        ["11:30:00", "11:35:00", "11:40:00", "11:55:00", "12:30:00"],
        sequences=[1, 2, 10, 11, 14],
    )
    network.seen(1, {0: "11:59:00", 2: "11:42:00", 4: "12:33:00"})
    network.trip(2, ["11:50:00", "12:20:00"])
    network.seen(2, ["12:01:00", "12:31:00"])
    data_dir = network.write()

    features_df = snapshots.live_feature_vectors(spark, data_dir, **SINGLE_DAY_RANGE)
    assert collect_sorted_rows(
        features_df,
        "trip_id",
        "stop_id",
        "last_observed_delay",
        "sequence_diff",
        "scheduled_trip_time",
    ) == [
        (trip_id(1), stop_id(3), 120, 1, 900),
        (trip_id(1), stop_id(4), 120, 4, 3000),
    ]
    flagged_stops = collect_sorted_rows(
        snapshots.stops_to_predict(spark, data_dir, **SINGLE_DAY_RANGE)
    )
    assert [row[-2:] for row in flagged_stops] == [(True, False)] * 3 + [
        (False, True)
    ] * 2 + [(False, False)] * 2


def test_station_recent_delay_can_exclude_zero_delays(spark, network):
    for train, observed in enumerate(["11:50:00", "11:52:00"]):
        network.trip(train, ["11:50:00"])
        network.seen(train, [observed])
    state_df = delays.station_recent_delay(
        spark, network.write(), **SINGLE_DAY_RANGE, drop_zero=True
    )
    assert collect_sorted_rows(
        state_df, "matched_stops", "mean_delay", "median_delay"
    ) == [(2, 120.0, 120.0)]


@pytest.mark.parametrize(
    ("time", "moment"),
    [("08:00:00", at("08:00")), ("25:00:00", at("01:00", "2017-02-16"))],
)
def test_grid_features_match_single_snapshot_for_upcoming_stops(
    spark, medium_data, time, moment
):
    grid_df = snapshots.snapshot_grid_features(spark, medium_data, **SINGLE_DAY_RANGE)
    grid_rows = collect_sorted_rows(
        grid_df.where(f"snapshot_ts = TIMESTAMP_NTZ '{moment}'"),
        *snapshots.MATRIX_COLUMNS,
    )
    state_df = snapshots.snapshot_state(spark, medium_data, **SINGLE_DAY_RANGE, at=time)
    upcoming_stops_df = state_df.where(
        "trip_status > 0 AND NOT passed_schedule AND passed_realtime IS NOT TRUE"
    )
    snapshot_df = snapshots.snapshot_features(
        spark, medium_data, **SINGLE_DAY_RANGE, at=time
    )
    assert grid_rows
    assert_same_rows(
        grid_rows,
        collect_sorted_rows(
            snapshot_df.join(upcoming_stops_df, list(RUN_STOP_KEY), "left_semi")
        ),
    )


def test_live_features_equal_training_features(spark, medium_data):
    columns = (*RUN_STOP_KEY, *MODEL_FEATURES)
    training_rows = set(
        collect_sorted_rows(
            training_sets.predictable_datasets(spark, medium_data, **SINGLE_DAY_RANGE),
            *columns,
        )
    )
    assert training_rows and training_rows <= set(
        collect_sorted_rows(
            snapshots.live_feature_vectors(spark, medium_data, **SINGLE_DAY_RANGE),
            *columns,
        )
    )


@pytest.fixture
def two_days(network):
    """Build a two-day network with a trip in progress at noon.

    The trip's second stop has features and a label; its third stop has only a label.
    """
    network.trip(1, {1: "11:50:00"})
    network.trip(2, ["11:55:00", "12:10:00", "12:20:00", "12:25:00"])
    for day in ("20170214", "20170215"):
        network.seen(1, {1: "11:51:00"}, day)
        network.seen(2, ["11:57:00", "12:13:00", "12:24:00"], day)
    return network


def test_rerun_overwrites_only_target_day_partition(spark, two_days, output_dir):
    def read_saved_outputs():
        warehouse = Warehouse(spark, str(two_days.folder), output_dir)
        matched_counts_df = (
            warehouse.result("day_frames")
            .read()
            .where("is_matched")
            .groupBy("service_day")
            .count()
        )
        return collect_sorted_rows(
            warehouse.read("training_rows"), "tempo", "service_day", "label"
        ), collect_sorted_rows(matched_counts_df)

    tuesday = date(2017, 2, 14)
    wednesday = date(2017, 2, 15)
    backfill_range = {"start": "20170201", "end": "20170228"}
    daily_run_options = {"run_time": "2017-02-16 04:00", "output_dir": output_dir}
    training_sets.training_set_backfill(
        spark, two_days.write(), **backfill_range, output_dir=output_dir
    )
    training_sets.daily_training_set(
        spark, two_days.write(), tempo=60, **daily_run_options
    )
    assert read_saved_outputs() == (
        [(30, tuesday, 180), (30, wednesday, 180), (60, wednesday, 180)],
        [(tuesday, 4), (wednesday, 4)],
    )

    for day_frames in (False, True):
        in_range_df = training_sets.day_range_scan(
            spark, output_dir, **SINGLE_DAY_RANGE, day_frames=day_frames
        )
        assert set(collect_sorted_rows(in_range_df, "service_day")) == {wednesday}

    two_days.tables["departures"].clear()
    assert training_sets.daily_training_set(
        spark, two_days.write(), **daily_run_options
    ).isEmpty()
    assert read_saved_outputs() == (
        [(30, tuesday, 180), (60, wednesday, 180)],
        [(tuesday, 4)],
    )


def test_dataset_options(spark, two_days, output_dir):
    data_dir = two_days.write()
    labelled_df = training_sets.predictable_datasets(
        spark, data_dir, **SINGLE_DAY_RANGE, require_features=False, level=1
    )
    assert collect_sorted_rows(labelled_df, "stop_name", "label") == [
        ("Station 1", 180),
        ("Station 2", 240),
    ]
    assert set(CONTEXT_COLUMNS) < set(labelled_df.columns)

    options = {
        "require_features": False,
        "require_label": False,
        "level": 0,
        "output_dir": output_dir,
    }
    unfiltered_df = training_sets.predictable_datasets(
        spark, data_dir, **SINGLE_DAY_RANGE, **options
    )
    assert set(labelled_df.columns) < set(unfiltered_df.columns)
    for name, columns in DATASETS.items():
        dataset_df = (
            Warehouse(spark, data_dir, output_dir).result(f"datasets/{name}").read()
        )
        assert set(columns) < set(dataset_df.columns)
        assert collect_sorted_rows(dataset_df, "stop_id") == [
            stop_id(1),
            stop_id(2),
            stop_id(3),
        ]


def test_dataset_write_preserves_other_day_partitions(spark, two_days, output_dir):
    for day in ("20170214", "20170215", "20170215"):
        saved_df = training_sets.predictable_datasets(
            spark, two_days.write(), start=day, end=day, output_dir=output_dir
        )
    assert collect_sorted_rows(saved_df, "service_day") == [date(2017, 2, 15)]
    labels_df = (
        Warehouse(spark, two_days.write(), output_dir).result("datasets/labels").read()
    )
    assert collect_sorted_rows(labels_df, "service_day") == [
        date(2017, 2, 14),
        date(2017, 2, 15),
    ]


def test_snapshot_grid_extends_to_end_of_overnight_trip(spark, network):
    network.trip(1, ["26:30:00", "29:30:00"])
    snapshot_times = collect_sorted_rows(
        snapshots.snapshot_grid_features(spark, network.write(), **SINGLE_DAY_RANGE),
        "snapshot_ts",
    )
    assert snapshot_times == [
        at(time, "2017-02-16") for time in ("03:00", "04:00", "05:00")
    ]


def test_invalid_arguments_fail_fast(spark, small_data):
    with pytest.raises(ValueError):
        training_sets.predictable_datasets(spark, small_data, level=3)
    with pytest.raises(ValueError):
        training_sets.training_set_backfill(
            spark, small_data, start="20170231", end="20170301"
        )
