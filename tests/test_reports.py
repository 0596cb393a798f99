"""Test each report against hand-computed values for a small single-day dataset.

train  line  station 0      station 1         station 2        station 3
1      C     11:30, +60 s   11:40, on time    11:45, -30 s     12:00, unparseable estimate
2      C     11:50, +120 s  12:05, +180 s     12:10, +240 s    12:20, not on any board
3      none  25:10, +600 s  25:20, not on any board
"""

from datetime import date

import pytest

from railtide.plans import (
    boards,
    delays,
    exploration,
    predictions,
    snapshots,
    timetable,
    training,
)
from tests.support import (
    SINGLE_DAY_RANGE,
    NetworkBuilder,
    assert_same_rows,
    at,
    make_board_payload,
    collect_sorted_rows,
    station_id,
    stop_id,
    trip_id,
)

WEDNESDAY = date(2017, 2, 15)
NOON_SNAPSHOT_FILTER = "snapshot_ts = TIMESTAMP_NTZ '2017-02-15 12:00:00'"


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    network = NetworkBuilder(tmp_path_factory.mktemp("day"))
    network.trip(1, ["11:30:00", "11:40:00", "11:45:00", "12:00:00"])
    network.seen(1, ["11:31:00", "11:40:00", "11:44:30", "nan"])
    network.trip(
        2, ["11:50:00", "12:05:00", "12:10:00", "12:20:00"], sequences=[0, 1, 3, 4]
    )
    network.seen(2, ["11:52:00", "12:08:00", "12:14:00"])
    network.trip(3, ["25:10:00", "25:20:00"], line="Unknown")
    network.seen(3, ["25:20:00"])
    network.add("routes", route_id="another C", agency_id="AG", route_short_name="C")
    network.add(
        "routes", route_id="an orphan", agency_id="nobody", route_short_name="C"
    )
    network.tables["stops"][3]["stop_name"] = "Station 2"

    # The model predicts the last observed delay plus the station's median delay plus 10 s.
    model = {
        "features": ["line_station_median_delay", "last_observed_delay"],
        "coefficients": [1.0, 1.0],
    }
    network.add("predictors", model_id=5, line="C", intercept=10.0, **model)
    for stop, (last_delay, label, mission) in enumerate(
        [(0, 20, "ZEUS"), (100, 80, "ZEUS"), (500, 600, None)]
    ):
        key_fields = {
            "trip_id": "T",
            "stop_id": f"S{stop}",
            "service_day": WEDNESDAY,
            "snapshot_ts": at("12:00"),
            "tempo": 30,
        }
        state_fields = {
            "line_station_median_delay": 0.0,
            "rolling_trips_on_line": 3,
            "business_day": True,
            "mission": mission,
        }
        forecast_fields = {
            "sequence_diff": 2,
            "scheduled_trip_time": 60,
            "last_observed_delay": last_delay,
            "label": label,
        }
        network.add(
            "training_rows", line="C", **key_fields, **state_fields, **forecast_fields
        )

    network.download({"station_lines.csv": ["code_uic;C", f"{station_id(0)}1;1"]})
    for poll_id, (poll_time, estimated_time) in enumerate(
        [("08:00", "08:09"), ("08:00", "08:12"), ("08:08", "08:10")]
    ):
        network.poll(
            poll_id,
            0,
            at(poll_time),
            make_board_payload(
                (7, f"15/02/2017 {estimated_time}"), (8, "15/02/2017 08:11")
            ),
        )
    network.poll(9, 1, at("08:00"), None)
    return network.write()


def test_line_delay_report(spark, day):
    assert collect_sorted_rows(
        delays.line_delay_report(spark, day, **SINGLE_DAY_RANGE)
    ) == [(WEDNESDAY, "C", 2, 8, 7, 6, 570 / 6, 90.0)]


def test_day_summary(spark, day):
    assert collect_sorted_rows(delays.day_summary(spark, day, **SINGLE_DAY_RANGE)) == [
        (WEDNESDAY, 3, 10, 5, 5, 4, 3)
    ]


def test_realtime_coverage(spark, day):
    assert collect_sorted_rows(
        delays.realtime_coverage(spark, day, **SINGLE_DAY_RANGE),
        "dimension_value",
        "scheduled_stops",
        "ratio",
    ) == [
        ("C", 8, 7 / 8),
        (stop_id(0), 3, 1.0),
        (stop_id(1), 3, 2 / 3),
        (stop_id(2), 2, 1.0),
        (stop_id(3), 2, 0.5),
    ]


def test_run_is_still_active_at_last_departure(spark, day):
    active_df = delays.active_stop_times(spark, day, **SINGLE_DAY_RANGE)
    flags = [
        row[2:]
        for row in collect_sorted_rows(
            active_df, "trip_id", "stop_id", "passed_schedule", "passed_realtime"
        )
    ]
    assert flags == [(True, True)] * 3 + [
        (True, None),
        (True, True),
        (False, False),
        (False, False),
        (False, None),
    ]


def test_previous_stop_is_null_after_sequence_gap(spark, day):
    second_train_df = delays.previous_stop_delay(spark, day, **SINGLE_DAY_RANGE).where(
        f"trip_id = '{trip_id(2)}'"
    )
    assert collect_sorted_rows(
        second_train_df, "stop_sequence", "previous_delay", "previous_scheduled_ts"
    ) == [
        (0, None, None),
        (1, 120, at("11:50")),
        (3, None, None),
        (4, 240, at("12:10")),
    ]


def test_flat_records_contain_only_matched_stops(spark, day):
    flat_df = delays.flat_records(spark, day, **SINGLE_DAY_RANGE)
    expected = [(sequence, 60) for sequence in (0, 0, 0, 1, 1, 2, 3, 3)]
    assert (
        collect_sorted_rows(
            flat_df, "stoptime_stop_sequence", "realtime_data_freshness"
        )
        == expected
    )


def test_board_forecast_errors_require_final_estimate_within_one_polling_cycle(
    spark, day
):
    assert collect_sorted_rows(boards.board_forecast_errors(spark, day)) == [
        (9, 1, -60.0, 60.0),
        (12, 1, 120.0, 120.0),
    ]


def test_station_polling_gaps(spark, day):
    assert collect_sorted_rows(
        boards.station_polling_gaps(spark, day, **SINGLE_DAY_RANGE)
    ) == [
        (station_id(0), 3, True, 3, 3, 3),
        (station_id(1), 3, False, 1, 0, 2),
        (station_id(2), 2, False, 0, 0, 2),
        (station_id(3), 2, False, 0, 0, 1),
    ]


def test_trips_with_same_train_number_share_join_keys(spark, network):
    network.trip(1, ["08:00:00", "08:10:00"])
    network.trip(1, ["09:00:00"], variant=1)
    keys_df = timetable.timetable_match_keys(spark, network.write(), **SINGLE_DAY_RANGE)
    expected = [
        (station_id(station), "20170215_000001", row_count)
        for station, row_count in ((0, 2), (0, 2), (1, 1))
    ]
    assert (
        collect_sorted_rows(keys_df, "station_id", "day_train_num", "key_rows")
        == expected
    )


def test_routes_and_stations_per_line(spark, day):
    assert collect_sorted_rows(timetable.distinct_routes(spark, day), "route_id") == [
        "another C",
        "route Unknown",
    ]
    expected = [
        *(("C", stop_id(station)) for station in range(4)),
        ("Unknown", stop_id(0)),
        ("Unknown", stop_id(1)),
    ]
    assert (
        collect_sorted_rows(timetable.stations_on_line(spark, day), "line", "stop_id")
        == expected
    )


def test_timetable_pivot_has_nulls_for_skipped_stops(spark, network):
    network.trip(1, {0: "01:00:00", 2: "01:01:00"})
    network.trip(2, {1: "01:00:05"})
    midnight_utc = 1487116800
    stop_ids = [stop_id(station) for station in range(3)]
    pivot_df = exploration.timetable_pivot(spark, network.write(), **SINGLE_DAY_RANGE)
    assert collect_sorted_rows(pivot_df, "trip_id", "stop_ids", "stop_epochs") == [
        (trip_id(1), stop_ids, [midnight_utc, None, midnight_utc + 60]),
        (trip_id(2), stop_ids, [None, midnight_utc + 5, None]),
    ]


def test_trip_progress(spark, day):
    assert collect_sorted_rows(
        snapshots.trip_progress(spark, day, **SINGLE_DAY_RANGE).drop("service_day")
    ) == [
        (at("11:30"), trip_id(1), 0.25, None, None, None, None),
        (at("12:00"), trip_id(2), 0.25, stop_id(0), 0, at("11:50"), 120),
    ]


def test_snapshot_summary(spark, day):
    run_counts = (3, 1, 1)
    stop_counts = (10, 5, 5, 4, 3)
    active_stop_counts = (4, 1, 3, 1, 2)
    predictable_counts = (3, 2)
    summary_df = snapshots.snapshot_summary(spark, day, **SINGLE_DAY_RANGE).where(
        NOON_SNAPSHOT_FILTER
    )
    assert collect_sorted_rows(summary_df) == [
        (
            WEDNESDAY,
            at("12:00"),
            *run_counts,
            *stop_counts,
            *active_stop_counts,
            *predictable_counts,
        )
    ]


def test_baseline_predictions(spark, day):
    assert collect_sorted_rows(
        snapshots.baseline_predictions(spark, day, **SINGLE_DAY_RANGE).drop(
            "service_day", "trip_id"
        )
    ) == [
        (stop_id(1), 120, 180, 60),
        (stop_id(2), 120, 240, 120),
        (stop_id(3), 120, None, None),
    ]


def test_trip_observation_bounds(spark, day):
    bounds = collect_sorted_rows(
        snapshots.trip_observation_bounds(spark, day, **SINGLE_DAY_RANGE).drop(
            "service_day"
        )
    )
    assert bounds == [
        (trip_id(1), 4, 0, 2, 2),
        (trip_id(2), 4, 0, 3, 0),
        (trip_id(3), 2, 0, 0, None),
    ]


def test_median_delays_use_observations_under_twenty_minutes_old(spark, day):
    stop_medians_df = snapshots.line_station_median_delay(
        spark, day, **SINGLE_DAY_RANGE
    ).where(NOON_SNAPSHOT_FILTER)
    assert [row[3:] for row in collect_sorted_rows(stop_medians_df)] == [
        (stop_id(0), 1, 120.0),
        (stop_id(2), 1, -30.0),
    ]
    line_medians = collect_sorted_rows(
        snapshots.approx_line_median_delay(spark, day, **SINGLE_DAY_RANGE),
        "snapshot_ts",
        "median_delay",
    )
    assert [dict(line_medians)[at(time)] for time in ("11:32", "11:58", "12:00")] == [
        60.0,
        0.0,
        45.0,
    ]


def test_station_medians_can_be_null_independently(spark, day):
    comparison_df = predictions.station_state_predictions(
        spark, day, **SINGLE_DAY_RANGE
    )
    assert collect_sorted_rows(
        comparison_df.drop("service_day", "line", "model_id")
    ) == [
        (trip_id(1), stop_id(3), 1, 1, None, None, None, None, None),
        (trip_id(2), stop_id(1), 2, 2, 90.0, 90.0, None, 220.0, None),
        (trip_id(2), stop_id(2), 1, 1, -30.0, -30.0, -30.0, 100.0, 100.0),
        (trip_id(2), stop_id(3), 1, 1, None, None, None, None, None),
    ]
    predictions_df = predictions.trip_predictions(
        spark, day, **SINGLE_DAY_RANGE, trip_ids=[trip_id(2)], use_station_state=True
    )
    assert [
        delay
        for _, delay in collect_sorted_rows(
            predictions_df, "stop_id", "predicted_delay"
        )
    ] == [220.0, 100.0, None]


def test_prediction_backtest(spark, day):
    assert collect_sorted_rows(
        predictions.prediction_backtest(spark, day, **SINGLE_DAY_RANGE)
    ) == [(WEDNESDAY, "C", 5, 1, 140.0, 120.0)]


def test_polynomial_features(spark, day):
    quadratic_terms = [
        10_000,
        0,
        200,
        6000,
        300,
        100,
        *[0] * 5,
        4,
        120,
        6,
        2,
        3600,
        180,
        60,
        9,
        3,
        1,
    ]
    terms = (
        training.polynomial_features(spark, day).where("stop_id = 'S1'").first().terms
    )
    assert terms == [1, 100, 0, 2, 60, 3, 1, *quadratic_terms]


def test_regression_scores(spark, day):
    """The small labels 20 and 80 have variance 900. Residuals are 10 and -30 (model), 20 and -20 (naive forecast)."""
    assert_same_rows(
        collect_sorted_rows(
            predictions.regression_scores(spark, day)
            .where("segment != 'all'")
            .drop("line")
        ),
        [
            ("large", "model", 1, 90.0, 8100.0, None, None),
            ("large", "naive", 1, 100.0, 10_000.0, None, None),
            ("small", "model", 2, 20.0, 500.0, 1 - 500 / 900, 1 - 400 / 900),
            ("small", "naive", 2, 20.0, 400.0, 1 - 400 / 900, 1 - 400 / 900),
        ],
    )


def test_error_breakdowns_exclude_only_null_dimension_values(spark, day):
    by_horizon_df = predictions.error_breakdown(spark, day).where(
        "dimension IN ('sequence_diff', 'mission_horizon')"
    )
    assert [row[2:] for row in collect_sorted_rows(by_horizon_df)] == [
        ("ZEUS/2", 2, 20.0, 20.0),
        ("2", 3, 130 / 3, 140 / 3),
    ]
    naive_errors_df = predictions.naive_error_breakdown(spark, day).where(
        "dimension IN ('line', 'mission')"
    )
    assert collect_sorted_rows(naive_errors_df) == [
        ("line", "C", 3, 140 / 3, 3600.0),
        ("mission", "ZEUS", 2, 20.0, 400.0),
    ]


def test_stops_after_midnight_are_grouped_by_calendar_day(spark, day):
    hourly_df = exploration.station_hourly_stops(spark, day, **SINGLE_DAY_RANGE).where(
        f"stop_id = '{stop_id(0)}'"
    )
    assert [row[1:] for row in collect_sorted_rows(hourly_df)] == [
        (WEDNESDAY, 11, 2),
        (date(2017, 2, 16), 1, 1),
    ]
    by_weekday = collect_sorted_rows(
        exploration.delay_by_hour_weekday(spark, day, **SINGLE_DAY_RANGE)
    )
    assert by_weekday == [(1, 3, 1, 600.0), (11, 2, 4, 37.5), (12, 2, 2, 210.0)]
    assert collect_sorted_rows(
        exploration.delay_by_hour_line(spark, day, **SINGLE_DAY_RANGE)
    ) == [(11, "C", 4, 37.5), (12, "C", 2, 210.0)]


def test_peak_stations_must_strictly_exceed_quantile(spark, day):
    assert exploration.peak_stations(spark, day, **SINGLE_DAY_RANGE).isEmpty()
    above_median_df = exploration.peak_stations(
        spark, day, **SINGLE_DAY_RANGE, quantile=0.5
    )
    assert collect_sorted_rows(above_median_df) == [
        (stop_id(0), 2, 1.5),
        (stop_id(3), 2, 1.5),
    ]


def test_stops_per_trip_histogram_and_station_name_ambiguity(spark, day):
    assert collect_sorted_rows(
        exploration.stops_per_trip_histogram(spark, day, **SINGLE_DAY_RANGE)
    ) == [(1, 1), (3, 1), (4, 1)]
    ambiguity = collect_sorted_rows(
        exploration.station_name_ambiguity(spark, day, **SINGLE_DAY_RANGE)
    )
    assert_same_rows(ambiguity, [(3, 4 / 3, (1 / 3) ** 0.5, 1, 1.0, 1.0, 1.5, 2)])


def test_long_runs_require_observation_at_sequence_15(spark, network):
    for train, observed_times in enumerate(
        [("08:05:00", "09:05:00"), ("08:00:00", "09:06:00"), ("08:00:00", "09:00:00")]
    ):
        network.trip(train, ["08:00:00", "09:00:00", "10:00:00"], sequences=[0, 15, 19])
        network.seen(train, list(observed_times))
    network.trip(3, ["08:00:00", "09:00:00"], sequences=[0, 15])
    network.seen(3, ["08:50:00"])
    data_dir = network.write()

    pivot_df = exploration.delay_sequence_pivot(spark, data_dir, **SINGLE_DAY_RANGE)
    assert collect_sorted_rows(pivot_df, "delay_0", "delay_1", "delay_15") == [
        (0, None, 0),
        (0, None, 360),
        (300, None, 300),
    ]
    assert collect_sorted_rows(
        exploration.most_delayed_trips(spark, data_dir, **SINGLE_DAY_RANGE).drop(
            "service_day"
        )
    ) == [
        (trip_id(0), 300.0, 300, True, False),
        (trip_id(1), 180.0, 360, False, True),
    ]
    sample_df = exploration.delay_profile_sample(
        spark, data_dir, **SINGLE_DAY_RANGE, ordinary=1
    )
    expected = [
        ("high_max", 0),
        ("high_max", 360),
        *[("high_mean", 300)] * 2,
        *[("long", 300)] * 2,
    ]
    assert collect_sorted_rows(sample_df, "sample_name", "delay") == expected
