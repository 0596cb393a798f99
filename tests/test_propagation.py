import random
from datetime import date

import numpy as np
import pytest

from railtide.operators import stop_order
from railtide.operators.propagation import find_preceding_trains
from railtide.operators.stop_order import order_stops
from railtide.plans import delays, exploration, predictions
from railtide.relational import create_small_df
from tests.support import (
    SINGLE_DAY_RANGE,
    assert_same_rows,
    collect_sorted_rows,
    stop_id,
)


@pytest.mark.parametrize(
    ("busy_platform_stops", "seconds_apart"), [(1000, 1), (0, 100), (20, 10)]
)
def test_find_preceding_trains_matches_brute_force(
    spark, busy_platform_stops, seconds_apart
):
    rng, rows = random.Random(5), []
    for trip in range(400):
        scheduled = rng.randrange(12) * seconds_apart
        observed = rng.choice(
            [None, 10**9, *range(-4 * seconds_apart, 14 * seconds_apart, seconds_apart)]
        )
        rows.append(
            {
                "trip_id": f"T{trip:03d}",
                "service_day": date(2017, 2, 15),
                "stop_id": rng.choice(["hub"] * 20 + list("abcdefghij")),
                "line": rng.choice(["C"] * 9 + [None]),
                "direction_id": rng.choice([0, 0, 0, 1, None]),
                "scheduled_s": scheduled,
                "observed_s": observed,
                "delay": None if observed is None else observed - scheduled,
            }
        )

    def find_expected_preceding_train(row):
        platform_key = [row[name] for name in ("stop_id", "line", "direction_id")]
        candidates = [
            (other["observed_s"], other["trip_id"], other["delay"])
            for other in rows
            if other is not row
            and None not in platform_key
            and other["observed_s"] is not None
            if [other["stop_id"], other["line"], other["direction_id"]] == platform_key
            if other["observed_s"] <= row["scheduled_s"]
        ]
        if not candidates:
            return None, None, None
        observed, trip, delay = max(candidates)
        return trip, delay, row["scheduled_s"] - observed

    schema = """trip_id string, service_day date, stop_id string, line string, direction_id int, scheduled_s int,
                observed_s bigint, delay bigint"""
    result_df = find_preceding_trains(
        create_small_df(spark, rows, schema), busy_platform_stops
    )
    expected = [(row["trip_id"], *find_expected_preceding_train(row)) for row in rows]
    assert (
        collect_sorted_rows(
            result_df, "trip_id", "ahead_trip_id", "ahead_delay", "gap_seconds"
        )
        == expected
    )


def test_blocking_score_is_nonzero_only_where_delay_propagates(spark, network):
    """An equally late leading train delays its follower between stations 0 and 1, but is overtaken between 2 and 3."""
    for first_station, follower_exit in ((0, "08:22:00"), (2, "08:15:00")):
        section_times = [
            ("08:00:00", "08:10:00", "08:20:00"),
            ("08:05:00", "08:15:00", follower_exit),
        ]
        section_times += [
            (f"{hour}:00:00", f"{hour}:10:00", f"{hour}:10:00")
            for hour in range(10, 14)
        ]
        for train, (scheduled_entry, scheduled_exit, observed_exit) in enumerate(
            section_times, start=10 * first_station
        ):
            network.trip(
                train,
                {first_station: scheduled_entry, first_station + 1: scheduled_exit},
            )
            network.seen(
                train,
                {first_station: scheduled_entry, first_station + 1: observed_exit},
            )
    network.trip(90, {4: "08:00:00", 5: "08:10:00", 6: "08:20:00", 7: "08:30:00"})
    network.seen(90, {4: "08:00:00", 5: "08:11:00", 6: "23:00:00"})

    scores_df = delays.section_blocking_score(
        spark, network.write(), **SINGLE_DAY_RANGE
    ).drop("to_stop_id", "mean_headway")
    assert collect_sorted_rows(scores_df) == [
        (stop_id(0), 6, 5, 1, 0.0, 420.0, 420 / (5 + 10)),
        (stop_id(2), 6, 5, 1, 0.0, 0.0, 0.0),
        (stop_id(4), 1, 0, 0, None, None, 0.0),
        (stop_id(5), 1, 0, 0, None, None, 0.0),
        (stop_id(6), 1, 0, 0, None, None, 0.0),
    ]


def format_gtfs_time(seconds):
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def test_blocking_score_when_all_followers_are_delayed_for_hours(spark, network):
    """Five trains queue behind a stalled train. A later train accumulates delay behind an unobserved train."""
    for train in range(8):
        scheduled_s = 8 * 3600 + 300 * train + 30_000 * (train > 5)
        network.trip(
            train, [format_gtfs_time(scheduled_s), format_gtfs_time(scheduled_s + 600)]
        )
        if train != 6:
            network.seen(
                train,
                [
                    format_gtfs_time(scheduled_s),
                    format_gtfs_time(
                        scheduled_s + 600 + (12_000 if train < 6 else 900)
                    ),
                ],
            )
    scores_df = delays.section_blocking_score(
        spark, network.write(), **SINGLE_DAY_RANGE
    )
    columns = (
        "followers",
        "pressed_followers",
        "free_gain",
        "pressed_gain",
        "blocking_score",
    )
    assert collect_sorted_rows(scores_df, *columns) == [
        (5, 5, None, 12_000.0, 12_000 * 5 / (5 + 10))
    ]


def test_blocking_forecast_matches_least_squares_on_known_exposures(spark, network):
    """Each day the second train closely follows the first and its delay grows by about 300 s.

    The section's blocking score on the training day is 300 / (3 + 10).
    """
    delays_by_day = {
        "20170215": [(600, 630), (0, 300), (60, 60), (120, 120)],
        "20170216": [(500, 520), (30, 340), (20_000, 20_100), None],
    }
    for train, scheduled_s in enumerate((28_800, 29_100, 36_000, 43_200)):
        for line, first_station in (("C", 0), ("D", 2)):
            scheduled_s += 3600 * train * (line == "D")
            network.trip(
                train + 10 * first_station,
                {
                    first_station: format_gtfs_time(scheduled_s),
                    first_station + 1: format_gtfs_time(scheduled_s + 600),
                },
                line=line,
            )
            for day, day_delays in delays_by_day.items():
                if day_delays[train] and (line, day) != ("D", "20170216"):
                    observed_times = {
                        first_station: format_gtfs_time(
                            scheduled_s + day_delays[train][0]
                        ),
                        first_station
                        + 1: format_gtfs_time(scheduled_s + 600 + day_delays[train][1]),
                    }
                    network.seen(train + 10 * first_station, observed_times, day)

    def compute_mae(num_features):
        train_data, test_data = (
            np.array(
                [
                    (1, delay_pair[0], 300 / 13 * (index == 1), delay_pair[1])
                    for index, delay_pair in enumerate(day_delays)
                    if delay_pair
                ]
            )
            for day_delays in delays_by_day.values()
        )
        return np.abs(
            test_data[:, :num_features]
            @ np.linalg.lstsq(train_data[:, :num_features], train_data[:, 3])[0]
            - test_data[:, 3]
        ).mean()

    date_ranges = {
        "train_start": "20170215",
        "train_end": "20170215",
        "test_start": "20170216",
        "test_end": "20170216",
    }
    expected = [
        ("C", 4, 3, compute_mae(2), compute_mae(3), (20 + 310 + 100) / 3),
        ("D", 4, 0, None, None, None),
    ]
    assert_same_rows(
        collect_sorted_rows(
            predictions.blocking_forecast_backtest(
                spark, network.write(), **date_ranges
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("intercept", "slope"), [(10, 1), (10, 0), (5, -1), (0, 0.5), (-3, 2)]
)
def test_recursive_forecast_uses_model_trained_on_prior_days(
    spark, network, intercept, slope
):
    for train, delay in enumerate((0, 4)):
        network.trip(train, ["08:00:30", "08:10:30"])
        network.seen(
            train,
            [f"08:00:{30 + delay}", f"08:10:{30 + intercept + int(slope * delay)}"],
            day="20170214",
        )
    network.trip(9, ["11:50:00", "12:10:00", "12:20:00", "12:30:00"])
    for day in ("20170214", "20170215"):
        network.seen(9, ["11:51:40"], day)

    expected = [100]
    for _ in range(3):
        expected.append(intercept + slope * expected[-1])
    forecast_df = predictions.recursive_delay_forecast(
        spark, network.write(), start="20170214", end="20170215"
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [None] * 3 + expected[1:]
    )


def brute_force_longest_paths(links):
    """Compute the longest path length to each stop by repeated edge relaxation.

    A length that still grows after one pass per stop is unbounded due to a cycle and is returned as None.
    """
    stops = {stop for _, stop in links}

    def relax_edges(positions):
        for _ in stops:
            for previous, stop in links:
                positions[stop] = max(
                    positions[stop], 0 if previous is None else positions[previous] + 1
                )
        return positions

    relaxed_positions = relax_edges(dict.fromkeys(stops, 0))
    rechecked_positions = relax_edges(dict(relaxed_positions))
    return {
        stop: position if position == rechecked_positions[stop] else None
        for stop, position in relaxed_positions.items()
    }


@pytest.mark.parametrize("max_links_per_task", [1000, 7])
def test_stop_order_matches_brute_force_longest_paths(spark, max_links_per_task):
    rng, rows, expected = random.Random(11), [], []
    for route in range(40):
        links = set()
        for _ in range(rng.randint(1, 5)):
            trip_stops = rng.sample("abcdefg", rng.randint(1, 4))
            trip_stops = trip_stops if rng.random() < 0.25 else sorted(trip_stops)
            links |= set(zip([None, *trip_stops], trip_stops))
        graph_key = {"route_id": f"R{route:02d}", "direction_id": 0}
        rows += [
            graph_key | {"previous_stop_id": previous, "stop_id": stop}
            for previous, stop in links
        ]
        expected += [
            (*graph_key.values(), stop, position)
            for stop, position in sorted(brute_force_longest_paths(links).items())
        ]

    links_df = create_small_df(
        spark,
        rows,
        "route_id string, direction_id int, stop_id string, previous_stop_id string",
    )
    assert {None, 0, 4} <= {position for *_, position in expected}
    assert collect_sorted_rows(order_stops(links_df, max_links_per_task)) == expected


@pytest.mark.parametrize(("skip", "every", "most"), [(100, 100, 15), (2, 1, 35)])
def test_long_route_with_express_links_needs_few_distributed_passes(
    spark, monkeypatch, skip, every, most
):
    original_bypass = stop_order._bypass_stops
    bypass_calls = []
    monkeypatch.setattr(
        stop_order,
        "_bypass_stops",
        lambda df: bypass_calls.append(df) or original_bypass(df),
    )
    links = [(None, "0"), *((str(stop - 1), str(stop)) for stop in range(1, 1000))]
    links += [(str(stop - skip), str(stop)) for stop in range(skip, 1000, every)]
    links_df = spark.createDataFrame(links, "previous_stop_id string, stop_id string")
    ordered_df = order_stops(
        links_df.selectExpr("'R' AS route_id", "0 AS direction_id", "*"),
        max_links_per_task=10,
    )
    assert dict(collect_sorted_rows(ordered_df, "stop_id", "stop_position")) == {
        str(stop): stop for stop in range(1000)
    }
    assert len(bypass_calls) <= most


def test_express_and_short_trips_merge_into_one_stop_order(spark, network):
    network.trip(1, {0: "8:00:00", 3: "10:00:00"})
    network.trip(2, {0: "9:00:00", 1: "9:10:00", 9: "nan"})
    network.trip(3, {1: "23:50:00", 2: "24:10:00", 3: "24:10:00"})
    network.trip(4, {3: "8:00:00", 0: "9:00:00"}, direction="Unknown")
    ordered_df = exploration.route_stop_order(spark, network.write())
    assert collect_sorted_rows(ordered_df, "stop_id", "stop_position") == [
        (stop_id(station), station) for station in range(4)
    ]
