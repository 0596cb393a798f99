from datetime import date

import pytest

from railtide.operators.listings import get_first_page
from railtide.operators.lookups import look_up_departures
from railtide.operators.records import flatten
from railtide.plans import delays, exploration, timetable
from railtide.relational import create_small_df
from railtide.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    SINGLE_DAY_RANGE,
    at,
    collect_sorted_rows,
    session_settings,
    station_id,
    stop_id,
    trip_id,
)


def test_calendar_rules(spark, network):
    network.service("one day", start=DAY, end=DAY)
    network.service("weekend", flags="0000011")
    network.service("expired", end="20170214")
    network.service("unreadable", start="20170231")
    network.service("added", end="20170101")
    network.service("added and removed")
    for service, exception_types in {
        "added": "1",
        "added and removed": "12",
        "no row": "1",
        "daily": "3",
    }.items():
        for exception_type in exception_types:
            network.add(
                "calendar_dates",
                service_id=service,
                exception_date=DAY,
                exception_type=exception_type,
            )
    data_dir = network.write()

    active_services = ["added", "daily", "one day"]
    assert (
        collect_sorted_rows(
            timetable.services_on_day(spark, data_dir, **SINGLE_DAY_RANGE), "service_id"
        )
        == active_services
    )
    any_weekday_df = timetable.services_on_day(
        spark, data_dir, **SINGLE_DAY_RANGE, respect_weekdays=False
    )
    assert collect_sorted_rows(any_weekday_df, "service_id") == [
        *active_services,
        "weekend",
    ]
    service_ids_df = timetable.service_listing(
        spark, data_dir, day=DAY, running_only=True, level=0
    )
    assert collect_sorted_rows(service_ids_df) == [
        (service, True) for service in active_services
    ]


def test_service_listing_with_and_without_day(spark, network):
    network.service(
        "unreadable", flags=["1", None, "1", "x", "0", "0", "0"], start="20170231"
    )
    network.add(
        "calendar_dates",
        service_id="no calendar",
        exception_date=DAY,
        exception_type="1",
    )
    data_dir = network.write()
    date_range = (date(2017, 1, 1), date(2017, 12, 31))
    daily_row = ("daily", *"1111111", *date_range)
    malformed_row = ("unreadable", "1", None, *"1x000", None, date_range[1])
    assert collect_sorted_rows(timetable.service_listing(spark, data_dir)) == [
        daily_row,
        malformed_row,
    ]
    assert collect_sorted_rows(timetable.service_listing(spark, data_dir, day=DAY)) == [
        (*daily_row, True),
        (*malformed_row, False),
    ]
    for options in ({"day": "20170231"}, {"running_only": True}):
        with pytest.raises(ValueError):
            timetable.service_listing(spark, data_dir, **options)


@pytest.fixture
def three_trips(network):
    network.service("weekend", flags="0000011")
    network.trip(1, ["7:05:00", "12:00:00", "nan"], sequences=[9, 10, 11])
    network.trip(2, ["12:00:01", "25:30:00"], line="D")
    network.trip(3, ["11:00:00", "13:00:00"], service="weekend")
    return network.write()


@pytest.mark.parametrize(
    ("begun_by", "not_arrived_at", "trains"),
    [
        ("12:00:00", "12:00:00", [1]),
        ("07:04:59", None, []),
        (None, "25:30:00", [2]),
        ("13:00:00", "08:00:00", [1, 2]),
    ],
)
def test_active_trips(spark, three_trips, begun_by, not_arrived_at, trains):
    active_df = timetable.active_trips(
        spark,
        three_trips,
        **SINGLE_DAY_RANGE,
        begun_by=begun_by,
        not_arrived_at=not_arrived_at,
    )
    assert collect_sorted_rows(active_df, "trip_id") == list(map(trip_id, trains))


@pytest.mark.parametrize(
    ("conditions", "times"),
    [
        ({"line": "D"}, {"12:00:01", "25:30:00"}),
        ({"trip_ids": [trip_id(1)]}, {"7:05:00", "12:00:00", "nan"}),
        ({"trip_ids": []}, set()),
        ({"stop_id": stop_id(2)}, {"nan"}),
        ({"station_code": station_id(0), "on_day": DAY}, {"7:05:00", "12:00:01"}),
        ({"station_code": f"{station_id(0)}9", "line": "C"}, {"7:05:00", "11:00:00"}),
        (
            {"departs_from": "13:00:00", "departs_until": "25:30:00"},
            {"13:00:00", "25:30:00"},
        ),
        (
            {"active_at": "12:30:00", "departs_until": "12:59:00"},
            {"11:00:00", "12:00:01"},
        ),
    ],
)
def test_stop_time_filters_combine(spark, three_trips, conditions, times):
    filtered_df = timetable.stop_times_filter(spark, three_trips, **conditions)
    assert set(collect_sorted_rows(filtered_df, "departure_time")) == times


def test_rejects_invalid_station_codes_and_levels(spark, three_trips):
    with pytest.raises(ValueError):
        timetable.stop_times_filter(spark, three_trips, station_code="100001")
    with pytest.raises(ValueError):
        timetable.trips_enriched(spark, three_trips, level=5)


@pytest.mark.parametrize(
    ("listing", "ids"),
    [
        (timetable.trips_enriched, ["trip_id"]),
        (timetable.stop_times_enriched, ["trip_id", "stop_id"]),
    ],
)
def test_enrichment_levels_add_columns_and_preserve_rows(
    spark, small_data, listing, ids
):
    dfs_by_level = [listing(spark, small_data, level=level) for level in range(5)]
    assert dfs_by_level[0].columns == ids
    assert all(
        set(prev_df.columns) < set(next_df.columns)
        for prev_df, next_df in zip(dfs_by_level, dfs_by_level[1:])
    )
    assert collect_sorted_rows(dfs_by_level[0], *ids) == collect_sorted_rows(
        dfs_by_level[4], *ids
    )


@pytest.mark.parametrize(
    ("limit", "size"), [(3, 3), ("3", 3), (999, 500), (0, 500), ("all", 500)]
)
def test_first_page_is_sorted_and_limited(spark, limit, size):
    unsorted_df = spark.range(500).selectExpr("id * 7 % 500 AS id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        page = collect_sorted_rows(
            get_first_page(unsorted_df, ["id"], limit),
            "id",
            "row_no",
            "page_rows",
            "total_rows",
        )
    assert page == [(n, n + 1, size, 500) for n in range(size)]


def test_empty_timetable_passes_all_audit_checks(spark, network):
    assert (
        collect_sorted_rows(
            timetable.timetable_audit(spark, network.write()),
            "rows_checked",
            "rows_failed",
        )
        == [(0, 0)] * 9
    )


def test_matches_departures_to_scheduled_stops(spark, network):
    network.trip(1, ["23:59:00", "24:10:00", "24:20:00", "24:30:00"])
    network.trip(1, ["23:50:00"], variant=1)
    network.seen(1, ["24:01:00"])
    network.seen(1, {1: "00:09:00"}, expected_passage_day="20170216")
    network.seen(1, {2: "24:20:00"}, data_freshness="nan")
    network.seen(1, {3: "24:30:00"}, day="20170910")
    network.seen(1, {3: "24:30:00"}, day="20180910")
    network.seen(1, {3: "24:30:00"}, day_train_num="20170215-000001")
    data_dir = network.write()

    assert collect_sorted_rows(
        delays.day_delays(spark, data_dir, **SINGLE_DAY_RANGE),
        "trip_id",
        "stop_id",
        "is_matched",
        "delay",
    ) == [
        (trip_id(1), stop_id(0), True, 120),
        (trip_id(1), stop_id(1), True, -60),
        (trip_id(1), stop_id(2), True, None),
        (trip_id(1), stop_id(3), False, None),
        (trip_id(1, 1), stop_id(0), True, 660),
    ]
    matches_df = delays.departures_trip_match(spark, data_dir)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            matches_df, "station_id", "day_train_num", "match_status", "scheduled_ts"
        )
    ] == [
        ("ambiguous", None),
        ("matched", at("00:10", "2017-02-16")),
        ("matched", at("00:20", "2017-02-16")),
        ("unscheduled", None),
        ("matched", at("00:30", "2017-09-11")),
        ("unscheduled", None),
    ]


def test_lookup_flags_or_raises_on_missing_keys(spark, network):
    network.seen(1, ["08:00:00"])
    departures_df = Warehouse(spark, network.write()).read("departures")
    request_rows = [
        {
            "service_day": date(2017, 2, day),
            "trip_id": trip_id(1),
            "stop_id": stop_id(0),
        }
        for day in (15, 16)
    ]
    requests_df = create_small_df(
        spark, request_rows, "service_day date, trip_id string, stop_id string"
    )

    result_df = look_up_departures(requests_df, departures_df)
    assert collect_sorted_rows(result_df, "is_found", "expected_passage_time") == [
        (False, None),
        (True, "08:00:00"),
    ]
    assert (
        look_up_departures(
            requests_df.where("day(service_day) = 15"), departures_df, fail_on_miss=True
        ).count()
        == 1
    )
    with pytest.raises(LookupError, match="20170216_000001"):
        look_up_departures(requests_df, departures_df, fail_on_miss=True)


def test_limit_is_applied_before_counting(spark, network):
    network.trip(1, ["08:00:00", "08:10:00"])
    network.trip(2, ["09:00:00", "09:10:00"])
    network.seen(2, ["09:01:00", "09:11:00"])
    data_dir = network.write()
    assert collect_sorted_rows(
        delays.timetable_counts(spark, data_dir, **SINGLE_DAY_RANGE, limit=3)
    ) == [(date(2017, 2, 15), 2, 3, 1)]
    first_matched_df = delays.nested_records(
        spark, data_dir, **SINGLE_DAY_RANGE, matched_only=True, limit=1
    )
    assert collect_sorted_rows(first_matched_df, "trip_id", "stop_id") == [
        (trip_id(2), stop_id(0))
    ]
    assert collect_sorted_rows(
        timetable.stop_points(spark, data_dir, line="C", limit=1), "stop_id"
    ) == [stop_id(0)]


def test_trajectories_handle_dst_transition(spark, network):
    """DST skips from 02:00 to 03:00, so 02:30 resolves to 03:30 and sorts after 03:10."""
    network.trip(1, ["25:50:00", "26:30:00", "27:10:00"])
    trajectory = exploration.trip_trajectories(
        spark, network.write(), start="20170325", end="20170325"
    ).first()
    begin = 1490489400
    assert trajectory.stops == [
        (stop_id(0), begin),
        (stop_id(2), begin + 1200),
        (stop_id(1), begin + 2400),
    ]
    assert (trajectory.begin_time, trajectory.end_time) == (begin, begin + 2400)


def test_records_nest_by_level_and_flatten_recursively(spark, three_trips):
    struct_columns = delays.nested_records(
        spark, three_trips, **SINGLE_DAY_RANGE, level=4
    ).columns[3:]
    assert struct_columns == [
        "stoptime",
        "trip",
        "stop",
        "route",
        "agency",
        "calendar",
        "realtime",
    ]
    nested_df = spark.range(1).selectExpr(
        "id", "named_struct('b', named_struct('c', 1), 'd', 2) AS a"
    )
    assert flatten(nested_df).first().asDict() == {"id": 0, "a_b_c": 1, "a_d": 2}


def test_route_section_trips_filters_by_station(spark, network):
    network.trip(1, ["08:00:00", "08:10:00", "08:20:00", "08:30:00"])
    network.trip(2, {3: "09:00:00", 1: "09:10:00"})
    network.trip(3, {0: "10:00:00", 3: "10:10:00"})
    data_dir = network.write()

    def get_trip_ids(**station_filters):
        section_trips_df = exploration.route_section_trips(
            spark, data_dir, **SINGLE_DAY_RANGE, min_shared_stops=2, **station_filters
        )
        return set(collect_sorted_rows(section_trips_df, "trip_id"))

    assert get_trip_ids(calling_at_all=[station_id(1), station_id(3)]) == {
        trip_id(1),
        trip_id(2),
    }
    assert get_trip_ids(calling_at_any=[station_id(0), station_id(2)]) == {
        trip_id(1),
        trip_id(3),
    }


def test_trajectory_export_is_partitioned_by_line_and_day(
    spark, three_trips, output_dir
):
    for day in ("20170208", DAY, DAY):
        exploration.trip_trajectories(
            spark, three_trips, start=day, end=day, output_dir=output_dir
        )
    partition_paths = (
        Warehouse(spark, three_trips, output_dir).result("trajectories").locations()
    )
    assert sorted(partition_paths) == [
        f"line_name={line}/service_day=2017-02-{day}"
        for line in "CD"
        for day in ("08", 15)
    ]
    begin, end = 1487138700, 1487156400
    stops = [
        {"stop_id": stop_id(0), "time": begin},
        {"stop_id": stop_id(1), "time": end},
    ]
    record = (
        spark.read.json(partition_paths["line_name=C/service_day=2017-02-15"])
        .first()
        .asDict(recursive=True)
    )
    assert record == {
        "begin": begin,
        "end": end,
        "stops": stops,
        "trip": trip_id(1),
        "line": "C",
    }
