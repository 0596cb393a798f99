import csv
import itertools
import re
from datetime import date, datetime

import pytest

from railtide.functions import clock, keys, parsing
from railtide.functions.logic import all_finite, is_in, quoted
from railtide.periods import (
    DayRange,
    SnapshotGrid,
    to_date,
    to_datetime,
    to_service_seconds,
)
from railtide.relational import select, create_small_df
from tests.support import at, collect_sorted_rows


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Evaluate the expression with each key of ``cases`` as column ``x`` and assert it returns the mapped value."""
    input_df = create_small_df(
        spark, [{"n": n, "x": x} for n, x in enumerate(cases)], f"n int, x {input_type}"
    )
    results = [
        result
        for _, result in collect_sorted_rows(select(input_df, "n", result=expression))
    ]
    assert dict(zip(cases, results)) == cases


def make_unparseable_cases(*texts):
    return dict.fromkeys((None, "", "nan", "Unknown", *texts))


def test_parse_integer_and_decimal(spark):
    invalid_cases = make_unparseable_cases(
        " 1", "1\n", "+1", "1e3", "1234567890", "\u0661"
    )
    assert_expression_results(
        spark,
        parsing.parse_integer("x"),
        {"0": 0, "-007": -7, "999999999": 999999999, "1.0": None} | invalid_cases,
    )
    assert_expression_results(
        spark,
        parsing.parse_decimal("x"),
        {"4": 4.0, "-0.25": -0.25, "4.": None, ".5": None} | invalid_cases,
    )


def test_parse_and_format_day(spark):
    invalid_cases = make_unparseable_cases(
        "20170229", "2017021", "2017-02-15", "00000101", "20170215 "
    )
    assert_expression_results(
        spark,
        parsing.parse_day("x"),
        {"20160229": date(2016, 2, 29), "00010101": date(1, 1, 1)} | invalid_cases,
    )
    assert_expression_results(
        spark,
        clock.format_day("x"),
        {date(2017, 2, 5): "20170205", date(33, 1, 2): "00330102"},
        "date",
    )


def test_parse_service_time(spark):
    invalid_cases = make_unparseable_cases(
        "08:61:00", "08:00:60", "12:30", "100:00:00", " 7:05:00", "08:00:00\n"
    )
    assert_expression_results(
        spark,
        parsing.parse_service_time("x"),
        {"7:05:00": 25500, "00:00:01": 1, "28:00:00": 100800} | invalid_cases,
    )


def test_parse_board_time(spark):
    invalid_cases = make_unparseable_cases(
        "31/02/2017 08:00", "15/02/2017 24:00", "5/02/2017 08:00", "15/02/2017 08:00:00"
    )
    dst_gap_case = {"26/03/2017 02:30": at("02:30", "2017-03-26")}
    assert_expression_results(
        spark,
        parsing.parse_board_time("x"),
        {"01/01/0001 00:00": None} | dst_gap_case | invalid_cases,
    )


def test_service_day_rolls_over_at_3am(spark):
    cases = {
        at("12:55", "2012-05-23"): "2012-05-23 12:55:00",
        at("01:32", "2016-07-01"): "2016-06-30 25:32:00",
        at("02:59:59.999"): "2017-02-14 26:59:59",
        at("03:00"): "2017-02-15 03:00:00",
        at("02:30", "2017-03-26"): "2017-03-25 26:30:00",
        None: None,
    }
    day_and_time_expr = (
        f"concat({clock.to_service_day('x')}, ' ', {clock.format_service_time('x')})"
    )
    assert_expression_results(spark, day_and_time_expr, cases, "timestamp_ntz")


@pytest.mark.parametrize("day", ["2017-02-15", "2017-03-25", "2017-10-28"])
def test_delays_cross_midnight_and_ignore_dst_transitions(spark, day):
    scheduled, actual = (
        clock.timestamp_from_day_seconds(
            f"DATE '{day}'", parsing.parse_service_time(f"split_part(x, ' ', {part})")
        )
        for part in (1, 2)
    )
    cases = {
        "22:12:00 22:12:00": 0,
        "22:12:00 22:11:00": -60,
        "23:59:00 24:01:00": 120,
        "24:01:00 23:59:00": -120,
        "25:30:00 26:30:00": 3600,
        "25:30:00 28:00:00": 9000,
    }
    assert_expression_results(spark, clock.seconds_between(scheduled, actual), cases)


def test_timezone_conversions_apply_dst(spark):
    spring_forward_cases = {
        at(utc, "2017-03-26"): at(local, "2017-03-26")
        for utc, local in (("00:59", "01:59"), ("01:00", "03:00"))
    }
    assert_expression_results(
        spark, clock.utc_to_local("x"), spring_forward_cases, "timestamp_ntz"
    )
    epoch_cases = {at("01:00", "1970-01-01"): 0, at("02:00", "2017-07-01"): 1498867200}
    assert_expression_results(
        spark, clock.to_epoch_seconds("x"), epoch_cases, "timestamp_ntz"
    )


def test_window_start_is_inclusive(spark):
    cases = {at("11:19:59.999999"): at("11:00"), at("11:20"): at("11:20")}
    assert_expression_results(
        spark, clock.window_start("x", 20), cases, "timestamp_ntz"
    )


def test_key_extraction_handles_short_and_malformed_ids(spark):
    assert_expression_results(
        spark,
        keys.station_id_from_stop("x"),
        {"StopPoint:RLW0000017": "0000017", "S17": "S17", "": ""},
    )
    assert_expression_results(
        spark,
        keys.train_num_from_trip("x"),
        {"RLWAY012345V01": "012345", "RLWAY01": "01", "RL": ""},
    )
    cases = {
        "20170215_1": date(2017, 2, 15),
        "20170215-1": None,
        "20170231_1": None,
        "2017": None,
    }
    assert_expression_results(spark, keys.service_day_from_key("x"), cases)


def test_quoted_sql_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "' OR true --",
        "back\\slash\\",
        "${spark.master}",
        "line\nbreak",
        "\\u0041",
        "é%_",
    ]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts
    assert_expression_results(spark, is_in("x", []), {"a": False})


def test_all_finite(spark):
    assert_expression_results(
        spark,
        all_finite(["x"]),
        {0.0: True, float("inf"): False, float("nan"): False, None: None},
        "double",
    )


@pytest.mark.parametrize(
    "attempt",
    [
        lambda: to_date("2017-2-15"),
        lambda: to_date("20170231"),
        lambda: to_date("2017-W07-3"),
        lambda: to_service_seconds("12:00"),
        lambda: to_datetime("2017-02-15 12:00:00+01:00"),
        lambda: DayRange.of("20170215", "20170214"),
        lambda: SnapshotGrid.every(0),
        lambda: SnapshotGrid.every(30, "12:00:00", "11:00:00"),
    ],
)
def test_rejects_invalid_arguments(attempt):
    with pytest.raises(ValueError):
        attempt()


def test_day_range_and_snapshot_grid_construction():
    assert DayRange.of("2017-02-28", datetime(2017, 3, 1, 4)).as_texts() == [
        "20170228",
        "20170301",
    ]
    assert SnapshotGrid.every(30) == SnapshotGrid(0, 84600, 1800)


def test_grid_spread_matches_interval_join(spark):
    grid = SnapshotGrid(100, 400, 100)
    bounds = [None, -(10**11), 99, 100, 101, 250, 400, 401, 500, 10**11]
    intervals = [
        {"since": since, "until": until} for since in bounds for until in bounds
    ]
    exploded_df = grid.spread(
        create_small_df(spark, intervals, "since bigint, until bigint"),
        "since",
        "until",
    )
    non_null_bounds = bounds[1:]
    assert collect_sorted_rows(exploded_df) == [
        (a, b, t)
        for a in non_null_bounds
        for b in non_null_bounds
        for t in (100, 200, 300, 400)
        if a <= t <= b
    ]
