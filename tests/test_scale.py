"""Scalability tests: exact statistics without buffering values, predicate pushdown, and skew join handling."""

import re
from dataclasses import replace

import numpy as np
import pytest

from railtide.operators.schedule import get_timed_stops
from railtide.plans import boards, delays, predictions, training
from railtide.quantiles import (
    build_delay_histogram,
    compute_delay_statistics,
    exact_quantile,
    with_median_delay,
)
from railtide.relational import aggregate, join_summary, create_small_df, top_n_per_key
from railtide.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, session_settings


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_histogram_medians_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = [rng.integers(-3, 4, size).tolist() for size in range(30)]
    rows = [
        {"size": len(group), "delay": delay}
        for group in groups
        for delay in [*group, None]
    ]
    histogram_df = build_delay_histogram(
        create_small_df(spark, rows, "size int, delay bigint"), ["size"]
    )
    statistics = collect_sorted_rows(
        compute_delay_statistics(histogram_df, ["size"]),
        "observations",
        "mean_delay",
        "median_delay",
    )
    assert statistics == [(0, None, None)] + [
        (len(group), np.mean(group), np.median(group)) for group in groups[1:]
    ]


def test_with_median_delay_matches_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {size: rng.integers(-3, 4, size).tolist() for size in range(30)} | {
        None: [1]
    }
    samples = [
        {"size": size, "delay": delay}
        for size, group in groups.items()
        for delay in [*group, None]
    ]
    keys_df = create_small_df(
        spark, [{"size": size} for size in groups] * 2, "size int"
    )
    delays_df = create_small_df(spark, samples, "size int, delay bigint")
    expected = [(None, None), (0, None)] + [
        (size, np.median(groups[size])) for size in range(1, 30)
    ]
    medians = collect_sorted_rows(
        with_median_delay(keys_df, delays_df, ["size"], "median", ["size"])
    )
    assert medians[::2] == medians[1::2] == expected


@pytest.mark.parametrize(
    "values",
    [[], [5.0], [2.0] * 9, [-1e300, -1, 0, 1e-9, 7, 7, 7.000001, 7.000002, 1e12]],
)
def test_exact_quantiles_match_numpy(spark, values):
    df = create_small_df(spark, [{"x": value} for value in [*values, None]], "x double")
    probabilities = (0, 0.3, 0.8, 0.9, 1)
    quantiles = (
        spark.range(1)
        .select([exact_quantile(df, "x", probability) for probability in probabilities])
        .first()
    )
    expected = (
        pytest.approx(list(np.quantile(values, probabilities)), rel=1e-12)
        if values
        else [None] * len(probabilities)
    )
    assert list(quantiles) == expected


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(
        top_n_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id"
        ),
        capsys,
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_join_summary_uses_skew_join_for_hot_key(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    with session_settings(spark, settings):
        joined_df = join_summary(
            skewed_df, aggregate(skewed_df, ["key"], size="count(*)"), ["key"], "left"
        )
        joined_df.collect()
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    plan = get_query_plan(
        delays.line_delay_report(spark, small_data, start="20170214", end="20170215"),
        capsys,
    )
    assert (
        "GreaterThanOrEqual(day_train_num,20170214), LessThan(day_train_num,20170216)"
        in plan
    )
    assert "board_date" not in plan and "arrival_time" not in plan
    plan = get_query_plan(training.training_selection(spark, small_data), capsys)
    assert "EqualTo(tempo,30), GreaterThanOrEqual(service_day,2017-01-01)" in plan


@pytest.mark.parametrize(
    "query",
    [boards.strict_replay_delays, delays.day_delays, predictions.trip_predictions],
)
def test_core_jobs_avoid_python_udfs_and_cross_joins(spark, small_data, capsys, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_query_plan(query(spark, small_data), capsys)
    )


def test_xml_payload_is_parsed_once(spark, small_data, capsys):
    assert (
        get_query_plan(
            boards.board_normalize(spark, small_data).where("miss = 'ZEUS'"), capsys
        ).count("from_xml")
        == 1
    )


def test_get_timed_stops_uses_skew_join_for_hub_station(spark, network, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    stop_time_exprs = (
        "string(id DIV 2) AS trip_id",
        "string(id % 2 * id) AS stop_id",
        "'8:00:00' AS departure_time",
    )
    timetable = replace(
        Warehouse(spark, network.write()).timetable(),
        stop_times=spark.range(60_000, numPartitions=8).selectExpr(
            *stop_time_exprs, "'0' AS stop_sequence"
        ),
        stops=spark.range(60_000).selectExpr(
            "string(id) AS stop_id", "'Station' AS stop_name"
        ),
    )
    with session_settings(spark, settings):
        stops_df = get_timed_stops(timetable)
        assert len(stops_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(stops_df, capsys)
