import json
from datetime import date, datetime
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from railtide.columns import MODEL_FEATURES, SNAPSHOT_STOP_KEY
from railtide.models.least_squares import LinearSpec, fit_line_models
from railtide.models.preprocessing import standardize
from railtide.models.registry import get_serving_models
from railtide.models.selection import with_split
from railtide.plans import predictions, training, training_sets
from railtide.relational import with_columns, create_small_df
from railtide.sources.schemas import SCHEMAS
from railtide.sources.warehouse import Warehouse
from tests.support import SINGLE_DAY_RANGE, assert_same_rows, at, collect_sorted_rows

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def selected(spark, medium_data):
    return (
        with_split(training.training_selection(spark, medium_data))
        .toArrow()
        .to_pandas()
    )


def compute_min_mse(design_matrix, labels):
    """Return the mean squared error of an ordinary least squares fit with an intercept."""
    design_matrix = np.column_stack([np.ones(len(design_matrix)), design_matrix])
    return np.mean(
        (labels - design_matrix @ np.linalg.lstsq(design_matrix, labels, rcond=None)[0])
        ** 2
    )


def compute_residuals(model, pdf):
    return (
        pdf.label.to_numpy()
        - pdf[FEATURES].to_numpy(float) @ model.coefficients
        - model.intercept
    )


def assert_best_fit(model, pdf):
    min_mse = compute_min_mse(pdf[FEATURES].to_numpy(float), pdf.label.to_numpy(float))
    assert np.mean(compute_residuals(model, pdf) ** 2) == pytest.approx(
        min_mse, rel=1e-8
    )


def add_examples(network, line, count, label, **overrides):
    rng = np.random.default_rng(count)
    for i in range(count):
        row = (
            dict(zip(FEATURES, map(int, rng.integers(1, 40, 5))))
            | {"business_day": True}
            | overrides
        )
        key = {
            "trip_id": str(i),
            "stop_id": line,
            "service_day": date(2017, 1, 9),
            "snapshot_ts": at("12:00"),
        }
        row["scheduled_trip_time"] = 120 * row["sequence_diff"]
        network.tables["training_rows"].append(
            row | key | {"tempo": 30, "line": line, "label": label(row)}
        )


def test_split_is_balanced_and_independent_of_row_order_and_labels(
    spark, medium_data, selected
):
    for _, group in [*selected.groupby("line"), *selected.groupby("service_day")]:
        assert len(group) < 100 or abs(group.is_test.mean() - 0.3) <= 2 / np.sqrt(
            len(group)
        )
    split_df = training.train_test_split(spark, medium_data)
    perturbed_df = with_split(with_columns(split_df.repartition(5), label="0"))
    assert collect_sorted_rows(
        perturbed_df, *SNAPSHOT_STOP_KEY, "is_test"
    ) == collect_sorted_rows(split_df, *SNAPSHOT_STOP_KEY, "is_test")
    by_run_pdf = (
        training.train_test_split(spark, medium_data, by_run=True).toArrow().to_pandas()
    )
    assert by_run_pdf.groupby(["service_day", "trip_id"]).is_test.nunique().max() == 1


def test_training_selection_filters_are_configurable(spark, medium_data, selected):
    filtered_df = training.training_selection(
        spark, medium_data, lines=["D"], end="20170131", seconds_ahead=(300, 600)
    )
    expected_mask = selected.line.eq("D") & selected.scheduled_trip_time.between(
        300, 600
    )
    assert (
        filtered_df.count()
        == (expected_mask & (selected.service_day <= date(2017, 1, 31))).sum()
        > 0
    )


def test_saved_scalers_apply_to_new_rows(spark, network, output_dir):
    add_examples(network, "C", 50, lambda row: 0, line_station_median_delay=0.1)
    data_dir = network.write()
    scaled_df = training.standard_scale(spark, data_dir, output_dir=output_dir)
    assert set(
        collect_sorted_rows(scaled_df, "z_line_station_median_delay", "z_business_day")
    ) == {(0.0, 0.0)}

    delays = np.array(
        [row["last_observed_delay"] for row in network.tables["training_rows"]]
    )
    scalers_df = Warehouse(spark, data_dir, output_dir).result("feature_scalers").read()
    new_df = create_small_df(
        spark, [{"line": "C", "last_observed_delay": 500}], SCHEMAS["training_rows"]
    )
    result = standardize(new_df, scalers_df, ["last_observed_delay"]).first()
    assert result.z_last_observed_delay == pytest.approx(
        (500 - delays.mean()) / delays.std()
    )


def test_line_models_are_least_squares_fits(spark, medium_data, selected):
    models = training.train_line_models(spark, medium_data).collect()
    assert {model.line for model in models} == set(selected.line)
    for model in models:
        line_pdf = selected[selected.line == model.line]
        test_pdf = line_pdf[line_pdf.is_test]
        assert_best_fit(model, line_pdf[~line_pdf.is_test])
        assert (model.features, model.n_rows, model.n_test) == (
            FEATURES,
            len(line_pdf),
            len(test_pdf),
        )
        assert model.model_mae == pytest.approx(
            np.abs(compute_residuals(model, test_pdf)).mean()
        )
        assert model.naive_mae == pytest.approx(
            (test_pdf.label - test_pdf.last_observed_delay).abs().mean()
        )


def test_fit_handles_constant_and_collinear_features(spark, network):
    add_examples(
        network,
        "C",
        60,
        lambda row: 7 + 2 * row["last_observed_delay"] + 3 * row["sequence_diff"],
    )
    add_examples(network, "D", 30, lambda row: 5, **dict.fromkeys(FEATURES[:5], 1))
    add_examples(network, "E", 29, lambda row: 5)
    add_examples(
        network, "H", 40, lambda row: 5, line_station_median_delay=float("nan")
    )
    models = {
        model.line: model
        for model in training.train_line_models(spark, network.write()).collect()
    }
    assert sorted(models) == ["C", "D"]
    assert models["C"].coefficients[0] == pytest.approx(2)
    assert models["C"].model_mae == pytest.approx(0, abs=1e-8)
    assert (models["D"].coefficients, models["D"].intercept) == ([0.0] * 6, 5.0)


def test_large_delay_models_train_only_on_rows_meeting_threshold(
    spark, medium_data, selected
):
    models = training.train_on_large_delays(spark, medium_data).collect()
    row_counts = {
        column: selected[selected[column] >= 600].groupby("line").size()
        for column in ("label", "last_observed_delay")
    }
    expected = {
        (column, line): count
        for column, line_counts in row_counts.items()
        for line, count in line_counts.items()
        if count >= 30
    }
    assert {
        (model.threshold_on, model.line): model.n_large for model in models
    } == expected
    for model in models:
        line_pdf = selected[selected.line == model.line]
        is_large = line_pdf[model.threshold_on] >= 600
        assert_best_fit(model, line_pdf[is_large & ~line_pdf.is_test])
        for segment, test_pdf in (
            ("large", line_pdf[is_large & line_pdf.is_test]),
            ("small", line_pdf[~is_large & line_pdf.is_test]),
        ):
            assert model[f"model_mae_{segment}"] == pytest.approx(
                np.abs(compute_residuals(model, test_pdf)).mean()
            )
            assert model[f"naive_mae_{segment}"] == pytest.approx(
                (test_pdf.label - test_pdf.last_observed_delay).abs().mean()
            )


def test_polynomial_models_are_least_squares_fits(spark, medium_data, selected):
    predictions_pdf = (
        training.train_polynomial_models(spark, medium_data)
        .toArrow()
        .to_pandas()
        .merge(selected)
    )
    assert len(predictions_pdf) == len(
        selected.groupby("line").filter(lambda group: len(group) >= 200)
    )
    for _, train_pdf in predictions_pdf[~predictions_pdf.is_test].groupby("line"):
        values = train_pdf[FEATURES].to_numpy(float)
        scaled = list(((values - values.mean(0)) / np.maximum(values.std(0), 1e-9)).T)
        design_matrix = np.column_stack(
            scaled
            + [left * right for left, right in combinations_with_replacement(scaled, 2)]
        )
        train_mse = np.mean((train_pdf.label - train_pdf.predicted_delay) ** 2)
        assert train_mse == pytest.approx(
            compute_min_mse(design_matrix, train_pdf.label.to_numpy(float)), rel=1e-6
        )


def test_held_out_labels_do_not_leak_into_fit(spark, small_data):
    split_df = with_split(training.training_selection(spark, small_data))
    spec = LinearSpec(polynomial=True)
    baseline_df = fit_line_models(split_df, spec).predict(split_df)
    perturbed_df = fit_line_models(
        with_columns(split_df, label="if(is_test, 9999, label)"), spec
    ).predict(split_df)
    assert_same_rows(
        collect_sorted_rows(perturbed_df), collect_sorted_rows(baseline_df)
    )


def test_default_regressor_beats_naive_forecast_on_held_out_rows(
    spark, medium_data, selected
):
    predictions_pdf = (
        training.train_custom_regressor(spark, medium_data)
        .toArrow()
        .to_pandas()
        .merge(selected)
    )
    non_null_pdf = selected.dropna(subset=["line_median_delay", "direction_id"])
    assert len(predictions_pdf) == len(
        non_null_pdf.groupby("line").filter(lambda group: len(group) >= 200)
    )
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    assert np.mean((test_pdf.label - test_pdf.predicted_delay) ** 2) < np.mean(
        (test_pdf.label - test_pdf.last_observed_delay) ** 2
    )


def test_custom_regressor_is_saved_with_its_features(spark, network, output_dir):
    add_examples(network, "C", 300, lambda row: 600 * (row["sequence_diff"] > 20))
    add_examples(network, "D", 199, lambda row: 0)
    options = {
        "regressor": RandomForestRegressor(numTrees=3, maxBins=64, seed=1),
        "features": ["sequence_diff"],
    }
    predictions_df = training.train_custom_regressor(
        spark, network.write(), output_dir=output_dir, **options
    )
    assert set(collect_sorted_rows(predictions_df, "line")) == {"C"}
    assert (
        predictions_df.where("is_test")
        .selectExpr("avg(abs(label - predicted_delay))")
        .first()[0]
        < 30
    )
    saved_model = get_serving_models(
        Warehouse(spark, network.write(), output_dir).read("predictors")
    )["C"]
    assert (
        PipelineModel.load(saved_model["model_path"]).stages[0].getInputCols()
        == saved_model["features"]
        == ["sequence_diff"]
    )


def test_custom_regressor_supports_scaling_and_polynomial_expansion(spark, network):
    add_examples(
        network, "C", 300, lambda row: row["sequence_diff"] * row["last_observed_delay"]
    )
    options = {
        "features": ["sequence_diff", "last_observed_delay"],
        "scale": True,
        "polynomial": True,
    }
    predictions_df = training.train_custom_regressor(
        spark, network.write(), regressor=LinearRegression(), **options
    )
    assert (
        predictions_df.selectExpr("max(abs(label - predicted_delay))").first()[0] < 1e-6
    )


@pytest.mark.parametrize(
    "options",
    [
        {"lines": ["C", "T4"]},
        {"features": ["mission"]},
        {"label_threshold": 60, "last_delay_threshold": 60},
    ],
)
def test_rejects_unsupported_training_options(spark, small_data, options):
    with pytest.raises(ValueError):
        training.train_line_models(spark, small_data, **options)


def test_trip_filter_does_not_change_predictions(spark, medium_data):
    all_predictions = collect_sorted_rows(
        predictions.trip_predictions(spark, medium_data, **SINGLE_DAY_RANGE)
    )
    trip_id = next(row[1] for row in all_predictions if row[-1] is not None)
    filtered_df = predictions.trip_predictions(
        spark, medium_data, **SINGLE_DAY_RANGE, trip_ids=[trip_id]
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in all_predictions if row[1] == trip_id
    ]


def test_new_models_become_latest_and_registration_is_idempotent(spark, network):
    add_examples(network, "C", 40, lambda row: row["last_observed_delay"])
    network.add(
        "predictors",
        model_id=41,
        line="C",
        created_ts=datetime(2030, 1, 1),
        coefficients=[],
        intercept=0.0,
    )
    data_dir = network.write()
    for _ in range(2):
        training.train_line_models(spark, data_dir, output_dir=data_dir)
    network.tables["training_rows"][0]["label"] += 60
    training.train_line_models(spark, network.write(), output_dir=data_dir)

    registry_df = Warehouse(spark, data_dir).read("predictors")
    assert collect_sorted_rows(registry_df, "model_id", "training_set_start") == [
        (41, None),
        (42, "20170101"),
        (43, "20170101"),
    ]
    assert collect_sorted_rows(
        predictions.latest_model(spark, data_dir), "model_id"
    ) == [43]


def test_retraining_on_same_rows_supersedes_experimental_model(spark, network):
    add_examples(network, "C", 80, lambda row: row["last_observed_delay"])
    data_dir = network.write()

    def run_nightly_retrain():
        return (
            training.nightly_rebuild_and_retrain(
                spark, data_dir, **SINGLE_DAY_RANGE, output_dir=data_dir
            )
            .first()
            .model_id
        )

    assert run_nightly_retrain() == 1
    training.train_line_models(
        spark, data_dir, last_delay_threshold=10, output_dir=data_dir
    )
    experimental_model = get_serving_models(
        Warehouse(spark, data_dir).read("predictors")
    )["C"]
    assert (
        experimental_model["threshold_on"],
        experimental_model["delay_threshold"],
    ) == ("last_observed_delay", 10)
    scores = json.loads(experimental_model["score_description"])
    large_delay_rows = [
        row
        for row in network.tables["training_rows"]
        if row["last_observed_delay"] >= 10
    ]
    assert (scores["n_rows"], scores["n_large"], scores["naive_mae_small"]) == (
        80,
        len(large_delay_rows),
        0,
    )
    assert run_nightly_retrain() == 3
    assert collect_sorted_rows(
        predictions.latest_model(spark, data_dir), "model_id"
    ) == [3]


def test_nightly_pipeline_trains_on_new_day_outside_default_range(spark, network):
    add_examples(network, "C", 40, lambda row: row["last_observed_delay"])
    network.trip(1, ["11:30:00", "11:50:00"])
    network.trip(2, ["11:50:00", "12:10:00"])
    network.seen(1, ["11:30:00", "11:51:00"], day="20170816")
    network.seen(2, ["11:52:00", "12:13:00"], day="20170816")
    models_df = training.nightly_rebuild_and_retrain(
        spark, network.write(), start="20170816", end="20170816"
    )
    assert collect_sorted_rows(models_df, "n_rows", "n_new_rows", "last_day") == [
        (41, 1, date(2017, 8, 16))
    ]


def test_nightly_pipeline_is_idempotent(spark, small_data, output_dir):
    week = {"start": "20170213", "end": "20170219"}
    first_models, second_models = (
        training.nightly_rebuild_and_retrain(
            spark, small_data, **week, output_dir=output_dir
        )
        .orderBy("line")
        .collect()
        for _ in range(2)
    )
    assert first_models and first_models == second_models

    before = Warehouse(spark, small_data)
    after = Warehouse(spark, small_data, output_dir)
    backfill_df = training_sets.training_set_backfill(spark, small_data, **week)
    assert (
        after.read("training_rows").count()
        == before.read("training_rows").count() + backfill_df.count()
    )
    assert after.read("predictors").count() == before.read("predictors").count() + len(
        first_models
    )

    valid_df = backfill_df.where(
        "sequence_diff BETWEEN 1 AND 40 AND label BETWEEN -3000 AND 10000"
    ).drop("label_ev")
    split_pdf = (
        with_split(training.training_selection(spark, small_data).unionByName(valid_df))
        .toArrow()
        .to_pandas()
    )
    for model in first_models:
        line_pdf = split_pdf[split_pdf.line == model.line]
        assert (model.n_rows, model.n_new_rows) == (
            len(line_pdf),
            (line_pdf.service_day >= date(2017, 2, 13)).sum(),
        )
        assert (model.first_day, model.last_day) == (
            line_pdf.service_day.min(),
            line_pdf.service_day.max(),
        )
        assert_best_fit(model, line_pdf[~line_pdf.is_test])
