"""Inference and evaluation jobs for the registered models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import RUN_STOP_KEY, SNAPSHOT_STOP_KEY
from railtide.functions.logic import is_between
from railtide.models import scoring
from railtide.models.blocking import backtest_blocking
from railtide.models.live import (
    PREDICTION_COLUMNS,
    board_history,
    predict_stops,
    replay_predictions,
    score_forecasts,
)
from railtide.models.recursive import forecast_recursively
from railtide.models.registry import (
    get_latest_models,
    get_serving_models,
    with_predictions,
)
from railtide.models.selection import Selection
from railtide.network import (
    LARGE_DELAY_SECONDS,
    PLAUSIBLE_DELAY_RANGE,
    POLL_INTERVAL_MINUTES,
    STOPS_AHEAD_RANGE,
)
from railtide.operators.estimates import as_departures, polling_cycles
from railtide.operators.features import (
    STATION_STATE_COLUMNS,
    use_station_state_median,
    build_predictable_rows,
)
from railtide.operators.propagation import SAFE_GAP_SECONDS, build_section_traversals
from railtide.operators.schedule import scheduled_days
from railtide.periods import Day, DayRange, SnapshotGrid, SnapshotSubset, to_date
from railtide.plans.defaults import (
    FIRST_DAY,
    FIRST_TEST_DAY,
    LAST_DAY,
    LAST_TRAINING_DAY,
    LIVE_DAY,
    NOON,
    TEMPO,
)
from railtide.plans.inputs import (
    SEASON_SELECTION,
    load_boards,
    load_day_frame,
    load_feature_frame,
    load_live_vectors,
    load_training_rows,
)
from railtide.relational import aggregate, with_columns, select
from railtide.sources.boards import extract_estimates
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize


def trip_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
    trip_ids: Sequence[str] | None = None,
    use_station_state: bool = False,
) -> DataFrame:
    """End-to-end prediction job: predict the delay at the remaining stops of all or selected trips.

    Features are always computed over the entire line, so filtering by trip does not change predictions. With
    ``use_station_state``, the station median covers all trains scheduled at the station around that time.
    """
    warehouse = Warehouse(spark, data_dir)
    vectors = load_live_vectors(
        warehouse, DayRange.of(start, end), at, trip_ids, use_station_state
    )
    vectors = use_station_state_median(vectors) if use_station_state else vectors
    return predict_stops(
        vectors, get_serving_models(warehouse.read("predictors"))
    ).select(*PREDICTION_COLUMNS)


def station_state_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
    trip_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Compare predictions based on station state with those based on the station median used in training."""
    warehouse = Warehouse(spark, data_dir)
    vectors = load_live_vectors(
        warehouse, DayRange.of(start, end), at, trip_ids, station_states=True
    )
    models = get_serving_models(warehouse.read("predictors"))
    default_predictions = with_columns(
        predict_stops(vectors, models),
        default_prediction="predicted_delay",
        default_median="line_station_median_delay",
    )
    return select(
        predict_stops(use_station_state_median(default_predictions), models),
        *RUN_STOP_KEY,
        "line",
        *STATION_STATE_COLUMNS,
        line_station_median_delay="default_median",
        model_id="model_id",
        predicted_delay="predicted_delay",
        default_predicted_delay="default_prediction",
    )


def live_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every polling cycle and score live predictions against board estimates, by line and stops ahead."""
    warehouse = Warehouse(spark, data_dir)
    cycles = polling_cycles(warehouse.read("board_polls"))
    grid = SnapshotSubset.of(cycles or [(to_date(LIVE_DAY), 0)], POLL_INTERVAL_MINUTES)
    schedule = materialize(scheduled_days(warehouse.timetable(), grid.days), "schedule")
    polled_departures = as_departures(extract_estimates(load_boards(spark, data_dir)))
    estimates = materialize(
        warehouse.departures(grid.days).unionByName(polled_departures), "estimates"
    )
    history = materialize(board_history(schedule, estimates, grid), "board-history")
    predictions = replay_predictions(
        history, get_serving_models(warehouse.read("predictors")), grid
    )
    return score_forecasts(
        predictions if cycles else predictions.limit(0), schedule, estimates
    )


def latest_model(
    spark: SparkSession, data_dir: str, *, library_version: str = "1.4"
) -> DataFrame:
    """Return each line's latest registered model, plus the ID of its latest model for ``library_version``."""
    registry = Warehouse(spark, data_dir).read("predictors")
    latest_models = get_latest_models(registry).select(
        "line",
        "model_id",
        "created_ts",
        "library_version",
        "features",
        "coefficients",
        "intercept",
    )
    latest_for_version = select(
        get_latest_models(registry, library_version),
        "line",
        same_version_model_id="model_id",
    )
    return latest_models.join(latest_for_version, "line", "left")


def predict_delays(
    spark: SparkSession, data_dir: str, *, library_version: str | None = None
) -> DataFrame:
    """Score every saved feature row with its line's latest model, optionally restricted to one library version."""
    warehouse = Warehouse(spark, data_dir)
    training_rows = warehouse.read("training_rows")
    registry = warehouse.read("predictors")
    scored_rows = with_predictions(
        training_rows, registry, library_version=library_version
    )
    return scored_rows.select(
        *SNAPSHOT_STOP_KEY, "tempo", "model_id", "predicted_delay"
    )


def regression_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    large_from: int = LARGE_DELAY_SECONDS,
) -> DataFrame:
    """Evaluate the registered models against the naive baseline, overall and for large and small delays."""
    return scoring.scores_by_delay_size(
        _score_rows(load_training_rows(spark, data_dir, selection), data_dir),
        large_from,
    )


def error_breakdown(
    spark: SparkSession, data_dir: str, *, selection: Selection = SEASON_SELECTION
) -> DataFrame:
    """Compare model and naive baseline errors by horizon, delay size, traffic and mission."""
    dimensions = {
        name: name
        for name in (
            "sequence_diff",
            "label",
            "last_observed_delay",
            "rolling_trips_on_line",
        )
    }
    dimensions["mission_horizon"] = "concat(mission, '/', string(sequence_diff))"
    return scoring.model_errors_by(
        _score_rows(load_training_rows(spark, data_dir, selection), data_dir),
        dimensions,
    )


def naive_error_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    per: Sequence[str] = ("stop_id", "sequence_diff", "mission", "line"),
) -> DataFrame:
    """Compute the error of the naive constant-delay baseline by stop, horizon, mission and line."""
    return scoring.naive_errors_by(load_training_rows(spark, data_dir, selection), per)


def prediction_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
) -> DataFrame:
    """Backtest the registered models over a date range, reporting mean absolute errors per day and line."""
    feature_rows = build_predictable_rows(
        load_feature_frame(spark, data_dir, start, end), SnapshotGrid.every(tempo)
    )
    valid_rows = feature_rows.where(
        f"{is_between('sequence_diff', STOPS_AHEAD_RANGE)} AND {is_between('label', PLAUSIBLE_DELAY_RANGE)}"
    )
    group_keys = ("service_day", "line", "model_id")
    return aggregate(
        _score_rows(valid_rows, data_dir),
        group_keys,
        n_rows="count(*)",
        **scoring.mean_absolute_errors(),
    )


def recursive_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Recursively forecast each train's delay stop by stop, using its line's delay propagation on earlier days."""
    forecast = forecast_recursively(load_feature_frame(spark, data_dir, start, end), at)
    return forecast.select(*RUN_STOP_KEY, "step", "predicted_delay")


def blocking_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    train_start: Day = FIRST_DAY,
    train_end: Day = LAST_TRAINING_DAY,
    test_start: Day = FIRST_TEST_DAY,
    test_end: Day = LAST_DAY,
    safe_gap_seconds: int = SAFE_GAP_SECONDS,
) -> DataFrame:
    """Backtest next-stop delay forecasts with and without the blocking score, on later held-out days."""
    train_days = DayRange.of(train_start, train_end)
    test_days = DayRange.of(test_start, test_end)
    if test_days.first <= train_days.last:
        raise ValueError("the held-out days must come after the training days")
    traversals = build_section_traversals(
        load_day_frame(spark, data_dir, train_start, test_end), safe_gap_seconds
    )
    return backtest_blocking(
        materialize(traversals.drop("trip_id"), "queued-traversals"),
        train_days,
        test_days,
    )


def _score_rows(rows: DataFrame, data_dir: str) -> DataFrame:
    """Score rows with the registered models, dropping those without a prediction."""
    registry = Warehouse(rows.sparkSession, data_dir).read("predictors")
    return with_predictions(rows, registry).where("predicted_delay IS NOT NULL")
