"""Point-in-time snapshots of the network and the model features derived from them."""

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import ALL_FEATURES, MODEL_FEATURES, RUN_STOP_KEY
from railtide.network import SERVICE_DAY_CUTOFF, MAX_SERVICE_TIME, POLL_INTERVAL_MINUTES
from railtide.operators import features, snapshots
from railtide.operators.matching import build_day_frame
from railtide.periods import Day, DayRange, SnapshotGrid, with_snapshot_ts
from railtide.plans.defaults import FIRST_DAY, LAST_DAY, NOON, TEMPO
from railtide.plans.inputs import (
    load_day_frame,
    load_feature_frame,
    load_live_vectors,
    load_schedule,
)
from railtide.sources.warehouse import Warehouse

# Output columns of a single snapshot's feature matrix.
MATRIX_COLUMNS = (
    *RUN_STOP_KEY,
    *ALL_FEATURES,
    "label",
    "label_ev",
    "naive_pred",
    "naive_abs_error",
    "naive_sq_error",
)


def snapshot_state(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Return each stop's passed flags and its observed or expected delay at a time of day."""
    # Add the trip status before matching, while the schedule is still partitioned by trip, to avoid a shuffle.
    schedule = snapshots.with_trip_status(
        SnapshotGrid.at(at).spread_all(load_schedule(spark, data_dir, start, end))
    )
    frame = build_day_frame(
        schedule, Warehouse(spark, data_dir).departures(DayRange.of(start, end))
    )
    state_columns = (
        "passed_schedule",
        "age_seconds",
        "passed_realtime",
        "observed_delay",
        "expected_delay",
        "trip_status",
    )
    return snapshots.with_passage_state(frame).select(*RUN_STOP_KEY, *state_columns)


def trip_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
) -> DataFrame:
    """Return each active train's progress and last observed stop at every snapshot."""
    return snapshots.compute_run_progress(
        load_day_frame(spark, data_dir, start, end), SnapshotGrid.every(tempo)
    )


def line_median_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
) -> DataFrame:
    """Compute the trailing 20-minute median delay per line at every snapshot."""
    medians = snapshots.compute_recent_median_delay(
        load_day_frame(spark, data_dir, start, end), SnapshotGrid.every(tempo)
    )
    return with_snapshot_ts(medians).withColumnRenamed(
        "median_delay", "line_median_delay"
    )


def line_station_median_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
) -> DataFrame:
    """Compute the trailing 20-minute median delay per line and stop at every snapshot."""
    frame = load_day_frame(spark, data_dir, start, end)
    medians = snapshots.compute_recent_median_delay(
        frame, SnapshotGrid.every(tempo), per=["stop_id"]
    )
    return with_snapshot_ts(medians).withColumnRenamed(
        "median_delay", "line_station_median_delay"
    )


def approx_line_median_delay(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Compute the trailing 20-minute median delay per line at every polling cycle of the service day.

    An approximation would suffice, but delays have so few distinct values that the exact histogram is smaller
    than a quantile sketch.
    """
    poll_grid = SnapshotGrid.every(
        POLL_INTERVAL_MINUTES, begin="03:00:00", end="26:59:59"
    )
    return with_snapshot_ts(
        snapshots.compute_recent_median_delay(
            load_day_frame(spark, data_dir, start, end), poll_grid
        )
    )


def rolling_trips_on_line(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = TEMPO,
) -> DataFrame:
    """Count the active trains on each line at every snapshot."""
    return with_snapshot_ts(
        snapshots.compute_line_traffic(
            load_schedule(spark, data_dir, start, end), SnapshotGrid.every(tempo)
        )
    )


def snapshot_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = 60,
    as_of: str = SERVICE_DAY_CUTOFF,
) -> DataFrame:
    """Count the active, passed, predictable and labelled trips and stops per snapshot (hourly by default)."""
    return snapshots.summarize_snapshots(
        load_day_frame(spark, data_dir, start, end), SnapshotGrid.every(tempo), as_of
    )


def snapshot_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
    as_of: str = SERVICE_DAY_CUTOFF,
) -> DataFrame:
    """Build the unfiltered feature matrix for one snapshot per day, with labels and the naive baseline."""
    frame = load_feature_frame(spark, data_dir, start, end)
    return features.build_feature_matrix(frame, at, as_of).select(*MATRIX_COLUMNS)


def snapshot_grid_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    tempo: int = 60,
    first_snapshot: str = "00:00:00",
    last_snapshot: str = MAX_SERVICE_TIME,
    as_of: str = SERVICE_DAY_CUTOFF,
    require_features: bool = False,
    require_label: bool = False,
) -> DataFrame:
    """Build features, labels and baselines for the upcoming stops of active trains on a custom snapshot grid.

    Unlike a training set, this by default keeps incomplete rows and continues while any train is active, so it
    includes the rows that models never see.
    """
    frame = load_feature_frame(spark, data_dir, start, end)
    grid = SnapshotGrid.every(tempo, first_snapshot, last_snapshot)
    rows = features.build_predictable_rows(
        frame,
        grid,
        as_of,
        require_features=require_features,
        require_label=require_label,
    )
    return rows.select(*features.get_matrix_columns(level=2))


def baseline_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Return two baseline forecasts for upcoming stops: the last observed delay and the departure board's estimate."""
    upcoming_stops = features.stops_ahead(
        load_day_frame(spark, data_dir, start, end), SnapshotGrid.at(at), as_of=at
    )
    return upcoming_stops.select(*RUN_STOP_KEY, *features.DATASETS["baselines"])


def trip_observation_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Return each run's first and last observed stops, and its last passed stop at a time of day."""
    return features.compute_observation_bounds(
        load_day_frame(spark, data_dir, start, end), at
    )


def stops_to_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
) -> DataFrame:
    """Flag each stop as ``is_passed`` if the train was observed at or beyond it, and as ``to_predict`` otherwise."""
    flagged_stops = features.mark_remaining_stops(
        load_day_frame(spark, data_dir, start, end), at
    )
    return flagged_stops.select(
        *RUN_STOP_KEY, "stop_sequence", "is_passed", "to_predict"
    )


def live_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
    use_station_state: bool = False,
) -> DataFrame:
    """Return the six model features for every stop that remains to be predicted at a time of day.

    With ``use_station_state``, the station median covers all trains scheduled at the station around that time.
    """
    vectors = load_live_vectors(
        Warehouse(spark, data_dir), DayRange.of(start, end), at, None, use_station_state
    )
    vectors = (
        features.use_station_state_median(vectors) if use_station_state else vectors
    )
    return vectors.select(*RUN_STOP_KEY, "line", *MODEL_FEATURES, "is_predictable")
