"""Feature rows for delay models: replayed with labels for training, and as they stand now for prediction.

Both are built from the same operators, so a model is applied to the same quantities that it was fitted on.
These functions read the day frame several times; give them one that is written, not a long plan. The
``needed_for`` functions leave out beforehand the rows that cannot matter, which is most of them for one instant.
"""

from pyspark.sql import DataFrame

from railtide.columns import (
    ALL_FEATURES,
    MODEL_FEATURES,
    RUN_KEY,
    RUN_STOP_KEY,
    SNAPSHOT_STOP_KEY,
)
from railtide.functions import Sql
from railtide.functions.logic import all_not_null
from railtide.network import SERVICE_DAY_CUTOFF
from railtide.operators.delays import WHILE_AROUND, station_state
from railtide.operators.schedule import IS_FIRST_STOP
from railtide.operators.snapshots import (
    LINE_SNAPSHOT_KEY,
    RECENT_BOUNDS,
    IN_PROGRESS_BOUNDS,
    compute_line_traffic,
    compute_recent_median_delay,
    explode_snapshots_by_run,
    with_anchor_features,
    with_passage_state,
)
from railtide.periods import SnapshotGrid, to_service_seconds, with_snapshot_ts
from railtide.quantiles import (
    build_delay_histogram,
    compute_delay_statistics,
    with_median_delay,
)
from railtide.relational import aggregate, with_columns, join_summary, select
from railtide.storage.scratch import materialize

# The columns of the day frame that features are made from.
FRAME_COLUMNS = (
    *RUN_STOP_KEY,
    "line",
    "mission",
    "direction_id",
    "business_day",
    "stop_sequence",
    "stop_rank",
    "trip_stop_count",
    "first_departure_s",
    "last_departure_s",
    "scheduled_s",
    "observed_s",
    "delay",
)
LIVE_COLUMNS = tuple(
    name for name in FRAME_COLUMNS if name not in ("mission", "direction_id")
)

# Columns of the day frame that help a person to read a feature row.
CONTEXT_COLUMNS = (
    "scheduled_ts",
    "stop_sequence",
    "stop_name",
    "observed_ts",
    "data_freshness",
)

# What says when an estimate was the newest, in a day frame that has several per stop.
HISTORY_COLUMNS = ("known_from", "known_until", "is_earliest")

# A station's state: the trains of all lines that are scheduled there around an instant.
STATION_STATE_COLUMNS = (
    "scheduled_stops",
    "matched_stops",
    "mean_delay",
    "median_delay",
)

# The aligned sets that a feature matrix splits into.
DATASETS = {
    "features": ALL_FEATURES,
    "labels": ("label", "label_ev"),
    "baselines": ("naive_pred", "api_pred", "api_pred_ev"),
    "errors": ("naive_abs_error", "naive_sq_error"),
}


def build_feature_matrix(
    frame: DataFrame, at: str, as_of: str = SERVICE_DAY_CUTOFF
) -> DataFrame:
    """Features, labels and baselines for *every* stop at one service time of each day."""
    grid = SnapshotGrid.at(at)
    stops = _with_labels_and_board_forecast(
        with_passage_state(
            with_anchor_features(grid.spread_all(frame), rolling_only=True)
        ),
        as_of,
    )
    return with_snapshot_ts(
        _with_line_median(_with_live_state(stops, frame, grid), frame, grid)
    )


def stops_ahead(
    frame: DataFrame, grid: SnapshotGrid, as_of: str = SERVICE_DAY_CUTOFF
) -> DataFrame:
    """Stops of rolling runs that are passed neither on schedule nor as observed, with labels and baselines."""
    stops = with_passage_state(
        with_anchor_features(explode_snapshots_by_run(frame, grid))
    )
    return _with_labels_and_board_forecast(
        stops.where("NOT passed_schedule AND passed_realtime IS NOT TRUE"), as_of
    )


def build_predictable_rows(
    frame: DataFrame,
    grid: SnapshotGrid,
    as_of: str = SERVICE_DAY_CUTOFF,
    *,
    require_features: bool = True,
    require_label: bool = True,
) -> DataFrame:
    """``stops_ahead`` with all their features: by default, exactly the rows of a training set."""
    # A stop that was never observed has no label and is no anchor, so it need not be brought to its run.
    stops = frame.where("observed_s IS NOT NULL") if require_label else frame
    required = (ALL_FEATURES if require_features else ()) + (
        ("label",) if require_label else ()
    )
    ahead = stops_ahead(stops, grid, as_of)
    ahead = ahead.where(
        all_not_null([name for name in required if name in ahead.columns])
    )
    rows = _with_station_median(ahead, frame, grid).join(
        _materialize_line_states(frame, grid), list(LINE_SNAPSHOT_KEY), "left"
    )
    return with_snapshot_ts(rows.where(all_not_null(required)))


def filter_snapshot_inputs(frame: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """The rows of a day frame that are rolling or recent at some snapshot."""
    return frame.where(
        f"{grid.touches(*IN_PROGRESS_BOUNDS)} OR {grid.touches(*RECENT_BOUNDS)}"
    )


def get_matrix_columns(level: int) -> tuple[str, ...]:
    """Level 2 keeps the ids and the four datasets, level 1 adds context columns, level 0 keeps everything."""
    essential = (
        *SNAPSHOT_STOP_KEY,
        *(name for columns in DATASETS.values() for name in columns),
    )
    levels = {0: ("*",), 1: essential + CONTEXT_COLUMNS, 2: essential}
    if level not in levels:
        raise ValueError(f"the level of detail is 0, 1 or 2, not {level!r}")
    return levels[level]


def split_matrix(matrix: DataFrame) -> dict[str, DataFrame]:
    """The four datasets, each with the id columns. Columns of none of them travel with the features."""
    outcomes = {
        name: columns for name, columns in DATASETS.items() if name != "features"
    }
    datasets = {
        name: select(matrix, *SNAPSHOT_STOP_KEY, *columns)
        for name, columns in outcomes.items()
    }
    return {
        "features": matrix.drop(
            *(name for columns in outcomes.values() for name in columns)
        ),
        **datasets,
    }


def compute_observation_bounds(frame: DataFrame, at: str) -> DataFrame:
    """Per run: its stop count, its first and last observed sequence, and the last one passed at a time."""
    return aggregate(
        frame,
        RUN_KEY,
        stop_count="count(*)",
        first_observed_sequence="min(if(observed_s IS NULL, NULL, stop_sequence))",
        last_observed_sequence="max(if(observed_s IS NULL, NULL, stop_sequence))",
        last_passed_sequence=_last_passed_sequence(at),
    )


def mark_remaining_stops(frame: DataFrame, at: str) -> DataFrame:
    """Flag sequenced stops as ``is_passed`` if the train was seen at or beyond them, else as ``to_predict``.

    A train that has not been seen anywhere yet has nothing to predict from, and gets neither flag.
    """
    return with_columns(
        _with_last_passed_sequence(frame.where("stop_sequence IS NOT NULL"), at),
        is_passed="(stop_sequence <= reached) IS TRUE",
        to_predict="(stop_sequence > reached) IS TRUE",
    ).drop("reached")


def get_remaining_stops(frame: DataFrame, at: str) -> DataFrame:
    """Every stop beyond its run's anchor at a service time, even one that is overdue."""
    return with_anchor_features(SnapshotGrid.at(at).spread_all(frame)).where(
        "sequence_diff > 0"
    )


def build_live_features(frame: DataFrame, at: str) -> DataFrame:
    """The ``remaining_stops`` with the six model inputs, and whether they are complete (``is_predictable``)."""
    return _to_feature_vectors(
        _with_live_state(get_remaining_stops(frame, at), frame, SnapshotGrid.at(at))
    )


def with_station_state(vectors: DataFrame, frame: DataFrame, at: str) -> DataFrame:
    """Add the ``STATION_STATE`` of each live feature vector's stop. An empty window has counts of 0."""
    key = ["service_day", "stop_id"]
    states = station_state(frame, SnapshotGrid.at(at)).select(
        *key, *STATION_STATE_COLUMNS
    )
    return join_summary(vectors, states, key, "left").fillna(
        0, ["scheduled_stops", "matched_stops"]
    )


def use_station_state_median(vectors: DataFrame) -> DataFrame:
    """Put the median of ``with_station_state`` in the place of the one that models are trained on."""
    return _to_feature_vectors(
        with_columns(vectors, line_station_median_delay="median_delay")
    )


def filter_live_feature_inputs(
    frame: DataFrame, at: str, station_states: bool = False
) -> DataFrame:
    """The stops from each anchor on, the recent passages, and one stop of each rolling run to count it by.

    ``station_states`` also keeps the stops that are scheduled around the instant.
    """
    grid = SnapshotGrid.at(at)
    describes_line = f"{grid.touches(*RECENT_BOUNDS)} OR {IS_FIRST_STOP} AND {grid.touches(*IN_PROGRESS_BOUNDS)}"
    describes_station = grid.touches(*WHILE_AROUND) if station_states else "false"
    needed = _with_last_passed_sequence(frame, at).where(
        f"stop_sequence >= reached OR {describes_line} OR {describes_station}"
    )
    return select(needed, *LIVE_COLUMNS, "is_matched")


def prepare_replay_inputs(history: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Add to a day frame with ``HISTORY_COLUMNS`` the span in which a row can be an anchor or lie beyond one.

    It starts when the run is first known to have passed any stop. It ends when, by an estimate that is never
    revised, the run has passed a later stop or its last. Most runs thus matter to few snapshots.
    """
    run = "PARTITION BY trip_id, service_day ORDER BY stop_sequence DESC"
    whole = f"OVER ({run} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    passed = "if(observed_s IS NULL OR stop_sequence IS NULL, NULL, greatest(observed_s, known_from))"
    for_good = f"min(if(known_until = {grid.last}, {passed}, NULL)) OVER ({run} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    left_behind = f"if(stop_sequence = max(stop_sequence) {whole}, {for_good} CURRENT ROW), {for_good} 1 PRECEDING))"
    return select(
        history,
        *LIVE_COLUMNS,
        *HISTORY_COLUMNS,
        needed_from=f"greatest(coalesce(min({passed}) {whole}, {grid.last + 1}), if(is_earliest, NULL, known_from))",
        needed_until=f"least({left_behind} - 1, known_until, {grid.last})",
    )


def replay_live_features(history: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """``live_features`` at every snapshot, each from the estimates known by then, for rows of ``needed_for_replay``."""
    stops = grid.spread(
        history.where("stop_sequence IS NOT NULL").repartition(*RUN_KEY),
        "needed_from",
        "needed_until",
    )
    known = with_columns(
        stops,
        **{
            name: f"if(known_from <= snapshot_s, {name}, NULL)"
            for name in ("observed_s", "delay")
        },
    )

    at_stop = [*LINE_SNAPSHOT_KEY, "stop_id"]
    since = f"greatest({RECENT_BOUNDS[0]}, known_from)"
    until = f"least({RECENT_BOUNDS[1]}, known_until)"
    recent = grid.spread(
        history.where("line IS NOT NULL AND observed_s IS NOT NULL"), since, until
    )
    medians = compute_delay_statistics(build_delay_histogram(recent, at_stop), at_stop)
    traffic = compute_line_traffic(history.where("is_earliest IS NOT FALSE"), grid)
    return _to_feature_vectors(
        _with_line_state(
            with_anchor_features(known).where("sequence_diff > 0"), medians, traffic
        )
    )


def _to_feature_vectors(stops: DataFrame) -> DataFrame:
    vectors = with_columns(
        stops,
        rolling_trips_on_line="if(line IS NULL, NULL, coalesce(rolling_trips_on_line, 0))",
    )
    return with_columns(vectors, is_predictable=all_not_null(MODEL_FEATURES))


def _with_last_passed_sequence(frame: DataFrame, at: str) -> DataFrame:
    return with_columns(
        frame,
        reached=f"{_last_passed_sequence(at)} OVER (PARTITION BY trip_id, service_day)",
    )


def _last_passed_sequence(at: str) -> Sql:
    return f"max(if(observed_s <= {to_service_seconds(at)}, stop_sequence, NULL))"


def _with_labels_and_board_forecast(stops: DataFrame, as_of: str) -> DataFrame:
    """An estimate that is settled by ``as_of`` is the label; one that is not is the board's own forecast."""
    settled = f"observed_s <= {to_service_seconds(as_of)}"
    return with_columns(
        with_columns(
            stops,
            label=f"if({settled}, expected_delay, NULL)",
            api_pred=f"if({settled}, NULL, expected_delay)",
        ),
        label_ev="label - last_observed_delay",
        naive_pred="last_observed_delay",
        api_pred_ev="api_pred - last_observed_delay",
        naive_abs_error="abs(label - last_observed_delay)",
        naive_sq_error="pow(label - last_observed_delay, 2)",
    )


def _with_live_state(
    stops: DataFrame, frame: DataFrame, grid: SnapshotGrid
) -> DataFrame:
    """Add the two model inputs that describe the line rather than the train."""
    return _with_line_state(
        stops,
        compute_recent_median_delay(frame, grid, ["stop_id"]),
        compute_line_traffic(frame, grid),
    )


def _with_line_state(
    stops: DataFrame, medians: DataFrame, traffic: DataFrame
) -> DataFrame:
    at_stop = [*LINE_SNAPSHOT_KEY, "stop_id"]
    stops = join_summary(
        stops,
        select(medians, *at_stop, line_station_median_delay="median_delay"),
        at_stop,
        "left",
    )
    return join_summary(
        stops, traffic.drop("rolling_stop_rows"), LINE_SNAPSHOT_KEY, "left"
    )


def _with_line_median(
    stops: DataFrame, frame: DataFrame, grid: SnapshotGrid
) -> DataFrame:
    return join_summary(
        stops, _compute_line_medians(frame, grid), LINE_SNAPSHOT_KEY, "left"
    )


def _compute_line_medians(frame: DataFrame, grid: SnapshotGrid) -> DataFrame:
    return select(
        compute_recent_median_delay(frame, grid),
        *LINE_SNAPSHOT_KEY,
        line_median_delay="median_delay",
    )


def _with_station_median(
    stops: DataFrame, frame: DataFrame, grid: SnapshotGrid
) -> DataFrame:
    """A stop's rows are much the same on all days. Dealt together, they compress however many tasks there are."""
    recent = grid.spread(frame, *RECENT_BOUNDS)
    at_stop = [*LINE_SNAPSHOT_KEY, "stop_id"]
    return with_median_delay(
        stops,
        recent,
        at_stop,
        "line_station_median_delay",
        ["snapshot_s", "line", "stop_id"],
    )


def _materialize_line_states(frame: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Traffic and median per line and snapshot. Written, they are known to be few, so no stop moves to meet them."""
    traffic = compute_line_traffic(frame, grid).drop("rolling_stop_rows")
    states = traffic.join(
        _compute_line_medians(frame, grid), list(LINE_SNAPSHOT_KEY), "full"
    )
    return materialize(states.hint("rebalance"), "line-states")
