"""Loaders for the derived tables that most jobs use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import BOARD_KEY
from railtide.functions.logic import is_in
from railtide.models.selection import Selection
from railtide.operators.features import (
    FRAME_COLUMNS,
    build_live_features,
    filter_live_feature_inputs,
    with_station_state,
)
from railtide.operators.matching import build_day_frame, match_stops
from railtide.operators.schedule import (
    folded_schedule,
    filter_to_trip_lines,
    scheduled_stops,
)
from railtide.periods import Day, DayRange
from railtide.plans.defaults import SEASON_END, SEASON_START, TEMPO
from railtide.plans.saved_frames import load_current_frames
from railtide.sources.boards import parse_polls
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize

# Default row selection for model training and evaluation.
SEASON_SELECTION = Selection(DayRange.of(SEASON_START, SEASON_END), TEMPO)


def load_schedule(
    spark: SparkSession, data_dir: str, start: Day, end: Day
) -> DataFrame:
    """Load the scheduled stops for a range of service days."""
    return scheduled_stops(
        Warehouse(spark, data_dir).timetable(), DayRange.of(start, end)
    )


def load_matches(spark: SparkSession, data_dir: str, start: Day, end: Day) -> DataFrame:
    """Load the scheduled stops with ``is_matched``, for queries that do not need to read the estimates."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange.of(start, end)
    if (saved_frames := load_current_frames(warehouse, days)) is not None:
        return saved_frames
    return match_stops(
        load_schedule(spark, data_dir, start, end),
        warehouse.departures(days).select(*BOARD_KEY),
    )


def load_day_frame(
    spark: SparkSession, data_dir: str, start: Day, end: Day
) -> DataFrame:
    """Load the scheduled stops for a range of service days, joined to the stored departures."""
    return get_or_build_day_frame(Warehouse(spark, data_dir), DayRange.of(start, end))


def load_feature_frame(
    spark: SparkSession, data_dir: str, start: Day, end: Day
) -> DataFrame:
    """Materialize the day frame columns used for features, so that repeated reads do not recompute the join."""
    return materialize(
        load_day_frame(spark, data_dir, start, end).select(*FRAME_COLUMNS), "day-frame"
    )


def load_live_vectors(
    warehouse: Warehouse,
    days: DayRange,
    as_of: str,
    trip_ids: Sequence[str] | None = None,
    station_states: bool = False,
) -> DataFrame:
    """Build live feature vectors as of a service time, for all or selected trips, optionally with station states.

    Features depend on the trip's entire line, so only other lines can be filtered out before the join. Station
    states depend on all lines, so that filter is skipped when they are requested.
    """
    timetable = warehouse.timetable()
    if trip_ids is not None and not station_states:
        timetable = filter_to_trip_lines(timetable, trip_ids)
    day_frame = build_day_frame(
        scheduled_stops(timetable, days), warehouse.departures(days)
    )
    day_frame = materialize(
        filter_live_feature_inputs(day_frame, as_of, station_states), "live-frame"
    )
    vectors = build_live_features(day_frame, as_of).where(
        "true" if trip_ids is None else is_in("trip_id", trip_ids)
    )
    return with_station_state(vectors, day_frame, as_of) if station_states else vectors


def load_training_rows(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Load the saved training rows that match ``selection``."""
    return selection.apply(Warehouse(spark, data_dir).read("training_rows"))


def load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse all landed polls."""
    return parse_polls(Warehouse(spark, data_dir).read("board_polls"))


def get_or_build_day_frame(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return the saved day frame if it is up to date, or build it from the current timetable and departures."""
    if (saved_frames := load_current_frames(warehouse, days)) is not None:
        return saved_frames
    return build_day_frame(
        folded_schedule(warehouse.timetable(), list(days)), warehouse.departures(days)
    )
