"""Delay propagation between consecutive stops of a run and between consecutive trains."""

from pyspark.sql import DataFrame

from railtide.columns import RUN_KEY, RUN_STOP_KEY
from railtide.functions import Sql
from railtide.functions.clock import timestamp_from_day_seconds
from railtide.quantiles import build_delay_histogram, compute_delay_statistics
from railtide.relational import (
    aggregate,
    with_columns,
    select,
    top_n_per_key,
    union_all,
)
from railtide.sizing import repartition_by_source_size
from railtide.storage.scratch import materialize

# Trains follow each other at a stop if they share a line and direction.
_PLATFORM_KEY = ("stop_id", "service_day", "line", "direction_id")

# A section is the track from one stop to the next, regardless of line.
SECTION_KEY = ("from_stop_id", "to_stop_id")

# A train is close behind another if it would leave a section less than this many seconds after it.
SAFE_GAP_SECONDS = 180

# Exclusive upper bound: service times are always below 100 hours.
_MAX_SERVICE_SECONDS = 100 * 3600

# Skew threshold: a platform with more stops per day than this is split into time slices that are sorted in parallel.
BUSY_PLATFORM_STOPS = 50_000
_SLICE_SECONDS = 30


def with_previous_stop(day_frame: DataFrame) -> DataFrame:
    """Add the delay and scheduled time of the run's observed stop at ``stop_sequence - 1``.

    Both are null at a first stop, after a gap in the sequence and after an unobserved stop.
    """
    previous_window = "PARTITION BY trip_id, service_day ORDER BY stop_sequence RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    observed_stop = "if(stop_sequence >= 0 AND delay IS NOT NULL, struct(stop_id, delay, scheduled_s), NULL)"
    return with_columns(
        with_columns(
            day_frame, previous=f"max({observed_stop}) OVER ({previous_window})"
        ),
        previous_delay="previous.delay",
        previous_scheduled_ts=timestamp_from_day_seconds(
            "service_day", "previous.scheduled_s"
        ),
    ).drop("previous")


def find_preceding_trains(
    day_frame: DataFrame, busy_platform_stops: int = BUSY_PLATFORM_STOPS
) -> DataFrame:
    """For each stop, find the last other train of the same line and direction observed there by its scheduled time.

    This as-of join unions observations and scheduled stops into one timeline per platform and forward-fills the
    last two observations. Two are needed because an early train can itself be the latest observation. The input
    is scanned several times, so materialize it first.
    """
    busy_platforms = aggregate(
        day_frame, _PLATFORM_KEY, is_busy=f"count(*) > {busy_platform_stops:d}"
    ).where("is_busy")
    has_platform = "line IS NOT NULL AND direction_id IS NOT NULL"
    platform_stops = day_frame.where(has_platform).join(
        materialize(busy_platforms, "busy-platforms"), list(_PLATFORM_KEY), "left"
    )
    observations = _to_timeline_events(
        platform_stops.where(f"observed_s < {_MAX_SERVICE_SECONDS}"),
        "observed_s",
        is_due="false",
    )
    timeline = union_all(
        [
            observations,
            _forward_fill_slices(observations),
            _to_timeline_events(platform_stops, "scheduled_s", is_due="true"),
        ]
    )

    slice_window = f"PARTITION BY {', '.join(_PLATFORM_KEY)}, slice ORDER BY second, is_due, trip_id"
    over_preceding = f"IGNORE NULLS OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    timeline = with_columns(
        timeline,
        latest=f"last(if(is_due, NULL, struct(second, trip_id, delay))) {over_preceding}",
    )
    timeline = with_columns(
        timeline,
        ahead=f"if(latest.trip_id = trip_id, last(if(is_due, NULL, latest)) {over_preceding}, latest)",
    )
    preceding_trains = select(
        timeline.where("is_due"),
        *RUN_STOP_KEY,
        ahead_trip_id="ahead.trip_id",
        ahead_delay="ahead.delay",
        gap_seconds="second - ahead.second",
    )
    return preceding_trains.unionByName(
        select(day_frame.where(f"NOT ({has_platform})"), *RUN_STOP_KEY),
        allowMissingColumns=True,
    )


def _to_timeline_events(stops: DataFrame, event_time_s: Sql, is_due: Sql) -> DataFrame:
    time_slice = f"if(is_busy, greatest({event_time_s}, 0) DIV {_SLICE_SECONDS}, NULL)"
    return select(
        stops,
        *_PLATFORM_KEY,
        "trip_id",
        "delay",
        second=f"bigint({event_time_s})",
        is_due=is_due,
        slice=time_slice,
    )


def _forward_fill_slices(observations: DataFrame) -> DataFrame:
    """Replicate each slice's last two observations into later slices, until two newer ones supersede them."""
    latest_per_slice = top_n_per_key(
        observations.where("slice IS NOT NULL"),
        [*_PLATFORM_KEY, "slice"],
        "second DESC, trip_id DESC",
        n=2,
    )
    platform_window = (
        f"PARTITION BY {', '.join(_PLATFORM_KEY)} ORDER BY second, trip_id"
    )
    fill_ranges = with_columns(
        latest_per_slice,
        until=f"lead(slice, 2, {_MAX_SERVICE_SECONDS // _SLICE_SECONDS}) OVER ({platform_window})",
    )
    return with_columns(
        fill_ranges.where("until > slice"), slice="explode(sequence(slice + 1, until))"
    ).drop("until")


def build_section_traversals(
    day_frame: DataFrame, safe_gap_seconds: int = SAFE_GAP_SECONDS
) -> DataFrame:
    """Return one row per run and pair of consecutive stops, with the delay at each stop and the headway.

    The preceding train is the last one scheduled to enter the section earlier, by ``headway`` seconds.
    ``is_close`` is true if a train that kept its entry delay would exit less than ``safe_gap_seconds`` after the
    preceding train's actual exit, and null if either observation is missing. If several preceding trains are
    scheduled for the same second, the one that exited last is used.
    """
    # A day frame is already partitioned by train. The trip determines train_num, so adding it to the key avoids a shuffle.
    partition_keys = (
        ("train_num", *RUN_KEY) if "train_num" in day_frame.columns else RUN_KEY
    )
    over_run = (
        f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY scheduled_s, stop_id)"
    )
    traversals = select(
        day_frame,
        *RUN_KEY,
        "line",
        from_stop_id="stop_id",
        to_stop_id=f"lead(stop_id) {over_run}",
        due_in_s="scheduled_s",
        due_out_s=f"lead(scheduled_s) {over_run}",
        delay_in="delay",
        delay_out=f"lead(delay) {over_run}",
    )
    # Co-locate each section's days: they are similar, so they compress well at any task count, and scoring needs no shuffle.
    partitioned = repartition_by_source_size(
        traversals.where("to_stop_id IS NOT NULL"), SECTION_KEY
    )

    section_window = (
        f"PARTITION BY {', '.join(SECTION_KEY)}, service_day ORDER BY due_in_s"
    )
    over_preceding = (
        f"OVER ({section_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return with_columns(
        with_columns(
            partitioned,
            ahead=f"max(struct(due_in_s, due_out_s + delay_out AS cleared_s)) {over_preceding}",
        ),
        headway="due_in_s - ahead.due_in_s",
        is_close=f"due_out_s + delay_in - ahead.cleared_s < {safe_gap_seconds:d}",
    ).drop("ahead")


def compute_blocking_scores(
    traversals: DataFrame, prior_followers: int = 10
) -> DataFrame:
    """Estimate the delay in seconds caused by the preceding train, per section of ``build_section_traversals``.

    ``followers`` counts trains observed at both ends whose preceding train has an observed exit. They are *pressed*
    if ``is_close`` and *free* otherwise. ``blocking_score`` is the excess delay gained by pressed followers over free
    ones (or over the scheduled running time if none are free), averaged across all followers. Gains are medians, so
    outliers need no filtering. ``prior_followers`` is a pseudocount of followers with no excess delay, which keeps
    a single incident from producing a high score. A section without observations scores 0.
    """
    delay_gains = with_columns(
        traversals, delay="if(is_close IS NULL, NULL, delay_out - delay_in)"
    )
    keys = [*SECTION_KEY, "is_close"]
    agg_exprs = {
        "trains": "count(*)",
        "waits": "count(headway)",
        "waited": "sum(headway)",
    }
    sections = aggregate(
        compute_delay_statistics(
            build_delay_histogram(delay_gains, keys, **agg_exprs), keys, list(agg_exprs)
        ),
        SECTION_KEY,
        scheduled_trains="sum(trains)",
        mean_headway="try_divide(sum(waited), sum(waits))",
        followers="sum(observations)",
        pressed_followers="sum(if(is_close, observations, 0))",
        free_gain="max(if(NOT is_close, median_delay, NULL))",
        pressed_gain="max(if(is_close, median_delay, NULL))",
    )
    excess_delay = (
        "greatest(pressed_gain - coalesce(free_gain, 0), 0) * pressed_followers"
    )
    return with_columns(
        sections,
        blocking_score=f"{excess_delay} / greatest(followers + {prior_followers:d}, 1)",
    )
