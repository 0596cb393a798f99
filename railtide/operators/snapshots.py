"""Point-in-time snapshots of the network: train positions and per-line metrics.

A snapshot covers only its own service day. A run is *in progress* (``rolling`` in column names) from its first
scheduled departure until just before its last. Its *anchor* is the furthest stop it was observed to have passed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.functions.clock import timestamp_from_day_seconds
from railtide.network import SERVICE_DAY_CUTOFF, RECENT_WINDOW_SECONDS
from railtide.operators.schedule import IS_FIRST_STOP, summarize_runs
from railtide.periods import SnapshotGrid, to_service_seconds, with_snapshot_ts
from railtide.quantiles import build_delay_histogram, compute_delay_statistics
from railtide.relational import aggregate, with_columns, select
from railtide.sizing import repartition_by_source_size

LINE_SNAPSHOT_KEY = ("service_day", "snapshot_s", "line")

# Window over the stops of one run at one snapshot.
RUN_SNAPSHOT_WINDOW = "PARTITION BY trip_id, service_day, snapshot_s"

# Inclusive (start, end) bounds during which a run is in progress and a passage is recent, respectively.
IN_PROGRESS_BOUNDS = ("first_departure_s", "last_departure_s - 1")
RECENT_BOUNDS = ("observed_s", f"observed_s + {RECENT_WINDOW_SECONDS - 1}")

_IS_IN_PROGRESS = "(first_departure_s <= snapshot_s AND snapshot_s < last_departure_s)"
_TRIP_STATUS = "avg(int(scheduled_s <= snapshot_s))"


def explode_in_progress_snapshots(df: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Explode stops or runs to one row per snapshot at which the run is in progress."""
    return grid.spread(df, *IN_PROGRESS_BOUNDS)


def explode_snapshots_by_run(day_frame: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Repartition by trip before ``explode_in_progress_snapshots``, so per-run operations don't shuffle the exploded rows."""
    return explode_in_progress_snapshots(
        repartition_by_source_size(day_frame, ["trip_id"]), grid
    )


def with_passage_state(stops: DataFrame) -> DataFrame:
    """Add whether each stop was passed at its snapshot, and its delay as either observed or still expected."""
    return with_columns(
        stops,
        passed_schedule="scheduled_s <= snapshot_s",
        age_seconds="snapshot_s - observed_s",
        passed_realtime="observed_s <= snapshot_s",
        observed_delay="if(observed_s <= snapshot_s, delay, NULL)",
        expected_delay="if(observed_s > snapshot_s, delay, NULL)",
    )


def with_trip_status(stops: DataFrame) -> DataFrame:
    """Add ``trip_status``: the fraction of the run's stops scheduled at or before the snapshot."""
    return with_columns(
        stops, trip_status=f"{_TRIP_STATUS} OVER ({RUN_SNAPSHOT_WINDOW})"
    )


def with_anchor_features(stops: DataFrame, rolling_only: bool = False) -> DataFrame:
    """Add the delay at the run's anchor, and each stop's offset from the anchor in stops and scheduled seconds.

    The three columns are null if the run has no anchor or, with ``rolling_only``, is not in progress.
    """
    anchor = _anchor_expr(_IS_IN_PROGRESS if rolling_only else "true")
    return with_columns(
        with_columns(stops, anchor=f"{anchor} OVER ({RUN_SNAPSHOT_WINDOW})"),
        last_observed_delay="anchor.delay",
        sequence_diff="stop_sequence - anchor.stop_sequence",
        scheduled_trip_time="bigint(scheduled_s - anchor.scheduled_s)",
    ).drop("anchor")


def compute_run_progress(day_frame: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Return the scheduled progress and last observed stop for each snapshot and in-progress run."""
    keys = ("service_day", "snapshot_s", "trip_id")
    runs = aggregate(
        explode_snapshots_by_run(day_frame, grid),
        keys,
        trip_status=_TRIP_STATUS,
        anchor=_anchor_expr("true"),
    )
    return with_columns(
        with_snapshot_ts(runs),
        last_stop_id="anchor.stop_id",
        last_sequence="anchor.stop_sequence",
        last_scheduled_ts=timestamp_from_day_seconds(
            "service_day", "anchor.scheduled_s"
        ),
        last_observed_delay="anchor.delay",
    ).drop("anchor")


def compute_recent_median_delay(
    day_frame: DataFrame,
    grid: SnapshotGrid,
    per: Sequence[str] = (),
    lookback_seconds: int = RECENT_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the exact median delay of recent passages, grouped by snapshot, line and the ``per`` columns.

    A passage is included while its age is in ``[0, lookback_seconds)``, even if its run is no longer in progress.
    """
    keys = (*LINE_SNAPSHOT_KEY, *per)
    passages = day_frame.where("line IS NOT NULL")
    window_end_s = f"observed_s + {lookback_seconds - 1:d}"
    if grid.first < grid.last and grid.step < lookback_seconds:
        # Lookback windows overlap, so pre-aggregate identical passages before exploding them by snapshot.
        passage_counts = build_delay_histogram(
            passages, ["service_day", "observed_s", "line", *per]
        )
        exploded = grid.spread(passage_counts, "observed_s", window_end_s)
        histogram = aggregate(
            exploded, [*keys, "delay"], observations="sum(observations)"
        )
    else:
        histogram = build_delay_histogram(
            grid.spread(passages, "observed_s", window_end_s), keys
        )
    return compute_delay_statistics(histogram, keys).drop("mean_delay")


def compute_line_traffic(schedule: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Count in-progress runs and their total stops per snapshot and line."""
    in_progress_runs = explode_in_progress_snapshots(
        summarize_runs(schedule).where("line IS NOT NULL"), grid
    )
    return aggregate(
        in_progress_runs,
        LINE_SNAPSHOT_KEY,
        rolling_trips_on_line="count(*)",
        rolling_stop_rows="sum(trip_stop_count)",
    )


def summarize_snapshots(
    day_frame: DataFrame, grid: SnapshotGrid, as_of: str = SERVICE_DAY_CUTOFF
) -> DataFrame:
    """Count the runs and stops per snapshot that are in progress, passed, predictable and labelled at ``as_of``.

    Every count depends only on the snapshots at which a stop changes state. Stops with the same transitions are
    pre-aggregated, so only a small histogram is exploded by snapshot rather than every stop.
    """
    first_observed_s = "min(if(stop_sequence IS NULL, NULL, observed_s)) OVER (PARTITION BY trip_id, service_day)"
    transition_columns = (
        "scheduled_s",
        "observed_s",
        "first_departure_s",
        "last_departure_s",
        "first_seen_s",
    )
    binned_stops = select(
        with_columns(day_frame, first_seen_s=first_observed_s),
        "service_day",
        **{name: grid.next_snapshot(name) for name in transition_columns},
        opens_run=IS_FIRST_STOP,
        has_sequence="stop_sequence IS NOT NULL",
        is_settled=f"observed_s <= {to_service_seconds(as_of)}",
    )
    histogram = aggregate(binned_stops, binned_stops.columns, stops="count(*)")

    is_anchored = f"{_IS_IN_PROGRESS} AND first_seen_s <= snapshot_s"
    is_predictable = f"{is_anchored} AND scheduled_s > snapshot_s AND has_sequence"
    stop_conditions = {
        "stop_count": "true",
        "passed_scheduled": "scheduled_s <= snapshot_s",
        "pending_scheduled": "scheduled_s > snapshot_s",
        "passed_observed": "observed_s <= snapshot_s",
        "pending_observed": "observed_s > snapshot_s",
    }
    conditions = {
        "trip_count": "opens_run",
        "rolling_trips": f"opens_run AND {_IS_IN_PROGRESS}",
        "anchored_trips": f"opens_run AND {is_anchored}",
        **stop_conditions,
        **{
            f"rolling_{name}": f"{_IS_IN_PROGRESS} AND {condition}"
            for name, condition in stop_conditions.items()
        },
        "predictable": is_predictable,
        "predictable_labelled": f"{is_predictable} AND observed_s > snapshot_s AND is_settled",
    }
    count_exprs = {
        name: f"sum(if({condition}, stops, 0))"
        for name, condition in conditions.items()
    }
    return with_snapshot_ts(
        aggregate(
            grid.spread_all(histogram), ["service_day", "snapshot_s"], **count_exprs
        )
    )


def _anchor_expr(condition: Sql) -> Sql:
    """Return SQL for the passed stop with the highest sequence. With stale estimates, it may not be the latest by time."""
    is_passed = (
        f"{condition} AND stop_sequence IS NOT NULL AND observed_s <= snapshot_s"
    )
    return f"max(if({is_passed}, struct(stop_sequence, stop_id, scheduled_s, delay), NULL))"
