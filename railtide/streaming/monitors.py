"""Streaming sinks that maintain live metrics.

Instead of keeping running totals, each sink recomputes the partitions affected by a micro-batch. This removes a
revised estimate from its previous window and makes batch replays idempotent.
"""

from pyspark.sql import DataFrame

from railtide.columns import BOARD_KEY
from railtide.functions.clock import window_start
from railtide.network import POLL_INTERVAL_MINUTES, RECENT_WINDOW_SECONDS
from railtide.operators.estimates import delays_per_window
from railtide.periods import to_date
from railtide.pruning import KeyBloomFilter
from railtide.relational import aggregate, with_columns, select
from railtide.sources.boards import deduplicate_trains
from railtide.sources.departures import PARTITION_COLUMNS
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import staged
from railtide.storage.tables import (
    rebalance_for_write,
    parse_partition_name,
    collect_partition_names,
)
from railtide.streaming.ingest import REQUEST_HOUR, Departures, with_request_hour
from railtide.streaming.schedules import StoredSchedules


class PollHealthMonitor:
    """Counts polls, rejected polls, responding stations and observations per polling cycle."""

    _SCHEMA = """
        window_start timestamp_ntz, polls bigint, rejected_polls bigint, responding_stations bigint,
        observations bigint, request_day date, request_hour int
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._outcomes = warehouse.log(
            "poll_health/outcomes", key=["poll_id"], partition_by=REQUEST_HOUR
        )
        self._figures = warehouse.result(
            "poll_health/figures", REQUEST_HOUR, schema=self._SCHEMA
        )

    def add(self, boards_df: DataFrame) -> None:
        """Log each poll's outcome once, then recompute metrics for the batch's request hours."""
        polls_df = with_request_hour(boards_df)
        poll_columns = ("poll_id", "station_8d", "request_ts", "reason", *REQUEST_HOUR)
        outcomes_df = select(
            deduplicate_trains(polls_df),
            *poll_columns,
            trains="if(reason IS NULL, size(trains), 0)",
        )
        hours = collect_partition_names(polls_df, REQUEST_HOUR)
        self._outcomes.append_new(outcomes_df, hours)
        logged_df = self._outcomes.read(outcomes_df.schema, hours)
        metrics_df = aggregate(
            with_columns(
                logged_df,
                window_start=window_start("request_ts", POLL_INTERVAL_MINUTES),
            ),
            [*REQUEST_HOUR, "window_start"],
            polls="count(*)",
            rejected_polls="count(reason)",
            responding_stations="count(DISTINCT if(reason IS NULL, station_8d, NULL))",
            observations="sum(trains)",
        )
        self._figures.replace_partitions(metrics_df, hours)

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self._figures.read().drop(*REQUEST_HOUR)


class LineDelayMonitor:
    """Tracks the count, mean and maximum of current delays per line and 20-minute window of expected passage time."""

    _SCHEMA = """
        line string, window_start timestamp_ntz, observations bigint, mean_delay double, max_delay bigint,
        day string, hour int
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._estimates = warehouse.fork(
            "departures", "line_delays/estimates", empty=True
        )
        self._schedules = StoredSchedules(warehouse, "line_delays")
        self._figures = warehouse.result(
            "line_delays/figures", PARTITION_COLUMNS, schema=self._SCHEMA
        )

    def add(self, boards_df: DataFrame) -> None:
        """Upsert the batch's estimates, then recompute the hours whose metrics are stale."""
        Departures(self._estimates).add(boards_df)
        processed = self._figures.notes()
        if hours := {
            hour: marker
            for hour, marker in self._estimates.changed_hours().items()
            if processed.get(hour) != marker
        }:
            schedule_df = self._schedules.of(
                {to_date(parse_partition_name(hour)["day"]) for hour in hours}
            )
            estimates_df = self._estimates.of_hours(hours).select(
                *BOARD_KEY, *PARTITION_COLUMNS, "expected_ts"
            )
            with staged(estimates_df, "changed-hours") as staged_df:
                matched_df = staged_df.join(
                    KeyBloomFilter(staged_df, BOARD_KEY).admit(schedule_df),
                    list(BOARD_KEY),
                )
                metrics_df = delays_per_window(
                    matched_df, minutes=RECENT_WINDOW_SECONDS // 60
                )
                self._figures.replace_partitions(
                    rebalance_for_write(metrics_df, PARTITION_COLUMNS),
                    hours,
                    notes=hours,
                )

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self._figures.read().drop("day", "hour")
