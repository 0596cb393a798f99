"""Build and save training sets for the delay models."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from railtide.columns import ALL_FEATURES, SNAPSHOT_STOP_KEY
from railtide.functions.clock import local_now
from railtide.network import SERVICE_DAY_CUTOFF
from railtide.operators.features import (
    CONTEXT_COLUMNS,
    FRAME_COLUMNS,
    get_matrix_columns,
    filter_snapshot_inputs,
    build_predictable_rows,
    split_matrix,
)
from railtide.periods import (
    Day,
    DayRange,
    SnapshotGrid,
    Moment,
    to_datetime,
    to_service_time,
)
from railtide.plans.defaults import (
    FIRST_DAY,
    LAST_DAY,
    NOON,
    SEASON_END,
    SEASON_START,
    TEMPO,
)
from railtide.plans.feeds import refresh_timetable
from railtide.plans.inputs import get_or_build_day_frame
from railtide.plans.saved_frames import (
    repartition_for_daily_write,
    get_frame_partitions,
    get_frame_table,
    refresh_frames,
)
from railtide.plans.snapshots import MATRIX_COLUMNS
from railtide.relational import select
from railtide.session import run_concurrently
from railtide.sources.schemas import TIMETABLE_TABLES
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import staged
from railtide.storage.tables import rebalance_for_write, format_partition_name
from railtide.streaming.ingest import Departures, PolledBy, Quarantine
from railtide.streaming.polls import landed_polls, run_stream

_TRAINING_COLUMNS = (*SNAPSHOT_STOP_KEY, *ALL_FEATURES, "label")
_PARTITION_COLUMNS = ("service_day",)


def save_training_days(
    warehouse: Warehouse, days: DayRange, tempo: int, as_of: str = SERVICE_DAY_CUTOFF
) -> DataFrame:
    """Refresh the day frames for ``days``, overwrite their training partitions and return the saved rows.

    All days are built in one query plan. Other days are unchanged, and a day without observations ends up empty.
    """
    grid = SnapshotGrid.every(tempo)
    refresh_frames(warehouse, days, as_of)
    rows = build_predictable_rows(
        get_frame_table(warehouse).read(get_frame_partitions(list(days))), grid, as_of
    )
    training_table = warehouse.table("training_rows")
    partitions = [format_partition_name(tempo=tempo, service_day=day) for day in days]
    output_df = repartition_for_daily_write(
        select(rows, *_TRAINING_COLUMNS, tempo=str(tempo)), len(partitions)
    )
    training_table.replace_partitions(output_df, partitions)
    return select(
        training_table.read(partitions),
        *_TRAINING_COLUMNS,
        label_ev="label - last_observed_delay",
    )


def daily_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: Moment | None = None,
    tempo: int = TEMPO,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly job: save the day frame and training set for the day before ``run_time`` (default: now).

    Labels come from stops passed by 04:00, or by ``run_time`` if that is earlier.
    """
    return _save_previous_day(
        Warehouse(spark, data_dir, output_dir),
        to_datetime(run_time or local_now()),
        tempo,
    )


def raw_to_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: Moment | None = None,
    tempo: int = TEMPO,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the feeds, ingest the departure boards, then run ``daily_training_set`` on the merged tables.

    Polls made after ``run_time`` (default: now) and feeds downloaded on later days are deferred to a later run.
    Rejected feed lines and polls are quarantined with their rejection reasons. Each step is incremental and
    idempotent, so an interrupted pipeline can safely be rerun.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    now = to_datetime(run_time or local_now())
    refresh_timetable(warehouse, list(TIMETABLE_TABLES.values()), until=now.date())
    sinks = [Departures(warehouse.table("departures")), Quarantine(warehouse)]
    cutoff_sink = PolledBy(now, sinks, waiting=warehouse.result("waiting_polls"))
    cutoff_sink.release()
    run_stream(warehouse, "data_chain", landed_polls(warehouse), [cutoff_sink])
    return _save_previous_day(warehouse, now, tempo)


def training_set_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day,
    end: Day,
    tempo: int = TEMPO,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the day frames and training sets for a date range."""
    return save_training_days(
        Warehouse(spark, data_dir, output_dir), DayRange.of(start, end), tempo
    )


def day_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = SEASON_START,
    end: Day = SEASON_END,
    tempo: int = TEMPO,
    day_frames: bool = False,
) -> DataFrame:
    """Read the saved training sets (or day frames, if ``day_frames``) for a date range, pruning other partitions."""
    warehouse = Warehouse(spark, data_dir, output_dir=data_dir)
    if day_frames:
        saved_df = get_frame_table(warehouse).read(
            get_frame_partitions(list(DayRange.of(start, end)))
        )
    else:
        saved_df = select(
            warehouse.read("training_rows").where(f"tempo = {tempo:d}"),
            *_TRAINING_COLUMNS,
        )
    return saved_df.where(DayRange.of(start, end).holds("service_day"))


def predictable_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = FIRST_DAY,
    end: Day = LAST_DAY,
    at: str = NOON,
    require_features: bool = True,
    require_label: bool = True,
    level: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a snapshot's predictable stops as aligned feature, label, baseline and error datasets.

    Level 2 saves no extra columns, level 1 adds context columns to the features, and level 0 adds all day frame
    columns. Partitions outside the date range are unchanged. Returns the four datasets for the range, joined by key.
    """
    columns = get_matrix_columns(level)
    grid = SnapshotGrid.at(at)
    warehouse = Warehouse(spark, data_dir, output_dir)
    days = DayRange.of(start, end)
    partitions = [format_partition_name(service_day=day) for day in days]
    frame = filter_snapshot_inputs(get_or_build_day_frame(warehouse, days), grid)
    if level > 0:
        frame = frame.select(
            *dict.fromkeys(FRAME_COLUMNS + (CONTEXT_COLUMNS if level == 1 else ()))
        )

    with staged(frame, "day-frame") as staged_frame:
        rows = build_predictable_rows(
            staged_frame,
            grid,
            require_features=require_features,
            require_label=require_label,
        )
        with staged(
            rebalance_for_write(rows.select(*columns), _PARTITION_COLUMNS),
            "predictable-rows",
        ) as matrix:
            datasets = split_matrix(matrix)
            tables = {
                name: warehouse.result(f"datasets/{name}", _PARTITION_COLUMNS)
                for name in datasets
            }
            run_concurrently(
                spark,
                lambda name: tables[name].replace_partitions(
                    datasets[name], partitions
                ),
                datasets,
            )

    saved_dfs = [table.read(partitions) for table in tables.values()]
    joined_df = reduce(
        lambda left, right: left.join(right, list(SNAPSHOT_STOP_KEY)), saved_dfs
    )
    return joined_df.select(*MATRIX_COLUMNS) if level == 2 else joined_df


def _save_previous_day(warehouse: Warehouse, now: datetime, tempo: int) -> DataFrame:
    yesterday = now.date() - timedelta(days=1)
    as_of = min(to_service_time(yesterday, now), SERVICE_DAY_CUTOFF)
    return save_training_days(warehouse, DayRange.of(yesterday), tempo, as_of)
