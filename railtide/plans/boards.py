"""Jobs that transform polled departure boards into observations and the departures table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.functions.clock import (
    is_business_day,
    utc_to_local,
    to_service_day,
    format_service_time,
)
from railtide.network import DAY_START_HOUR, LOCAL_ZONE
from railtide.operators.audits import audit_polling
from railtide.operators.estimates import (
    departures_as_json,
    forecast_errors,
    replay_boards,
)
from railtide.periods import Day, SnapshotGrid
from railtide.plans.defaults import FIRST_DAY, LAST_DAY, LIVE_DAY, TEMPO
from railtide.plans.inputs import load_boards, load_schedule
from railtide.relational import with_columns, select
from railtide.sources.boards import (
    extract_estimates,
    explode_trains,
    extract_observations,
    get_rejected_polls,
)
from railtide.sources.schemas import DEPARTURE_COLUMNS
from railtide.sources.stations import filter_polls_by_stations, get_stations_for_lines
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize, staged
from railtide.streaming.ingest import Departures, Quarantine
from railtide.streaming.polls import landed_polls, run_stream


def board_cycle_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Polling job: upsert the latest estimates from the landed boards of the selected stations.

    Defaults to the stations on the polled lines. Invalid polls are quarantined. Each run reads only the
    files that landed since the previous run for the same stations. Returns the full departures table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    selected_stations = (
        get_stations_for_lines(warehouse.read("feed_lines"))
        if stations is None
        else stations
    )
    polls, selection_id = filter_polls_by_stations(
        landed_polls(warehouse), selected_stations
    )
    departures = Departures(warehouse.table("departures"))
    run_stream(
        warehouse,
        f"board_cycle/{selection_id}",
        polls,
        [departures, Quarantine(warehouse)],
    )
    return departures.read()


def board_xml_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed boards into one row per train, keeping values as unvalidated strings."""
    return explode_trains(load_boards(spark, data_dir))


def board_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine polls with no usable board, and return them with their rejection reasons."""
    quarantine = Quarantine(Warehouse(spark, data_dir, output_dir))
    with staged(
        get_rejected_polls(load_boards(spark, data_dir)), "rejected-polls"
    ) as rejected:
        quarantine.add(rejected)
    return quarantine.read().drop("payload")


def board_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accepted polls into keyed train observations with service day, service time and freshness."""
    return extract_observations(load_boards(spark, data_dir))


def board_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the boards' own estimates by lead time in minutes."""
    columns = (
        "station_id",
        "day_train_num",
        "request_ts",
        "train_pos",
        "expected_ts",
        "poll_id",
        "data_freshness",
    )
    return forecast_errors(
        materialize(board_normalize(spark, data_dir).select(*columns), "observations")
    )


def strict_replay_delays(
    spark: SparkSession, data_dir: str, *, day: Day = LIVE_DAY, tempo: int = TEMPO
) -> DataFrame:
    """Replay a day's point-in-time board estimates for each running train, without leakage from later polls."""
    schedule = load_schedule(spark, data_dir, day, day)
    return replay_boards(
        schedule,
        extract_estimates(load_boards(spark, data_dir)),
        SnapshotGrid.every(tempo),
    ).select(
        "snapshot_ts",
        "trip_id",
        "stop_id",
        "request_ts",
        "expected_ts",
        "known_delay",
        "passed_realtime",
    )


def responding_stations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the text export of stations with stored departures, so that polling can skip the rest."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    stations = materialize(
        warehouse.read("departures").select("station_id").distinct(), "stations"
    )
    warehouse.result("responding_stations", file_format="text").replace(stations)
    return stations


def station_polling_gaps(
    spark: SparkSession, data_dir: str, *, start: Day = FIRST_DAY, end: Day = LAST_DAY
) -> DataFrame:
    """Diagnose missing observations by checking whether each station is listed, polled, responding and stored."""
    warehouse = Warehouse(spark, data_dir)
    return audit_polling(
        load_schedule(spark, data_dir, start, end),
        get_stations_for_lines(warehouse.read("feed_lines")),
        load_boards(spark, data_dir),
        warehouse.read("departures"),
    )


def departures_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str = "gzip",
    output_dir: str | None = None,
) -> DataFrame:
    """Export the stored departures as JSON Lines, and return each record with its key.

    Every record repeats all field names, so the files are compressed unless ``compression`` is ``uncompressed``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    departures = warehouse.read("departures").select(*DEPARTURE_COLUMNS)
    warehouse.result("departures_json", file_format="json").replace(
        departures, compression=compression
    )
    return departures_as_json(departures)


def assign_service_day(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = LOCAL_ZONE,
    day_start_hour: int = DAY_START_HOUR,
) -> DataFrame:
    """Derive the local time, service day, service time and business-day flag of each UTC event."""
    events = select(
        Warehouse(spark, data_dir).read("events"),
        "event_id",
        local_ts=utc_to_local("ts", zone),
    )
    enriched_events = with_columns(
        events,
        service_day=to_service_day("local_ts", day_start_hour),
        service_time=format_service_time("local_ts", day_start_hour),
    )
    return with_columns(enriched_events, business_day=is_business_day("service_day"))
