"""Key lookups on the stored departures, and the compaction that keeps them efficient."""

from pyspark.sql import DataFrame, SparkSession

from railtide.operators.lookups import (
    resolve_stop_requests,
    require_all_found,
    with_board_key,
)
from railtide.periods import Day, DayRange
from railtide.relational import aggregate, select
from railtide.sources.departures import get_day_partitions
from railtide.sources.warehouse import Warehouse
from railtide.storage.scratch import materialize
from railtide.streaming.ingest import Departures
from railtide.streaming.polls import landed_polls, run_stream


def serve_stop_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: str | DataFrame,
    catch_up: bool = True,
    fail_on_miss: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Lookup job: resolve single-stop requests against the timetable and stored departures, including misses.

    ``requests`` is a DataFrame or Parquet path with ``service_day``, ``trip_id``, ``stop_id`` and ``asked_ts``,
    and may span any days. Returns one row per distinct request. Landed polls are upserted first; disable
    ``catch_up`` if a stream already ingests them. With ``fail_on_miss``, a miss raises ``LookupError``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if catch_up and warehouse.has("board_polls"):
        run_stream(
            warehouse,
            "lookups",
            landed_polls(warehouse),
            [Departures(warehouse.table("departures"))],
        )
    raw_requests = (
        spark.read.parquet(requests) if isinstance(requests, str) else requests
    )
    typed_requests = select(
        raw_requests,
        "trip_id",
        "stop_id",
        service_day="date(service_day)",
        asked_ts="to_timestamp_ntz(asked_ts)",
    )
    keyed_requests = materialize(with_board_key(typed_requests.distinct()), "requests")
    results = resolve_stop_requests(
        keyed_requests, warehouse.departures_for(keyed_requests), warehouse.timetable()
    )
    return (
        require_all_found(materialize(results, "answers")) if fail_on_miss else results
    )


def compact_departures(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day,
    end: Day,
    output_dir: str | None = None,
) -> DataFrame:
    """Nightly job: compact the departures of completed service days into key-sorted files, and return daily counts.

    Rows are unchanged. Compacted days can be read without a shuffle, and lookups can use data skipping on
    imported days too.
    """
    table = Warehouse(spark, data_dir, output_dir).table("departures")
    days = DayRange.of(start, end).as_texts()
    table.compact(get_day_partitions(days))
    return aggregate(table.of_days(days), ["day"], departures="count(*)")
