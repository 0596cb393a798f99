"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.sources.schemas import SCHEMAS, WEEKDAYS

# A Wednesday.
DAY = "20170215"
SINGLE_DAY_RANGE = {"start": DAY, "end": DAY}

# The five files required for a complete feed download, with headers but no records.
HEADER_ONLY_FEED_FILES = {
    "calendar.txt": ["service_id"],
    "calendar_dates.txt": ["service_id,date,exception_type"],
    "trips.txt": ["trip_id"],
    "stops.txt": ["stop_id"],
    "stop_times.txt": ["trip_id,stop_id"],
}


def trip_id(train, variant=0):
    return f"RLWAY{train:06d}V{variant}"


def station_id(station):
    return f"{1000000 + station}"


def stop_id(station):
    return f"StopPoint:RLW{station_id(station)}"


def at(time, day="2017-02-15"):
    return datetime.fromisoformat(f"{day} {time}")


def make_board_payload(*trains):
    """Build a departure board XML payload from ``(train number, board time)`` pairs."""
    trains_xml = "".join(
        f'<train><date mode="R">{time}</date><num>{train:06d}</num><miss>ZEUS</miss><term>10000011</term></train>'
        for train, time in trains
    )
    return f'<passages gare="1">{trains_xml}</passages>'


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


class NetworkBuilder:
    """Build a synthetic rail network trip by trip and write it as Parquet tables."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.tables = defaultdict(list)
        self.add("agencies", agency_id="AG", agency_name="Test Rail")
        self.service("daily")

    def add(self, table, **row):
        if row not in self.tables[table]:
            self.tables[table].append(row)

    def service(self, service_id, flags="1111111", start="20170101", end="20171231"):
        self.add(
            "calendars",
            service_id=service_id,
            start_date=start,
            end_date=end,
            **dict(zip(WEEKDAYS, flags)),
        )

    def trip(
        self,
        train,
        times,
        *,
        line="C",
        service="daily",
        direction="0",
        variant=0,
        sequences=None,
    ):
        """Add a trip from ``{station: departure time}``, or from a list of times for stations 0, 1, ..."""
        stop_times = times if isinstance(times, dict) else dict(enumerate(times))
        trip = trip_id(train, variant)
        self.add(
            "routes", route_id=f"route {line}", agency_id="AG", route_short_name=line
        )
        self.add(
            "trips",
            trip_id=trip,
            route_id=f"route {line}",
            service_id=service,
            direction_id=direction,
        )
        for sequence, (station, time) in zip(
            sequences or range(len(stop_times)), stop_times.items()
        ):
            self.add("stops", stop_id=stop_id(station), stop_name=f"Station {station}")
            stop_time = {"departure_time": time, "stop_sequence": str(sequence)}
            self.tables["stop_times"].append(
                {"trip_id": trip, "stop_id": stop_id(station), **stop_time}
            )

    def seen(self, train, times, day=DAY, **overrides):
        """Add a train's departure estimates from ``{station: service time}``, or from a list for stations 0, 1, ..."""
        for station, time in (
            times if isinstance(times, dict) else dict(enumerate(times))
        ).items():
            row = {
                "station_id": station_id(station),
                "day_train_num": f"{day}_{train:06d}",
                "miss": "ZEUS",
                "expected_passage_day": day,
                "expected_passage_time": time,
                "request_day": day,
                "request_time": "07:00:00",
                "data_freshness": "60",
            }
            self.tables["departures"].append(row | overrides)

    def poll(self, poll_id, station, request_ts, payload):
        row = {
            "poll_id": poll_id,
            "station_8d": f"{station_id(station)}1",
            "request_ts": request_ts,
        }
        self.tables["board_polls"].append(row | {"payload": payload})

    def download(self, files, feed_id=1, feed_day=date(2017, 2, 20)):
        for file_name, lines in files.items():
            for line_no, text in enumerate(lines, start=1):
                metadata = {
                    "feed_id": feed_id,
                    "feed_day": feed_day,
                    "file_name": file_name,
                    "line_no": line_no,
                }
                self.add("feed_lines", **metadata, line_text=text)

    def write(self):
        for name in SCHEMAS:
            write_table(self.folder / f"{name}.parquet", name, self.tables[name])
        return str(self.folder)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, or as scalars if a single column is requested."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)
    return [value for (value,) in rows] if len(columns) == 1 else rows


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def measured(spark):
    """Capture metrics for the Spark jobs run inside the block.

    ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` are available only after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In long sessions Spark evicts skipped stages from the status store first. They do not affect the
        # metrics, but every stage that ran must still be retained.
        retained_stage_ids = [
            stage_id
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        ]
        assert len(retained_stage_ids) >= store.job(job_id).numCompletedStages()
        stage_ids.update(retained_stage_ids)
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _row_sort_key(row):
    scalar_key = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list, dict))
    ]
    return scalar_key, [
        [item for item in value if isinstance(item, str)]
        for value in row
        if isinstance(value, list)
    ]


def _close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right
