"""Access to the input tables in a data directory and to job output tables."""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from railtide.periods import format_days
from railtide.relational import aggregate, with_columns, select, create_small_df
from railtide.sources.departures import DepartureTable, with_import_metadata
from railtide.sources.schemas import SCHEMAS, TIMETABLE_TABLES
from railtide.storage.files import Folder
from railtide.storage.layers import AppendLog
from railtide.storage.scratch import create_scratch_folder
from railtide.storage.tables import (
    TableSet,
    VersionedTable,
    format_partition_name,
    parse_partition_name,
)

InputTable = VersionedTable | DepartureTable

# Partition columns of the input tables that jobs overwrite by partition.
_PARTITIONING = {
    "training_rows": ("tempo", "service_day"),
    "feed_lines": ("feed_day", "feed_id"),
    "predictors": ("training_run",),
}

# Model registry columns added to the declared schema for models trained by this library.
MODEL_METADATA_COLUMNS = {
    "model_kind": "string",
    "threshold_on": "string",
    "feature_means": "array<double>",
    "feature_deviations": "array<double>",
    "model_path": "string",
    "fingerprint": "string",
}


@dataclass(frozen=True)
class Timetable:
    """The seven GTFS tables, with all columns as raw strings."""

    agencies: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    calendars: DataFrame
    calendar_dates: DataFrame


class Warehouse:
    """Reads tables from ``data_dir`` and writes results under ``output_dir``.

    Each table starts from the immutable import ``<data_dir>/<name>.parquet``. Jobs commit new versions to
    ``<output_dir>/<name>/``, and reads overlay those on the import. In production both directories are the
    same, so each job sees the output of earlier jobs. Without ``output_dir`` a job is a dry run: it writes
    to a scratch directory that is deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data = Folder(spark, data_dir)
        self._output = Folder(spark, output_dir) if output_dir else None
        self._choosing_output = Lock()

    @property
    def output(self) -> Folder:
        """The output directory, defaulting to a lazily created scratch directory."""
        with self._choosing_output:
            if self._output is None:
                self._output = Folder(
                    self.spark, create_scratch_folder(self.spark, "output").path
                )
        return self._output

    def read(self, name: str) -> DataFrame:
        """Read the current version of an input table."""
        if name in TIMETABLE_TABLES:
            return self._timetable_table(name, self._loaded_tables())
        return self._current(name).read()

    def timetable(self) -> Timetable:
        """Return a consistent snapshot of the current timetable tables."""
        loaded_tables = self._loaded_tables()
        return Timetable(
            **{
                name: self._timetable_table(name, loaded_tables)
                for name in TIMETABLE_TABLES
            }
        )

    def timetable_with_origins(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return timetable tables with ``feed_day`` and ``feed_id`` lineage columns (null for imported rows)."""
        loaded_tables = self._loaded_tables()
        imported_tables = self.original_timetable(
            [name for name in names if name not in loaded_tables]
        )
        return {name: (imported_tables | loaded_tables)[name] for name in names}

    def original_timetable(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return ``timetable_with_origins`` as it was before any feed was loaded."""
        null_lineage = {"feed_day": "date(NULL)", "feed_id": "bigint(NULL)"}
        return {
            name: with_columns(self._stored(name).read(), **null_lineage)
            for name in names
        }

    def loaded_downloads(self) -> dict[str, dict[str, str]]:
        """Return the ``downloads`` loaded into each timetable table, with their fingerprints at load time."""
        store_notes = (
            TableSet(self.spark, folder.child("timetable")).notes()
            for folder in self._folders()
        )
        return dict.fromkeys(TIMETABLE_TABLES, {}) | {
            name: loaded for notes in store_notes for name, loaded in notes.items()
        }

    def timetable_store(self) -> TableSet:
        """Return the store to which feed loads commit the ``timetable_with_origins`` tables."""
        return TableSet(self.spark, self.output.child("timetable"))

    def feed_lines(self, downloads: Collection[str]) -> DataFrame:
        """Read the feed lines of the given ``downloads``."""
        return self._current("feed_lines").read(downloads)

    def downloads(self) -> dict[str, str]:
        """Map each download's partition to a fingerprint that changes on re-import, without reading the feed text."""
        fingerprints = {}
        if self.data.exists("feed_lines.parquet"):
            lines_df = self.spark.read.schema(SCHEMAS["feed_lines"]).parquet(
                self.import_path("feed_lines")
            )
            file_hash = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)"
            downloads_df = aggregate(
                lines_df,
                ["feed_day", "feed_id"],
                stamp=f"hex(xxhash64(sort_array(collect_set({file_hash}))))",
            )
            fingerprints = {
                format_partition_name(feed_day=day, feed_id=feed_id): digest
                for day, feed_id, digest in downloads_df.collect()
            }
        for folder in self._folders():
            versions = VersionedTable(self.spark, folder.child("feed_lines")).versions()
            fingerprints |= {
                download: version or "empty" for download, version in versions.items()
            }
        return fingerprints

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes whenever the timetable or any of the named input tables changes."""
        import_fingerprints = [
            self.data.stamp(f"{name}.parquet") for name in (*TIMETABLE_TABLES, *names)
        ]
        paths = (
            folder.child(name)
            for folder in self._folders()
            for name in ("timetable", *names)
        )
        versions = [
            table_versions
            for path in paths
            if (table_versions := VersionedTable(self.spark, path).versions())
        ]
        return _digest(import_fingerprints, versions)

    def departure_stamps(self, days: Collection[date]) -> dict[date, str]:
        """Map each service day to a fingerprint that changes whenever any of its departures changes."""
        import_fingerprint = self.data.stamp("departures.parquet")
        changes = defaultdict(list)
        for folder in self._folders():
            for hour, change_marker in (
                DepartureTable(self.spark, folder.child("departures"))
                .changed_hours()
                .items()
            ):
                changes[parse_partition_name(hour)["day"]].append((hour, change_marker))
        return {
            day: _digest(import_fingerprint, sorted(changes[day_str]))
            for day, day_str in zip(days, format_days(days))
        }

    def has(self, name: str) -> bool:
        """Return whether an input table has been imported or written."""
        dir_name = "timetable" if name in TIMETABLE_TABLES else name
        return self.data.exists(f"{name}.parquet") or any(
            folder.exists(dir_name) for folder in self._folders()
        )

    def departures(self, days: Iterable[date]) -> DataFrame:
        """Read the stored board estimates for the given service days."""
        return self._current("departures").of_days(format_days(days))

    def imported_departures(self, days: Iterable[date]) -> DataFrame:
        """Read ``departures`` as they were before any poll was upserted."""
        return self._stored("departures").imported(format_days(days))

    def departures_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the stored estimates for the board keys in ``keys_df``. May include a few non-matching rows."""
        return self._current("departures").look_up(keys_df)

    def import_path(self, name: str) -> str:
        """Return the path of an input table's imported or landed files."""
        return self.data.child(f"{name}.parquet")

    def table(self, name: str) -> InputTable:
        """Open an input table for writing."""
        return (
            self._stored(name)
            if self.output.path == self.data.path
            else self.fork(name, name)
        )

    def fork(self, name: str, new_name: str, empty: bool = False) -> InputTable:
        """Open an output table as a shallow clone of an input table, or with only its schema if ``empty``."""
        base_df = self._no_rows(name) if empty else self._stored(name).read()
        return self._open(name, self.output.child(new_name), base_df)

    def result(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        file_format: str = "parquet",
    ) -> VersionedTable:
        """Open a job output table. If ``schema`` is given, it reads as empty before the first write."""
        base_df = None if schema is None else create_small_df(self.spark, [], schema)
        return VersionedTable(
            self.spark,
            self.output.child(name),
            partition_by,
            base=base_df,
            file_format=file_format,
        )

    def published(self, name: str) -> VersionedTable | None:
        """Return a snapshot of a ``result`` table for reading, or ``None`` if no job has written it."""
        tables = (
            VersionedTable(self.spark, folder.child(name)).pinned()
            for folder in reversed(self._folders())
        )
        return next((table for table in tables if table.exists()), None)

    def log(
        self, name: str, key: Sequence[str], partition_by: Sequence[str]
    ) -> AppendLog:
        """Open an append-only job output table."""
        return AppendLog(self.spark, self.output.child(name), key, partition_by)

    def _folders(self) -> list[Folder]:
        """Return the directories that jobs may have written to, in increasing order of precedence."""
        return (
            [self.data]
            if self._output is None or self._output.path == self.data.path
            else [self.data, self._output]
        )

    def _loaded_tables(self) -> dict[str, DataFrame]:
        stores = (
            TableSet(self.spark, folder.child("timetable"))
            for folder in self._folders()
        )
        return {name: df for store in stores for name, df in store.read().items()}

    def _timetable_table(
        self, name: str, loaded_tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Read a timetable table. If the timetable was built only from feeds, a table no feed populated is empty."""
        if name in loaded_tables:
            return select(loaded_tables[name], *TIMETABLE_TABLES[name].columns)
        return self._stored(name, must_exist=not loaded_tables).read()

    def _current(self, name: str) -> InputTable:
        if self._output is not None and self._output.exists(name):
            return self.table(name)
        return self._stored(name, must_exist=True)

    def _stored(self, name: str, must_exist: bool = False) -> InputTable:
        """Open a table in the data directory. Unless ``must_exist``, a missing table opens empty, ready for writing."""
        if self.data.exists(f"{name}.parquet"):
            base_df = _with_metadata_columns(
                name,
                self.spark.read.schema(SCHEMAS[name]).parquet(self.import_path(name)),
            )
        elif must_exist and not self.data.exists(name):
            raise FileNotFoundError(f"no table {name} in {self.data.path}")
        else:
            base_df = self._no_rows(name)
        return self._open(name, self.data.child(name), base_df)

    def _open(self, name: str, path: str, base_df: DataFrame) -> InputTable:
        if name == "departures":
            return DepartureTable(self.spark, path, base_df)
        return VersionedTable(
            self.spark, path, _PARTITIONING.get(name, ()), base=base_df
        )

    def _no_rows(self, name: str) -> DataFrame:
        return _with_metadata_columns(
            name, create_small_df(self.spark, [], SCHEMAS[name])
        )


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _with_metadata_columns(name: str, imported_df: DataFrame) -> DataFrame:
    """Add the metadata columns that jobs store alongside the declared schema to imported rows."""
    if name == "predictors":
        null_columns = {
            column: f"CAST(NULL AS {data_type})"
            for column, data_type in MODEL_METADATA_COLUMNS.items()
        }
        return with_columns(imported_df, **null_columns, training_run="'imported'")
    return with_import_metadata(imported_df) if name == "departures" else imported_df
