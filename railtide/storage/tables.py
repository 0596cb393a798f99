"""File-based tables with atomic overwrites, so that any job can be safely interrupted and rerun.

``VersionedTable`` is a single table; ``TableSet`` commits several together. Partition columns must not contain nulls.
Methods that take partitions accept partial partition specs: ``day=20170215`` matches all hours of that day.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.functions import Sql
from railtide.functions.logic import all_of, is_in
from railtide.session import run_concurrently
from railtide.storage.files import Folder
from railtide.storage.versions import VersionStore

# Write nulls explicitly so that all exported JSON records have the same fields.
_WRITE_OPTIONS = {"json": {"ignoreNullFields": False}}


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per partition while splitting large partitions across tasks.

    This adds a shuffle, which is worthwhile when every task would otherwise write small files to many partitions.
    """
    return rows.hint("rebalance", *partition_by)


def format_partition_name(**values: object) -> str:
    """The folder of one partition by days or numbers, such as ``tempo=30/service_day=2017-02-15``."""
    return "/".join(f"{column}={value}" for column, value in values.items())


def parse_partition_name(name: str) -> dict[str, str]:
    """Parse a partition path into string values by column. The inverse of ``format_partition_name``."""
    return dict(level.split("=") for level in name.split("/"))


def collect_partition_names(rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Collect the distinct partition names of ``rows``. Tables are partitioned by time, so the result is small."""
    partitions = rows.select(*partition_by).distinct().collect()
    return sorted(
        format_partition_name(**partition.asDict()) for partition in partitions
    )


def build_partition_filter(names: Collection[str]) -> Sql:
    """Build a predicate for the given partitions: per-column IN lists for partition pruning, plus an exact match."""
    partitions_by_columns: dict[tuple, list[tuple]] = {}
    for name in names:
        columns, values = zip(*parse_partition_name(name).items())
        partitions_by_columns.setdefault(columns, []).append(values)
    predicates = []
    for columns, partitions in partitions_by_columns.items():
        conditions = [
            is_in(column, sorted(set(values)))
            for column, values in zip(columns, zip(*partitions))
        ]
        if len(columns) > 1:
            conditions.append(
                is_in(
                    f"concat_ws('/', {', '.join(columns)})", map("/".join, partitions)
                )
            )
        predicates.append(all_of(conditions))
    return f"({' OR '.join(predicates) or 'false'})"


def filter_partition_names(names: Iterable[str], specs: Collection[str]) -> list[str]:
    """Return the partition names that match any of the full or partial partition specs."""
    specs = set(specs)

    def matches_spec(levels: list[str]) -> bool:
        return any(
            "/".join(subset) in specs
            for size in range(len(levels))
            for subset in combinations(levels, size + 1)
        )

    return [name for name in names if matches_spec(name.split("/"))]


def write_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], file_format: str, **options
) -> list[str]:
    """Write rows to a new directory and return the written partition names, or ``[""]`` if unpartitioned."""
    writer = rows.write.partitionBy(*partition_by).options(
        **_WRITE_OPTIONS.get(file_format, {}), **options
    )
    writer.save(path, file_format)
    pattern = "/".join(f"{column}=*" for column in partition_by)
    return Folder(rows.sparkSession, path).glob(pattern) if pattern else [""]


class _VersionedTableBase(VersionStore):
    """Base class for stores that keep each partition (or member table) in a single version."""

    def versions(self) -> dict[str, str | None]:
        """Map each written partition to its version, or to ``None`` for a truncated base partition."""
        return self._manifest()["partitions"]

    def locations(self) -> dict[str, str]:
        """Map each written partition to its current directory."""
        return self._locations(self._manifest())

    def _in_use(self, manifest: dict) -> set[str]:
        return set(manifest["partitions"].values())

    def _locations(self, manifest: dict) -> dict[str, str]:
        non_empty = (
            (name, version)
            for name, version in manifest["partitions"].items()
            if version
        )
        return {
            name: self.folder.child(f"{version}/{name}".rstrip("/"))
            for name, version in non_empty
        }


class VersionedTable(_VersionedTableBase):
    """A table that is overwritten atomically, either in full or by partition.

    ``base`` holds the table's rows before its first write. Partitions that were never overwritten are still read
    from it, which avoids copying a large import.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        base: DataFrame | None = None,
        file_format: str = "parquet",
        keep: int = 30,
    ) -> None:
        super().__init__(spark, path, keep)
        self.partition_by = tuple(partition_by)
        self._base = base
        self._format = file_format

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those partitions are listed and read."""
        manifest = self._manifest()
        replaced = (
            list(manifest["partitions"])
            if partitions is None
            else filter_partition_names(manifest["partitions"], partitions)
        )
        base_df = self._inherited(replaced, partitions)
        if "schema" not in manifest:
            if base_df is None:
                raise FileNotFoundError(f"no table at {self.folder.path}")
            return base_df
        schema = StructType.fromJson(manifest["schema"])
        locations = self._locations(manifest)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        written_df = reader.load(
            [locations[name] for name in replaced if name in locations]
        ).selectExpr(schema.names)
        return written_df if base_df is None else base_df.unionByName(written_df)

    def replace(self, rows: DataFrame, notes: Mapping | None = None, **options) -> None:
        """Overwrite the table with ``rows`` and merge ``notes`` in one commit. ``options`` are passed to the writer."""
        if self.partition_by and self._base is not None:
            raise ValueError(
                "a partitioned table with a base is replaced partition by partition"
            )
        self._publish(rows, None, notes, **options)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], notes: Mapping | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
        self._publish(rows, partitions, notes)

    def amend(
        self, *, emptied: Collection[str] = (), notes: Mapping | None = None
    ) -> None:
        """Truncate partitions or merge ``notes`` in a metadata-only commit."""
        self._commit(
            self._reserve(),
            lambda manifest: {"partitions": self._without(manifest, emptied)},
            notes,
        )

    def _publish(
        self,
        rows: DataFrame,
        replaced: Collection[str] | None,
        notes: Mapping | None,
        **options,
    ) -> None:
        version = self._reserve()
        written_partitions = write_partitions(
            rows, version.path, self.partition_by, self._format, **options
        )
        new_versions = dict.fromkeys(written_partitions, version.name)

        def build_updates(manifest: dict) -> dict:
            retained_versions = (
                {} if replaced is None else self._without(manifest, replaced)
            )
            return {
                "partitions": retained_versions | new_versions,
                "schema": rows.schema.jsonValue(),
            }

        self._commit(version, build_updates, notes)

    def _without(
        self, manifest: dict, partitions: Collection[str]
    ) -> dict[str, str | None]:
        versions = manifest["partitions"] | dict.fromkeys(
            [*partitions, *filter_partition_names(manifest["partitions"], partitions)]
        )
        return {
            name: version
            for name, version in versions.items()
            if version or self._base is not None
        }

    def _inherited(
        self, replaced: Collection[str], requested: Collection[str] | None
    ) -> DataFrame | None:
        if self._base is None or "" in replaced:
            return None
        base_df = (
            self._base
            if requested is None
            else self._base.where(
                build_partition_filter(sorted(set(requested) - set(replaced)))
            )
        )
        return (
            base_df.where(f"NOT {build_partition_filter(replaced)}")
            if replaced
            else base_df
        )


class TableSet(_VersionedTableBase):
    """Related tables that are committed together, so readers always see a consistent snapshot."""

    def read(self) -> dict[str, DataFrame]:
        """Read all committed tables, keyed by name."""
        manifest = self._manifest()
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest.get("schemas", {}).items()
        }
        locations = self._locations(manifest)
        return {
            name: self.spark.read.schema(schema).parquet(locations[name])
            for name, schema in schemas.items()
        }

    def replace(
        self, tables: Mapping[str, DataFrame], notes: Mapping | None = None
    ) -> None:
        """Write the given tables concurrently, then commit them atomically along with ``notes``."""
        version = self._reserve()
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{version.path}/{name}"),
            tables,
        )

        def build_updates(manifest: dict) -> dict:
            schemas = manifest.get("schemas", {}) | {
                name: df.schema.jsonValue() for name, df in tables.items()
            }
            return {
                "partitions": manifest["partitions"]
                | dict.fromkeys(tables, version.name),
                "schemas": schemas,
            }

        self._commit(version, build_updates, notes)
