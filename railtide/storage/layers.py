"""Tables for frequent small appends. Write cost depends only on the new rows; small files are compacted later."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.functions import Sql
from railtide.pruning import KeySet
from railtide.relational import create_small_df, union_all
from railtide.storage.tables import (
    filter_partition_names,
    rebalance_for_write,
    build_partition_filter,
    parse_partition_name,
    collect_partition_names,
    write_partitions,
)
from railtide.storage.versions import VersionStore, WriteConflict

MAX_LAYERS = 8

# A log's latest partitions are still being written. Older ones may gain a few layers of late data before recompaction.
_OPEN_PARTITIONS = 2
_MAX_LATE_LAYERS = 2


class LayeredTable(VersionStore):
    """A partitioned Parquet table in which each write adds a *layer* to every partition it touches.

    When a partition exceeds ``MAX_LAYERS``, its small layers are compacted into one. Compaction is size-tiered to limit
    write amplification: a large layer is skipped until the rest approach its size. ``base`` holds the initial rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        base: DataFrame | None = None,
        keep: int = 30,
    ) -> None:
        super().__init__(spark, path, keep)
        self.partition_by = tuple(partition_by)
        self._base = base
        self._known |= {"absorbed": []}
        self._write_options: dict[str, object] = {}

    def layers(self) -> dict[str, dict[str, int]]:
        """Map each written partition to its layers' versions and sizes in bytes."""
        return self._manifest()["partitions"]

    def locations(self) -> list[str]:
        """Return the directories of all layers, for use by external tools."""
        return self._folders(self.layers())

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the base and all layers, optionally restricted to the given partitions."""
        manifest = self._manifest()
        layers = manifest["partitions"]
        absorbed = manifest["absorbed"]
        if partitions is None:
            return self._load(layers, f"NOT {self._holds(absorbed)}")
        selected_layers = {
            name: layers[name] for name in filter_partition_names(layers, partitions)
        }
        return self._load(
            selected_layers, self._holds(sorted(set(partitions) - set(absorbed)))
        )

    def append(self, rows: DataFrame, get_notes: Callable[[], Mapping] = dict) -> None:
        """Append rows, if any, and commit them atomically with metadata from ``get_notes``, called after the write.

        Call ``merge_small_layers`` periodically.
        """
        self._rewrite(self._arrange(rows), {}, [], get_notes)

    def merge_small_layers(self) -> None:
        """Compact small layers so that no partition exceeds ``MAX_LAYERS``."""
        to_compact = {
            name: _select_layers_to_compact(sizes)
            for name, sizes in self.layers().items()
            if len(sizes) > MAX_LAYERS
        }
        self._merge(to_compact, [])

    def compact(self, partitions: Collection[str]) -> None:
        """Compact each given partition, including its base rows, into one layer without blocking writers."""
        manifest = self._manifest()
        base_partitions = (
            []
            if self._base is None
            else sorted(set(partitions) - set(manifest["absorbed"]))
        )
        layers = {name: manifest["partitions"].get(name, {}) for name in partitions}
        self._merge(
            {
                name: sizes
                for name, sizes in layers.items()
                if len(sizes) > 1 or name in base_partitions
            },
            base_partitions,
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting layers, repartitioned for writing."""
        return self._arrange(rows)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition new rows for writing."""
        return rebalance_for_write(rows, self.partition_by)

    def _holds(self, partitions: Collection[str]) -> Sql:
        return build_partition_filter(partitions)

    def _merge(
        self, layers: Mapping[str, Collection[str]], absorbed: list[str]
    ) -> None:
        """Compact the given layers. Conflicts are ignored, as they mean another job just compacted the same layers."""
        if layers:
            with suppress(WriteConflict):
                self._rewrite(
                    self._combine(self._load(layers, self._holds(absorbed))),
                    layers,
                    absorbed,
                    dict,
                )

    def _rewrite(
        self,
        rows: DataFrame,
        merged: Mapping[str, Collection[str]],
        absorbed: list[str],
        get_notes: Callable,
    ) -> None:
        version = self._reserve()
        written_partitions = write_partitions(
            rows, version.path, self.partition_by, "parquet", **self._write_options
        )
        if not written_partitions and not absorbed:
            version.remove()
            return
        new_layers = {
            name: {version.name: self.folder.size(f"{version.name}/{name}")}
            for name in written_partitions
        }

        def build_updates(manifest: dict) -> dict:
            layers = dict(manifest["partitions"])
            already_absorbed = manifest["absorbed"]
            if set(already_absorbed) & set(absorbed) or any(
                set(merged[name]) - set(layers.get(name, ())) for name in merged
            ):
                raise WriteConflict(
                    f"another job merged layers of {self.folder.path} in the meantime"
                )
            for name, layer in new_layers.items():
                superseded = merged.get(name, ())
                layers[name] = {
                    old: size
                    for old, size in layers.get(name, {}).items()
                    if old not in superseded
                } | layer
            return {
                "partitions": layers,
                "absorbed": already_absorbed + absorbed,
                "schema": rows.schema.jsonValue(),
            }

        self._commit(version, build_updates, get_notes())

    def _load(
        self, layers: Mapping[str, Collection[str]], base_filter: Sql
    ) -> DataFrame:
        dfs = [] if self._base is None else [self._base.where(base_filter)]
        if self._base is None or any(layers.values()):
            if not self.exists():
                raise FileNotFoundError(f"no table at {self.folder.path}")
            schema = StructType.fromJson(self._manifest()["schema"])
            reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
            dfs.append(reader.parquet(*self._folders(layers)).selectExpr(schema.names))
        return union_all(dfs)

    def _folders(self, layers: Mapping[str, Collection[str]]) -> list[str]:
        return [
            self.folder.child(f"{version}/{name}")
            for name, versions in layers.items()
            for version in versions
        ]

    def _in_use(self, manifest: dict) -> set[str]:
        return set().union(*manifest["partitions"].values())


class AppendLog(LayeredTable):
    """A time-partitioned table with idempotent appends: rows whose key already exists are skipped.

    Rows with the same key must belong to the same partition. Deduplication then reads only the partitions being
    written and needs no state that grows with the age of the log. Older partitions are compacted but still accept
    late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str],
        keep: int = 30,
    ) -> None:
        super().__init__(spark, path, partition_by, keep=keep)
        self.key = list(key)

    def read(
        self, schema: StructType | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the columns in ``schema``, optionally restricted to the given partitions."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.exists():
            return create_small_df(self.spark, [], schema.toDDL())
        return self.rows(partitions).selectExpr(schema.names)

    def append_new(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append the rows whose key is not yet in the log. Passing their ``partitions`` avoids an extra scan."""

        def insert_if_absent(log: AppendLog) -> None:
            new_df = rows
            if log.exists() and (
                affected := filter_partition_names(
                    log.layers(),
                    partitions or collect_partition_names(rows, log.partition_by),
                )
            ):
                existing_df = KeySet(rows, log.key[:1]).narrow(log.rows(affected))
                new_df = rows.join(existing_df, log.key, "left_anti").select(
                    rows.columns
                )
            log.append(new_df)

        self.transact(insert_if_absent)
        layers = self.layers()
        closed_partitions = sorted(layers, key=_partition_sort_key)[:-_OPEN_PARTITIONS]
        self.compact(
            [
                name
                for name in closed_partitions
                if len(layers[name]) > 1 + _MAX_LATE_LAYERS
            ]
        )
        self.merge_small_layers()


def _select_layers_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the smallest layers needed to meet ``MAX_LAYERS``, then each next one up to twice the running total."""
    selected, total_bytes = [], 0
    for version in sorted(sizes, key=sizes.get):
        if len(sizes) - len(selected) < MAX_LAYERS and sizes[version] > 2 * total_bytes:
            break
        selected.append(version)
        total_bytes += sizes[version]
    return selected


def _partition_sort_key(partition: str) -> list[tuple[int, str]]:
    return [(len(value), value) for value in parse_partition_name(partition).values()]
