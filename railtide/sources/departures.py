"""The departures table: the latest board estimate per train and station, read and written by key.

An upsert appends only the changed rows, as a layer of their service day, and a read returns the latest row per key.
Files are sorted by key and have Bloom filters, so a small lookup scans only a few row groups however large the day is.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railtide.columns import BOARD_KEY
from railtide.functions import Sql
from railtide.functions.clock import timestamp_from_day_seconds
from railtide.functions.keys import DAY_STRING_LENGTH, day_string_from_key
from railtide.functions.logic import quoted
from railtide.functions.parsing import parse_day, parse_service_time
from railtide.pruning import KeySet
from railtide.relational import (
    with_columns,
    hint_sort_merge_join,
    select,
    top_n_per_key,
)
from railtide.sizing import estimate_partition_count
from railtide.storage.layers import LayeredTable
from railtide.storage.scratch import staged
from railtide.storage.tables import (
    build_partition_filter,
    format_partition_name,
    parse_partition_name,
)

# The precedence of estimates for one train and station, independent of ingestion order.
# An imported row has no board position, so a poll with the same timestamp takes precedence.
PRECEDENCE_COLUMNS = ("request_ts", "train_pos", "expected_ts", "poll_id")
NEWEST_FIRST = (
    "request_ts DESC NULLS LAST, train_pos NULLS LAST, expected_ts DESC, poll_id"
)

# The hour of the service day in which a train is expected, used for change tracking.
PASSAGE_HOUR: Sql = (
    "pmod(coalesce(try_cast(substring_index(expected_passage_time, ':', 1) AS INT), 0), 100)"
)
PARTITION_COLUMNS = ("day", "hour")

ROW_GROUP_ROWS = 100_000

# Sort by train before station to co-locate a run's stops and spread the hub station across all files.
_FILE_SORT_COLUMNS = ("day", "day_train_num", "station_id")

# A revised estimate marks both its new hour and its previous hour as changed.
_HOUR_COLUMNS = ("hour", "stored_hour")


def get_latest_estimates(estimates: DataFrame) -> DataFrame:
    """Return the latest estimate for each train and station."""
    return top_n_per_key(estimates, BOARD_KEY, NEWEST_FIRST)


def with_import_metadata(departures: DataFrame) -> DataFrame:
    """Add the table's precedence and partition columns to imported rows."""
    return with_columns(
        departures,
        request_ts=timestamp_from_day_seconds(
            parse_day("request_day"), parse_service_time("request_time")
        ),
        train_pos="CAST(NULL AS INT)",
        expected_ts="CAST(NULL AS TIMESTAMP_NTZ)",
        poll_id="CAST(NULL AS BIGINT)",
        day=day_string_from_key("day_train_num"),
        hour=PASSAGE_HOUR,
    )


class DepartureTable(LayeredTable):
    """Departures for all service days, layered on top of ``base``. Supports concurrent upserts."""

    def __init__(
        self, spark: SparkSession, path: str, base: DataFrame | None = None
    ) -> None:
        super().__init__(spark, path, ["day"], base)
        self._write_options = {
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.page.row.count.limit": ROW_GROUP_ROWS // 50,
            # Parquet omits the Bloom filter under dictionary encoding, and the train dictionary is several times larger.
            "parquet.enable.dictionary#day_train_num": False,
            "parquet.bloom.filter.enabled#day_train_num": True,
            "parquet.bloom.filter.expected.ndv#day_train_num": ROW_GROUP_ROWS // 4,
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read one row per key from the given partitions (default: all). Only days with multiple layers are shuffled."""
        snapshot = self.pinned()
        layers = snapshot.layers()
        absorbed = snapshot._manifest()["absorbed"]
        requested = layers if partitions is None else partitions
        unmerged = [
            name
            for name in layers
            if name in requested and (len(layers[name]) > 1 or name not in absorbed)
        ]
        if not unmerged:
            return snapshot.rows(partitions)
        merged_rows = snapshot.rows(
            None if partitions is None else set(partitions) - set(unmerged)
        )
        return merged_rows.where(f"NOT {build_partition_filter(unmerged)}").unionByName(
            get_latest_estimates(snapshot.rows(unmerged))
        )

    def of_days(self, days: Collection[str]) -> DataFrame:
        """Read the departures for the given ``yyyyMMdd`` service days."""
        return self.read(get_day_partitions(days))

    def imported(self, days: Collection[str]) -> DataFrame:
        """Read the base rows for the given ``yyyyMMdd`` service days, including rows since superseded by polls."""
        return self._base.where(self._holds(get_day_partitions(days)))

    def of_hours(self, hours: Collection[str]) -> DataFrame:
        """Read the departures currently expected in the given hours, named as in ``changed_hours``."""
        day_partitions = get_day_partitions(
            {parse_partition_name(hour)["day"] for hour in hours}
        )
        return self.look_up(
            self.rows(day_partitions).where(build_partition_filter(hours))
        ).where(build_partition_filter(hours))

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up departures by board key. The result may include a few false positives."""
        keys = KeySet(lookup_keys, BOARD_KEY)
        return self._matching(keys, keys.prefixes("day_train_num", DAY_STRING_LENGTH))

    def changed_hours(self) -> dict[str, str]:
        """Return a version token per ``day=.../hour=...``, renewed whenever a row is added, moved out or updated."""
        return self.notes()

    def upsert(self, estimates: DataFrame) -> None:
        """Write the estimates that are new or supersede their stored row, reading the input only once."""
        batch_stats = Observation()
        metrics = F.expr("count(*) AS size"), F.expr("collect_set(day) AS days")
        with staged(
            get_latest_estimates(estimates).observe(batch_stats, *metrics),
            "new-estimates",
        ) as incoming:
            if batch_stats.get.get("size"):
                keys = KeySet(incoming, BOARD_KEY, at_least=batch_stats.get["size"])
                self.transact(
                    lambda table: table._add_newer(
                        incoming, keys, batch_stats.get["days"]
                    )
                )
        self.merge_small_layers()

    def _add_newer(
        self, incoming: DataFrame, keys: KeySet, days: Collection[str]
    ) -> None:
        change_stats = Observation()
        version_token = uuid.uuid4().hex[:12]
        metrics = (
            F.expr(f"collect_set(concat('day=', day, '/hour=', {name})) AS {name}")
            for name in _HOUR_COLUMNS
        )
        changes = _filter_newer_estimates(incoming, self._matching(keys, days)).observe(
            change_stats, *metrics
        )
        self.append(
            changes.drop("stored_hour"),
            lambda: dict.fromkeys(chain(*change_stats.get.values()), version_token),
        )

    def _matching(self, keys: KeySet, days: Collection[str]) -> DataFrame:
        return get_latest_estimates(keys.narrow(self.rows(get_day_partitions(days))))

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Deduplicate and sort rows. Keys are prefixed with their day, so one range shuffle serves both steps."""
        partitioned = rows.repartitionByRange(
            estimate_partition_count(rows), "day_train_num", "station_id"
        )
        return self._arrange(get_latest_estimates(partitioned))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*_FILE_SORT_COLUMNS)

    def _holds(self, partitions: Collection[str]) -> Sql:
        """Build a partition filter with a key range, so scans of an unpartitioned import can skip row groups."""
        if not (
            days := sorted(parse_partition_name(name)["day"] for name in partitions)
        ):
            return "false"
        upper_bound = days[-1][:-1] + chr(ord(days[-1][-1]) + 1)
        key_range = f"day_train_num >= {quoted(days[0])} AND day_train_num < {quoted(upper_bound)}"
        return f"({build_partition_filter(partitions)} AND {key_range})"


def get_day_partitions(days: Collection[str]) -> list[str]:
    """Return the partition names for the given ``yyyyMMdd`` service days."""
    return [format_partition_name(day=day) for day in days]


def _filter_newer_estimates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the estimates that are new or supersede their stored row, with that row's ``stored_hour``."""
    existing = select(
        stored,
        *BOARD_KEY,
        stored_hour="hour",
        old=f"struct({', '.join(PRECEDENCE_COLUMNS)})",
    )
    tiebreaker = """
        old.train_pos IS NULL OR train_pos < old.train_pos OR train_pos = old.train_pos
        AND (expected_ts > old.expected_ts OR expected_ts = old.expected_ts AND poll_id < old.poll_id)"""
    is_newer = f"old.request_ts IS NULL OR request_ts > old.request_ts OR request_ts = old.request_ts AND ({tiebreaker})"
    return (
        incoming.join(hint_sort_merge_join(existing), list(BOARD_KEY), "left")
        .where(is_newer)
        .drop("old")
    )
