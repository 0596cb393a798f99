"""Manage an operator's intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from railtide.storage.scratch import staged

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_TASK = 32

# Workspaces may overlap, so each session reference-counts them. The last one to exit restores the user's setting.
_OPEN_WORKSPACES_KEY = "railtide.workspace.openBlocks"
_ORIGINAL_CLEANUP_KEY = "railtide.workspace.ownFileCleanup"
_open_workspaces_lock = Lock()


class Workspace(ExitStack):
    """Context manager for intermediate tables that truncate lineage, survive executor loss and are deleted on exit.

    Once a table is written, its upstream shuffle files are no longer needed. Within this context Spark deletes them
    immediately, so executors only need disk space for the largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._settings = spark.conf

    def __enter__(self) -> Workspace:
        self._count(1)
        self.callback(self._count, -1)
        return self

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write the DataFrame to an intermediate table and read it back."""
        return self.enter_context(staged(df, purpose))

    def _count(self, delta: int) -> None:
        with _open_workspaces_lock:
            open_count = int(self._settings.get(_OPEN_WORKSPACES_KEY, "0"))
            if not open_count:
                self._settings.set(
                    _ORIGINAL_CLEANUP_KEY, self._settings.get(_SHUFFLE_CLEANUP_KEY)
                )
            self._settings.set(_OPEN_WORKSPACES_KEY, str(open_count + delta))
            self._settings.set(
                _SHUFFLE_CLEANUP_KEY,
                (
                    "true"
                    if open_count + delta
                    else self._settings.get(_ORIGINAL_CLEANUP_KEY)
                ),
            )


def coalesce_aggregate(agg_df: DataFrame) -> DataFrame:
    """Coalesce a small aggregate (about one row per duplicate) into fewer tasks, keeping at least one per core.

    The shuffle partition count is sized for the full text data, so task startup would dominate for such a table.
    Each task processes its partitions sequentially and needs no extra memory. Do not use this after a join: it would
    merge the splits of a skewed partition back together.
    """
    cores = agg_df.sparkSession.sparkContext.defaultParallelism
    return agg_df.coalesce(
        max(2, cores, _get_shuffle_partitions(agg_df) // _PARTITIONS_PER_TASK)
    )


def coalesce_like_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to the number of tasks needed to scan ``source_df``, keeping at least one per core.

    Each task opens a file or a Python worker, and that overhead dominates if the session has far more shuffle partitions
    than the source needs. The task count scales with the source size; nothing is coalesced if the size is unknown. Like
    ``coalesce_aggregate``, this is for steps without key skew. Apply it before a Python function, not after.
    """
    spark = source_df.sparkSession
    source_bytes = int(
        str(source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    scan_tasks = (
        1
        + source_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    n_tasks = max(2, spark.sparkContext.defaultParallelism, scan_tasks)
    return df.coalesce(n_tasks) if n_tasks < _get_shuffle_partitions(df) else df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, allowing adaptive query execution to split skewed partitions.

    Skew join optimization does not apply when the final aggregation runs in the join's stage. ``coalesce`` moves it
    out of that stage without reducing the partition count.
    """
    return df.join(
        agg_df.coalesce(max(2, _get_shuffle_partitions(agg_df))), list(join_keys), how
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
