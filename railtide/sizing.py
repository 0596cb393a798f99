"""Shuffle partition sizing that keeps task size roughly constant as tables grow.

Adaptive query execution sizes tasks by compressed shuffle bytes. These tables compress so well, and their rows fan out
so much after a shuffle, that such a task needs many times that size in memory and spills.
"""

from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from railtide.storage.files import Folder

# Target source file bytes per task. Smaller tasks are used only to keep all cores busy.
TASK_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 256 << 10


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without reading them."""
    split_paths = (unquote(file).rpartition("/") for file in rows.inputFiles())
    return sum(
        Folder(rows.sparkSession, folder).size(name) for folder, _, name in split_paths
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count from the input file size, defaulting to one per core if there are no files."""
    source_bytes = get_source_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        max(
            ceil(source_bytes / TASK_BYTES),
            min(ceil(source_bytes / _MIN_PARTITION_BYTES), cores),
        )
        or cores
    )


def repartition_by_source_size(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition by ``key`` into ``estimate_partition_count`` partitions.

    Windows and aggregations that include the key need no further shuffle.
    """
    return rows.repartition(estimate_partition_count(rows), *key)
