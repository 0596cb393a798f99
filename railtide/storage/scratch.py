"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, a materialized table survives executor loss, supports column pruning on read, and has
size statistics that Spark can use to choose between a broadcast join and a shuffle join.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from railtide.storage.files import Folder, OwnedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty subdirectory of the checkpoint directory that is deleted when the application exits."""
    folder = Folder(spark, get_checkpoint_dir(spark)).reserve(f"railtide-{purpose}")
    folder.remove_on_exit()
    return folder


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` and read them back, so that multiple branches of a returned plan do not recompute them."""
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, purpose), partition_by
    )


@contextmanager
def staged(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    folder = Folder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession)).reserve(
        f"railtide-{purpose}"
    )
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame, folder: OwnedFolder, partition_by: Sequence[str]
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
