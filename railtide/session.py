"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12

# Performance tuning only; job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on stations and lines are inherently skewed; splitting their partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress so well that a megabyte on disk is a lot of work, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches share most of their generated code, but it does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    app_name: str = "railtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_SETTINGS``, overridden by ``settings``.

    The master and resource sizing come from ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func(item)`` for each item in a thread pool, so small Spark jobs do not leave the cluster idle.

    Results keep the order of the items, and the threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
