"""Registry of all jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from railtide.plans import (
    boards,
    delays,
    exploration,
    feeds,
    frames,
    lookups,
    predictions,
    presets,
    snapshots,
    streams,
    timetable,
    training,
    training_sets,
)


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs(
    feeds,
    boards,
    streams,
    lookups,
    timetable,
    delays,
    frames,
    snapshots,
    training_sets,
    training,
    predictions,
    exploration,
)

# All jobs, with presets overriding the jobs of the same name.
SAMPLE_JOBS = JOBS | _discover_jobs(presets)
