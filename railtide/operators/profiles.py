"""Delay profiles of long runs: how delay accumulates along an itinerary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.columns import RUN_KEY
from railtide.quantiles import exact_quantile
from railtide.relational import (
    aggregate,
    with_columns,
    select,
    top_n_per_key,
    union_all,
)

# A run is long if it has an observation at LONG_RUN_SEQUENCE. Profiles cover stop sequences below PROFILE_WIDTH.
LONG_RUN_SEQUENCE = 15
PROFILE_WIDTH = 19

_IN_PROFILE = f"stop_sequence BETWEEN 0 AND {PROFILE_WIDTH - 1}"
_IS_LONG_RUN = f"bool_or(stop_sequence = {LONG_RUN_SEQUENCE})"


def filter_long_trips(schedule: DataFrame) -> DataFrame:
    """Filter a schedule to trips that can produce long runs. Apply this first to avoid matching short trips."""
    return (
        with_columns(schedule, is_long=f"{_IS_LONG_RUN} OVER (PARTITION BY trip_id)")
        .where("is_long")
        .drop("is_long")
    )


def pivot_delays_by_sequence(day_frame: DataFrame) -> DataFrame:
    """Pivot each long run's delays into ``delay_0``, ``delay_1``, ...; duplicate sequences keep the greatest stop id."""
    observed = day_frame.where(f"delay IS NOT NULL AND {_IN_PROFILE}").repartition(
        *RUN_KEY
    )
    pivot_exprs = {
        f"delay_{k}": f"max(if(stop_sequence = {k}, delay, NULL))"
        for k in range(PROFILE_WIDTH)
    }
    runs = aggregate(
        top_n_per_key(observed, [*RUN_KEY, "stop_sequence"], "stop_id DESC"),
        RUN_KEY,
        **pivot_exprs,
    )
    return runs.where(f"delay_{LONG_RUN_SEQUENCE} IS NOT NULL")


def summarize_long_runs(day_frame: DataFrame) -> DataFrame:
    """Return the mean and maximum delay of each long run, over all its observed stops."""
    observed = day_frame.where("delay IS NOT NULL")
    runs = aggregate(
        observed,
        RUN_KEY,
        is_long=_IS_LONG_RUN,
        mean_delay="avg(delay)",
        max_delay="max(delay)",
    )
    return runs.where("is_long").drop("is_long")


def flag_most_delayed(runs: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add ``high_mean`` and ``high_max`` to ``summarize_long_runs`` output, flagging runs strictly above the quantile."""
    metric_by_flag = {"high_mean": "mean_delay", "high_max": "max_delay"}
    return runs.withColumns(
        {
            flag: F.col(metric) > exact_quantile(runs, metric, quantile)
            for flag, metric in metric_by_flag.items()
        }
    )


def sample_profiles(
    day_frame: DataFrame,
    flagged_runs: DataFrame,
    max_long_runs: int = 200,
    max_delayed_runs: int = 50,
) -> DataFrame:
    """Return the profile stops of the first runs, by run key, in each sample: ``long``, ``high_mean`` and ``high_max``."""
    sample_specs = {
        "long": ("true", max_long_runs),
        "high_mean": ("high_mean", max_delayed_runs),
        "high_max": ("high_max", max_delayed_runs),
    }
    sampled_runs = union_all(
        select(flagged_runs.where(condition), *RUN_KEY, sample_name=f"'{name}'")
        .orderBy(*RUN_KEY)
        .limit(size)
        for name, (condition, size) in sample_specs.items()
    )
    return day_frame.where(_IN_PROFILE).join(sampled_runs, list(RUN_KEY))
