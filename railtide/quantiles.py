"""Exact medians and quantiles that never hold a group's values in memory.

Spark's ``median`` and ``percentile`` collect each group in one buffer that cannot spill. Here rows are first
counted per value, which allows partial aggregation before the shuffle and spreads a skewed group over all tasks.
Ranks are then derived from the cumulative counts of that histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions import Sql
from railtide.relational import aggregate, with_columns, select
from railtide.sizing import repartition_by_source_size

# Bands (log-scale buckets) per unit of log(1 + |value|). The full range of doubles spans fewer than 1.5 million bands.
_BANDS_PER_LOG_UNIT = 1000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def build_delay_histogram(
    rows: DataFrame, keys: Sequence[str], **extra_counts: Sql
) -> DataFrame:
    """Compute ``observations`` (the row count, or 0 for a null delay) and any extra counts per group and ``delay``."""
    return aggregate(
        rows, [*keys, "delay"], observations="count(delay)", **extra_counts
    )


def compute_delay_statistics(
    histogram: DataFrame, keys: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the totals of ``sum_columns``, ``observations``, ``mean_delay`` and ``median_delay`` per group.

    The input comes from ``build_delay_histogram``, and a delay may appear on several of its rows. The median of an
    even count is the mean of the two middle values.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY delay"
    cumulative, total = (
        f"sum(observations) OVER ({window_spec} {frame})"
        for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
    )
    return aggregate(
        with_columns(histogram, past_half=f"2 * {cumulative} - {total}"),
        keys,
        **{name: f"sum({name})" for name in (*sum_columns, "observations")},
        mean_delay="try_divide(sum(double(delay) * observations), sum(observations))",
        median_delay="(min(if(past_half >= 0, delay, NULL)) + min(if(past_half > 0, delay, NULL))) / 2",
    )


def with_median_delay(
    rows: DataFrame,
    delays: DataFrame,
    keys: Sequence[str],
    output_column: str,
    partition_keys: Sequence[str],
) -> DataFrame:
    """Add ``output_column`` with the median ``delay`` of the ``delays`` matching each row's keys, or null if none do.

    This suits many small groups, which a histogram does not shrink. Rows and delays are unioned, shuffled once by
    ``partition_keys`` (a subset of ``keys``) and ranked in a sort that can spill.
    """
    samples = select(delays.dropna(subset=[*keys, "delay"]), *keys, _sample="delay")
    combined = repartition_by_source_size(
        rows.unionByName(samples, allowMissingColumns=True), partition_keys
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _sample"
    running_window, full_window = (
        f"OVER ({window_spec} {frame})"
        for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
    )
    ranked = with_columns(
        combined,
        _past_half=f"2 * count(_sample) {running_window} - count(_sample) {full_window}",
    )
    lower, upper = (
        f"min(if(_past_half {operator} 0, _sample, NULL)) {full_window}"
        for operator in (">=", ">")
    )
    with_median = with_columns(ranked, **{output_column: f"({lower} + {upper}) / 2"})
    return with_median.where("_sample IS NULL").select(
        *keys, *rows.drop(*keys).columns, output_column
    )


def build_value_histogram(rows: DataFrame, column: str) -> DataFrame:
    """Count the ``frequency`` of each non-null ``value`` of a column."""
    return aggregate(
        select(rows, value=column).where("value IS NOT NULL"),
        ["value"],
        frequency="count(*)",
    )


def histogram_quantile(quantile: float) -> Sql:
    """Return an aggregate expression for the exact quantile of a ``build_value_histogram`` result over *counts*.

    Counts that add up to n take fewer than sqrt(2n) distinct values, so the aggregation buffer stays small at any scale.
    """
    return f"percentile(value, {_quantile_literal(quantile)}, frequency)"


def exact_quantile(rows: DataFrame, column: str, quantile: float) -> Column:
    """Return the exact quantile of any numeric column as a scalar subquery for use in comparisons.

    The result is linearly interpolated at position ``quantile * (n - 1)`` of the sorted values. Values are bucketed
    into narrow bands and counted to find the bands containing that position, and only those bands are ranked.
    """
    banded = select(rows, value=f"double({column})").where("value IS NOT NULL")
    banded = with_columns(
        banded, band=f"floor(signum(value) * log1p(abs(value)) * {_BANDS_PER_LOG_UNIT})"
    )
    target_bands = with_columns(
        aggregate(banded, ["band"], in_band="count(*)"),
        below=f"sum(in_band) OVER (ORDER BY band {_CUMULATIVE_FRAME}) - in_band",
        position=f"(sum(in_band) OVER (ORDER BY band {_UNBOUNDED_FRAME}) - 1) * {_quantile_literal(quantile)}",
    ).where("below <= ceil(position) AND below + in_band > floor(position)")

    # Safe to broadcast: two adjacent positions span at most two bands.
    candidates = banded.join(F.broadcast(target_bands), "band")
    ranked = with_columns(
        aggregate(
            candidates, ["band", "below", "position", "value"], frequency="count(*)"
        ),
        last_position="below + sum(frequency) OVER (PARTITION BY band ORDER BY value) - 1",
    )
    lower, upper = (
        f"min(if(last_position >= {round_fn}(position), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return ranked.selectExpr(
        f"{lower} + ({upper} - {lower}) * max(position - floor(position))"
    ).scalar()


def _quantile_literal(quantile: float) -> Sql:
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, unlike {quantile}")
    return f"{float(quantile)}D"
