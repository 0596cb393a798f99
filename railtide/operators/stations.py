"""Traffic and name ambiguity statistics for the stops of a schedule."""

from pyspark.sql import DataFrame

from railtide.quantiles import histogram_quantile, build_value_histogram
from railtide.relational import aggregate, select


def count_hourly_stops(schedule: DataFrame) -> DataFrame:
    """Count scheduled stops per stop id, calendar day and hour of day."""
    stop_hours = select(
        schedule,
        "stop_id",
        calendar_day="date(scheduled_ts)",
        hour_of_day="hour(scheduled_ts)",
    )
    return aggregate(stop_hours, stop_hours.columns, scheduled_stops="count(*)")


def compute_hourly_peaks(schedule: DataFrame) -> DataFrame:
    """Compute ``peak_stops`` per stop id: the number of scheduled stops in its busiest hour."""
    return aggregate(
        count_hourly_stops(schedule), ["stop_id"], peak_stops="max(scheduled_stops)"
    )


def filter_busiest_stops(peaks: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Filter ``compute_hourly_peaks`` output to peaks strictly above the exact quantile, which is added as ``threshold``."""
    threshold = (
        build_value_histogram(peaks, "peak_stops")
        .selectExpr(histogram_quantile(quantile))
        .scalar()
    )
    return peaks.withColumn("threshold", threshold).where("peak_stops > threshold")


def summarize_name_ambiguity(schedule: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the number of distinct stop ids per stop name."""
    named_stops = (
        select(schedule, "stop_id", "stop_name")
        .where("stop_name IS NOT NULL")
        .distinct()
    )
    histogram = build_value_histogram(
        aggregate(named_stops, ["stop_name"], ids="count(*)"), "ids"
    )
    # Exact integer sums avoid catastrophic cancellation in the variance.
    name_count, sum_ids, sum_squares = (
        f"sum(CAST(frequency AS DECIMAL(19)){' * value' * power})" for power in range(3)
    )
    return select(
        histogram,
        name_count="coalesce(sum(frequency), 0)",
        mean_ids=f"double({sum_ids}) / {name_count}",
        stddev_ids=f"sqrt(try_divide(double({name_count} * {sum_squares} - {sum_ids} * {sum_ids}), {name_count} * ({name_count} - 1)))",
        min_ids="min(value)",
        q25_ids=histogram_quantile(0.25),
        median_ids=histogram_quantile(0.5),
        q75_ids=histogram_quantile(0.75),
        max_ids="max(value)",
    )
