"""Recursive forecasting: model how delay propagates to the next stop, then apply the model to each remaining stop."""

from pyspark.sql import DataFrame

from railtide.functions.logic import is_between
from railtide.network import PLAUSIBLE_DELAY_RANGE
from railtide.operators.features import get_remaining_stops
from railtide.operators.propagation import with_previous_stop
from railtide.operators.snapshots import RUN_SNAPSHOT_WINDOW
from railtide.relational import aggregate, with_columns, join_summary, select

_LINE_DAY_KEY = ["service_day", "line"]


def fit_autoregressive_models(df: DataFrame) -> DataFrame:
    """Fit ``delay = intercept + slope * previous delay`` per service day and line, using *earlier* days only.

    Simple linear regression needs only five sums, which are additive across days, so one pass fits every day's model.
    A line has no model until its history contains at least two distinct previous delays.
    """
    is_valid_pair = f"{is_between('delay', PLAUSIBLE_DELAY_RANGE)} AND {is_between('previous_delay', PLAUSIBLE_DELAY_RANGE)}"
    pairs_df = select(
        with_previous_stop(df.where("line IS NOT NULL")),
        *_LINE_DAY_KEY,
        x=f"if({is_valid_pair}, double(previous_delay), NULL)",
        y=f"if({is_valid_pair}, double(delay), NULL)",
    )
    sum_exprs = {
        "n": "count(x)",
        "x": "sum(x)",
        "y": "sum(y)",
        "xx": "sum(x * x)",
        "xy": "sum(x * y)",
    }
    daily_df = aggregate(
        pairs_df, _LINE_DAY_KEY, **sum_exprs, low="min(x)", high="max(x)"
    )

    history_window = "OVER (PARTITION BY line ORDER BY service_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals = {name: f"sum({name}) {history_window}" for name in sum_exprs}
    history_df = select(
        daily_df,
        *_LINE_DAY_KEY,
        **running_totals,
        varies=f"min(low) {history_window} < max(high) {history_window}",
    )
    slopes_df = with_columns(
        history_df.where("varies"), slope="try_divide(n * xy - x * y, n * xx - x * x)"
    )
    return select(slopes_df, *_LINE_DAY_KEY, "slope", intercept="(y - slope * x) / n")


def forecast_recursively(df: DataFrame, service_time: str) -> DataFrame:
    """Return the stops remaining at ``service_time``, with their ``step`` from the anchor stop and predicted delay."""
    step_expr = (
        f"row_number() OVER ({RUN_SNAPSHOT_WINDOW} ORDER BY stop_sequence, stop_id)"
    )
    stops_df = join_summary(
        with_columns(get_remaining_stops(df, service_time), step=step_expr),
        fit_autoregressive_models(df),
        _LINE_DAY_KEY,
        "left",
    )
    # Applying the model ``step`` times yields a geometric series. expm1 preserves precision for slopes close to 1.
    geometric_sum = """
        CASE WHEN slope = 1 THEN step
             WHEN slope > 0 THEN expm1(step * ln(slope)) / (slope - 1)
             ELSE (pow(slope, step) - 1) / (slope - 1)
        END"""
    return with_columns(
        stops_df,
        predicted_delay=f"pow(slope, step) * last_observed_delay + intercept * {geometric_sum}",
    )
