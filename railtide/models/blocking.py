"""Evaluate whether a section's blocking score improves the forecast of a train's delay at its next stop."""

from pyspark.sql import DataFrame

from railtide.functions.logic import all_not_null, is_between
from railtide.network import PLAUSIBLE_DELAY_RANGE
from railtide.operators.propagation import SECTION_KEY, compute_blocking_scores
from railtide.periods import DayRange
from railtide.relational import aggregate, with_columns, join_summary, select
from railtide.storage.scratch import materialize

# Exposure is treated as collinear if less than this fraction of its variance is independent of the delay.
_COLLINEARITY_TOLERANCE = 1e-11


def backtest_blocking(
    traversals_df: DataFrame, train_days: DayRange, test_days: DayRange
) -> DataFrame:
    """Compute per-line test errors for least-squares fits on the incoming delay, with and without exposure.

    Exposure is the section's blocking score over the training days for a train closely following another, otherwise 0.
    Models are trained on plausible delays but evaluated on all. Materialize ``traversals_df`` first, as it is scanned
    several times.
    """
    scores_df = compute_blocking_scores(
        traversals_df.where(train_days.holds("service_day"))
    ).select(*SECTION_KEY, "blocking_score")
    observed_df = traversals_df.where(all_not_null(["line", "delay_in", "delay_out"]))
    followers_df = join_summary(
        observed_df.where("is_close"), scores_df, SECTION_KEY, "left"
    )
    exposure_df = followers_df.unionByName(
        observed_df.where("is_close IS NOT TRUE"), allowMissingColumns=True
    )
    exposure_expr = "coalesce(blocking_score, 0)"
    examples_df = materialize(
        select(
            exposure_df,
            "line",
            "service_day",
            x="delay_in",
            e=exposure_expr,
            y="delay_out",
        ),
        "exposures",
    )

    is_plausible = f"{is_between('x', PLAUSIBLE_DELAY_RANGE)} AND {is_between('y', PLAUSIBLE_DELAY_RANGE)}"
    models_df = materialize(
        _fit_baseline_and_exposure(
            examples_df.where(f"{train_days.holds('service_day')} AND {is_plausible}")
        ),
        "blocking-fits",
    )
    errors_df = aggregate(
        examples_df.where(test_days.holds("service_day")).join(models_df, "line"),
        ["line"],
        n_test="count(*)",
        plain_mae="avg(abs(y - mean_y - plain_slope * (x - mean_x)))",
        blocking_mae="avg(abs(y - mean_y - slope * (x - mean_x) - exposure_slope * (e - mean_e)))",
        naive_mae="avg(abs(y - x))",
    )
    return (
        models_df.select("line", "n_train")
        .join(errors_df, "line", "left")
        .fillna(0, ["n_test"])
    )


def _fit_baseline_and_exposure(examples_df: DataFrame) -> DataFrame:
    """Fit both models in closed form from moments computed in a single pass.

    The exposure model regresses on the residual of ``e`` after controlling for ``x``.
    """
    moments_df = aggregate(
        examples_df,
        ["line"],
        n_train="count(*)",
        **{f"mean_{name}": f"avg({name})" for name in "xey"},
        **{f"{name}_varies": f"min({name}) < max({name})" for name in "xe"},
        **{
            pair: f"covar_pop({pair[0]}, {pair[1]})"
            for pair in ("xx", "xe", "xy", "ee", "ey")
        },
    ).where("x_varies")
    baseline_df = with_columns(
        moments_df,
        plain_slope="try_divide(xy, xx)",
        left_over="ee - try_divide(xe * xe, xx)",
    )
    is_independent = f"e_varies AND left_over > {_COLLINEARITY_TOLERANCE} * ee"
    models_df = with_columns(
        baseline_df,
        exposure_slope=f"if({is_independent}, (ey - plain_slope * xe) / left_over, 0)",
    )
    return with_columns(
        models_df, slope="plain_slope - exposure_slope * try_divide(xe, xx)"
    )
