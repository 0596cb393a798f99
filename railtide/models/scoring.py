"""Evaluate forecasts against a naive baseline, which predicts that a train keeps its last observed delay."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.network import LARGE_DELAY_SECONDS
from railtide.relational import aggregate, explode_dimensions, with_columns

# SQL expression for each forecast's error (actual minus predicted).
ERROR_EXPRESSIONS = {
    "model": "(label - predicted_delay)",
    "naive": "(label - double(last_observed_delay))",
}


def mean_absolute_errors(condition: Sql = "true", suffix: str = "") -> dict[str, Sql]:
    """Return aggregate expressions for ``model_mae`` and ``naive_mae`` over the rows matching ``condition``."""
    return {
        f"{forecast}_mae{suffix}": f"avg(if({condition}, abs({error}), NULL))"
        for forecast, error in ERROR_EXPRESSIONS.items()
    }


def scores_by_delay_size(
    predictions_df: DataFrame, delay_threshold: int = LARGE_DELAY_SECONDS
) -> DataFrame:
    """Compute MAE, MSE, R-squared and explained variance per line, ``segment`` (all, large, small) and ``forecast``."""
    label_variance = "if(min(label) < max(label), var_pop(label), NULL)"
    metric_structs = ", ".join(
        f"""struct(
            '{forecast}' AS forecast,
            count(*) AS n_rows,
            avg(abs({error})) AS mae,
            avg({error} * {error}) AS mse,
            1 - avg({error} * {error}) / {label_variance} AS r2,
            1 - var_pop({error}) / {label_variance} AS explained_variance)"""
        for forecast, error in ERROR_EXPRESSIONS.items()
    )
    segmented_df = with_columns(
        predictions_df,
        segment=f"explode(array('all', if(label >= {delay_threshold:d}, 'large', 'small')))",
    )
    scores_df = aggregate(
        segmented_df, ["line", "segment"], scores=f"array({metric_structs})"
    )
    return scores_df.selectExpr("line", "segment", "inline(scores)")


def model_errors_by(
    predictions_df: DataFrame, dimensions: Mapping[str, Sql]
) -> DataFrame:
    """Compute the MAE of the model and the naive baseline per line and dimension value."""
    group_keys = ("line", "dimension", "dimension_value")
    return aggregate(
        explode_dimensions(predictions_df, dimensions),
        group_keys,
        n_rows="count(*)",
        **mean_absolute_errors(),
    )


def naive_errors_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the naive baseline's MAE and MSE per value of each column. No model is required."""
    errors_df = explode_dimensions(
        with_columns(df, error=ERROR_EXPRESSIONS["naive"]),
        {name: name for name in columns},
    )
    group_keys = ("dimension", "dimension_value")
    return aggregate(
        errors_df,
        group_keys,
        n_rows="count(*)",
        naive_mae="avg(abs(error))",
        naive_mse="avg(error * error)",
    )
