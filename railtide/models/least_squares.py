"""Fit one least-squares delay model per line, using two passes over the data for all lines together.

The first pass fits the scalers. The second sums the pairwise products of the terms per line, which are the
sufficient statistics for least squares. Both use partial aggregation before the shuffle, so the busiest line
causes no skew. Only the sums are collected to the driver: a few hundred numbers per model line.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.columns import MODEL_FEATURES, SNAPSHOT_STOP_KEY
from railtide.functions import Sql
from railtide.models.preprocessing import fit_scalers, quadratic_terms, standardize
from railtide.relational import aggregate, select, create_small_df

# Directions with less than this fraction of the largest variance are treated as collinearity rather than signal.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearSpec:
    """Linear model configuration. A threshold sets the minimum label or last observed delay for training rows."""

    features: Sequence[str] = MODEL_FEATURES
    polynomial: bool = False
    min_rows: int = 30
    label_threshold: int | None = None
    last_delay_threshold: int | None = None

    def __post_init__(self) -> None:
        if self.label_threshold is not None and self.last_delay_threshold is not None:
            raise ValueError(
                "a model takes a threshold on the label or on the last observed delay, not both"
            )

    @property
    def threshold(self) -> tuple[str, int] | None:
        """The column and minimum value that define a large delay, or None if no threshold is set."""
        limits = {
            "label": self.label_threshold,
            "last_observed_delay": self.last_delay_threshold,
        }
        return next(
            ((column, limit) for column, limit in limits.items() if limit is not None),
            None,
        )

    @property
    def kind(self) -> str:
        """The model kind recorded in the registry."""
        if self.threshold:
            return f"large_{self.threshold[0]}"
        return "polynomial" if self.polynomial else "linear"

    def steps(self) -> list[str]:
        """Return the names of the model's processing steps, in order."""
        return ["scaler", *(["polynomial"] if self.polynomial else []), "regressor"]

    def settings(self) -> tuple:
        """Return the settings that, together with the training data, determine the fit."""
        return tuple(self.features), self.polynomial, self.threshold

    def in_scope(self) -> Sql:
        """Return a SQL predicate matching rows that meet the threshold, or all rows if none is set."""
        return "({} >= {:d})".format(*self.threshold) if self.threshold else "true"

    def terms(self) -> list[Sql]:
        """Return SQL expressions for the constant term and the terms built from standardized features."""
        scaled_cols = [f"z_{name}" for name in self.features]
        return quadratic_terms(scaled_cols) if self.polynomial else ["1D", *scaled_cols]


@dataclass(frozen=True)
class LineModels:
    """Fitted per-line models, each with a ``fit_scalers`` row and one weight per term of the spec."""

    spark: SparkSession
    spec: LinearSpec
    scalers: dict[str, dict]
    weights: dict[str, np.ndarray]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_delay``, dropping rows whose line has no model."""
        weight_rows = [
            {"line": line, "weights": weights.tolist()}
            for line, weights in self.weights.items()
        ]
        joined_df = _apply_scalers(df, self.scalers, self.spec).join(
            F.broadcast(
                create_small_df(
                    self.spark, weight_rows, "line string, weights array<double>"
                )
            ),
            "line",
        )
        prediction_expr = " + ".join(
            f"get(weights, {position}) * {term}"
            for position, term in enumerate(self.spec.terms())
        )
        return select(joined_df, *df.columns, predicted_delay=prediction_expr)

    def parameters(self, line: str) -> dict:
        """Return a line's model parameters in registry format.

        Linear coefficients apply to unscaled features. Polynomial models include their scaler instead.
        """
        scaler = self.scalers[line]
        weights = self.weights[line]
        features = self.spec.features
        means, stddevs = (
            [scaler[f"{stat}_{name}"] for name in features]
            for stat in ("mean", "deviation")
        )
        if self.spec.polynomial:
            scaler_params = {"feature_means": means, "feature_deviations": stddevs}
            return {
                "coefficients": weights[1:].tolist(),
                "intercept": float(weights[0]),
                **scaler_params,
            }
        slopes = weights[1:] / [stddev or 1.0 for stddev in stddevs]
        return {
            "coefficients": slopes.tolist(),
            "intercept": float(weights[0] - slopes @ means),
        }

    def coefficients(self) -> DataFrame:
        """Return each line's in-scope ``n_rows``, with ``coefficients`` and ``intercept`` for *unscaled* ``features``."""
        if self.spec.polynomial:
            raise ValueError("a polynomial model has no single coefficient per feature")
        features = list(self.spec.features)
        rows = [
            {
                "line": line,
                "features": features,
                "n_rows": self.scalers[line]["n_rows"],
                **self.parameters(line),
            }
            for line in self.weights
        ]
        schema = "line string, features array<string>, n_rows bigint, coefficients array<double>, intercept double"
        return create_small_df(self.spark, rows, schema)


def fit_line_models(df: DataFrame, spec: LinearSpec = LinearSpec()) -> LineModels:
    """Fit a model for each line with at least ``min_rows`` in-scope rows, training on those not marked ``is_test``."""
    in_scope_df = df.where(spec.in_scope())
    checksum_expr = rows_checksum(spec.features)
    scalers_df = fit_scalers(
        in_scope_df,
        spec.features,
        among="NOT is_test",
        n_rows="count(*)",
        checksum=checksum_expr,
    )
    scalers = {
        scaler.line: scaler.asDict()
        for scaler in scalers_df.collect()
        if scaler.n_rows >= spec.min_rows
    }
    matrices = _build_normal_equations(
        _apply_scalers(in_scope_df.where("NOT is_test"), scalers, spec), spec.terms()
    )
    return LineModels(
        df.sparkSession,
        spec,
        scalers,
        {line: _solve_normal_equations(matrix) for line, matrix in matrices.items()},
    )


def rows_checksum(features: Sequence[str]) -> Sql:
    """Return an aggregate checksum expression that detects changes to a model's training or test rows."""
    return f"bit_xor(xxhash64({', '.join((*SNAPSHOT_STOP_KEY, *features))}, label, is_test))"


def _apply_scalers(
    df: DataFrame, scalers: dict[str, dict], spec: LinearSpec
) -> DataFrame:
    schema = ", ".join(
        [
            "line string",
            *(f"mean_{name} double, deviation_{name} double" for name in spec.features),
        ]
    )
    return standardize(
        df,
        create_small_df(df.sparkSession, list(scalers.values()), schema),
        spec.features,
    )


def _build_normal_equations(df: DataFrame, terms: list[Sql]) -> dict[str, np.ndarray]:
    """Compute the augmented matrix ``X'[X y]`` for each line.

    Each matrix row is aggregated as a separate group. For polynomial models, a single group with one column per
    product would be too wide for Spark's code generation.
    """
    term_exprs = {f"term_{position}": term for position, term in enumerate(terms)}
    design_df = select(df, "line", "label", **term_exprs)
    exploded_df = design_df.selectExpr(
        "*", f"posexplode(array({', '.join(term_exprs)})) AS (position, factor)"
    )
    matrix_row = ", ".join(f"sum(factor * {name})" for name in [*term_exprs, "label"])
    sums_df = aggregate(
        exploded_df, ["line", "position"], products=f"array({matrix_row})"
    )
    matrices: dict[str, np.ndarray] = {}
    for line, position, products in sums_df.collect():
        matrices.setdefault(line, np.zeros((len(terms), len(terms) + 1)))[
            position
        ] = products
    return matrices


def _solve_normal_equations(matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights given ``X'[X y]``, whose first term is the constant.

    Zero-variance terms get weight 0 and collinear terms share their weight, so singular input does not fail the fit.
    """
    means = matrix[0, 1:] / matrix[0, 0]
    moments = matrix[1:, 1:] / matrix[0, 0]
    covariance = moments - np.outer(means[:-1], means)
    varying_idx = np.flatnonzero(
        np.diag(covariance) > _COLLINEARITY_TOLERANCE * np.diag(moments)
    )
    stddevs = np.sqrt(np.diag(covariance)[varying_idx])
    correlation = covariance[np.ix_(varying_idx, varying_idx)] / np.outer(
        stddevs, stddevs
    )

    slopes = np.zeros(len(covariance))
    slopes[varying_idx] = (
        np.linalg.lstsq(
            correlation,
            covariance[varying_idx, -1] / stddevs,
            rcond=_COLLINEARITY_TOLERANCE,
        )[0]
        / stddevs
    )
    return np.concatenate([[means[-1] - slopes @ means[:-1]], slopes])
