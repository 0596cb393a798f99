"""Fit, evaluate and register delay models using the saved training data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.columns import (
    ALL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SNAPSHOT_STOP_KEY,
)
from railtide.functions.logic import is_in
from railtide.models.least_squares import LinearSpec, fit_line_models
from railtide.models.pipelines import PipelineSpec
from railtide.models.preprocessing import fit_scalers, quadratic_terms, standardize
from railtide.models.registry import get_latest_models, with_predictions
from railtide.models.retraining import Spec, retrain, resolve_spec, with_scores
from railtide.models.scoring import mean_absolute_errors
from railtide.models.selection import Selection, with_split
from railtide.network import (
    LARGE_DELAY_SECONDS,
    MODEL_LINES,
    PLAUSIBLE_DELAY_RANGE,
    STOPS_AHEAD_RANGE,
)
from railtide.periods import Day, DayRange
from railtide.plans.defaults import SEASON_END, SEASON_START, TEMPO
from railtide.plans.inputs import SEASON_SELECTION, load_training_rows
from railtide.plans.training_sets import save_training_days
from railtide.relational import aggregate, with_columns, select, union_all
from railtide.session import run_concurrently
from railtide.sources.warehouse import Warehouse

_PREDICTION_COLUMNS = (
    *SNAPSHOT_STOP_KEY,
    "line",
    "label",
    "is_test",
    "predicted_delay",
)


def training_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = SEASON_START,
    end: Day = SEASON_END,
    tempo: int = TEMPO,
    lines: Sequence[str] = MODEL_LINES,
    stops_ahead: tuple[int, int] = STOPS_AHEAD_RANGE,
    label: tuple[int, int] = PLAUSIBLE_DELAY_RANGE,
    seconds_ahead: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the saved training rows in a date range that pass the selection filters."""
    selection = Selection(
        DayRange.of(start, end),
        tempo,
        lines,
        MODEL_FEATURES,
        stops_ahead,
        label,
        seconds_ahead,
    )
    return load_training_rows(spark, data_dir, selection).select(
        *SNAPSHOT_STOP_KEY, *ALL_FEATURES, "label"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    test_share: float = 0.3,
    seed: int = 1,
    by_run: bool = False,
) -> DataFrame:
    """Return a deterministic train/test split of the selected rows, with the label and naive baseline."""
    rows = with_split(
        load_training_rows(spark, data_dir, selection), test_share, seed, by_run
    )
    return rows.selectExpr(
        *SNAPSHOT_STOP_KEY,
        "line",
        "label",
        "last_observed_delay AS naive_pred",
        "is_test",
    )


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardise each line's features to zero mean and unit variance, and save the scalers for use on new rows."""
    rows = load_training_rows(spark, data_dir, selection)
    scaler_table = Warehouse(spark, data_dir, output_dir).result("feature_scalers")
    scaler_table.replace(fit_scalers(rows, selection.features))
    scaled_df = standardize(rows, scaler_table.read(), selection.features)
    return scaled_df.select(
        *SNAPSHOT_STOP_KEY, "line", *(f"z_{name}" for name in selection.features)
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, *, selection: Selection = SEASON_SELECTION
) -> DataFrame:
    """Expand the selected rows' features into polynomial terms up to degree two, with the constant term first."""
    terms = f"array({', '.join(quadratic_terms(selection.features))})"
    return select(
        load_training_rows(spark, data_dir, selection), *SNAPSHOT_STOP_KEY, terms=terms
    )


def train_line_models(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = SEASON_START,
    end: Day = SEASON_END,
    tempo: int = TEMPO,
    lines: Sequence[str] = MODEL_LINES,
    features: Sequence[str] = MODEL_FEATURES,
    label_threshold: int | None = None,
    last_delay_threshold: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain one linear delay model per line, evaluate it on held-out rows and register it as the line's latest.

    A model that is already the latest is left unchanged, so an interrupted job can safely be rerun.
    """
    selection = Selection(DayRange.of(start, end), tempo, tuple(lines), tuple(features))
    spec = LinearSpec(
        selection.features,
        label_threshold=label_threshold,
        last_delay_threshold=last_delay_threshold,
    )
    return _retrain(Warehouse(spark, data_dir, output_dir), selection, spec).select(
        "line",
        "features",
        "n_rows",
        "n_test",
        "coefficients",
        "intercept",
        "model_mae",
        "naive_mae",
    )


def nightly_rebuild_and_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day,
    end: Day,
    selection: Selection = SEASON_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline: save the training data from ``start`` to ``end``, then retrain every line's model.

    The models are trained on the saved days in ``selection``, with its date range extended to include the new days.
    Both steps are idempotent, so an interrupted pipeline can safely be rerun.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    new_days = DayRange.of(start, end)
    all_days = DayRange(
        min(selection.days.first, new_days.first),
        max(selection.days.last, new_days.last),
    )
    selection = replace(selection, days=all_days)
    save_training_days(warehouse, new_days, selection.tempo)
    models = _retrain(warehouse, selection, LinearSpec(selection.features))

    training_stats = aggregate(
        selection.apply(warehouse.read("training_rows")),
        ["line"],
        n_new_rows=f"count_if({new_days.holds('service_day')})",
        first_day="min(service_day)",
        last_day="max(service_day)",
    )
    return models.join(training_stats, "line").select(
        "line",
        "n_rows",
        "n_new_rows",
        "first_day",
        "last_day",
        "model_id",
        "coefficients",
        "intercept",
        "model_mae",
        "naive_mae",
    )


def train_on_large_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    threshold: int = LARGE_DELAY_SECONDS,
) -> DataFrame:
    """Fit per-line models on large delays only and evaluate them on both large and small delays.

    One variant applies ``threshold`` to the label, the other to the last observed delay.
    """
    rows = with_split(load_training_rows(spark, data_dir, selection))
    variants = {
        "label": LinearSpec(selection.features, label_threshold=threshold),
        "last_observed_delay": LinearSpec(
            selection.features, last_delay_threshold=threshold
        ),
    }

    def fit_and_score(threshold_column: str) -> DataFrame:
        spec = variants[threshold_column]
        models = fit_line_models(rows, spec)
        scores = aggregate(
            models.predict(rows.where("is_test")),
            ["line"],
            **mean_absolute_errors(spec.in_scope(), "_large"),
            **mean_absolute_errors(f"NOT {spec.in_scope()}", "_small"),
        )
        model_exprs = (
            "line",
            f"'{threshold_column}' AS threshold_on",
            "n_rows AS n_large",
            "coefficients",
            "intercept",
        )
        return (
            models.coefficients().selectExpr(*model_exprs).join(scores, "line", "left")
        )

    return union_all(run_concurrently(spark, fit_and_score, variants))


def train_polynomial_models(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SEASON_SELECTION,
    min_rows: int = 200,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and register a degree-two delay model per line on standardised features, and predict every selected row."""
    spec = LinearSpec(selection.features, polynomial=True, min_rows=min_rows)
    return _retrain_and_predict(Warehouse(spark, data_dir, output_dir), selection, spec)


def train_custom_regressor(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: str | Estimator = "tree",
    features: Sequence[str] = NUMERIC_FEATURES,
    scale: bool = False,
    polynomial: bool = False,
    selection: Selection = SEASON_SELECTION,
    min_rows: int = 200,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and register a Spark ML regressor per line, then predict every selected row with the saved models.

    ``regressor`` is an estimator or a preset name: ``tree``, ``forest`` or ``boosted``.
    """
    spec = PipelineSpec(regressor, features, scale, polynomial, min_rows)
    return _retrain_and_predict(
        Warehouse(spark, data_dir, output_dir),
        replace(selection, features=features),
        spec,
    )


def register_and_serve_models(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Mapping[str, str | Spec],
    selection: Selection = SEASON_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and register a model for each line in ``kinds``, then predict every saved row using the registry.

    A kind is ``linear``, ``polynomial``, ``large_label``, ``large_last_observed_delay``, ``custom`` or a spec.
    Each row includes its model's kind and registered error metrics. ``is_test`` is null outside ``selection``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    retrain(
        warehouse, selection, {line: resolve_spec(kind) for line, kind in kinds.items()}
    )
    registry = warehouse.read("predictors")
    rows = with_columns(
        with_split(warehouse.read("training_rows")),
        is_test=f"if({selection.condition()}, is_test, NULL)",
    )
    metric_columns = ("model_mae", "model_mae_large", "model_mae_small")
    # Small enough to broadcast: one row per line that has a model.
    model_metadata = F.broadcast(
        with_scores(get_latest_models(registry)).select(
            "model_id", "model_kind", *metric_columns
        )
    )
    predictions = with_predictions(rows, registry).join(
        model_metadata, "model_id", "left"
    )
    output_columns = (
        "tempo",
        "line",
        "is_test",
        "model_id",
        "model_kind",
        "predicted_delay",
    )
    return predictions.select(*SNAPSHOT_STOP_KEY, *output_columns, *metric_columns)


def _retrain(warehouse: Warehouse, selection: Selection, spec: Spec) -> DataFrame:
    """Retrain the models and return the latest registry row for each retrained line, with its scores as columns."""
    lines = retrain(warehouse, selection, dict.fromkeys(selection.lines, spec))
    return with_scores(
        get_latest_models(warehouse.read("predictors")).where(is_in("line", lines))
    )


def _retrain_and_predict(
    warehouse: Warehouse, selection: Selection, spec: Spec
) -> DataFrame:
    lines = retrain(warehouse, selection, dict.fromkeys(selection.lines, spec))
    rows = with_split(
        replace(selection, lines=lines).apply(warehouse.read("training_rows"))
    )
    return with_predictions(rows, warehouse.read("predictors")).select(
        *_PREDICTION_COLUMNS
    )
