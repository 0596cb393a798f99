"""Fit a delay model of any kind per line, evaluate it on the test set and register it for serving."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from railtide.columns import SNAPSHOT_STOP_KEY
from railtide.functions.logic import all_finite, is_in
from railtide.models.least_squares import LinearSpec, fit_line_models, rows_checksum
from railtide.models.pipelines import PipelineSpec, fit_pipeline
from railtide.models.registry import (
    Model,
    apply_models,
    get_serving_models,
    lookup_by_line,
    register_models,
)
from railtide.models.scoring import mean_absolute_errors
from railtide.models.selection import Selection, with_split
from railtide.network import LARGE_DELAY_SECONDS
from railtide.relational import aggregate, with_columns
from railtide.session import run_concurrently
from railtide.sources.warehouse import Warehouse
from railtide.storage.files import Folder
from railtide.storage.scratch import staged

Spec = LinearSpec | PipelineSpec

# Built-in model specs, keyed by the model kind recorded in the registry.
SPECS_BY_KIND: dict[str, Spec] = {
    spec.kind: spec
    for spec in (
        LinearSpec(),
        LinearSpec(polynomial=True, min_rows=200),
        LinearSpec(label_threshold=LARGE_DELAY_SECONDS),
        LinearSpec(last_delay_threshold=LARGE_DELAY_SECONDS),
        PipelineSpec(),
    )
}

# Schema of the registry's ``score_description`` JSON. Only threshold models have the ``_large`` and ``_small`` fields.
SCORES_SCHEMA = """
    n_rows bigint, n_test bigint, model_mae double, naive_mae double,
    n_large bigint, n_test_large bigint, model_mae_large double, naive_mae_large double,
    model_mae_small double, naive_mae_small double
"""


def resolve_spec(kind: str | Spec) -> Spec:
    """Look up a model kind in ``SPECS_BY_KIND``, or return the given spec unchanged."""
    if isinstance(kind, str) and kind not in SPECS_BY_KIND:
        raise ValueError(
            f"the kinds of model are {', '.join(SPECS_BY_KIND)}, not {kind!r}"
        )
    return SPECS_BY_KIND[kind] if isinstance(kind, str) else kind


def retrain(
    warehouse: Warehouse, selection: Selection, specs: Mapping[str, Spec]
) -> list[str]:
    """Fit and register the specified model for each line with enough selected rows, and return those lines.

    All models are registered atomically. Registration is skipped if a line's latest model has the same settings and
    data, so restarts are idempotent. A model that has since been superseded is registered again.
    """
    selection = replace(selection, lines=tuple(specs))
    examples_df = with_split(selection.apply(warehouse.read("training_rows")))
    registry = warehouse.table("predictors")
    serving_models = get_serving_models(registry.read())
    pipelines_dir = Folder(warehouse.spark, warehouse.output.child("pipelines"))

    def fit_spec(spec: Spec) -> dict[str, Model]:
        lines = [line for line in specs if specs[line] is spec]
        filtered_df = examples_df.where(
            f"{is_in('line', lines)} AND {all_finite(spec.features)}"
        )
        if isinstance(spec, PipelineSpec):
            return _fit_pipelines(filtered_df, spec, serving_models, pipelines_dir)
        return _fit_least_squares(filtered_df, spec)

    distinct_specs = {id(spec): spec for spec in specs.values()}.values()
    fitted_models = {
        line: model
        for models in run_concurrently(warehouse.spark, fit_spec, distinct_specs)
        for line, model in models.items()
    }
    new_models = {
        line: model
        for line, model in fitted_models.items()
        if not _is_serving(model, serving_models)
    }
    if new_models:
        days = selection.days.as_texts()
        scores = _build_score_descriptions(examples_df, new_models)
        date_range = {"training_set_start": days[0], "training_set_end": days[-1]}
        register_models(
            registry,
            {
                line: new_models[line]
                | date_range
                | {"score_description": scores[line]}
                for line in new_models
            },
        )
    return sorted(fitted_models)


def with_scores(models_df: DataFrame) -> DataFrame:
    """Add the ``SCORES_SCHEMA`` columns to registry rows. They are null for imported models."""
    scores_expr = (
        f"from_json(if(model_kind IS NULL, NULL, score_description), '{SCORES_SCHEMA}')"
    )
    return models_df.selectExpr("*", f"inline(array({scores_expr}))")


def _fit_least_squares(df: DataFrame, spec: LinearSpec) -> dict[str, Model]:
    models = fit_line_models(df, spec)
    threshold_fields = dict(
        zip(("threshold_on", "delay_threshold"), spec.threshold or ())
    )
    return {
        line: _build_model_metadata(line, spec, scaler["n_rows"], scaler["checksum"])
        | threshold_fields
        | models.parameters(line)
        for line, scaler in models.scalers.items()
        if line in models.weights
    }


def _fit_pipelines(
    df: DataFrame,
    spec: PipelineSpec,
    serving_models: Mapping[str, Model],
    pipelines_dir: Folder,
) -> dict[str, Model]:
    """Fit one pipeline per line concurrently. Each is fully saved before any registry row references it."""
    required_cols = (*SNAPSHOT_STOP_KEY, "line", "label", "is_test", *spec.features)
    checksum_expr = rows_checksum(spec.features)
    with staged(df.select(*required_cols), "examples", ["line"]) as examples_df:
        stats_df = aggregate(
            examples_df,
            ["line"],
            n="count(*)",
            checksum=checksum_expr,
            fit="any(NOT is_test)",
        )
        eligible_lines = (
            stats_df.where(f"fit AND n >= {spec.min_rows:d}").drop("fit").collect()
        )

        def fit_and_save(model: Model) -> Model:
            if _is_serving(model, serving_models):
                return model
            path = pipelines_dir.reserve(f"line={model['line']}").path
            fit_pipeline(examples_df, model["line"], spec).save(path)
            return model | {"coefficients": [], "intercept": 0.0, "model_path": path}

        model_metadata = [
            _build_model_metadata(line, spec, n_rows, checksum)
            for line, n_rows, checksum in eligible_lines
        ]
        return {
            model["line"]: model
            for model in run_concurrently(df.sparkSession, fit_and_save, model_metadata)
        }


def _build_model_metadata(line: str, spec: Spec, n_rows: int, checksum: int) -> Model:
    """Build a model's registry metadata, with a ``fingerprint`` that identifies its settings and input data."""
    fingerprint = hashlib.sha256(
        repr((spec.settings(), n_rows, checksum)).encode()
    ).hexdigest()[:16]
    spec_metadata = {
        "features": list(spec.features),
        "model_kind": spec.kind,
        "model_steps": ", ".join(spec.steps()),
    }
    return {"line": line, "fingerprint": fingerprint, **spec_metadata}


def _is_serving(model: Model, serving_models: Mapping[str, Model]) -> bool:
    return (
        serving_models.get(model["line"], {}).get("fingerprint") == model["fingerprint"]
    )


def _build_score_descriptions(
    df: DataFrame, models: Mapping[str, Model]
) -> dict[str, str]:
    """Evaluate all models in one pass using the serving code path, and return each line's metrics as JSON."""
    threshold_models = {
        line: model for line, model in models.items() if model.get("threshold_on")
    }
    is_large_exprs = {
        line: f"{model['threshold_on']} >= {model['delay_threshold']}"
        for line, model in threshold_models.items()
    }
    predictions_df = with_columns(
        apply_models(df, models), is_large=lookup_by_line(is_large_exprs, "boolean")
    )
    has_finite_features = lookup_by_line(
        {line: all_finite(model["features"]) for line, model in models.items()},
        "boolean",
    )
    overall_metrics = {
        "n_rows": "count(*)",
        "n_test": "count_if(is_test)",
        **mean_absolute_errors("is_test"),
    }
    segment_metrics = {
        "n_large": "count_if(is_large)",
        "n_test_large": "count_if(is_test AND is_large)",
        **mean_absolute_errors("is_test AND is_large", "_large"),
        **mean_absolute_errors("is_test AND NOT is_large", "_small"),
    }

    def serialize_scores(names: Sequence[str], scores: Mapping[str, float]) -> str:
        return json.dumps({name: scores[name] for name in names})

    score_rows = aggregate(
        predictions_df.where(has_finite_features),
        ["line"],
        **overall_metrics,
        **segment_metrics,
    ).collect()
    return {
        row.line: serialize_scores(
            [
                *overall_metrics,
                *(segment_metrics if row.line in is_large_exprs else ()),
            ],
            row,
        )
        for row in score_rows
    }
