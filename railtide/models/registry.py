"""The model registry: a table with one row per trained model of any kind, stored as plain numbers and strings.

Linear models store ``coefficients`` and ``intercept``. Polynomial models store the same for terms built from features
standardized with ``feature_means`` and ``feature_deviations``. All others are Spark ML pipelines at ``model_path``.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from railtide import __version__
from railtide.columns import NUMERIC_FEATURES
from railtide.functions import Sql
from railtide.functions.clock import local_now
from railtide.functions.logic import all_finite, lookup, is_in, quoted
from railtide.models.preprocessing import quadratic_terms
from railtide.network import MODEL_LINES
from railtide.relational import with_columns, create_small_df, top_n_per_key
from railtide.session import run_concurrently
from railtide.sources.schemas import SCHEMAS
from railtide.sources.warehouse import MODEL_METADATA_COLUMNS
from railtide.storage.tables import VersionedTable, format_partition_name

# A registry row, which may be only partially populated before registration.
Model = dict[str, object]

_SCHEMA = ", ".join(
    [
        SCHEMAS["predictors"],
        *map(" ".join, MODEL_METADATA_COLUMNS.items()),
        "training_run string",
    ]
)


def get_latest_models(
    registry_df: DataFrame, library_version: str | None = None
) -> DataFrame:
    """Return the latest row per model line, optionally within one library version. Break ties by highest model ID."""
    candidates_df = registry_df.where(is_in("line", MODEL_LINES))
    if library_version is not None:
        candidates_df = candidates_df.where(
            f"library_version = {quoted(library_version)}"
        )
    return top_n_per_key(
        candidates_df, ["line"], "created_ts DESC NULLS LAST, model_id DESC"
    )


def get_serving_models(
    registry_df: DataFrame, library_version: str | None = None
) -> dict[str, Model]:
    """Collect ``get_latest_models`` into a dict keyed by line. Each of the eleven model lines has at most one entry."""
    return {
        row.line: row.asDict()
        for row in get_latest_models(registry_df, library_version).collect()
    }


def lookup_by_line(exprs_by_line: Mapping[str, Sql], data_type: str) -> Sql:
    """Return a SQL expression for the value mapped to a row's line, cast to ``data_type``. Unmapped lines get null."""
    return f"CAST({lookup('line', exprs_by_line) if exprs_by_line else 'NULL'} AS {data_type})"


def register_models(registry: VersionedTable, models: Mapping[str, Model]) -> None:
    """Register one model per line in a single transaction.

    New models get higher IDs than all existing ones and a timestamp at least as recent, which makes them the latest.
    This holds even if another job registers models concurrently.
    """

    def append_models(table: VersionedTable) -> None:
        max_id, latest_ts = (
            table.read()
            .selectExpr("coalesce(max(model_id), 0)", "max(created_ts)")
            .first()
        )
        run_id = f"from-{max_id + 1}"
        created_ts = max(filter(None, [latest_ts, local_now()]))
        run_metadata = {
            "created_ts": created_ts,
            "library_version": __version__,
            "training_run": run_id,
        }
        lines_with_ids = enumerate(sorted(models), max_id + 1)
        new_df = create_small_df(
            table.spark,
            [
                models[line] | run_metadata | {"model_id": model_id}
                for model_id, line in lines_with_ids
            ],
            _SCHEMA,
        )
        table.replace_partitions(
            new_df.coalesce(1), [format_partition_name(training_run=run_id)]
        )

    if models:
        registry.transact(append_models)


def _is_valid_model(model: Model, available_features: Sequence[str]) -> bool:
    features = model["features"]
    coefficients = model["coefficients"]
    if (
        None in (features, coefficients, model["intercept"])
        or None in coefficients
        or set(features) - set(available_features)
    ):
        return False
    return model.get("model_kind") is not None or len(features) == len(coefficients)


def _prediction_expr(model: Model) -> Sql:
    terms = [f"nanvl(double({name}), NULL)" for name in model["features"]]
    if model.get("feature_means"):
        scale_factors = (
            1 / stddev if stddev else 0.0 for stddev in model["feature_deviations"]
        )
        scalers = zip(model["features"], model["feature_means"], scale_factors)
        scaled_exprs = [
            f"(double({name}) - {_double_literal(mean)}) * {_double_literal(factor)}"
            for name, mean, factor in scalers
        ]
        terms = quadratic_terms(scaled_exprs)[1:]
    products = (
        f"{_double_literal(coefficient)} * {term}"
        for coefficient, term in zip(model["coefficients"], terms)
    )
    sum_expr = " + ".join([_double_literal(model["intercept"]), *products])
    return (
        f"if({all_finite(model['features'])}, {sum_expr}, NULL)"
        if model.get("model_kind")
        else sum_expr
    )


def _double_literal(value: float) -> Sql:
    return f"double('{value!r}')"
