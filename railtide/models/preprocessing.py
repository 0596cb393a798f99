"""Per-line feature standardization and polynomial expansion."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions import Sql
from railtide.functions.logic import is_in
from railtide.network import MODEL_LINES
from railtide.relational import aggregate, select


def fit_scalers(
    df: DataFrame, features: Sequence[str], among: Sql = "true", **agg_exprs: Sql
) -> DataFrame:
    """Compute each feature's mean (``mean_``) and population standard deviation (``deviation_``) per model line.

    Only rows matching ``among`` are used, and a constant feature has a standard deviation of 0. Any additional
    ``agg_exprs`` are computed in the same pass, without the ``among`` filter.
    """
    for name in features:
        value_expr = f"if({among}, double({name}), NULL)"
        agg_exprs[f"mean_{name}"] = f"avg({value_expr})"
        # Floating-point error gives constant features a tiny nonzero stddev, so detect them with min and max.
        agg_exprs[f"deviation_{name}"] = (
            f"if(min({value_expr}) < max({value_expr}), stddev_pop({value_expr}), 0)"
        )
    return aggregate(df.where(is_in("line", MODEL_LINES)), ["line"], **agg_exprs)


def standardize(
    df: DataFrame, scalers_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a z-score column (``z_``) per feature, dropping rows whose line has no scaler. Constant features map to 0.

    The scalers are broadcast because there is at most one per model line.
    """
    scaled_exprs = {
        f"z_{name}": f"if(deviation_{name} > 0, (double({name}) - mean_{name}) / deviation_{name}, 0)"
        for name in features
    }
    return select(df.join(F.broadcast(scalers_df), "line"), *df.columns, **scaled_exprs)


def quadratic_terms(columns: Sequence[str]) -> list[Sql]:
    """Return the constant 1, the columns cast to double, then their pairwise products: x1*x1, x1*x2, ..., x2*x2, etc."""
    linear_terms = [f"double({name})" for name in columns]
    return [
        "1D",
        *linear_terms,
        *(
            f"{left} * {right}"
            for left, right in combinations_with_replacement(linear_terms, 2)
        ),
    ]
