"""Column expressions for model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit


def regression_metrics(
    target: str, prediction: str, *metric_names: str
) -> list[Column]:
    """Return aggregates for the named metrics, defaulting to ``mae``, ``mse``, ``rmse``, ``mape`` and ``rmspe``.

    ``mape`` and ``rmspe`` are percentages and skip rows whose target is 0.
    """
    error = f"(`{target}` - `{prediction}`)"
    relative_error = f"try_divide({error}, `{target}`)"
    metric_exprs = {
        "mae": f"avg(abs({error}))",
        "mse": f"avg({error} * {error})",
        "rmse": f"sqrt(avg({error} * {error}))",
        "mape": f"100 * avg(abs({relative_error}))",
        "rmspe": f"100 * sqrt(avg({relative_error} * {relative_error}))",
    }
    return [
        expr(f"{metric_exprs[name]} AS {name}") for name in metric_names or metric_exprs
    ]


def is_top_n_hit(target: str, ranked_predictions: str, n: int | Column) -> Column:
    """Return whether the target is among the first ``n`` entries of an array of ranked predictions."""
    return coalesce(
        array_contains(F.slice(ranked_predictions, 1, n), col(target)), lit(False)
    )
