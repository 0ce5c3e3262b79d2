"""Evaluation metrics computed per group, for example by run, model and fold.

Inputs must have ``actual`` and ``predicted`` columns of the same type. A group with a missing prediction
gets null metrics, since a score on a subset of its rows would not be comparable with other groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import add_columns, aggregate
from tabsmith.functions.values import to_finite_double
from tabsmith.operators.target import CLASSIFICATION, REGRESSION

# Supported metrics per task. The first is the default, which can also be requested with "-".
METRICS = {
    CLASSIFICATION: (
        "f1_weighted",
        "balanced_accuracy",
        "precision_weighted",
        "recall_weighted",
    ),
    REGRESSION: ("r2", "nrmse"),
}
DEFAULT_METRIC = "-"
CLASS_COUNT_COLUMNS = ("true_rows", "predicted_rows", "correct_rows")

_RECALL = "try_divide(correct_rows, true_rows)"
_PRECISION = "correct_rows / greatest(predicted_rows, 1)"
_F1 = "try_divide(2 * correct_rows, true_rows + predicted_rows)"
# Aggregate expressions over one row of counts per class.
CLASS_METRICS = {
    "balanced_accuracy": f"avg({_RECALL})",
    "precision_weighted": f"try_divide(sum({_PRECISION} * true_rows), sum(true_rows))",
    "recall_weighted": "try_divide(sum(correct_rows), sum(true_rows))",
    "f1_weighted": f"try_divide(sum({_F1} * true_rows), sum(true_rows))",
}


def resolve_metric(task: str, metric: str | None) -> str:
    """Validate and return the requested metric, or return the task's default if none is specified."""
    if metric in (None, DEFAULT_METRIC):
        return METRICS[task][0]
    if metric not in METRICS[task]:
        raise InvalidRequestError(
            f"{metric!r} is no {task} metric; choose from {METRICS[task]}"
        )
    return metric


def to_ranking_score(metric: str, score: float | None) -> float:
    """Convert a score so that higher is better for every metric. None and NaN rank last."""
    if score is None or math.isnan(score):
        return -math.inf
    return -score if metric == "nrmse" else score


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the fold scores, ignoring None."""
    valid_scores = [score for score in scores if score is not None]
    return math.fsum(valid_scores) / len(valid_scores) if valid_scores else None


def compute_class_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the actual, predicted and correctly predicted rows per group and ``class``."""
    confusion_df = predictions.groupBy(*keys, "actual", "predicted").count()
    # Each confusion matrix cell counts once for its actual class and once for its predicted class.
    unpivot_expr = f"""stack(2,
        actual, count, 0L, IF(actual = predicted, count, 0L),
        predicted, 0L, count, 0L
    ) AS (class, {", ".join(CLASS_COUNT_COLUMNS)})"""
    # Rows with a null class count as zero but still keep their group in the output.
    agg_exprs = {
        count_col: f"sum(IF(class IS NULL, 0, {count_col}))"
        for count_col in CLASS_COUNT_COLUMNS
    }
    return aggregate(
        confusion_df.selectExpr(*keys, unpivot_expr), [*keys, "class"], **agg_exprs
    )


def compute_classification_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``predicted_count`` and the four classification metrics per group."""
    is_complete = "sum(true_rows) = sum(predicted_rows)"
    return aggregate(
        compute_class_counts(predictions, keys),
        keys,
        row_count="coalesce(sum(true_rows), 0)",
        predicted_count="coalesce(sum(predicted_rows), 0)",
        **{
            name: f"IF({is_complete}, {formula}, NULL)"
            for name, formula in CLASS_METRICS.items()
        },
    )


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``predicted_count``, ``r2``, ``rmse`` and range-normalized ``nrmse`` per group."""
    mse_expr = "IF(count(error) = count(*), avg(error * error), NULL)"
    return aggregate(
        add_columns(
            predictions, {"error": f"{to_finite_double('predicted')} - actual"}
        ),
        keys,
        row_count="count(*)",
        predicted_count="count(error)",
        r2=f"IF(max(actual) > min(actual), 1 - try_divide({mse_expr}, var_pop(actual)), NULL)",
        nrmse=f"try_divide(sqrt({mse_expr}), max(actual) - min(actual))",
        rmse=f"sqrt({mse_expr})",
    )


def scores(predictions: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Compute all metrics for the task that ``metric`` belongs to."""
    if metric in CLASS_METRICS:
        return compute_classification_metrics(predictions, keys)
    return compute_regression_metrics(predictions, keys)
