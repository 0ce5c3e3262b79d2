"""DuckDB reference queries for the evaluation jobs in :mod:`tabsmith.queries.ensembles`."""

from tabsmith.queries.ensembles import CLASSIFIERS, REGRESSORS
from tabsmith.queries.inputs_sql import cells

CLASS_PREDICTIONS = cells(
    "(SELECT DISTINCT * FROM fold_classes)",
    CLASSIFIERS,
    "INT",
    keep="run_id, fold, actual",
)
_REGRESSION_PREDICTIONS = cells(
    "(SELECT DISTINCT * FROM fold_values)", REGRESSORS, keep="run_id, fold, actual"
)
WEIGHTED_F1 = "sum(truths * 2 * hits / (truths + claims)) / sum(truths)"


def class_counts(predictions: str, keys: str) -> str:
    """Count support (``truths``), true positives (``hits``) and predictions (``claims``) per group and true class."""
    return f"""(
        SELECT * REPLACE (coalesce(claims, 0) AS claims)
        FROM (SELECT {keys}, actual, count(*) AS truths, count(x) AS answers,
            count(*) FILTER (x = actual) AS hits
              FROM {predictions} GROUP BY ALL)
        LEFT JOIN (SELECT {keys}, x AS actual, count(*) AS claims FROM {predictions}
            GROUP BY ALL) USING ({keys}, actual))"""


def _regression_metrics(predictions: str, keys: str) -> str:
    return f"""
    WITH sums AS (
        SELECT {keys}, count(*) AS row_count, count(*) FILTER (isfinite(x)) AS predicted_count,
               avg((x - actual) ^ 2) FILTER (isfinite(x)) AS error, var_pop(actual) AS variance,
               max(actual) - min(actual) AS width, row_count = predicted_count AND width > 0 AS defined
        FROM (SELECT *, name AS model FROM {predictions} WHERE isfinite(actual)) GROUP BY {keys})
    SELECT {keys}, row_count, predicted_count, CASE WHEN defined THEN 1 - error / variance END AS r2,
           CASE WHEN defined THEN sqrt(error) / width END AS nrmse
    FROM sums"""


def _rank_models(fold_scores: str, direction: str, models: list[str]) -> str:
    order_by = f"round(score, 9) {direction}, list_position({models}, model)"
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY {order_by}))::INT AS place,
           place <= 3 AS in_top_3, place <= 2 AS in_top_2
    FROM (SELECT run_id, model, avg(score) AS score FROM ({fold_scores}) GROUP BY ALL HAVING sum(failures) = 0)"""


CLASSIFICATION_METRICS = f"""
SELECT run_id, name AS model, sum(truths)::BIGINT AS row_count, sum(answers)::BIGINT AS predicted_count,
       CASE WHEN row_count = predicted_count THEN avg(hits / truths) END AS balanced_accuracy,
       CASE WHEN row_count = predicted_count THEN sum(truths * if(claims = 0, 0, hits / claims)) / row_count END
           AS precision_weighted,
       CASE WHEN row_count = predicted_count THEN sum(hits) / row_count END AS recall_weighted,
       CASE WHEN row_count = predicted_count THEN {WEIGHTED_F1} END AS f1_weighted
FROM {class_counts(CLASS_PREDICTIONS, "run_id, name")} GROUP BY run_id, name
"""

REGRESSION_METRICS = _regression_metrics(_REGRESSION_PREDICTIONS, "run_id, model")
REGRESSION_SCOREBOARD = _regression_metrics(
    f"({_REGRESSION_PREDICTIONS} UNION ALL SELECT * REPLACE (-1 AS fold) FROM {_REGRESSION_PREDICTIONS})",
    "run_id, model, fold",
)

_F1_BY_FOLD = f"""
    SELECT run_id, name AS model, {WEIGHTED_F1} AS score, sum(truths - answers) AS failures
    FROM {class_counts(CLASS_PREDICTIONS, "run_id, name, fold")} GROUP BY run_id, name, fold"""
_NRMSE_BY_FOLD = f"""
    SELECT run_id, model, nrmse AS score, row_count - predicted_count AS failures
    FROM ({_regression_metrics(_REGRESSION_PREDICTIONS, "run_id, model, fold")})"""
CLASSIFIER_RANKING = _rank_models(_F1_BY_FOLD, "DESC", CLASSIFIERS)
REGRESSOR_RANKING = _rank_models(_NRMSE_BY_FOLD, "ASC", REGRESSORS)
