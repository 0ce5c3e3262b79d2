"""Selection between the best single model and stacked ensembles for regression runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsmith.functions.values import finite_or_null
from tabsmith.models.linear import (
    cross_validate_ridge,
    evaluate_linear_fit,
    fit_ridge_weights,
)
from tabsmith.models.metrics import mean_score
from tabsmith.models.stacking import FINAL_SCORES, STACK_SIZES, STANDARD
from tabsmith.runs.fitting import PENALTY, fold_moments, fit_per_run
from tabsmith.runs.scores import SCORE_DECIMALS
from tabsmith.stats.moments import Moments, merged, moment_aggregates

_METHODS_SCHEMA = "method string, members array<string>, score double, weights array<double>, chosen boolean"


class _MethodResult(NamedTuple):
    name: str
    members: list[str]
    score: float
    weights: list[float]

    def rounded_score(self) -> float:
        return round(self.score, SCORE_DECIMALS)


def compare_ensembles(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compare each run's best model with its top-3 and top-2 ridge stacks by mean R-squared.

    The result has one row per run and ``method``, with its ``members``, ``score``, ``weights``
    refitted on all rows, and ``chosen`` flag. Rows with null or non-finite values are dropped. A run
    is included only if it still has at least two folds and ``actual`` varies within every fold.
    """
    columns = [*models, "actual"]
    valid_df = predictions.where(
        " AND ".join(f"{finite_or_null(name)} IS NOT NULL" for name in columns)
    )
    target_varies = expr("max(actual) > min(actual) AS varies")
    fold_stats = valid_df.groupBy("run_id", "fold").agg(
        target_varies, *moment_aggregates(columns)
    )
    return fit_per_run(
        fold_stats, partial(_compare_methods, list(models)), _METHODS_SCHEMA
    )


def _compare_methods(models: list[str], rows: pd.DataFrame) -> list[tuple]:
    if len(rows) < 2 or not rows["varies"].all():
        return []
    folds = fold_moments(rows)

    def select_moments(members: Sequence[str]) -> dict[int, Moments]:
        indices = [*map(models.index, members), len(models)]
        return {fold: moments.select(indices) for fold, moments in folds.items()}

    base_results = [
        _evaluate_single_model(name, select_moments([name])) for name in models
    ]
    base_results.sort(key=_MethodResult.rounded_score, reverse=True)
    ranked = [result.members[0] for result in base_results]
    methods = base_results[:1]
    if base_results[0].rounded_score() not in FINAL_SCORES:
        methods += [
            _evaluate_stack(ranked[:size], select_moments(ranked[:size]))
            for size in STACK_SIZES
        ]
    best_method = max(methods, key=_MethodResult.rounded_score)
    return [(*method, method is best_method) for method in methods]


def _evaluate_single_model(model: str, folds: Mapping[int, Moments]) -> _MethodResult:
    identity_weights = np.array([1.0, 0.0])
    score = mean_score(
        evaluate_linear_fit(moments, identity_weights).r2 for moments in folds.values()
    )
    return _MethodResult("best_model", [model], score, identity_weights.tolist())


def _evaluate_stack(members: list[str], folds: Mapping[int, Moments]) -> _MethodResult:
    score = mean_score(fit.r2 for fit in cross_validate_ridge(folds, PENALTY).values())
    weights = fit_ridge_weights(merged(folds), PENALTY)[0]
    return _MethodResult(f"{STANDARD}_{len(members)}", members, score, weights.tolist())
