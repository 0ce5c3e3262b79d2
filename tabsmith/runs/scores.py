"""Metrics and rankings of each run's base models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, lit, row_number

from tabsmith.functions.sql import constant
from tabsmith.models.metrics import scores
from tabsmith.models.stacking import STACK_SIZES

# Round scores before comparing them so floating-point summation order does not affect the ranking.
SCORE_DECIMALS = 9
ALL_FOLDS = -1


def unpivot_predictions(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot to one row per example and ``model``, with its ``predicted`` value."""
    return predictions.unpivot(
        ["run_id", "fold", "actual"], list(models), "model", "predicted"
    )


def compute_fold_metrics(
    predictions: DataFrame, models: Sequence[str], metric: str
) -> DataFrame:
    """Compute all metrics for ``metric``'s task type per run, model and fold; fold -1 pools all folds."""
    exploded = unpivot_predictions(predictions, models).withColumn(
        "fold", explode(array("fold", lit(ALL_FOLDS)))
    )
    return scores(exploded, ["run_id", "model", "fold"], metric)


def ranking(predictions: DataFrame, models: Sequence[str], metric: str) -> DataFrame:
    """Rank each run's models by mean fold score and flag the top models for each stack size.

    Models that failed on any row are excluded. Ties are broken by the order of ``models``.
    """
    fold_scores = scores(
        unpivot_predictions(predictions, models), ["run_id", "model", "fold"], metric
    )
    mean_scores = fold_scores.groupBy("run_id", "model").agg(
        avg(metric).alias("score"),
        expr("bool_and(row_count = predicted_count) AS complete"),
    )
    rounded_score = F.round("score", SCORE_DECIMALS)
    rank_window = Window.partitionBy("run_id").orderBy(
        rounded_score.asc_nulls_last() if metric == "nrmse" else rounded_score.desc(),
        expr(f"array_position({constant(list(models), 'array<string>')}, model)"),
    )
    ranked = mean_scores.filter("complete").select(
        "run_id", "model", "score", row_number().over(rank_window).alias("place")
    )
    return ranked.withColumns(
        {f"in_top_{size}": col("place") <= size for size in STACK_SIZES}
    )
