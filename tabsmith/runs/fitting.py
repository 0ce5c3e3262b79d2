"""Shared cross-fitting helpers for per-run meta-models.

Each fold is predicted by a model fitted on the run's other folds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from tabsmith.cluster import get_task_slots
from tabsmith.stats.moments import Moments

PENALTY = 1.0


@dataclass(frozen=True)
class CrossFitResult:
    """Out-of-fold ``predictions``, and each run's meta-model ``refitted`` on all its rows."""

    predictions: DataFrame
    refitted: DataFrame

    @classmethod
    def of(cls, predictions: DataFrame, fits: DataFrame) -> CrossFitResult:
        """Build a result from ``fits``: one row per run and held-out ``fold`` (null for the refit)."""
        return cls(predictions, fits.where("fold IS NULL").drop("fold"))


def fit_per_run(
    stats_df: DataFrame, fit_fn: Callable[[pd.DataFrame], list[tuple]], schema: str
) -> DataFrame:
    """Apply ``fit_fn`` to each run's counts or moments and prepend ``run_id`` to its output records."""

    def fit_run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *record) for record in fit_fn(group)], dtype=object)

    repartitioned = stats_df.repartition(
        get_task_slots(stats_df.sparkSession), "run_id"
    )
    return repartitioned.groupBy("run_id").applyInPandas(
        fit_run, f"run_id bigint, {schema}"
    )


def fold_moments(rows: pd.DataFrame) -> dict[int, Moments]:
    """Convert aggregated rows to ``Moments`` objects keyed by ``fold``."""
    return {
        record["fold"]: Moments.from_record(record)
        for record in rows.to_dict("records")
    }
