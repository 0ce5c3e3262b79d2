"""Base class and shared utilities for learners."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from random import Random
from typing import Any, ClassVar

from pyspark import ml
from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import (
    MAX_CONCURRENT_ACTIONS,
    map_concurrently,
    is_single_machine,
    get_task_slots,
)
from tabsmith.functions.sql import add_columns, constant
from tabsmith.models.examples import FEATURES, Examples
from tabsmith.models.fitted import (
    ML_MARGIN,
    ML_PREDICTION,
    ML_PROBABILITY,
    ConstantModel,
    Model,
)
from tabsmith.operators.splits import SEED
from tabsmith.operators.target import LABEL

Settings = Mapping[str, Any]

WEIGHT = "_weight"

_ML_COLUMNS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "predictionCol": ML_PREDICTION,
    "probabilityCol": ML_PROBABILITY,
    "rawPredictionCol": ML_MARGIN,
}
# Session config key limiting concurrent Spark ML fits. Each fit caches its own copy of the data, so
# clusters run only a few large fits at once. Small fits are dominated by scheduling overhead.
PARALLEL_FITS_SETTING = "spark.tabsmith.parallelFits"
_CLUSTER_PARALLEL_FITS = 2
# A fit is considered small if it caches at most this many bytes per task slot.
_SMALL_FIT_BYTES_PER_SLOT = 24 * 2**20
_CACHED_ROW_OVERHEAD_BYTES = 200
_FIT_SEMAPHORES: dict[int, threading.Semaphore] = {}


@dataclass(frozen=True)
class Learner(ABC):
    """A training algorithm, identified in reports by its ``name``."""

    name: str
    seed: int = SEED

    uses_trees: ClassVar[bool] = False
    is_linear: ClassVar[bool] = False
    # Below this many rows per task, overhead dominates an iterative fit.
    least_rows_per_task: ClassVar[int] = 10_000

    @abstractmethod
    def defaults(self) -> dict[str, Any]:
        """Return the default hyperparameters, used when no search is run."""

    @abstractmethod
    def draw(self, rng: Random) -> dict[str, Any]:
        """Sample hyperparameter overrides from the search space."""

    def fit(
        self,
        examples: Examples,
        settings: Settings | None = None,
        held_out: int | None = None,
    ) -> Model:
        """Train on all folds except ``held_out``; ``settings`` override the defaults."""
        settings = self.defaults() | dict(settings or {})
        return try_fit_constant_model(examples, held_out) or self._fit(
            examples, settings, held_out
        )

    def fit_folds(
        self, examples: Examples, settings: Settings | None, folds: Sequence[int]
    ) -> list[Model]:
        """Train one model for each fold in ``folds``, with that fold held out."""
        return map_concurrently(
            lambda fold: self.fit(examples, settings, held_out=fold), folds
        )

    @abstractmethod
    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        """Train on data with at least one feature and, for classifiers, at least two classes."""

    def _rows(self, examples: Examples, held_out: int | None) -> DataFrame:
        return examples.training_rows(held_out, self.least_rows_per_task)

    def _balanced_rows(self, examples: Examples, held_out: int | None) -> DataFrame:
        class_weights = constant(examples.class_weights(held_out), "array<double>")
        weight_expr = f"{class_weights}[CAST({LABEL} AS INT)]"
        return add_columns(self._rows(examples, held_out), {WEIGHT: weight_expr})


def try_fit_constant_model(
    examples: Examples, held_out: int | None
) -> ConstantModel | None:
    """Return a constant model if the training data has no rows, no features or a single class, else ``None``."""
    num_rows = examples.size(held_out)
    if examples.class_count:
        class_sizes = examples.class_sizes(held_out)
        if not examples.width or num_rows in class_sizes:
            return ConstantModel(
                [
                    size / num_rows if num_rows else 1 / len(class_sizes)
                    for size in class_sizes
                ]
            )
    elif not examples.width or not num_rows:
        return ConstantModel(examples.label_mean(held_out))
    return None


def estimate_cached_bytes(examples: Examples, held_out: int | None) -> int:
    """Estimate the memory needed to cache one copy of the training data."""
    return examples.size(held_out) * (8 * examples.width + _CACHED_ROW_OVERHEAD_BYTES)


def fit_estimator(
    estimator: ml.Estimator, rows: DataFrame, cached: int | None = None
) -> ml.Model:
    """Fit a Spark ML estimator using this package's column names, blocking until a fit slot is free.

    ``cached`` is the estimated cache size in bytes. If omitted, the fit is treated as large.
    """
    for param_name, col_name in _ML_COLUMNS.items():
        if estimator.hasParam(param_name):
            estimator.set(estimator.getParam(param_name), col_name)
    with fit_slot(rows.sparkSession, cached):
        return estimator.fit(rows)


def fit_slot(spark: SparkSession, cached: int | None = None) -> AbstractContextManager:
    """Return the semaphore that limits concurrent fits. Hold it while the training data is cached."""
    max_fits = parallel_fits(spark, cached)
    return _FIT_SEMAPHORES.setdefault(max_fits, threading.Semaphore(max_fits))


def parallel_fits(spark: SparkSession, cached: int | None = None) -> int:
    is_small = (
        cached is not None
        and cached <= _SMALL_FIT_BYTES_PER_SLOT * get_task_slots(spark)
    )
    default = (
        MAX_CONCURRENT_ACTIONS
        if is_small or is_single_machine(spark)
        else _CLUSTER_PARALLEL_FITS
    )
    return max(int(spark.conf.get(PARALLEL_FITS_SETTING, str(default))), 1)


def sample_log_uniform(rng: Random, low: float, high: float) -> float:
    """Sample from a log-uniform distribution, rounded to four significant digits."""
    return float(f"{low * (high / low) ** rng.random():.4g}")
