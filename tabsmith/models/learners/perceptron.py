"""Multi-layer perceptrons."""

from __future__ import annotations

from random import Random
from typing import Any

from pyspark import ml
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from tabsmith.cluster import materialize
from tabsmith.models.descent import minimize
from tabsmith.models.examples import Examples
from tabsmith.models.fitted import Model, SparkModel
from tabsmith.models.learners.base import (
    Learner,
    Settings,
    estimate_cached_bytes,
    fit_estimator,
    fit_slot,
)
from tabsmith.models.network import cross_entropy

# Candidate hidden layer sizes for hyperparameter search.
ARCHITECTURES = ([32], [64], [32, 32], [32, 64], [64, 32], [64, 64], [64, 32, 64])
# Below this row count, Python task startup overhead outweighs the faster matrix multiplication.
_LEAST_BLOCK_FIT_ROWS = 100_000
# The weights are serialized with every task, so limit the size of the input layer.
_MAX_BLOCK_FIT_WIDTH = 1_000


class Perceptron(Learner):
    """A multi-layer perceptron with sigmoid activations, trained by L-BFGS with a full data pass per iteration."""

    least_rows_per_task = 1_000

    def defaults(self) -> dict[str, Any]:
        return {"hidden_layers": ARCHITECTURES[0], "iterations": 30}

    def draw(self, rng: Random) -> dict[str, Any]:
        return {"hidden_layers": rng.choice(ARCHITECTURES)}

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        estimator = MultilayerPerceptronClassifier(
            layers=[examples.width, *settings["hidden_layers"], examples.class_count],
            maxIter=settings["iterations"],
            tol=1e-5,
            seed=self.seed,
        )
        use_block_fit = (
            examples.size(held_out) >= _LEAST_BLOCK_FIT_ROWS
            and examples.width <= _MAX_BLOCK_FIT_WIDTH
        )
        fit_fn = _fit_in_blocks if use_block_fit else fit_estimator
        return SparkModel(
            fit_fn(
                estimator,
                self._rows(examples, held_out),
                estimate_cached_bytes(examples, held_out),
            )
        )


def _fit_in_blocks(
    estimator: MultilayerPerceptronClassifier, rows: DataFrame, cached: int
) -> ml.Model:
    """Fit the model using NumPy for the data passes. Matches ``estimator.fit`` up to floating-point error."""
    # With maxIter=0, fitting learns nothing from the row. It only initializes weights or wraps the given ones.
    init_estimator = estimator.copy().setMaxIter(0)
    single_row_df = materialize(rows.limit(1))
    weights = fit_estimator(init_estimator, single_row_df, cached=0).weights.toArray()
    with fit_slot(rows.sparkSession, cached), cross_entropy(
        rows, estimator.getLayers()
    ) as objective:
        weights = minimize(
            objective, weights, estimator.getMaxIter(), estimator.getTol()
        )
    return fit_estimator(
        init_estimator.setInitialWeights(Vectors.dense(weights)),
        single_row_df,
        cached=0,
    )
