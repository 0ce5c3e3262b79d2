"""Ridge and logistic regression, used as base models and as stacking meta-learners."""

from __future__ import annotations

from random import Random
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression

from tabsmith.models.examples import Examples
from tabsmith.models.fitted import (
    LinearModel,
    Model,
    PerClassModel,
    SoftmaxModel,
    SparkModel,
)
from tabsmith.models.learners.base import (
    WEIGHT,
    Learner,
    Settings,
    estimate_cached_bytes,
    fit_estimator,
    sample_log_uniform,
)
from tabsmith.models.linear import fit_ridge_weights
from tabsmith.models.softmax import fit_on_counts
from tabsmith.operators.splits import FOLD
from tabsmith.operators.target import LABEL
from tabsmith.stats.moments import merged

_MAX_MOMENT_WIDTH = 512
_MAX_CODE_CELLS = 20_000
_ABSENT_CLASS_MARGIN = -1e6


class Ridge(Learner):
    """Ridge regression: minimizes squared error plus ``penalty`` times the squared L2 norm of the weights."""

    is_linear = True

    def defaults(self) -> dict[str, Any]:
        return {"penalty": 1.0}

    def draw(self, rng: Random) -> dict[str, Any]:
        return {"penalty": sample_log_uniform(rng, 0.0005, 5000)}

    @staticmethod
    def uses_moments(examples: Examples) -> bool:
        """Return whether to solve from moments (one scan, quadratic in features) or iterate to the same optimum."""
        return examples.width <= _MAX_MOMENT_WIDTH

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        if self.uses_moments(examples):
            moments = merged(examples.fold_moments(), without=held_out)
            return LinearModel(
                fit_ridge_weights(moments, settings["penalty"])[0].tolist()
            )
        # Spark ML regularizes the mean loss and divides the penalty by the label standard deviation.
        reg_param = (
            settings["penalty"]
            * examples.label_deviation(held_out)
            / examples.size(held_out)
        )
        estimator = LinearRegression(
            regParam=reg_param, standardization=False, solver="l-bfgs", tol=1e-9
        )
        train_df = self._rows(examples, held_out)
        return SparkModel(
            fit_estimator(
                estimator, train_df, estimate_cached_bytes(examples, held_out)
            )
        )


class RidgePerClass(Ridge):
    """Fits one ridge model per class on the base models' probabilities for that class."""

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        moments = merged(examples.fold_moments(), without=held_out)
        num_features = examples.width
        num_classes = examples.class_count
        models = []
        for class_index in range(num_classes):
            class_moments = moments.select(
                [
                    *range(class_index, num_features, num_classes),
                    num_features + class_index,
                ]
            )
            models.append(
                LinearModel(
                    fit_ridge_weights(class_moments, settings["penalty"])[0].tolist()
                )
            )
        return PerClassModel(models, members=num_features // num_classes)


class Logistic(Learner):
    """Logistic regression: minimizes class-balanced log loss plus ``||w||^2 / (2 * inverse_penalty)``."""

    is_linear = True

    def defaults(self) -> dict[str, Any]:
        return {"inverse_penalty": 1.0}

    def draw(self, rng: Random) -> dict[str, Any]:
        return {"inverse_penalty": sample_log_uniform(rng, 1e-6, 10)}

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        estimator = LogisticRegression(
            # Spark ML regularizes the mean loss, not the sum.
            regParam=1 / (settings["inverse_penalty"] * examples.size(held_out)),
            standardization=False,
            tol=settings.get("tolerance", 1e-4),
            maxIter=settings.get("iterations", 100),
            weightCol=WEIGHT,
        )
        train_df = self._balanced_rows(examples, held_out)
        return SparkModel(
            fit_estimator(
                estimator, train_df, estimate_cached_bytes(examples, held_out)
            )
        )


class LogisticOnCodes(Logistic):
    """Logistic regression for features that are class indices.

    With few classes there are few distinct rows, so their counts are computed once and reused for all folds and settings.
    """

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        if examples.class_count ** (examples.width + 1) > _MAX_CODE_CELLS:
            return super()._fit(examples, settings, held_out)
        cell_counts = examples.cell_counts()
        cell_counts = cell_counts[cell_counts[FOLD] != held_out]
        classes, fitted_weights = fit_on_counts(
            np.stack(cell_counts["point"].tolist()),
            cell_counts[LABEL].to_numpy(int),
            cell_counts["count"].to_numpy(),
            settings["inverse_penalty"],
        )
        weights = np.zeros((examples.class_count, examples.width + 1))
        weights[:, -1] = _ABSENT_CLASS_MARGIN
        weights[classes] = fitted_weights
        return SoftmaxModel(weights.tolist())
