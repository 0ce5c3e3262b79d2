"""Tree ensemble models trained on binned features."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tabsmith.models.examples import FEATURES
from tabsmith.models.fitted import Model
from tabsmith.models.splitting import Tree
from tabsmith.stats.arrays import to_lists, to_matrix


@dataclass(frozen=True)
class _TreeEnsembleModel(Model):
    trees: Sequence[Tree]
    classifies: bool

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        def predict(features: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_matrix(features).T)
            predictions = self._outputs(
                sum(tree.outputs(columns) for tree in self.trees)
            )
            return (
                to_lists(predictions)
                if self.classifies
                else pa.array(predictions.ravel())
            )

        predict_udf = arrow_udf(
            predict, "array<double>" if self.classifies else "double"
        )
        return df.withColumn(output_col, predict_udf(vector_to_array(col(FEATURES))))

    def tree_count(self) -> int:
        return len(self.trees)

    @abstractmethod
    def _outputs(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Convert each row's summed leaf values to predictions."""


@dataclass(frozen=True)
class BinnedForestModel(_TreeEnsembleModel):
    """Averages the trees' values or class probabilities. Feature importances weight all trees equally."""

    def importances(self, num_features: int) -> list[float]:
        return _normalize(
            sum(_normalize(tree.decrease) for tree in self.trees)
        ).tolist()

    def _outputs(self, leaf_sums: np.ndarray) -> np.ndarray:
        return leaf_sums / len(self.trees)


@dataclass(frozen=True)
class BinnedBoostingModel(_TreeEnsembleModel):
    """Sums the trees' values. For classifiers, the sum is half the log-odds of the positive class."""

    def importances(self, num_features: int) -> list[float]:
        return _normalize(sum(tree.decrease for tree in self.trees)).tolist()

    def first_trees(self, num_trees: int) -> BinnedBoostingModel:
        return BinnedBoostingModel(self.trees[:num_trees], self.classifies)

    def _outputs(self, leaf_sums: np.ndarray) -> np.ndarray:
        return (
            np.exp(-np.logaddexp(0, leaf_sums * [2, -2]))
            if self.classifies
            else leaf_sums
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1.0)
