"""Fitted models with a common interface, all serializable by :mod:`tabsmith.sources.state`."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import ml
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabsmith.cluster import temporary_work, new_work_dir
from tabsmith.functions.sql import add_columns, constant, number, total
from tabsmith.functions.vectors import softmax_probability
from tabsmith.models.examples import FEATURES, feature_vector
from tabsmith.sources.files import create_text_atomically

# Intermediate output columns of Spark ML models, dropped by ``score``.
ML_PREDICTION = "_ml_prediction"
ML_PROBABILITY = "_ml_probability"
ML_MARGIN = "_ml_margin"


class Model(ABC):
    """A fitted model. Scoring is a projection, so it also supports streaming DataFrames."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions from ``_features`` as ``output_col``: a scalar, or one value per class for classifiers."""

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's normalized impurity decrease, or zeros if the model has no splits."""
        return [0.0] * num_features

    def tree_count(self) -> int:
        """Return the maximum number of trees used for any output. A constant model counts as one tree."""
        return 1


@dataclass(frozen=True)
class ConstantModel(Model):
    """Predicts the label mean or class priors. Used when there are no features or only one class."""

    value: float | Sequence[float] | None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if isinstance(self.value, Sequence):
            return add_columns(df, {output_col: constant(self.value, "array<double>")})
        return add_columns(df, {output_col: number(self.value)})


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model whose ``weights`` hold one coefficient per feature, followed by the intercept."""

    weights: Sequence[float]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return add_columns(
            _with_feature_array(df), {output_col: _weighted_sum(self.weights)}
        ).drop("_values")


@dataclass(frozen=True)
class SoftmaxModel(Model):
    """Predicts class probabilities from one row of linear weights per class."""

    weights: Sequence[Sequence[float]]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        margins = f"array({', '.join(map(_weighted_sum, self.weights))})"
        probabilities = (
            f"transform(_margins, own -> {softmax_probability('own', '_margins')})"
        )
        df = add_columns(_with_feature_array(df), {"_margins": margins})
        return add_columns(df, {output_col: probabilities}).drop("_values", "_margins")


@dataclass(frozen=True)
class SparkModel(Model):
    """A Spark ML classifier or regressor."""

    model: ml.Model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.model.transform(df)
        is_classifier = ML_PROBABILITY in scored_df.columns
        prediction = (
            vector_to_array(col(ML_PROBABILITY))
            if is_classifier
            else col(ML_PREDICTION)
        )
        return scored_df.withColumn(output_col, prediction).drop(
            ML_PREDICTION, ML_PROBABILITY, ML_MARGIN
        )


@dataclass(frozen=True)
class TreeModel(SparkModel):
    """A Spark ML random forest."""

    def importances(self, num_features: int) -> list[float]:
        return self.model.featureImportances.toArray().tolist()

    def tree_count(self) -> int:
        return self.model.getNumTrees


@dataclass(frozen=True)
class BoostedModel(TreeModel):
    """A Spark ML gradient-boosted tree model."""

    def importances(self, num_features: int) -> list[float]:
        """Return feature importances with each split's gain scaled by its tree's weight.

        Spark's built-in importances ignore tree weights. The first tree has full weight while the
        rest are scaled by the learning rate, so they understate the strongest features.
        """
        spark = SparkSession.active()
        impurity_decrease = np.zeros(num_features)
        tree_weights = self.model.treeWeights
        with temporary_work(spark):
            self.model.save(model_dir := new_work_dir(spark, "trees"))
            # impurityStats[0] is the node's weighted row count.
            splits_df = (
                spark.read.parquet(f"{model_dir}/data")
                .filter("nodeData.leftChild >= 0")
                .selectExpr(
                    "treeID",
                    "nodeData.split.featureIndex",
                    "nodeData.gain * nodeData.impurityStats[0]",
                )
            )
            for tree_id, feature_index, gain in splits_df.collect():
                impurity_decrease[feature_index] += tree_weights[tree_id] * gain
        return (impurity_decrease / (impurity_decrease.sum() or 1.0)).tolist()

    def first_trees(self, num_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``num_trees`` trees by filtering its saved tables."""
        if num_trees >= self.tree_count():
            return self
        spark = SparkSession.active()
        with temporary_work(spark):
            model_dir = new_work_dir(spark, "trees")
            truncated_dir = new_work_dir(spark, "first-trees")
            self.model.save(model_dir)
            for table in ("data", "treesMetadata"):
                # The first column of both tables is the tree ID.
                table_df = spark.read.parquet(f"{model_dir}/{table}")
                table_df.filter(table_df[0] < num_trees).write.parquet(
                    f"{truncated_dir}/{table}"
                )
            metadata = json.loads(
                spark.read.text(f"{model_dir}/metadata").first().value
            )
            create_text_atomically(
                spark,
                f"{truncated_dir}/metadata/part-00000",
                json.dumps(metadata | {"numTrees": num_trees}),
            )
            return BoostedModel(type(self.model).load(truncated_dir))


@dataclass(frozen=True)
class RescaledModel(Model):
    """Wraps a regressor trained on labels divided by ``scale`` and rescales its predictions."""

    model: Model
    scale: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.model.score(df, output_col).withColumn(
            output_col, col(output_col) * self.scale
        )

    def importances(self, num_features: int) -> list[float]:
        return self.model.importances(num_features)

    def tree_count(self) -> int:
        return self.model.tree_count()


@dataclass(frozen=True)
class OneVsRestModel(Model):
    """One binary classifier per class. Unlike Spark ML's ``OneVsRest``, it outputs probabilities."""

    models: Sequence[Model]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        score_cols = [f"_part_{class_index}" for class_index in range(len(self.models))]
        for model, score_col in zip(self.models, score_cols):
            df = model.score(df, score_col)
        # The lower bound avoids division by zero when every positive-class probability is zero.
        probabilities = [
            f"greatest({score_col}[1], 1e-300D)" for score_col in score_cols
        ]
        normalized = f"array({', '.join(f'{probability} / _sum' for probability in probabilities)})"
        df = add_columns(df, {"_sum": total(probabilities)})
        return add_columns(df, {output_col: normalized}).drop(*score_cols, "_sum")

    def importances(self, num_features: int) -> list[float]:
        summed = np.sum(
            [model.importances(num_features) for model in self.models], axis=0
        )
        return (summed / (summed.sum() or 1.0)).tolist()

    def tree_count(self) -> int:
        return max(model.tree_count() for model in self.models)


@dataclass(frozen=True)
class PerClassModel(Model):
    """One regressor per class, each using only the ensemble members' scores for that class."""

    models: Sequence[Model]
    members: int

    @staticmethod
    def features_of(
        scores_col: str, class_index: int, num_classes: int, num_members: int
    ) -> Column:
        """Build one class's ``_features`` from a flat array of every member's scores for all classes."""
        class_scores = ", ".join(
            f"{scores_col}[{member * num_classes + class_index}]"
            for member in range(num_members)
        )
        return feature_vector(expr(f"array({class_scores})"), num_members)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        score_cols = [f"_part_{class_index}" for class_index in range(len(self.models))]
        df = _with_feature_array(df).withColumnsRenamed(
            {"_values": "_all", FEATURES: "_given"}
        )
        for class_index, (model, score_col) in enumerate(zip(self.models, score_cols)):
            class_features = self.features_of(
                "_all", class_index, len(self.models), self.members
            )
            df = model.score(df.select("*", class_features), score_col).drop(FEATURES)
        scored_df = add_columns(df, {output_col: f"array({', '.join(score_cols)})"})
        return scored_df.drop("_all", *score_cols).withColumnRenamed("_given", FEATURES)


def _with_feature_array(df: DataFrame) -> DataFrame:
    return df.withColumn("_values", vector_to_array(col(FEATURES)))


def _weighted_sum(weights: Sequence[float]) -> str:
    *coefficients, intercept = map(number, weights)
    return total(
        [
            *(
                f"{coefficient} * _values[{i}]"
                for i, coefficient in enumerate(coefficients)
            ),
            intercept,
        ]
    )
