"""Random forests and gradient-boosted trees."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, chain
from random import Random
from typing import Any

from pyspark import ml
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabsmith.cluster import map_concurrently, get_task_slots
from tabsmith.models.bins import TrainingSet, compute_bin_edges, binned, min_task_count
from tabsmith.models.boosting import (
    Booster,
    ClassCode,
    FitKey,
    choose_boosting_task_count,
)
from tabsmith.models.examples import EXAMPLE_ID, FEATURES, Examples
from tabsmith.models.fitted import (
    BoostedModel,
    Model,
    OneVsRestModel,
    PerClassModel,
    RescaledModel,
    TreeModel,
)
from tabsmith.models.forest import train_forest
from tabsmith.models.grown import BinnedBoostingModel, BinnedForestModel
from tabsmith.models.learners.base import (
    WEIGHT,
    Learner,
    Settings,
    estimate_cached_bytes,
    try_fit_constant_model,
    fit_estimator,
    fit_slot,
    sample_log_uniform,
    parallel_fits,
)
from tabsmith.models.splitting import TreeParams
from tabsmith.operators.target import LABEL

FOREST_TREES = 100
SEARCHED_FOREST_TREES = range(64, 129, 4)
# Each level costs one pass over the data and doubles the model size.
FOREST_DEPTH = 8
SEARCHED_FOREST_DEPTHS = (5, 12)
BOOSTING_DEPTH = 3
BOOSTING_TREES = 128
# Spark ML rejects learning rates above 1.
LEARNING_RATES = (0.0001, 1)
# Stop boosting after this many consecutive trees fail to improve the validation loss.
PATIENCE = 20
# For each row and tree, a forest caches the bootstrap sample count and the node ID for up to three levels.
_NODE_CACHE_BYTES_PER_TREE = 16
# Memory budget per task slot for node ID caching, shared by all concurrent forest fits.
_REMEMBERED_BYTES_PER_SLOT = 320 * 2**20
# Minimum row count for training on binned blocks, where faster passes outweigh Python task startup overhead.
_LEAST_BINNED_ROWS = 100_000
# Blocks and tree levels are stored densely, which is inefficient for wide sparse vectors or trees with many outputs.
_MAX_BINNED_WIDTH = 1_000
_MAX_BINNED_OUTPUTS = 2**15
# Several forest tasks read the same shard, so it is cached as multiple partitions spread across executors.
_PARTS_PER_SHARD = 4
# Each class trained in a shared boosting pass caches one margin per row.
_CLASSES_PER_PASS = 8
# Memory budget per task slot for the blocks and margins of folds that share boosting passes.
_SHARED_BYTES_PER_SLOT = 80 * 2**20
_FEATURE_SUBSET_STRATEGIES = {"all": float, "sqrt": math.sqrt, "log2": math.log2}


class _TreeLearner(Learner):
    uses_trees = True

    def draw(self, rng: Random) -> dict[str, Any]:
        return {
            "row_share": rng.randint(1, 10) / 10,
            "min_leaf_rows": rng.randint(1, 20),
            "features_per_split": rng.choice(["sqrt", "log2", "all"]),
        }

    def _shape(self, settings: Settings) -> dict[str, Any]:
        return {
            "maxDepth": settings["depth"],
            "subsamplingRate": settings["row_share"],
            "minInstancesPerNode": settings["min_leaf_rows"],
            "featureSubsetStrategy": settings["features_per_split"],
            "seed": self.seed,
        }

    def _growth(
        self,
        rows: DataFrame,
        size: int,
        settings: Settings,
        class_weights: Sequence[float] = (),
    ) -> TreeParams:
        edges = compute_bin_edges(rows, size, self.seed, class_weights)
        max_features = max(
            math.ceil(
                _FEATURE_SUBSET_STRATEGIES[settings["features_per_split"]](len(edges))
            ),
            1,
        )
        return TreeParams(
            edges,
            settings["depth"],
            max_features,
            settings["row_share"],
            settings["min_leaf_rows"],
            self.seed,
            class_weights,
        )


class Forest(_TreeLearner):
    """Random forest learner. Uses balanced class weights for classification."""

    least_rows_per_task = 8_000

    def defaults(self) -> dict[str, Any]:
        return {
            "trees": FOREST_TREES,
            "depth": FOREST_DEPTH,
            "row_share": 1.0,
            "min_leaf_rows": 1,
            "features_per_split": "sqrt",
        }

    def draw(self, rng: Random) -> dict[str, Any]:
        num_trees = rng.choice(SEARCHED_FOREST_TREES)
        depth = rng.randint(*SEARCHED_FOREST_DEPTHS)
        return {"trees": num_trees, "depth": depth} | super().draw(rng)

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        if _supports_binned_training(
            examples, held_out, settings, examples.class_count or 1
        ):
            return self._fit_binned(examples, settings, held_out)
        cache_node_ids = _can_cache_node_ids(examples, held_out, settings["trees"])
        # The trees are shallow enough that the node ID lineage does not need checkpointing.
        params = self._shape(settings) | {
            "cacheNodeIds": cache_node_ids,
            "checkpointInterval": -1,
        }
        if examples.class_count:
            forest = RandomForestClassifier(
                numTrees=settings["trees"], weightCol=WEIGHT, **params
            )
            return TreeModel(
                fit_estimator(forest, self._balanced_rows(examples, held_out))
            )
        forest = RandomForestRegressor(numTrees=settings["trees"], **params)
        return TreeModel(fit_estimator(forest, self._rows(examples, held_out)))

    def _fit_binned(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        df = self._rows(examples, held_out)
        num_rows = examples.size(held_out)
        num_classes = examples.class_count
        spark = df.sparkSession
        cached_bytes = num_rows * (examples.width + 8)
        with fit_slot(spark, cached_bytes):
            params = self._growth(
                df,
                num_rows,
                settings,
                examples.class_weights(held_out) if num_classes else (),
            )
            with binned(
                [TrainingSet(df, params.edges)],
                num_classes,
                _PARTS_PER_SHARD * min_task_count(cached_bytes),
            ) as blocks:
                return BinnedForestModel(
                    train_forest(
                        spark, blocks, cached_bytes, params, settings["trees"]
                    ),
                    bool(num_classes),
                )


class ForestPerClass(Forest):
    """Stacking learner that fits one forest per class on the base models' probabilities for that class."""

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        num_classes = examples.class_count
        num_models = examples.width // num_classes
        array_df = examples.rows.withColumn(
            "_all", vector_to_array(col(FEATURES))
        ).drop(FEATURES)

        def fit_class_model(code: int) -> Model:
            class_df = array_df.select(
                "*", PerClassModel.features_of("_all", code, num_classes, num_models)
            )
            class_examples = replace(
                examples,
                source=_binarize_labels(class_df, code),
                width=num_models,
                class_count=0,
            )
            return Forest._fit(self, class_examples, settings, held_out)

        return PerClassModel(
            map_concurrently(fit_class_model, range(num_classes)), num_models
        )


class _BoostingLearner(_TreeLearner):
    """Base gradient boosting learner. With ``early_stopping``, a 10% validation split selects the tree count."""

    least_rows_per_task = 20_000

    def defaults(self) -> dict[str, Any]:
        return {
            "trees": BOOSTING_TREES,
            "depth": BOOSTING_DEPTH,
            "learning_rate": 0.1,
            "early_stopping": True,
            "row_share": 1.0,
            "min_leaf_rows": 1,
            "features_per_split": "sqrt",
        }

    def draw(self, rng: Random) -> dict[str, Any]:
        return {
            "learning_rate": sample_log_uniform(rng, *LEARNING_RATES)
        } | super().draw(rng)

    def fit_folds(
        self, examples: Examples, settings: Settings | None, folds: Sequence[int]
    ) -> list[Model]:
        """Fit one model per fold. Large folds share boosting passes, as job startup costs more than aggregation."""
        settings = self.defaults() | dict(settings or {})
        if any(
            try_fit_constant_model(examples, fold)
            or not self._boosts_bins(examples, settings, fold)
            for fold in folds
        ):
            return super().fit_folds(examples, settings, folds)
        memory_budget = _SHARED_BYTES_PER_SLOT * get_task_slots(
            examples.source.sparkSession
        )
        batch_size = max(
            memory_budget // max(self._block_bytes(examples, fold) for fold in folds), 1
        )
        return list(
            chain(
                *map_concurrently(
                    partial(self._boost_binned, examples, settings),
                    batched(folds, batch_size),
                )
            )
        )

    @abstractmethod
    def _codes(self, examples: Examples) -> Sequence[ClassCode]:
        """Return the class codes that each need their own tree ensemble."""

    @abstractmethod
    def _combined(
        self, models: Sequence[Model], examples: Examples, held_out: int | None
    ) -> Model:
        """Combine the tree ensembles, one per class code, into a single model."""

    def _aside(self, rows: DataFrame, settings: Settings) -> str | None:
        """Return the SQL predicate for validation rows, or None if early stopping is off or either split is empty."""
        predicate = f"pmod(xxhash64({self.seed}, {EXAMPLE_ID}), 10) = 0"
        if (
            not settings["early_stopping"]
            or rows.filter(predicate).isEmpty()
            or rows.filter(f"NOT {predicate}").isEmpty()
        ):
            return None
        return predicate

    def _boost(
        self, booster: ml.Estimator, rows: DataFrame, settings: Settings, cached: int
    ) -> Model:
        learning_rate = settings["learning_rate"]
        booster.setParams(
            maxIter=settings["trees"], stepSize=learning_rate, **self._shape(settings)
        )
        if not (validation_filter := self._aside(rows, settings)):
            return BoostedModel(fit_estimator(booster, rows, cached))
        validation_df = rows.filter(validation_filter)
        train_df = rows.filter(f"NOT {validation_filter}")

        # Spark's built-in early stopping has no patience setting, so train all trees and then truncate the ensemble.
        model = fit_estimator(booster, train_df, cached)
        loss_args = [settings["loss"]] if "loss" in settings else []
        losses = model.evaluateEachIteration(validation_df, *loss_args)
        return BoostedModel(model).first_trees(best_tree_count(losses))

    def _boosts_bins(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> bool:
        # All feature histograms for a level are aggregated in one process, so more features allow less depth.
        return (
            _supports_binned_training(examples, held_out, settings, examples.width)
            and 0 < settings["learning_rate"] <= 1
        )

    def _block_bytes(self, examples: Examples, held_out: int | None) -> int:
        return examples.size(held_out) * (
            examples.width + 8 + 8 * min(len(self._codes(examples)), _CLASSES_PER_PASS)
        )

    def _part(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> tuple[TrainingSet, TreeParams]:
        df = self._rows(examples, held_out)
        num_rows = examples.size(held_out)
        validation_filter = self._aside(df, settings)
        train_split = (
            (df.filter(f"NOT {validation_filter}"), num_rows - num_rows // 10)
            if validation_filter
            else (df, num_rows)
        )
        params = self._growth(*train_split, settings)
        return TrainingSet(df, params.edges, validation_filter), params

    def _boost_binned(
        self, examples: Examples, settings: Settings, held_out: Sequence[int | None]
    ) -> list[Model]:
        """Fit one model per held-out fold in shared passes, with early stopping per fold and class code."""
        spark = examples.source.sparkSession
        num_classes = examples.class_count
        codes = self._codes(examples)
        training_sets, fold_params = zip(
            *map_concurrently(partial(self._part, examples, settings), held_out)
        )
        loss = "logistic" if num_classes else settings["loss"]
        booster = Booster(
            fold_params, loss, settings["learning_rate"], settings["trees"]
        )
        cached_bytes = sum(self._block_bytes(examples, fold) for fold in held_out)
        values_per_pass = (
            sum(map(examples.size, held_out))
            * min(len(codes), _CLASSES_PER_PASS)
            * fold_params[0].tried
        )
        num_tasks = choose_boosting_task_count(
            values_per_pass, cached_bytes, get_task_slots(spark)
        )

        def count_trees_to_keep(fit_key: FitKey, losses: Sequence[float]) -> int:
            return (
                best_tree_count(losses)
                if training_sets[fit_key[0]].aside
                else len(losses)
            )

        def should_stop(fit_key: FitKey, losses: Sequence[float]) -> bool:
            return len(losses) - count_trees_to_keep(fit_key, losses) >= PATIENCE

        # Three copies of the blocks are cached while the margins are being updated.
        with fit_slot(spark, 3 * cached_bytes), binned(
            training_sets, num_classes, num_tasks
        ) as blocks:
            models = {
                fit_key: BinnedBoostingModel(
                    trees[: count_trees_to_keep(fit_key, losses)], bool(num_classes)
                )
                for code_batch in batched(codes, _CLASSES_PER_PASS)
                for fit_key, (trees, losses) in booster.fit(
                    blocks, code_batch, should_stop
                ).items()
            }
        return [
            self._combined([models[i, code] for code in codes], examples, fold)
            for i, fold in enumerate(held_out)
        ]


class BoostedRegressor(_BoostingLearner):
    """Gradient-boosted regression trees with a squared or an absolute ``loss``."""

    def defaults(self) -> dict[str, Any]:
        return super().defaults() | {"loss": "squared"}

    def draw(self, rng: Random) -> dict[str, Any]:
        return super().draw(rng) | {"loss": rng.choice(["squared", "absolute"])}

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        if self._boosts_bins(examples, settings, held_out):
            return self._boost_binned(examples, settings, [held_out])[0]
        df = self._rows(examples, held_out)
        cached_bytes = estimate_cached_bytes(examples, held_out)
        model = self._boost(
            GBTRegressor(lossType=settings["loss"]), df, settings, cached_bytes
        )
        return self._combined([model], examples, held_out)

    def _rows(self, examples: Examples, held_out: int | None) -> DataFrame:
        return (
            super()
            ._rows(examples, held_out)
            .withColumn(LABEL, col(LABEL) / self._scale(examples, held_out))
        )

    def _boosts_bins(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> bool:
        return settings["loss"] in ("squared", "absolute") and super()._boosts_bins(
            examples, settings, held_out
        )

    def _codes(self, examples: Examples) -> Sequence[ClassCode]:
        return [None]

    def _combined(
        self, models: Sequence[Model], examples: Examples, held_out: int | None
    ) -> Model:
        return RescaledModel(models[0], self._scale(examples, held_out))

    @staticmethod
    def _scale(examples: Examples, held_out: int | None) -> float:
        # With absolute loss, each tree changes a prediction by at most the learning rate, which is a
        # reasonable step size only for labels with unit standard deviation.
        return examples.label_deviation(held_out) or 1.0


class BoostedClassifier(_BoostingLearner):
    """Gradient-boosted classifier. Spark ML's is binary only, so multiclass fits one-vs-rest models concurrently."""

    def _fit(
        self, examples: Examples, settings: Settings, held_out: int | None
    ) -> Model:
        if self._boosts_bins(examples, settings, held_out):
            return self._boost_binned(examples, settings, [held_out])[0]
        df = self._rows(examples, held_out)
        cached_bytes = estimate_cached_bytes(examples, held_out)
        if examples.class_count == 2:
            return self._boost(GBTClassifier(), df, settings, cached_bytes)

        def fit_one_vs_rest(code: int) -> Model:
            return self._boost(
                GBTClassifier(), _binarize_labels(df, code), settings, cached_bytes
            )

        return OneVsRestModel(
            map_concurrently(fit_one_vs_rest, range(examples.class_count))
        )

    def _codes(self, examples: Examples) -> Sequence[ClassCode]:
        return [1] if examples.class_count == 2 else range(examples.class_count)

    def _combined(
        self, models: Sequence[Model], examples: Examples, held_out: int | None
    ) -> Model:
        return models[0] if examples.class_count == 2 else OneVsRestModel(models)


def best_tree_count(losses: Sequence[float]) -> int:
    """Return the tree count with the lowest loss, stopping after ``PATIENCE`` iterations without improvement."""
    best_iteration = 0
    for iteration, loss in enumerate(losses):
        if iteration - best_iteration > PATIENCE:
            break
        if loss < losses[best_iteration]:
            best_iteration = iteration
    return best_iteration + 1


def _supports_binned_training(
    examples: Examples, held_out: int | None, settings: Settings, num_outputs: int
) -> bool:
    """Return whether to train on binned blocks. Other fits fall back to Spark ML, which rejects invalid settings."""
    return (
        examples.size(held_out) >= _LEAST_BINNED_ROWS
        and examples.width <= _MAX_BINNED_WIDTH
        and 2 ** settings["depth"] * num_outputs <= _MAX_BINNED_OUTPUTS
        and settings["features_per_split"] in _FEATURE_SUBSET_STRATEGIES
        and min(settings["trees"], settings["depth"], settings["min_leaf_rows"]) >= 1
        and 0 < settings["row_share"] <= 1
    )


def _can_cache_node_ids(examples: Examples, held_out: int | None, trees: int) -> bool:
    """Return whether the node ID cache fits in memory. It avoids traversing every tree from the root at each level."""
    spark = examples.source.sparkSession
    required_bytes = (
        estimate_cached_bytes(examples, held_out)
        + examples.size(held_out) * trees * _NODE_CACHE_BYTES_PER_TREE
    )
    return required_bytes * parallel_fits(
        spark
    ) <= _REMEMBERED_BYTES_PER_SLOT * get_task_slots(spark)


def _binarize_labels(rows: DataFrame, code: int) -> DataFrame:
    """Set the label to 1 for class ``code`` and 0 for all other classes."""
    return rows.withColumn(LABEL, (col(LABEL) == code).cast("double"))
