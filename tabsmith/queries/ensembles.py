"""Jobs that evaluate, rank and stack models using their out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import map_concurrently, materialize, get_output_dir
from tabsmith.functions.sql import literal
from tabsmith.functions.values import finite_or_null
from tabsmith.functions.vectors import array_argmax
from tabsmith.models.examples import EXAMPLE_ID, FEATURES, with_features
from tabsmith.models.learners import LEARNERS, LOG_REG, RFC, Learner
from tabsmith.models.metrics import (
    compute_classification_metrics,
    compute_regression_metrics,
)
from tabsmith.models.stacking import fit_stacks
from tabsmith.models.validation import OUTPUT, out_of_fold
from tabsmith.operators.splits import FOLD
from tabsmith.operators.target import CLASSIFICATION, LABEL, REGRESSION
from tabsmith.queries.inputs import (
    ID,
    save_and_reload,
    score_claims,
    table,
    train_claims,
)
from tabsmith.queries.models import standard_claims
from tabsmith.runs import class_stacks, value_stacks
from tabsmith.runs.scores import unpivot_predictions, ranking, compute_fold_metrics
from tabsmith.sources.tables import write_table

CLASSIFIERS = [learner.name for learner in LEARNERS[CLASSIFICATION]]
REGRESSORS = [learner.name for learner in LEARNERS[REGRESSION]]
PROBABILITY_COLUMNS = {name: f"{name}_probs" for name in CLASSIFIERS}
STACKED_CLASSIFIERS = CLASSIFIERS[:3]
_BASE_LEARNERS = (LOG_REG, RFC)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per run and model, pooled across all folds."""
    predictions_df = unpivot_predictions(
        _load_fold_classes(spark, data_dir), CLASSIFIERS
    )
    return compute_classification_metrics(predictions_df, ["run_id", "model"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and nRMSE per regression run and model."""
    predictions_df = unpivot_predictions(_load_fold_values(spark, data_dir), REGRESSORS)
    return compute_regression_metrics(predictions_df, ["run_id", "model"]).drop("rmse")


def regression_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per run, model and fold; fold -1 holds the metrics pooled across folds."""
    return compute_fold_metrics(
        _load_fold_values(spark, data_dir), REGRESSORS, "r2"
    ).drop("rmse")


def rank_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each regression run's models by their mean nRMSE over the folds, lowest first."""
    return ranking(_load_fold_values(spark, data_dir), REGRESSORS, "nrmse")


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each classification run's models by their mean weighted F1 over the folds."""
    return ranking(_load_fold_classes(spark, data_dir), CLASSIFIERS, "f1_weighted")


def stack_standard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit a logistic meta-model per run on three models' predicted classes, and save the refitted model."""
    stack = class_stacks.stack_classes(
        _materialize_class_predictions(spark, data_dir, STACKED_CLASSIFIERS),
        ID,
        STACKED_CLASSIFIERS,
    )
    write_table(stack.refitted, get_output_dir(spark, "class-stacks"))
    return stack.predictions.drop("fold", "actual")


def stack_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit a ridge meta-model per run and class on three models' predicted probabilities."""
    columns = [PROBABILITY_COLUMNS[name] for name in STACKED_CLASSIFIERS]
    stack = class_stacks.stack_probabilities(
        _materialize_class_predictions(spark, data_dir, columns), ID, columns
    )
    write_table(stack.refitted, get_output_dir(spark, "probability-stacks"))
    return stack.predictions.drop("fold", "actual")


def choose_best_class_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classification run's top model with four stacked ensembles, and save the selected one."""
    predictions_df = _materialize_class_predictions(
        spark, data_dir, [*PROBABILITY_COLUMNS, *PROBABILITY_COLUMNS.values()]
    )
    candidates_df = materialize(
        class_stacks.compare_ensembles(
            predictions_df, ID, PROBABILITY_COLUMNS, "f1_weighted"
        )
    )
    write_table(
        candidates_df.filter("chosen").drop("chosen"),
        get_output_dir(spark, "chosen-classifiers"),
    )
    return candidates_df.drop("classes", "weights")


def choose_best_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regression run's top model with two stacked ensembles, and save the selected one."""
    candidates_df = materialize(
        value_stacks.compare_ensembles(_load_fold_values(spark, data_dir), REGRESSORS)
    )
    write_table(
        candidates_df.filter("chosen").drop("chosen"),
        get_output_dir(spark, "chosen-ensembles"),
    )
    return candidates_df.drop("weights")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both base models' out-of-fold outcome predictions for each training claim."""
    prepared, _ = standard_claims(train_claims(spark, data_dir), "outcome")
    examples = prepared.in_folds().examples()

    def predict(learner: Learner) -> DataFrame:
        return out_of_fold(learner, examples).selectExpr(
            f"{EXAMPLE_ID} AS {ID}",
            f"{literal(learner.name)} AS model",
            f"{FOLD} AS fold",
            f"CAST({LABEL} AS INT) AS actual",
            f"{array_argmax(OUTPUT)} AS predicted",
            f"{OUTPUT} AS probabilities",
        )

    predictions_df = reduce(DataFrame.union, map_concurrently(predict, _BASE_LEARNERS))
    return write_table(predictions_df, get_output_dir(spark, "out-of-fold"))


def stacked_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two base models and both types of stacked ensemble, save all four, and predict with each."""
    prepared, target = standard_claims(train_claims(spark, data_dir), "outcome")
    artifacts = [
        target,
        prepared.preparation,
        fit_stacks(_BASE_LEARNERS, prepared.in_folds(3).examples()),
    ]
    target, preparation, stacks = save_and_reload(
        spark, artifacts, get_output_dir(spark, "stacks")
    )

    claims_df = preparation.apply(score_claims(spark, data_dir, spread=True))
    scored_df = stacks.score(
        with_features(claims_df, list(preparation.features)).select(ID, FEATURES)
    )
    for name in stacks.names:
        scored_df = target.with_decoded(scored_df, array_argmax(name), f"{name}_class")
    return scored_df.selectExpr(
        ID, *(f"{name}_class AS {name}" for name in stacks.names)
    )


def _load_fold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "fold_classes").dropDuplicates([ID])


def _materialize_class_predictions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return materialize(
        _load_fold_classes(spark, data_dir).select(
            ID, *class_stacks.EXAMPLE_COLUMNS, *columns
        )
    )


def _load_fold_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        table(spark, data_dir, "fold_values")
        .filter(f"{finite_or_null('actual')} IS NOT NULL")
        .dropDuplicates([ID])
    )
