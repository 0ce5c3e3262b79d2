"""Train a model for every uploaded dataset in a single job.

There are many datasets and their sizes are heavily skewed, so neither one Spark ML fit nor one task per
dataset would scale. Instead, all rows are aggregated into sums per dataset, fold and feature. These are
sufficient statistics for the models used here. Weights are stored as a table, so one join scores all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from tabsmith.cluster import materialize, run_concurrently
from tabsmith.functions.parsing import parse_number
from tabsmith.functions.sql import add_columns, aggregate, case_when, literal
from tabsmith.models.metrics import (
    METRICS,
    compute_classification_metrics,
    compute_regression_metrics,
)
from tabsmith.operators.outliers import STDDEV_FACTOR
from tabsmith.operators.splits import (
    LARGE_TABLE_FOLDS,
    SEED,
    SMALL_TABLE_FOLDS,
    SMALL_TABLE_ROWS,
)
from tabsmith.operators.target import CLASSIFICATION
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.ranking import with_row_number
from tabsmith.uploads.blocks import aggregate_by_line, predictions
from tabsmith.uploads.parsing import Uploads
from tabsmith.uploads.preparation import FilePreparations, prepare_files
from tabsmith.uploads.profiling import clean_rows
from tabsmith.uploads.tasks import detect_tasks
from tabsmith.uploads.weights import (
    INTERCEPT,
    NO_FOLD,
    fit_classifier_weights,
    fit_regressor_weights,
)

MIN_ROWS = 20

_ROW_KEYS = ["file_id", "line_no"]


@dataclass(frozen=True)
class UploadModels:
    """The best model for each dataset, with rejected datasets and their reasons in ``refused``.

    ``models`` has one row per ``dataset_no`` with its file, target, ``metric`` and mean held-out ``score``.
    ``weights`` holds the refit on all rows, by feature ``key`` and ``output`` (a class, or '' for regression).
    """

    models: DataFrame
    weights: DataFrame
    preparations: FilePreparations
    refused: DataFrame


def train_datasets(
    targets: DataFrame, uploads: Uploads, stop_words: Sequence[str] = ()
) -> UploadModels:
    """Cross-validate two models for each ``file_id`` and ``target_column``, and select the better one."""
    rows = materialize(uploads.rows(only=targets).select(*_ROW_KEYS, "cells"))
    tasks, cleaned_rows = run_concurrently(
        lambda: _build_training_tasks(targets, rows, uploads.layouts),
        lambda: clean_rows(rows),
    )
    datasets = tasks.filter("reason IS NULL")
    labels, (preparations, features) = run_concurrently(
        lambda: _assign_labels_and_folds(
            rows.join(cleaned_rows, _ROW_KEYS, "semi"), datasets
        ),
        lambda: prepare_files(cleaned_rows, stop_words),
    )
    examples = materialize(
        _build_examples(build_model_inputs(features, cleaned_rows, _ROW_KEYS), labels)
    )

    classifier_weights, regressor_weights = run_concurrently(
        lambda: materialize(
            fit_classifier_weights(examples.filter("class IS NOT NULL"))
        ),
        lambda: materialize(fit_regressor_weights(examples.filter("class IS NULL"))),
    )
    weights = classifier_weights.union(regressor_weights)
    best_models = Lookup.of(
        _select_best_models(examples, weights), ["dataset_no", "model"]
    )
    refit_weights = best_models.join(weights.filter(f"fold = {NO_FOLD}"), "semi")
    return UploadModels(
        datasets.join(best_models.table, "dataset_no").drop(
            "position", "task_type", "reason"
        ),
        refit_weights.select("dataset_no", "key", "output", "weight"),
        preparations,
        tasks.filter("reason IS NOT NULL").select("file_id", "target_column", "reason"),
    )


def build_model_inputs(
    features: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an ``input`` per feature plus an intercept per row, clipping numbers to three standard deviations."""
    clipped_value = f"IF(feature = 'number', least(greatest(value, -{STDDEV_FACTOR}), {STDDEV_FACTOR}), value)"
    keyed_features = features.filter("value IS NOT NULL").selectExpr(
        *keys,
        "position",
        "concat(position, ':', feature) AS key",
        f"{clipped_value} AS value",
    )
    inputs = keyed_features.union(
        rows.selectExpr(*keys, "-1", literal(INTERCEPT), "1.0D")
    )
    return inputs.selectExpr(*keys, "struct(position, key, value) AS input")


def compute_default_scores(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``score`` per group: weighted F1 for rows with a ``class``, R-squared for rows with an ``actual``."""
    classification_df = predictions_df.filter("class IS NOT NULL").selectExpr(
        *keys, "class AS actual", "output AS predicted"
    )
    regression_df = predictions_df.filter("actual IS NOT NULL").withColumnRenamed(
        "highest", "predicted"
    )
    f1_scores = compute_classification_metrics(classification_df, keys).selectExpr(
        *keys, "f1_weighted AS score"
    )
    return f1_scores.union(
        compute_regression_metrics(regression_df, keys).select(*keys, "r2")
    )


def label_columns(target_expr: str) -> list[str]:
    """Return SQL expressions for the target as a ``class`` or a numeric ``actual``, depending on ``metric``."""
    is_classification = f"metric = {literal(METRICS[CLASSIFICATION][0])}"
    return [
        f"IF({is_classification}, {target_expr}, NULL) AS class",
        f"IF({is_classification}, NULL, {parse_number(target_expr)}) AS actual",
    ]


def _build_training_tasks(
    targets: DataFrame, rows: DataFrame, layouts: Lookup
) -> DataFrame:
    """Return each dataset with its ``dataset_no``, ``metric`` and any rejection ``reason``."""
    default_metrics = {task: literal(metrics[0]) for task, metrics in METRICS.items()}
    tasks = detect_tasks(targets, rows, layouts)
    tasks = add_columns(tasks, {"metric": case_when("task_type", default_metrics)})
    rejection_reason = f"IF(metric IS NULL, task_type, IF(row_count < {MIN_ROWS}, 'too_few_rows', NULL))"
    validated = materialize(add_columns(tasks, {"reason": rejection_reason}))
    return with_row_number(validated, ["file_id", "target_column"], "dataset_no")


def _assign_labels_and_folds(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each row once per dataset that uses its file, with its label and stratified ``fold``."""
    folds_expr = f"IF(row_count <= {SMALL_TABLE_ROWS}, {SMALL_TABLE_FOLDS}, {LARGE_TABLE_FOLDS}) AS folds"
    dataset_metadata = datasets.selectExpr(
        "file_id", "dataset_no", "metric", "position AS target", folds_expr
    )
    labelled = (
        Lookup.of_stored(dataset_metadata, ["file_id"])
        .join(rows, "inner")
        .selectExpr(
            *_ROW_KEYS, "dataset_no", "target", "folds", *label_columns("cells[target]")
        )
    )
    valid_rows = labelled.filter("class IS NOT NULL OR actual IS NOT NULL")
    sort_keys = ["dataset_no", "class", xxhash64("line_no", lit(SEED)), "line_no"]
    numbered = with_row_number(valid_rows, sort_keys, "turn")
    return add_columns(numbered, {"fold": "CAST(turn % folds AS INT)"}).drop("turn")


def _build_examples(inputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Collect the ``inputs`` of each labelled row, excluding those derived from its target column."""
    label = "struct(dataset_no, target, folds, fold, class, actual) AS label"
    combined = inputs.unionByName(
        labels.selectExpr(*_ROW_KEYS, label), allowMissingColumns=True
    )
    lines = aggregate_by_line(
        combined,
        ["file_id"],
        inputs="collect_list(input)",
        labels="collect_list(label)",
    )
    labelled = lines.selectExpr("block", "line_no", "inputs", "inline(labels)")
    non_target_inputs = expr("filter(inputs, own -> own.position != target)")
    return labelled.withColumn("inputs", non_target_inputs).drop("target")


def _select_best_models(examples: DataFrame, weights: DataFrame) -> DataFrame:
    fit_keys = ["dataset_no", "model", "fold"]
    cv_weights = weights.filter(f"fold != {NO_FOLD}").withColumn(
        "fold", col("fold").cast("int")
    )
    predictions_df = materialize(
        predictions(examples, cv_weights, ["dataset_no", "fold"], ["class", "actual"])
    )
    # Keep unscored candidates: R-squared is undefined for a constant-target fold, and a single row cannot be held out.
    candidates = weights.selectExpr(
        "dataset_no", "model", str(NO_FOLD), "NULL"
    ).distinct()
    fold_scores = compute_default_scores(predictions_df, fit_keys).union(candidates)
    model_scores = aggregate(
        fold_scores, fit_keys[:2], score="least(coalesce(avg(score), 0.0D), 1.0D)"
    )
    best_models = aggregate(
        model_scores, ["dataset_no"], best="max(struct(score, model))"
    )
    return best_models.select("dataset_no", "best.*")
