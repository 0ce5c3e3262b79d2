"""Batch scoring of all requests in a single job.

Predictions are computed once per distinct (file, model) pair. Each request still gets its own copy of
the output rows, partitioned by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabsmith.cluster import materialize, get_shuffle_partitions, run_concurrently
from tabsmith.functions.sql import add_columns, aggregate, literal
from tabsmith.sources.tables import publish_table
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.ranking import with_row_number
from tabsmith.uploads.blocks import aggregate_by_line, predictions
from tabsmith.uploads.parsing import Uploads
from tabsmith.uploads.requests import with_column_verdicts
from tabsmith.uploads.training import (
    UploadModels,
    compute_default_scores,
    label_columns,
    build_model_inputs,
)
from tabsmith.uploads.weights import INTERCEPT

_MODEL_KEYS = ["train_file_id", "target_column"]
_PAIR_KEYS = ["file_id", *_MODEL_KEYS]
_FILE_KEYS = ["pair_no", "dataset_no"]
_ROW_KEYS = [*_FILE_KEYS, "line_no"]
_BLOCK_LINES = 20_000


def get_required_models(runs: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``target_column`` of every model used by the scoring runs."""
    scored = runs.filter("status = 'scored'")
    return scored.selectExpr("train_file_id AS file_id", "target_column").distinct()


def predict_runs(
    runs: DataFrame, trained: UploadModels, uploads: Uploads, root: str
) -> DataFrame:
    """Generate predictions for each scoring run's file using its saved model.

    Writes the rows and predictions to a new version of the table under ``root``. Returns the runs with
    ``row_count``, ``metric`` and ``score``. The score excludes only rows with a missing target or a class
    unseen in training. ``status`` is updated to report datasets rejected during training ('no_model')
    and column mismatches.
    """
    pairs = _build_file_model_pairs(runs, trained.models, uploads.layouts)
    valid_pairs = pairs.filter("refusal IS NULL")
    predictions_df = materialize(
        _predict(uploads.rows(only=valid_pairs), valid_pairs, trained)
    )
    pair_outcomes = pairs.select(*_PAIR_KEYS, "refusal", "pair_no", "metric")
    run_outcomes = materialize(Lookup.of_stored(pair_outcomes, _PAIR_KEYS).join(runs))

    def write_predictions() -> None:
        rows = predictions_df.select(
            "pair_no", "line_no", "column_names", "cells", "prediction"
        )
        replicated = _replicate_rows(
            rows, run_outcomes.select("pair_no", "request_id"), "pair_no", "request_id"
        )
        publish_table(replicated.drop("pair_no"), root, partition_by=["request_id"])

    scores, _ = run_concurrently(
        lambda: Lookup.of(_evaluate_predictions(predictions_df, trained), ["pair_no"]),
        write_predictions,
    )
    return scores.join(run_outcomes).selectExpr(
        "request_id",
        "dataset",
        "target_column",
        "coalesce(refusal, status) AS status",
        "run_no",
        "coalesce(row_count, 0) AS row_count",
        "metric",
        "score",
    )


def _build_file_model_pairs(
    runs: DataFrame, models: DataFrame, layouts: Lookup
) -> DataFrame:
    """Return the distinct (file, model) pairs with both headers and any rejection reason in ``refusal``."""
    pairs = runs.filter("status = 'scored'").select(*_PAIR_KEYS).distinct()
    saved_models = models.selectExpr(
        "file_id AS train_file_id", "target_column", "dataset_no", "metric"
    )
    pairs = Lookup.of_stored(saved_models, _MODEL_KEYS).join(
        with_column_verdicts(pairs, layouts)
    )
    rejection_reason = "IF(dataset_no IS NULL, 'no_model', nullif(verdict, 'match'))"
    return with_row_number(
        add_columns(pairs, {"refusal": rejection_reason}), _PAIR_KEYS, "pair_no"
    )


def _predict(
    rows: DataFrame, valid_pairs: DataFrame, trained: UploadModels
) -> DataFrame:
    """Return each row once per (file, model) pair, with its label and its ``prediction`` as a string."""
    pair_metadata = valid_pairs.select(
        "pair_no", "dataset_no", "metric", "train_names", *_MODEL_KEYS
    )
    replicated = _replicate_rows(
        materialize(rows),
        valid_pairs.select("file_id", "pair_no"),
        "file_id",
        "pair_no",
    )
    rows = materialize(
        Lookup.of_stored(pair_metadata, ["pair_no"]).join(replicated, "inner")
    )

    def get_cell_expr(name_expr: str) -> str:
        return f"get(cells, CAST(array_position(column_names, {name_expr}) - 1 AS INT))"

    aligned_rows = rows.selectExpr(
        "train_file_id AS file_id",
        *_ROW_KEYS,
        f"transform(train_names, name -> {get_cell_expr('name')}) AS cells",
    )
    inputs = build_model_inputs(
        trained.preparations.apply(aligned_rows, _ROW_KEYS), rows, _ROW_KEYS
    )
    examples = materialize(
        aggregate_by_line(inputs, _FILE_KEYS, inputs="collect_list(input)")
    )
    return rows.join(
        predictions(examples, trained.weights, _FILE_KEYS), _ROW_KEYS
    ).selectExpr(
        *(*_ROW_KEYS, "column_names", "cells", "output", "highest"),
        *label_columns(get_cell_expr("target_column")),
        "IF(metric = 'r2', CAST(highest AS STRING), output) AS prediction",
    )


def _replicate_rows(
    rows: DataFrame, consumers: DataFrame, join_key: str, consumer_key: str
) -> DataFrame:
    """Replicate rows for each matching consumer. Joining by block avoids skew from large or heavily used files."""
    rows = add_columns(rows, {"block": f"line_no DIV {_BLOCK_LINES}"})
    consumer_blocks = (
        rows.select(join_key, "block").distinct().join(consumers, join_key)
    )
    replicated = rows.join(consumer_blocks, [join_key, "block"])
    return replicated.repartition(
        get_shuffle_partitions(rows.sparkSession), consumer_key, "block"
    ).drop("block")


def _evaluate_predictions(
    predictions_df: DataFrame, trained: UploadModels
) -> DataFrame:
    """Compute each pair's row count and score. Intercepts identify the training classes, as each class has one."""
    intercepts = trained.weights.filter(f"key = {literal(INTERCEPT)}")
    known_classes = intercepts.selectExpr(
        "dataset_no", "output AS class", "TRUE AS is_known"
    )
    flagged = Lookup.of_stored(known_classes, ["dataset_no", "class"]).join(
        predictions_df
    )
    scores = compute_default_scores(
        flagged.filter("class IS NULL OR is_known"), ["pair_no"]
    )
    return aggregate(predictions_df, ["pair_no"], row_count="count(*)").join(
        scores, "pair_no", "left"
    )
