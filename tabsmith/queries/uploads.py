"""Jobs that process uploaded files and their associated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import materialize, get_output_dir, run_concurrently
from tabsmith.operators.splits import SEED
from tabsmith.queries.inputs import missing_tokens, save_and_reload, stop_words, table
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import write_table
from tabsmith.uploads import requests
from tabsmith.uploads.ingest import ParsedUploads
from tabsmith.uploads.parsing import Uploads, detect_file_layouts
from tabsmith.uploads.preparation import prepare_files
from tabsmith.uploads.profiling import clean_rows, column_types, summarize_files
from tabsmith.uploads.scoring import get_required_models, predict_runs
from tabsmith.uploads.store import DatasetStore, with_line_counts
from tabsmith.uploads.tasks import detect_tasks, training_targets
from tabsmith.uploads.training import train_datasets


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every file with its own delimiter and header, and store its rows as arrays of cells."""
    parsed = ParsedUploads(spark, get_output_dir(spark, "parsed-uploads"))
    parsed.load(_read_uploads(spark, data_dir))
    return parsed.rows()


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each column's name, inferred type and missing-value count for every readable file."""
    uploads = _read_uploads(spark, data_dir)
    schemas = column_types(uploads.rows(), uploads.layouts)
    return write_table(schemas, get_output_dir(spark, "upload-schemas"))


def upload_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's size, duplicate row count, and constant, ID and sparse columns."""
    uploads = _read_uploads(spark, data_dir)
    summaries = summarize_files(uploads.rows(), uploads.layouts)
    return write_table(summaries, get_output_dir(spark, "upload-summary"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, resolve its metric, and write rejected requests for follow-up."""
    lines = table(spark, data_dir, "upload_lines")
    validated = materialize(
        requests.with_verdicts(_read_requests(spark, data_dir), lines)
    )
    write_table(
        validated.filter("verdict != 'ok'"), get_output_dir(spark, "refused-requests")
    )
    return validated.select("request_id", "verdict", "metric")


def detect_task_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the task type per requested file and target: classification, regression or unusable."""
    uploads = _read_uploads(spark, data_dir)
    targets = training_targets(_read_requests(spark, data_dir))
    tasks = detect_tasks(targets, uploads.rows(only=targets), uploads.layouts)
    return write_table(tasks.drop("position"), get_output_dir(spark, "task-types"))


def check_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scoring file's columns match those of its model's training file."""
    scoring_requests, layouts = run_concurrently(
        lambda: requests.with_training_files(_read_requests(spark, data_dir)),
        lambda: detect_file_layouts(_read_lines(spark, data_dir)),
    )
    validated = requests.with_column_verdicts(scoring_requests, layouts)
    return validated.select("request_id", "train_file_id", "verdict", "has_target")


def number_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scoring request to the model active at request time, and assign run numbers."""
    runs = requests.scoring_runs(_read_requests(spark, data_dir))
    return runs.select("request_id", "dataset", "status", "model_request_id", "run_no")


def dataset_store_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge all requests into the dataset store, in batches that share only persisted state."""
    store_dir = get_output_dir(spark, "dataset-store")
    for batch in _read_requests(spark, data_dir).randomSplit([1.0] * num_batches, SEED):
        DatasetStore(spark, store_dir).merge(batch)
    files = DatasetStore(spark, store_dir).files()
    return with_line_counts(files, table(spark, data_dir, "upload_lines"))


def prepare_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast, impute and encode each training file independently; return one row per feature.

    The fitted preprocessing state is saved for reuse, along with a list of unreadable files.
    """
    output_dir = get_output_dir(spark, "prepared-uploads")
    uploads = _read_uploads(spark, data_dir)
    files = (
        _read_requests(spark, data_dir)
        .filter("run_type = 'train'")
        .select("file_id")
        .distinct()
    )
    rows = materialize(uploads.rows(only=files).select("file_id", "line_no", "cells"))
    fitted_state, features = prepare_files(
        clean_rows(rows), stop_words(spark, data_dir)
    )
    output_df = features.selectExpr(
        "file_id", "line_no", "position + 1 AS column_no", "feature", "value"
    )
    unreadable = files.join(
        uploads.layouts.table.filter("delimiter IS NULL"), "file_id", "semi"
    )
    written_df, *_ = run_concurrently(
        lambda: write_table(output_df, f"{output_dir}/rows"),
        lambda: write_table(unreadable, f"{output_dir}/unreadable"),
        lambda: save_state(spark, fitted_state, f"{output_dir}/state"),
    )
    return written_df


def train_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best model for each requested file and target, recording any rejections."""
    targets = training_targets(_read_requests(spark, data_dir))
    trained = train_datasets(
        targets, _read_uploads(spark, data_dir), stop_words(spark, data_dir)
    )
    models = save_and_reload(
        spark, trained, get_output_dir(spark, "upload-models")
    ).models
    return models.select(
        "file_id", "target_column", "row_count", "metric", "model", "score"
    )


def score_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested file with the model active at request time; return one row per request."""
    output_dir = get_output_dir(spark, "upload-scoring")
    runs, uploads = run_concurrently(
        lambda: materialize(requests.scoring_runs(_read_requests(spark, data_dir))),
        lambda: _read_uploads(spark, data_dir),
    )
    trained = train_datasets(
        get_required_models(runs), uploads, stop_words(spark, data_dir)
    )
    saved = save_and_reload(spark, trained, f"{output_dir}/models")
    return write_table(
        predict_runs(runs, saved, uploads, f"{output_dir}/predictions"),
        f"{output_dir}/runs",
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "upload_requests")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "upload_lines", spread_by=["file_id", "line_no"])


def _read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.of(_read_lines(spark, data_dir), missing_tokens(spark, data_dir))
