"""Validate requests and match each scoring request to the model that was active when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabsmith.cluster import materialize
from tabsmith.functions.sql import add_columns, case_when, is_in, literal
from tabsmith.models.metrics import DEFAULT_METRIC, METRICS
from tabsmith.plans.job import BUDGET_RANGES
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.ranking import BLOCK_ROWS, with_row_number, with_running_aggregates

# Inclusive (min, max) range for each field of a request's budget.
_BUDGET_FIELDS = {
    "configurations_no": BUDGET_RANGES["recipes"],
    "iterations": BUDGET_RANGES["trials"],
    "folds_number": BUDGET_RANGES["folds"],
}

_HAS_UPLOAD = (
    "file_id IS NOT NULL AND file_name IS NOT NULL AND target_column IS NOT NULL"
)
# Null for an unknown run type.
_IS_COMPLETE = f"""CASE run_type
    WHEN 'train' THEN {_HAS_UPLOAD}
    WHEN 'test' THEN {_HAS_UPLOAD} AND train_file_name IS NOT NULL
    WHEN 'delete' THEN dataset_name IS NOT NULL END"""
_TRAINING_FILE = "IF(run_type = 'train', file_name, train_file_name)"
# A dataset is named after its training file, without the extension.
_DATASET = f"""IF(run_type = 'delete', dataset_name,
    left({_TRAINING_FILE}, length({_TRAINING_FILE}) - length('.csv')))"""


def with_verdicts(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, adding ``verdict`` ('ok' or the first error) and ``metric``."""
    is_valid_metric = " OR ".join(
        f"coalesce(task_type, '{task}') = '{task}'"
        f" AND {is_in('metric_name', [DEFAULT_METRIC, *metrics])}"
        for task, metrics in METRICS.items()
    )
    out_of_range = " OR ".join(
        f"budget.{field} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}"
        for field, (min_value, max_value) in _BUDGET_FIELDS.items()
    )
    verdict = f"""CASE WHEN ({_IS_COMPLETE}) IS NULL THEN 'bad_run_type'
        WHEN NOT ({_IS_COMPLETE}) THEN 'missing_field'
        WHEN run_type = 'delete' THEN 'ok'
        WHEN has_content IS NULL THEN 'no_content'
        WHEN NOT {is_in("task_type", list(METRICS))} THEN 'bad_task'
        WHEN NOT ({is_valid_metric}) THEN 'bad_metric'
        WHEN {out_of_range} THEN 'bad_budget'
        ELSE 'ok' END"""
    default_metric = case_when(
        "task_type", {task: literal(metrics[0]) for task, metrics in METRICS.items()}
    )
    metric = f"""IF(verdict = 'ok' AND run_type != 'delete',
        coalesce(nullif(metric_name, '{DEFAULT_METRIC}'), {default_metric}), NULL)"""

    files_with_content = lines.selectExpr("file_id", "TRUE AS has_content").distinct()
    joined = Lookup.of(files_with_content, ["file_id"]).join(
        requests.dropDuplicates(["request_id"])
    )
    validated = joined.selectExpr(*requests.columns, f"{verdict} AS verdict")
    return add_columns(validated, {"metric": metric})


def dataset_events(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that have all required fields, each with its ``dataset`` name."""
    fields = (
        "request_id",
        "received_at",
        "run_type",
        "file_id",
        "file_name",
        "target_column",
    )
    return (
        requests.filter(_IS_COMPLETE)
        .selectExpr(f"{_DATASET} AS dataset", *fields)
        .distinct()
    )


def scoring_runs(requests: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each complete test request with its ``status`` and, if 'scored', its model and ``run_no``.

    A model is active from its train request until its dataset is deleted. Runs are numbered from 0 per
    dataset and target; retraining continues the numbering and a delete resets it.
    """
    last_event_aggs = {
        "last_train": (F.max, expr("IF(run_type = 'train', turn, -1)")),
        "last_delete": (F.max, expr("IF(run_type = 'delete', turn, -1)")),
    }
    events = _with_arrival_order(dataset_events(requests))
    events = materialize(
        with_running_aggregates(
            events, ["dataset"], "turn", last_event_aggs, block_rows
        )
    )

    # Partition by the last delete too, so models and run counts do not carry over a delete.
    partition_keys = ["dataset", "last_delete", "target_column"]
    model = expr("IF(run_type = 'train', struct(turn, request_id, file_id), NULL)")
    events = with_running_aggregates(
        events, partition_keys, "turn", {"model": (F.max, model)}, block_rows
    )
    tests = materialize(events.filter("run_type = 'test'"))
    is_scored = expr("IF(model IS NULL, NULL, 1L)")
    tests = with_running_aggregates(
        tests, partition_keys, "turn", {"runs": (F.sum, is_scored)}, block_rows
    )

    status = """CASE WHEN last_train <= last_delete THEN 'no_dataset'
        WHEN model IS NULL THEN 'no_target'
        ELSE 'scored' END"""
    return tests.selectExpr(
        "request_id",
        "dataset",
        "target_column",
        "file_id",
        f"{status} AS status",
        "model.request_id AS model_request_id",
        "model.file_id AS train_file_id",
        "runs - 1 AS run_no",
    )


def with_training_files(requests: DataFrame) -> DataFrame:
    """Match each distinct test request to the latest prior ``train_file_id`` for its training file name and target."""
    relevant = requests.filter(
        f"run_type = 'test' OR run_type = 'train' AND {_HAS_UPLOAD}"
    )
    fields = ("request_id", "received_at", "run_type", "file_id", "target_column")
    events = _with_arrival_order(
        relevant.selectExpr(*fields, f"{_TRAINING_FILE} AS name").distinct()
    )
    train_event = expr("IF(run_type = 'train', struct(turn, file_id), NULL)")
    matched = with_running_aggregates(
        events, ["name", "target_column"], "turn", {"trained": (F.max, train_event)}
    )
    return matched.filter("run_type = 'test'").selectExpr(
        "request_id", "file_id", "target_column", "trained.file_id AS train_file_id"
    )


def with_column_verdicts(tests: DataFrame, layouts: Lookup) -> DataFrame:
    """Compare the headers of each row's ``file_id`` and ``train_file_id``, ignoring the target column.

    Adds both headers (``column_names``, ``train_names``), the ``verdict`` and ``has_target``.
    """
    headers = layouts.table.select("file_id", "column_names")
    for aliases in (["file_id", "column_names"], ["train_file_id", "train_names"]):
        tests = Lookup(headers.toDF(*aliases), aliases[:1], layouts.size).join(tests)

    actual_columns = "array_remove(column_names, target_column)"
    expected_columns = "array_remove(train_names, target_column)"
    verdict = f"""CASE WHEN train_file_id IS NULL THEN 'no_model'
        WHEN column_names IS NULL OR train_names IS NULL THEN 'unreadable'
        WHEN size(array_except({expected_columns}, {actual_columns})) > 0 THEN 'absent_columns'
        WHEN size(array_except({actual_columns}, {expected_columns})) > 0 THEN 'extra_columns'
        WHEN {actual_columns} != {expected_columns} THEN 'other_order'
        ELSE 'match' END"""
    has_target = (
        "IF(train_names IS NULL, NULL, array_contains(column_names, target_column))"
    )
    return add_columns(tests, {"verdict": verdict, "has_target": has_target})


def _with_arrival_order(events: DataFrame) -> DataFrame:
    return with_row_number(events, ["received_at", "request_id"], "turn")
