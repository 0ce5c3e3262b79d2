"""Validate the target column of each training request and infer its task type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabsmith.functions.parsing import parse_decimal
from tabsmith.functions.sql import add_columns, aggregate, is_below_fraction
from tabsmith.operators.conversion import MAX_FAILURE_RATIO
from tabsmith.operators.roles import MIN_CONTINUOUS_RATIO, MIN_CONTINUOUS_VALUES
from tabsmith.operators.target import CLASSIFICATION, REGRESSION
from tabsmith.stats.lookup import Lookup
from tabsmith.uploads.profiling import COLUMN_KEYS

_TASK_TYPE = f"""CASE WHEN row_count IS NULL THEN 'no_data'
    WHEN position < 0 THEN 'no_target'
    WHEN has_missing THEN 'missing_values'
    WHEN {is_below_fraction("failed", MAX_FAILURE_RATIO, "row_count")}
        AND distinct_numbers >= {MIN_CONTINUOUS_VALUES}
        AND NOT {is_below_fraction("distinct_numbers", MIN_CONTINUOUS_RATIO, "row_count")}
        THEN '{REGRESSION}'
    ELSE '{CLASSIFICATION}' END"""


def training_targets(requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null (``file_id``, ``target_column``) pairs from the train requests."""
    train_requests = requests.filter("run_type = 'train'")
    return train_requests.select("file_id", "target_column").dropna().distinct()


def detect_tasks(targets: DataFrame, rows: DataFrame, layouts: Lookup) -> DataFrame:
    """Add each target's 0-based ``position``, its file's ``row_count`` and the ``task_type``.

    The task type is regression for high-cardinality numeric targets and classification otherwise. For
    invalid targets it holds the rejection reason: 'no_data', 'no_target' or 'missing_values'.
    """
    position = (
        "CAST(array_position(column_names, target_column) - 1 AS INT) AS position"
    )
    target_positions = layouts.join(targets).selectExpr(
        "file_id", "target_column", position
    )
    return target_positions.join(
        _compute_column_stats(rows, target_positions), COLUMN_KEYS, "left"
    ).selectExpr(
        "file_id",
        "target_column",
        "position",
        f"{_TASK_TYPE} AS task_type",
        "coalesce(row_count, 0) AS row_count",
    )


def _compute_column_stats(rows: DataFrame, target_positions: DataFrame) -> DataFrame:
    """Compute task detection statistics for the target columns only. Position -1 just counts the rows."""
    positions_by_file = aggregate(
        target_positions, ["file_id"], positions="collect_set(position)"
    )
    cells_expr = "inline(transform(positions, i -> struct(i, get(cells, i)))) AS (position, value)"
    cells = (
        Lookup.of(positions_by_file, ["file_id"])
        .join(rows, "inner")
        .selectExpr("file_id", cells_expr)
    )
    cells = add_columns(
        cells, {"is_missing": "value IS NULL", "number": parse_decimal("value")}
    )
    return aggregate(
        cells.groupBy(*COLUMN_KEYS, "is_missing", "number").count(),
        COLUMN_KEYS,
        row_count="sum(count)",
        has_missing="bool_or(is_missing)",
        failed="sum(IF(number IS NULL, count, 0))",
        distinct_numbers="count(number)",
    )
