"""Data quality and model score reports, updated incrementally from a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabsmith.cluster import materialize
from tabsmith.functions.sql import add_columns, aggregate, literal
from tabsmith.functions.values import to_finite_double
from tabsmith.models.metrics import (
    CLASS_METRICS,
    CLASS_COUNT_COLUMNS,
    compute_class_counts,
)
from tabsmith.operators.outliers import NullifyOutliers
from tabsmith.runs.scores import ALL_FOLDS, unpivot_predictions
from tabsmith.sources.tables import UpsertTable
from tabsmith.streaming.inbox import Inbox

_SCORE_KEYS = ["run_id", "model", "scope", "fold"]
_RUNS_PER_FOLDER = 2**16
_RUN_GROUP = f"run_id DIV {_RUNS_PER_FOLDER}"


def track_quality(
    spark: SparkSession,
    inbox: Inbox,
    outliers: NullifyOutliers,
    group_col: str,
    output_dir: str,
) -> DataFrame:
    """Maintain and return a report of row, missing value and outlier counts per group and column."""
    cell_structs = ", ".join(
        f"struct({literal(name)} AS column_name, {detector.is_normal(to_finite_double(name))} AS is_normal)"
        for name, detector in outliers.found.items()
    )
    counts_df = aggregate(
        inbox.rows(spark).selectExpr(group_col, f"inline(array({cell_structs}))"),
        [group_col, "column_name"],
        row_count="count(*)",
        missing_count="count_if(is_normal IS NULL)",
        outlier_count="count_if(NOT is_normal)",
    )
    report = UpsertTable(
        spark, f"{output_dir}/report", counts_df.schema, [group_col, "column_name"]
    )
    inbox.upsert(counts_df, report, output_dir)
    return report.read()


def track_fold_scores(
    spark: SparkSession,
    inbox: Inbox,
    models: Sequence[str],
    output_dir: str,
    metric: str = "f1_weighted",
) -> DataFrame:
    """Maintain and return a scoreboard per run, model and fold, with a 'total' across folds.

    Scores are not additive, but the underlying per-class counts are. Each scoreboard row stores
    its counts, so a batch rescores only the affected rows. The table is partitioned by run ID
    range, so only the partitions spanned by the batch are read.
    """
    schema = (
        f"run_id bigint, model string, scope string, fold int, row_count bigint, {metric} double,"
        f" tallies array<struct<class:int,{','.join(f'{name}:bigint' for name in CLASS_COUNT_COLUMNS)}>>,"
        " run_group bigint"
    )
    keys = [*_SCORE_KEYS, "run_group"]
    scoreboard = UpsertTable(
        spark, f"{output_dir}/scoreboard", schema, keys, partition_by=["run_group"]
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        return _update_scores(
            scoreboard.read(),
            materialize(_compute_class_counts(batch_df, models)),
            metric,
        )

    predictions_df = inbox.rows(spark).select("run_id", "fold", "actual", *models)
    inbox.upsert(predictions_df, scoreboard, output_dir, compute_updates)
    return scoreboard.read().drop("tallies", "run_group")


def _compute_class_counts(
    predictions_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute a batch's per-class counts for the 'fold' and 'total' scopes, ignoring null predictions."""
    masked_actual = expr("IF(predicted IS NULL, NULL, actual)")
    pairs_df = unpivot_predictions(predictions_df, models).withColumn(
        "actual", masked_actual
    )
    scopes_expr = f"stack(2, 'fold', fold, 'total', {ALL_FOLDS}) AS (scope, fold)"
    counts_df = compute_class_counts(pairs_df, ["run_id", "model", "fold"])
    return counts_df.selectExpr(
        "run_id", "model", scopes_expr, "class", *CLASS_COUNT_COLUMNS
    )


def _update_scores(
    scoreboard_df: DataFrame, new_counts_df: DataFrame, metric: str
) -> DataFrame:
    [(min_group, max_group)] = new_counts_df.selectExpr(
        f"min({_RUN_GROUP})", f"max({_RUN_GROUP})"
    ).collect()
    pruned_df = scoreboard_df.filter(col("run_group").between(min_group, max_group))
    affected_df = pruned_df.join(new_counts_df, _SCORE_KEYS, "semi")
    combined_df = new_counts_df.unionByName(
        affected_df.selectExpr(*_SCORE_KEYS, "inline(tallies)")
    )
    sum_exprs = {name: f"sum({name})" for name in CLASS_COUNT_COLUMNS}
    agg_exprs = {
        "row_count": "sum(true_rows)",
        metric: CLASS_METRICS[metric],
        "tallies": f"collect_list(struct(class, {', '.join(CLASS_COUNT_COLUMNS)}))",
    }
    scores_df = aggregate(
        aggregate(combined_df, [*_SCORE_KEYS, "class"], **sum_exprs),
        _SCORE_KEYS,
        **agg_exprs,
    )
    return add_columns(scores_df, {"run_group": _RUN_GROUP})
