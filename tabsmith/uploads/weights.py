"""Fit linear models for many datasets at once from sums over their long-format features.

Both fit functions take ``examples`` with ``dataset_no``, ``folds``, ``fold``, ``class`` or ``actual``, and
``inputs`` of ``key`` and ``value``, where every row has the key ``INTERCEPT`` with value 1. They return
``dataset_no``, ``fold``, ``key``, ``output``, ``model`` and ``weight``: one fit per held-out fold, and one
on all rows under ``NO_FOLD``. Zero weights for features that never occur in a class are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, shiftleft, shiftright

from tabsmith.cluster import materialize, get_task_slots
from tabsmith.functions.sql import add_columns, aggregate, literal
from tabsmith.models.linear import lasso_weights, fit_ridge_weights
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.moments import Moments, grouped_moments, merged

INTERCEPT = ""
NO_FOLD = -1
# Maximum number of features per dataset in a regression's covariance matrix.
MAX_JOINT_FEATURES = 256

_FIT_KEYS = ["dataset_no", "fold"]
_WEIGHT_KEYS = [*_FIT_KEYS, "key", "output", "model"]
_IS_INTERCEPT = f"key = {literal(INTERCEPT)}"
_FOLD_BITS = 4

# Smoothing term each classifier adds to a feature's within-class variance. Larger values downweight rare features.
_VARIANCE_FLOORS = {"naive_bayes": "1 / row_count", "nearest_centroid": "0.25D"}
_REGRESSORS = {
    "ridge_reg": lambda moments: fit_ridge_weights(moments, 1.0),
    "lasso_reg": lasso_weights,
}


def fit_classifier_weights(examples: DataFrame) -> DataFrame:
    """Fit Gaussian classifiers with a shared diagonal covariance, for any number of classes and features."""
    class_sums = materialize(
        _sum_over_training_folds(
            _entries(examples), ["key", "class"], total="value", squares="value * value"
        )
    )
    class_counts = class_sums.where(f"{_IS_INTERCEPT} AND total > 0")
    class_counts = Lookup.of_stored(
        class_counts.selectExpr(*_FIT_KEYS, "class", "total AS class_rows"),
        [*_FIT_KEYS, "class"],
    )
    means = materialize(
        add_columns(
            class_counts.join(class_sums, "inner"), {"mean": "total / class_rows"}
        )
    )

    within_class_scatter = aggregate(
        means, [*_FIT_KEYS, "key"], within="greatest(sum(squares - total * mean), 0)"
    )
    row_counts = Lookup(
        aggregate(class_counts.table, _FIT_KEYS, row_count="sum(class_rows)"),
        _FIT_KEYS,
        class_counts.size,
    )
    variance_stats = Lookup.of(
        row_counts.join(within_class_scatter), [*_FIT_KEYS, "key"]
    )
    model_floors = ", ".join(
        f"'{name}', {floor}" for name, floor in _VARIANCE_FLOORS.items()
    )
    slopes = variance_stats.join(means).selectExpr(
        "*", f"explode(map({model_floors})) AS (model, least)"
    )
    slopes = add_columns(slopes, {"slope": "mean / (within / row_count + least)"})

    # A class's intercept is its log prior plus a contribution from each feature.
    feature_terms = f"map(key, slope, {literal(INTERCEPT)}, -slope * mean / 2)"
    weight_terms = f"explode(IF({_IS_INTERCEPT}, map(key, ln(class_rows / row_count)), {feature_terms}))"
    weights = slopes.selectExpr(
        *_FIT_KEYS, "class AS output", "model", f"{weight_terms} AS (key, weight)"
    )
    return _with_summed_intercepts(weights)


def fit_regressor_weights(
    examples: DataFrame, max_joint_features: int = MAX_JOINT_FEATURES
) -> DataFrame:
    """Fit ridge and lasso regressions for any number of features.

    A dataset's most frequent features are fitted jointly from a matrix of bounded size. The remaining
    features are treated as uncorrelated, which is approximately true for rare categories and terms.
    """
    features = _entries(examples).where(f"NOT {_IS_INTERCEPT}")
    feature_counts = aggregate(features, ["dataset_no", "key"], uses="count(*)")
    frequency_rank = row_number().over(
        Window.partitionBy("dataset_no").orderBy(desc("uses"), "key")
    )
    top_features = feature_counts.withColumn("place", frequency_rank).where(
        f"place <= {max_joint_features}"
    )
    joint_features = Lookup.of(
        aggregate(top_features, ["dataset_no"], joint="sort_array(collect_list(key))"),
        ["dataset_no"],
    )
    rows = joint_features.join(examples)
    weights = materialize(
        _fit_joint_weights(rows, joint_features).unionByName(
            _fit_univariate_weights(rows)
        )
    )
    return _with_summed_intercepts(add_columns(weights, {"output": "''"}))


def _entries(examples: DataFrame) -> DataFrame:
    return examples.selectExpr("*", "inline(inputs)").drop("inputs")


def _with_summed_intercepts(weights: DataFrame) -> DataFrame:
    """Sum the contributions to each intercept. Other weights are already complete, so they skip the shuffle."""
    intercepts = aggregate(
        weights.where(_IS_INTERCEPT), _WEIGHT_KEYS, weight="sum(weight)"
    )
    return intercepts.unionByName(weights.where(f"NOT {_IS_INTERCEPT}"))


def _sum_over_training_folds(
    entries: DataFrame, keys: Sequence[str], **terms: str
) -> DataFrame:
    """Sum each term over all folds except ``fold``. Rows are pre-aggregated per fold before being replicated."""
    sum_exprs = {name: f"sum({term})" for name, term in terms.items()}
    fold_sums = aggregate(entries, ["dataset_no", "folds", "fold", *keys], **sum_exprs)
    other_folds = f"explode(array_remove(sequence({NO_FOLD}, folds - 1), fold)) AS fold"
    replicated = fold_sums.selectExpr("dataset_no", other_folds, *keys, *terms)
    return aggregate(
        replicated, [*_FIT_KEYS, *keys], **{name: f"sum({name})" for name in terms}
    )


def _fit_joint_weights(rows: DataFrame, joint_features: Lookup) -> DataFrame:
    # Wrap the map in a generator (explode) so that it is built once per row rather than once per key.
    rows = rows.selectExpr(
        *_FIT_KEYS,
        "actual",
        "joint",
        "explode(array(map_from_arrays(inputs.key, inputs.value))) AS own",
    )
    feature_vector = (
        "transform(coalesce(joint, array()), key -> coalesce(own[key], 0.0D))"
    )
    group_key = shiftleft("dataset_no", _FOLD_BITS) + col("fold")
    fold_moments = grouped_moments(
        rows, expr(f"array_append({feature_vector}, actual)"), group_key
    )
    fold_moments = joint_features.join(
        fold_moments.withColumn("dataset_no", shiftright("group", _FOLD_BITS))
    )
    repartitioned = fold_moments.repartition(
        get_task_slots(rows.sparkSession), "dataset_no"
    )
    schema = "dataset_no bigint, fold bigint, key string, model string, weight double"
    return repartitioned.groupBy("dataset_no").applyInArrow(
        _solve_joint_weights, schema
    )


def _solve_joint_weights(folds: pa.Table) -> pa.Table:
    """Solve for one dataset's joint weights from its per-fold moments (at most ten rows)."""
    records = folds.to_pandas().to_dict("records")
    moments = {
        record["group"] % 2**_FOLD_BITS: Moments.from_record(record)
        for record in records
    }
    dataset_no = records[0]["dataset_no"]
    keys = [*(folds["joint"][0].as_py() or ()), INTERCEPT]
    return pa.Table.from_pylist(
        [
            {
                "dataset_no": dataset_no,
                "fold": fold,
                "key": key,
                "model": model,
                "weight": weight,
            }
            for fold in (*moments, NO_FOLD)
            for model, fit in _REGRESSORS.items()
            for key, weight in zip(
                keys, fit(merged(moments, without=fold) or merged(moments))[0]
            )
        ]
    )


def _fit_univariate_weights(rows: DataFrame) -> DataFrame:
    """Fit non-joint features independently. If rows have several on average, the fits are averaged, not summed."""
    univariate_entries = _entries(rows).where("NOT array_contains(joint, key)")
    terms = {"total": "value", "squares": "value * value", "products": "value * actual"}
    sums = materialize(
        _sum_over_training_folds(univariate_entries, ["key"], uses="1", **terms)
    )
    fit_totals = aggregate(
        sums,
        _FIT_KEYS,
        row_count=f"sum(IF({_IS_INTERCEPT}, uses, 0))",
        actual_sum=f"sum(IF({_IS_INTERCEPT}, products, 0))",
        all_uses=f"sum(IF({_IS_INTERCEPT}, 0, uses))",
    )
    centered_cross_products = "(products - total * actual_sum / row_count)"
    regularized_sum_squares = "(greatest(squares - total * total / row_count, 0) + 1)"
    slopes = add_columns(
        Lookup.of(fit_totals, _FIT_KEYS).join(sums.where(f"NOT {_IS_INTERCEPT}")),
        {
            "slope": f"{centered_cross_products} / {regularized_sum_squares} / greatest(all_uses / row_count, 1)"
        },
    )
    weight_terms = (
        f"explode(map(key, slope, {literal(INTERCEPT)}, -slope * total / row_count))"
    )
    # Emit ridge weights only: lasso is the sparse alternative and leaves these low-support features at 0.
    return slopes.selectExpr(
        *_FIT_KEYS, "'ridge_reg' AS model", f"{weight_terms} AS (key, weight)"
    )
