"""Label-based and probability-based stacking, and ensemble selection, for classification runs.

Every function scans ``guesses`` (the base model predictions) more than once, so materialize it first
if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, lit, posexplode, row_number

from tabsmith.cluster import map_concurrently
from tabsmith.functions.sql import add_columns, aggregate, literal, quoted
from tabsmith.functions.values import finite_or_null
from tabsmith.functions.vectors import (
    array_argmax,
    linear_predictor,
    linear_predictors,
    softmax_probability,
)
from tabsmith.models.linear import fit_ridge_weights
from tabsmith.models.metrics import scores
from tabsmith.models.softmax import fit_on_counts
from tabsmith.models.stacking import (
    FINAL_SCORES,
    PROB_BASED,
    STACK_SIZES,
    STANDARD,
    member_columns,
)
from tabsmith.runs.fitting import PENALTY, CrossFitResult, fold_moments, fit_per_run
from tabsmith.runs.scores import SCORE_DECIMALS, ranking
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.moments import merged, moment_aggregates

EXAMPLE_COLUMNS = ("run_id", "fold", "actual")
# Fitted values within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def stack_classes(
    guesses: DataFrame, id_column: str, members: Sequence[str]
) -> CrossFitResult:
    """Cross-fit a class-balanced logistic meta-model on the base models' predicted class codes.

    Rows with the same codes are interchangeable, so each run is aggregated to counts before fitting.
    A task's input size then depends on the number of classes rather than the number of rows.
    """
    valid_df = guesses.select(id_column, *EXAMPLE_COLUMNS, *members).dropna()
    counts = valid_df.groupBy(*EXAMPLE_COLUMNS, *members).count()
    schema = "fold int, classes array<int>, weights array<array<double>>"
    fitted = fit_per_run(counts, partial(_fit_logistic, list(members)), schema)
    fits = Lookup.of(fitted, ["run_id", "fold"])

    codes = f"CAST(array({', '.join(members)}) AS ARRAY<DOUBLE>)"
    scored = add_columns(
        fits.join(valid_df), {"margins": linear_predictors("weights", codes)}
    )
    predictions = scored.selectExpr(
        id_column,
        *EXAMPLE_COLUMNS,
        f"classes[{array_argmax('margins')}] AS predicted",
        f"{softmax_probability('array_max(margins)', 'margins')} AS confidence",
    )
    return CrossFitResult.of(predictions, fits.table)


def stack_probabilities(
    guesses: DataFrame, id_column: str, members: Sequence[str]
) -> CrossFitResult:
    """Cross-fit one ridge meta-model per class on that class's probabilities and predict the argmax.

    A run's class count is the length of the first base model's longest probability array. A row is
    used only if every base model provides exactly that many finite probabilities.
    """
    df = guesses.select(
        id_column, *EXAMPLE_COLUMNS, *members, F.size(members[0]).alias("classes")
    )
    class_counts = df.groupBy("run_id").agg(F.max("classes").alias("classes"))
    for name in members:
        all_finite = f"forall({name}, chance -> {finite_or_null('chance')} IS NOT NULL)"
        df = df.where(f"size({name}) = classes AND {all_finite}")

    moments = _class_moments(df, members).join(
        class_counts, ["run_id", "classes"], "semi"
    )
    schema = "fold int, classes int, weights array<array<double>>"
    fits = Lookup.of(
        fit_per_run(moments, _fit_ridge_per_class, schema),
        ["run_id", "fold", "classes"],
    )

    probabilities = f"array({', '.join(f'{name}[code]' for name in members)})"
    class_scores = (
        f"transform(weights, (own, code) -> {linear_predictor('own', probabilities)})"
    )
    is_max = (
        f"transform(values, value -> value >= array_max(values) - {_TIE_TOLERANCE})"
    )
    predictions = add_columns(
        fits.join(df, "inner"), {"values": class_scores}
    ).selectExpr(
        id_column,
        *EXAMPLE_COLUMNS,
        f"CAST(array_position({is_max}, TRUE) - 1 AS INT) AS predicted",
        "array_max(values) AS top_value",
    )
    codes = expr("transform(weights, (own, code) -> code)")
    return CrossFitResult.of(predictions, fits.table.withColumn("classes", codes))


def compare_ensembles(
    guesses: DataFrame, id_column: str, models: Mapping[str, str], metric: str
) -> DataFrame:
    """Compare each run's best model with both kinds of top-3 and top-2 stack by mean ``metric``.

    ``models`` maps each model's predicted class column to its probability column. The result has
    one row per run and ``method``, with its ``members``, ``score``, ``chosen`` flag and, for stacks,
    the refitted ``classes`` and ``weights``. A model that failed on any row of a run is excluded
    from that run.
    """
    ranked_expr = "sort_array(collect_list(struct(place, model))).model"
    ranks = ranking(guesses, list(models), metric)
    runs = Lookup.of(
        aggregate(ranks, ["run_id"], ranked=ranked_expr, best="max(score)"), ["run_id"]
    )
    eligible_df = runs.join(guesses, "inner").where(
        ~F.round("best", SCORE_DECIMALS).isin(*FINAL_SCORES)
    )

    def evaluate_stack(config: tuple[str, int]) -> DataFrame:
        kind, size = config
        fit_fn, columns = stack_classes, {name: name for name in models}
        if kind == PROB_BASED:
            fit_fn, columns = stack_probabilities, models
        members = {
            name: _ranked_column(rank, columns)
            for rank, name in enumerate(member_columns(size))
        }
        df = add_columns(eligible_df.where(f"size(ranked) >= {size}"), members)
        scored = _scored(fit_fn(df, id_column, list(members)), metric)
        return add_columns(
            scored, {"method": literal(f"{kind}_{size}"), "size": str(size)}
        )

    configs = list(product((STANDARD, PROB_BASED), STACK_SIZES))
    baseline = runs.table.selectExpr(
        "run_id", "best AS score", "'best_model' AS method", "1 AS size"
    )
    candidates = [
        df.withColumn("place", lit(priority))
        for priority, df in enumerate(
            [baseline, *map_concurrently(evaluate_stack, configs)]
        )
    ]
    methods = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), candidates
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("score", SCORE_DECIMALS).desc(), "place"
    )
    return runs.join(methods).select(
        "run_id",
        "method",
        F.slice("ranked", 1, col("size")).alias("members"),
        "score",
        (row_number().over(rank_window) == 1).alias("chosen"),
        "classes",
        "weights",
    )


def _ranked_column(rank: int, columns: Mapping[str, str]) -> str:
    """Build SQL that selects the column of the model at zero-based ``rank`` in the row's run."""
    cases = " ".join(
        f"WHEN {literal(model)} THEN {quoted(name)}" for model, name in columns.items()
    )
    return f"CASE get(ranked, {rank}) {cases} END"


def _scored(stack: CrossFitResult, metric: str) -> DataFrame:
    """Return each run's mean fold score and refitted meta-model, omitting single-fold runs."""
    held_out = stack.predictions.where("predicted IS NOT NULL")
    mean_scores = aggregate(
        scores(held_out, ["run_id", "fold"], metric), ["run_id"], score=f"avg({metric})"
    )
    return mean_scores.join(stack.refitted, "run_id")


def _class_moments(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Aggregate moments of the probabilities and one-vs-rest target per run, fold and class ``code``."""
    keys = ["run_id", "classes", "fold"]
    by_class = posexplode(arrays_zip(*members)).alias("code", "chances")
    indicator = expr("IF(actual = code, 1.0D, 0.0D) AS hit")
    exploded = df.select(*keys, "actual", by_class).select(
        *keys, "code", "chances.*", indicator
    )
    return exploded.groupBy(*keys, "code").agg(*moment_aggregates([*members, "hit"]))


def _fit_logistic(members: list[str], counts: pd.DataFrame) -> list[tuple]:
    columns = [counts[name].to_numpy() for name in (members, "actual", "count")]
    classes, refit = fit_on_counts(*columns)
    fits = [(None, classes.tolist(), refit.tolist())]
    for fold in counts["fold"].unique().tolist():
        train_mask = counts["fold"].to_numpy() != fold
        if train_mask.any():
            classes, weights = fit_on_counts(
                *(column[train_mask] for column in columns), start=refit
            )
            fits.append((fold, classes.tolist(), weights.tolist()))
    return fits


def _fit_ridge_per_class(moments: pd.DataFrame) -> list[tuple]:
    by_class = [fold_moments(group) for _, group in moments.groupby("code")]
    fits = []
    for fold in [*by_class[0], None]:
        train_moments = [merged(folds, without=fold) for folds in by_class]
        weights = [
            fit_ridge_weights(stats, PENALTY)[0].tolist()
            for stats in train_moments
            if stats
        ]
        fits.append((fold, len(by_class), weights or None))
    return fits
