"""Test random forests trained on binned blocks against Spark ML, using synthetic data."""

import numpy as np
import pytest
from pytest import approx

from tabsmith.models import bins, forest
from tabsmith.models.examples import Examples
from tabsmith.models.learners import RFC, RFR, trees
from tabsmith.sources.state import load_state, save_state
from tests.brute_force import values

THREE_CLASS_LABEL = (
    "CASE WHEN a + noise > 1 THEN 2 WHEN b + noise / 2 > c - 1 THEN 1 ELSE 0 END"
)
REGRESSION_LABEL = "3 * a + b * c + noise"


def make_examples(spark, label_expr, class_count, size=3001):
    df = spark.range(0, size, 1, 2).selectExpr(
        "id",
        "randn(1) AS a",
        "greatest(randn(20), -0.5) AS b",
        "id % 3 AS c",
        "7 AS d",
        "randn(30) AS noise",
    )
    return Examples.of_columns(
        df.selectExpr("*", f"{label_expr} AS _label"), "id", list("abcd"), class_count
    )


def outputs(model, examples):
    return np.array(
        values(
            model.score(examples.rows.filter("_id < 3001"), "output"), "output", "_id"
        )
    )


def force_binned_fitting(monkeypatch):
    """Force small datasets to use binned training, split across multiple tasks."""
    monkeypatch.setattr(trees, "_LEAST_BINNED_ROWS", 0)
    monkeypatch.setattr(
        trees._TreeLearner,
        "_rows",
        lambda self, examples, held_out: examples.training_rows(held_out, 500),
    )
    monkeypatch.setattr(bins, "_TASK_BYTES", 20_000)


@pytest.mark.parametrize(
    "learner, label, class_count",
    [(RFC, THREE_CLASS_LABEL, 3), (RFR, REGRESSION_LABEL, 0)],
)
def test_binned_forest_matches_spark_ml_without_sampling(
    spark, monkeypatch, learner, label, class_count
):
    examples = make_examples(spark, label, class_count)
    original_fit = trees.fit_estimator
    params = {"trees": 1, "depth": 7, "min_leaf_rows": 15, "features_per_split": "all"}
    monkeypatch.setattr(
        trees,
        "fit_estimator",
        lambda estimator, df: original_fit(estimator.setBootstrap(False), df),
    )
    spark_ml_model = learner.fit(examples, params)
    force_binned_fitting(monkeypatch)
    monkeypatch.setattr(
        forest,
        "_draw_counts",
        lambda fraction: np.ones(forest._SAMPLING_RESOLUTION, np.uint8),
    )
    binned_model = learner.fit(examples, params)
    assert type(binned_model) is not type(spark_ml_model)
    assert outputs(binned_model, examples) == approx(
        outputs(spark_ml_model, examples), abs=1e-9
    )
    assert binned_model.importances(4) == approx(
        spark_ml_model.importances(4), abs=1e-9
    )


def test_forest_on_large_input_uses_binning_and_round_trips(
    spark, monkeypatch, tmp_path
):
    examples = make_examples(spark, THREE_CLASS_LABEL, 3, size=100_000)
    monkeypatch.setattr(
        trees, "fit_estimator", lambda *_: pytest.fail("fitted row by row")
    )
    model = RFC.fit(examples, {"trees": 12, "depth": 4})
    probabilities = outputs(model, examples)
    assert (model.tree_count(), model.importances(4)[3]) == (12, 0)
    assert len({tree.leaves.tobytes() for tree in model.trees}) == 12
    assert probabilities.sum(axis=1) == approx(1.0)
    assert (
        probabilities.argmax(axis=1)
        == values(examples.rows.filter("_id < 3001"), "_label", "_id")
    ).mean() > 0.65
    save_state(spark, model, str(tmp_path))
    assert (outputs(load_state(spark, str(tmp_path)), examples) == probabilities).all()


@pytest.mark.parametrize("share", [0.1, 1.0])
def test_bootstrap_counts_follow_poisson_distribution(share):
    counts = forest._draw_counts(share)
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == approx(
        (share, share, np.exp(-share)), abs=1e-3
    )


def test_forest_with_all_features_aggregates_only_smaller_sibling(spark, monkeypatch):
    examples = make_examples(spark, THREE_CLASS_LABEL, 3)
    params = {"trees": 2, "depth": 4, "features_per_split": "all"}
    total_count = spark.sparkContext.accumulator(0)
    original_sums = forest._sums

    def spy_sums(*args):
        for record in original_sums(*args):
            total_count.add(int(np.frombuffer(record[-1], record[-2]).sum()))
            yield record

    force_binned_fitting(monkeypatch)
    monkeypatch.setattr(forest, "_sums", spy_sums)
    RFC.fit(examples, params | {"depth": 1})
    root_level_count, total_count.value = total_count.value, 0
    RFC.fit(examples, params)
    assert (
        root_level_count
        < total_count.value
        <= root_level_count + 3 * root_level_count / 2
    )
