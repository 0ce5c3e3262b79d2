"""Test learners, metrics, tuning and stacking on small synthetic datasets."""

import time
from itertools import count

import numpy as np
import pytest
from pytest import approx

from tabsmith.cluster import map_concurrently
from tabsmith.errors import InvalidRequestError
from tabsmith.models.examples import Examples
from tabsmith.models.learners import (
    GBC,
    GBR,
    LOG_REG,
    MLPC,
    RFC,
    RFR,
    RIDGE_REG,
    base,
    linear,
)
from tabsmith.models.learners.base import PARALLEL_FITS_SETTING, fit_estimator
from tabsmith.models.learners.trees import best_tree_count
from tabsmith.models.linear import lasso_weights
from tabsmith.models.metrics import (
    compute_classification_metrics,
    to_ranking_score,
    resolve_metric,
)
from tabsmith.sources.state import load_state, save_state
from tabsmith.stats.moments import Moments
from tests.brute_force import values


def make_examples(spark, label_expr, class_count, features=("a", "b")):
    df = spark.range(0, 240, 1, 1).selectExpr(
        "id",
        "randn(1) AS a",
        "randn(2) AS b",
        "randn(3) AS noise",
        "int(id % 3) AS _fold",
    )
    return Examples.of_columns(
        df.selectExpr("*", f"{label_expr} AS _label"), "id", features, class_count
    )


@pytest.fixture(scope="module")
def classes(spark):
    return make_examples(
        spark, "CASE WHEN a + noise / 3 > 0.5 THEN 2 WHEN b > 0 THEN 1 ELSE 0 END", 3
    )


def outputs(model, examples):
    return np.array(values(model.score(examples.rows, "output"), "output", "_id"))


def test_classification_metrics_match_hand_computed_values(frame):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 7)]
    metrics = compute_classification_metrics(
        frame("actual int, predicted int", pairs), []
    ).first()
    assert tuple(metrics) == approx(
        (5, 5, (2 / 3 + 1) / 3, (3 + 0.5) / 5, 3 / 5, (3 * 0.8 + 2 / 3) / 5)
    )
    null_prediction_df = frame("actual int, predicted int", [(0, 0), (1, None)])
    result = compute_classification_metrics(null_prediction_df, []).first()
    assert result == (2, 1, *[None] * 4)


def test_metric_resolution_and_ranking():
    assert resolve_metric("regression", "-") == "r2"
    assert resolve_metric("classification", None) == "f1_weighted"
    assert (
        to_ranking_score("nrmse", 0.1)
        > to_ranking_score("nrmse", 0.2)
        > to_ranking_score("nrmse", None)
    )
    with pytest.raises(InvalidRequestError):
        resolve_metric("regression", "f1_weighted")


@pytest.mark.parametrize(
    "learner, settings",
    [
        (LOG_REG, {}),
        (RFC, {"trees": 5}),
        (GBC, {"trees": 2}),
        (MLPC, {"iterations": 8}),
    ],
)
def test_classifiers_are_accurate_and_round_trip(
    spark, classes, tmp_path, learner, settings
):
    model = learner.fit(classes, settings)
    probabilities = outputs(model, classes)
    assert probabilities.sum(axis=1) == approx(1.0)
    assert (
        probabilities.argmax(axis=1) == values(classes.rows, "_label", "_id")
    ).mean() > 0.75
    save_state(spark, model, str(tmp_path))
    assert outputs(load_state(spark, str(tmp_path)), classes) == approx(probabilities)


def test_predicts_constant_with_single_class_or_no_features(spark):
    one_class = make_examples(spark, "1", 2)
    no_features = make_examples(spark, "id", 0, features=())
    assert (outputs(LOG_REG.fit(one_class), one_class) == [0, 1]).all()
    assert (outputs(RFR.fit(no_features), no_features) == 119.5).all()


def test_early_stopping_truncates_to_best_tree_count(spark, tmp_path):
    assert best_tree_count([3, 2, 1, *[5] * 20, 0]) == 3
    assert best_tree_count([3, *[5] * 19, 0]) == 21
    examples = make_examples(spark, "IF(noise > 0, 1, 0)", 2)
    model = GBC.fit(
        examples, {"trees": 6, "learning_rate": 1.0, "early_stopping": True}
    )
    save_state(spark, model, str(tmp_path))
    assert model.tree_count() < 6
    assert outputs(load_state(spark, str(tmp_path)), examples) == approx(
        outputs(model, examples)
    )


def test_truncated_model_matches_model_trained_with_same_tree_count(spark):
    examples = make_examples(spark, "IF(a + noise > b, 1, 0)", 2)
    small_model, large_model = (
        GBC.fit(examples, {"trees": num_trees, "early_stopping": False})
        for num_trees in (2, 5)
    )
    truncated_model = large_model.first_trees(2)
    assert (truncated_model.tree_count(), large_model.tree_count()) == (2, 5)
    assert outputs(truncated_model, examples) == approx(outputs(small_model, examples))
    assert truncated_model.importances(2) == approx(small_model.importances(2))


def test_lasso_from_moments():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 3))
    target = 2 * features[:, 0] + 5 + rng.normal(size=2000)
    weights = lasso_weights(Moments.of(np.column_stack([features, target])))[0]
    assert weights == approx([2, 0, 0, 5], abs=0.08)


def test_ridge_on_wide_input_matches_moment_based_fit(spark, monkeypatch):
    examples = make_examples(spark, "1000 + 30 * a + noise", 0)
    expected = outputs(RIDGE_REG.fit(examples, {"penalty": 100.0}), examples)
    monkeypatch.setattr(linear, "_MAX_MOMENT_WIDTH", 0)
    assert outputs(RIDGE_REG.fit(examples, {"penalty": 100.0}), examples) == approx(
        expected, abs=0.05
    )


def test_absolute_loss_keeps_improving_on_large_scale_labels(spark):
    examples = make_examples(
        spark, "1e6 * (3 * a + b)", 0, features=("a", "b", "noise")
    )
    labels = np.array(values(examples.rows, "_label", "_id"))
    params = {"loss": "absolute", "features_per_split": "all"}
    single_tree, boosted = (
        GBR.fit(examples, params | {"trees": num_trees}) for num_trees in (1, 12)
    )
    errors = [
        np.abs(outputs(model, examples) - labels).mean()
        for model in (single_tree, boosted)
    ]
    assert errors[1] < 0.7 * errors[0]
    importances = boosted.importances(3)
    assert importances == sorted(importances, reverse=True)
    assert single_tree.importances(3) == approx(
        single_tree.model.model.featureImportances.toArray()
    )


def test_parallel_fits_setting_limits_concurrency(spark):
    active_fits, active_counts = [], []

    class SlowEstimator:
        def hasParam(self, name):
            return False

        def fit(self, df):
            active_fits.append(self)
            time.sleep(0.05)
            active_counts.append(len(active_fits))
            active_fits.remove(self)

    session = spark.newSession()
    session.conf.set(PARALLEL_FITS_SETTING, "2")
    map_concurrently(
        lambda _: fit_estimator(SlowEstimator(), session.range(1)), range(8)
    )
    assert max(active_counts) <= 2


@pytest.mark.parametrize(
    "learner, overlaps", [(GBC, True), (MLPC, True), (LOG_REG, True), (RFC, False)]
)
def test_cluster_increases_parallelism_only_for_fits_with_small_caches(
    spark, classes, monkeypatch, learner, overlaps
):
    recorded_limits = []
    original_parallel_fits = base.parallel_fits

    def spy_parallel_fits(*args):
        recorded_limits.append(limit := original_parallel_fits(*args))
        return limit

    monkeypatch.setattr(base, "is_single_machine", lambda _: False)
    monkeypatch.setattr(base, "parallel_fits", spy_parallel_fits)
    learner.fit(classes, {"trees": 1, "depth": 1, "iterations": 1})
    assert set(recorded_limits) == {12 if overlaps else 2}
    assert original_parallel_fits(spark, 2**40) == 2


def test_forest_caches_node_ids_only_within_memory_budget(classes, monkeypatch):
    params = {"trees": 4, "depth": 3}
    with_cache = RFC.fit(classes, params)
    monkeypatch.setattr(
        "tabsmith.models.learners.trees._REMEMBERED_BYTES_PER_SLOT", 1000
    )
    without_cache = RFC.fit(classes, params)
    assert (
        with_cache.model.getCacheNodeIds(),
        without_cache.model.getCacheNodeIds(),
    ) == (True, False)
    assert outputs(with_cache, classes) == approx(
        outputs(without_cache, classes), abs=1e-12
    )
