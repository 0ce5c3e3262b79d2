"""Test gradient boosting on binned blocks against Spark ML, using synthetic data."""

import numpy as np
import pytest
from pytest import approx

from tabsmith.models import boosting
from tabsmith.models.bins import TrainingSet, binned
from tabsmith.models.learners import GBC, GBR, trees
from tabsmith.sources.state import load_state, save_state
from tests.brute_force import values
from tests.test_binned_forests import (
    REGRESSION_LABEL,
    THREE_CLASS_LABEL,
    force_binned_fitting,
    make_examples,
    outputs,
)


@pytest.mark.parametrize(
    "learner, label, class_count, choice",
    [
        (GBC, THREE_CLASS_LABEL, 3, {}),
        (GBC, "IF(a > noise, 1, 0)", 2, {"early_stopping": False}),
        (GBR, REGRESSION_LABEL, 0, {"loss": "squared"}),
        (GBR, REGRESSION_LABEL, 0, {"loss": "absolute"}),
    ],
)
def test_binned_boosting_matches_spark_ml_without_sampling(
    spark, monkeypatch, learner, label, class_count, choice
):
    examples = make_examples(spark, label, class_count)
    params = {
        "trees": 5,
        "depth": 2,
        "min_leaf_rows": 15,
        "features_per_split": "all",
    } | choice
    spark_ml_model = learner.fit(examples, params)
    force_binned_fitting(monkeypatch)
    monkeypatch.setattr(
        trees, "fit_estimator", lambda *_: pytest.fail("fitted row by row")
    )
    binned_model = learner.fit(examples, params)
    assert binned_model.tree_count() == spark_ml_model.tree_count()
    assert outputs(binned_model, examples) == approx(
        outputs(spark_ml_model, examples), abs=1e-9
    )
    assert binned_model.importances(4) == approx(
        spark_ml_model.importances(4), abs=1e-9
    )


def test_boosting_on_large_input_stops_early(spark, monkeypatch, tmp_path):
    examples = make_examples(spark, "IF(noise > 0, 1, 0)", 2, size=100_000)
    pass_ids = []
    original_total = boosting._total
    monkeypatch.setattr(trees, "PATIENCE", 2)
    monkeypatch.setattr(
        boosting,
        "_total",
        lambda sums: pass_ids.append(sums.id()) or original_total(sums),
    )
    model = GBC.fit(examples, {"learning_rate": 1.0, "depth": 1, "row_share": 0.5})
    assert model.tree_count() + 2 <= len(pass_ids) < 30
    save_state(spark, model, str(tmp_path))
    assert (
        outputs(load_state(spark, str(tmp_path)), examples) == outputs(model, examples)
    ).all()


def test_early_stopping_one_submodel_does_not_stop_others(spark):
    df = make_examples(spark, REGRESSION_LABEL, 0).rows
    tree_params = GBR._growth(df, 3001, GBR.defaults() | {"depth": 1})
    booster = boosting.Booster([tree_params] * 2, "squared", 0.1, rounds=6)
    with binned(
        [TrainingSet(df, tree_params.edges, "_id % 10 = 0")] * 2, 0, tasks=2
    ) as blocks:
        results = booster.fit(
            blocks, [None], lambda fit_key, losses: fit_key == (0, None)
        )
    (stopped_trees, stopped_losses), (full_trees, full_losses) = (
        results[0, None],
        results[1, None],
    )
    assert (len(stopped_trees), len(full_trees)) == (4, 6)
    assert stopped_losses == approx(full_losses[:4])
