"""Test block-based multilayer perceptron training against Spark ML."""

import numpy as np
import pytest
from pytest import approx

from tabsmith.models import network
from tabsmith.models.examples import Examples
from tabsmith.models.learners import MLPC, perceptron
from tabsmith.sources.state import load_state, save_state
from tests.brute_force import values


def make_examples(spark, label_expr, class_count):
    df = spark.range(0, 3100, 1, 1).selectExpr(
        "id",
        "randn(1) AS a",
        "randn(2) AS b",
        "randn(3) AS noise",
        "int(id % 3) AS _fold",
    )
    return Examples.of_columns(
        df.selectExpr("*", f"{label_expr} AS _label"), "id", ["a", "b"], class_count
    )


@pytest.mark.parametrize(
    "label, class_count, hidden",
    [
        ("IF(a + noise > 0.5, 2, IF(a * b > 0, 1, 0))", 3, [8, 4, 8]),
        ("IF(a > 0, 1, 0)", 2, [4]),
    ],
)
def test_block_training_matches_spark_ml(
    spark, tmp_path, monkeypatch, label, class_count, hidden
):
    examples = make_examples(spark, label, class_count)

    def predict_probabilities(model):
        return np.array(values(model.score(examples.rows, "output"), "output", "_id"))

    params = {"hidden_layers": hidden, "iterations": 15}
    expected = predict_probabilities(MLPC.fit(examples, params, held_out=0))
    monkeypatch.setattr(perceptron, "_LEAST_BLOCK_FIT_ROWS", 0)
    model = MLPC.fit(examples, params, held_out=0)
    assert model.model.getMaxIter() == 0
    save_state(spark, model, str(tmp_path))
    assert predict_probabilities(load_state(spark, str(tmp_path))) == approx(
        expected, abs=1e-7
    )


def test_executor_aggregation_matches_driver_aggregation(spark, monkeypatch):
    df = make_examples(spark, "IF(a > noise, 1, 0)", 2).rows.repartition(8, "_fold")
    weights = np.random.default_rng(0).normal(size=17)
    with network.cross_entropy(df, [2, 3, 2]) as objective:
        driver_result = np.hstack(objective(weights))
        monkeypatch.setattr(network, "_MAX_COLLECTED_BYTES", 0)
        assert np.hstack(objective(weights)) == approx(driver_result, rel=1e-12)


def test_blocks_are_cached_deserialized(spark):
    with network.cross_entropy(
        make_examples(spark, "IF(a > 0, 1, 0)", 2).rows, [2, 3, 2]
    ) as objective:
        blocks, _ = objective.args
        assert blocks.getStorageLevel().deserialized
