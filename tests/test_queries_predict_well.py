"""Evaluate model training jobs that have no exact expected output by their held-out accuracy."""

import json

import numpy as np
import pytest
from pytest import approx

from tabsmith.queries import (
    ensembles,
    features,
    selection,
    text,
    uploads,
    uploads_sql,
)
from tests.brute_force import local, mean_recall, r_squared, read, weighted_f1
from tests.expected import run_sql

OUTCOMES = ["denied", "paid", "reduced", "referred"]


@pytest.fixture(scope="module")
def new_claims(small_dir):
    return read(small_dir, "score_claims")


@pytest.fixture(scope="module")
def outcomes(new_claims):
    return new_claims.outcome[new_claims.outcome.isin(OUTCOMES)]


@pytest.fixture(scope="module")
def predictions(spark, small_dir, new_claims):
    def run_job(job):
        result = local(job(spark, small_dir), "row_id")
        assert result.index.equals(new_claims.index)
        return result

    return run_job


def check_probabilities(result):
    probs = np.stack(result.probabilities)
    assert probs.min() >= 0
    assert probs.sum(axis=1) == approx(1.0)
    assert result.predicted_outcome.tolist() == [
        OUTCOMES[label] for label in probs.argmax(axis=1)
    ]


def test_text_classifier(spark, small_dir):
    desks = read(small_dir, "help_tickets").query("is_test").desk
    result = local(text.text_classifier(spark, small_dir), "row_id")
    assert weighted_f1(desks, result.predicted_desk) >= 0.6
    assert result.confidence.between(1 / 11, 1).all()


def test_forest_selects_informative_features(spark, small_dir):
    result = local(selection.select_features_forest(spark, small_dir), "feature")
    assert result.importance.sum() == approx(1.0)
    assert result.index[~result.kept].tolist() == ["form_version"]
    strong_features = ["trust_score", "prior_claims"]
    weak_features = ["vehicle_value", "odometer_km"]
    assert (
        result.importance[strong_features].min()
        > result.importance[weak_features].max()
    )


def test_trains_model_for_every_eligible_upload(spark, small_dir):
    tasks = (
        run_sql(uploads_sql.TASK_TYPES, small_dir)
        .to_pandas()
        .set_index(["file_id", "target_column"])
        .sort_index()
    )
    eligible = tasks[
        tasks.task_type.isin(["classification", "regression"]) & (tasks.row_count >= 20)
    ]
    result = local(
        uploads.train_all_uploads(spark, small_dir), "file_id", "target_column"
    )
    assert result.row_count.equals(eligible.row_count)
    assert (result.metric == "r2").tolist() == (
        eligible.task_type == "regression"
    ).tolist()
    assert (result.score <= 1).all()
    assert 0.5 <= result.score[result.row_count >= 200].median() <= 0.97


@pytest.mark.slow
def test_returns_result_for_every_scoring_request(spark, small_dir):
    runs = (
        run_sql(uploads_sql.NUMBERED_RUNS, small_dir)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
    )
    result = local(uploads.score_all_uploads(spark, small_dir), "request_id")
    scored = result[result.status == "scored"]
    assert result.run_no.equals(runs.run_no)
    assert scored.row_count.sum() == result.row_count.sum()
    assert scored.row_count.sum() > 0
    assert scored.score.median() > 0.3


@pytest.mark.slow
def test_boosting_selects_informative_features(spark, small_dir):
    result = local(selection.select_features_boosted(spark, small_dir), "feature")
    assert {"s01", "s02"} <= set(result.importance.nlargest(3).index)
    assert result.importance.sum() == approx(1.0)
    assert not result.kept["s32"]


@pytest.mark.slow
def test_feature_construction_finds_interaction_term(spark, large_dir):
    result = local(features.construct_features(spark, large_dir), "feature")
    assert {"s01", "s02"} in [
        {row.first_parent, row.second_parent} for row in result.itertuples()
    ]
    assert len(result) <= 3
    assert result.importance.is_monotonic_decreasing


@pytest.mark.slow
def test_out_of_fold_predictions(spark, small_dir):
    result = local(
        ensembles.out_of_fold_predictions(spark, small_dir), "model", "row_id"
    )
    assert result.fold["rfc"].equals(result.fold["log_reg"])
    for _, model_result in result.groupby("model"):
        assert len(model_result) == len(read(small_dir, "train_claims"))
        assert 0.55 <= mean_recall(model_result.actual, model_result.predicted) <= 0.85


@pytest.mark.slow
def test_stacked_prediction(predictions, outcomes):
    result = predictions(ensembles.stacked_prediction)
    assert result.groupby(["log_reg", "rfc"]).standard_2.nunique().max() == 1
    assert weighted_f1(outcomes, result.standard_2[outcomes.index]) >= 0.48
    assert weighted_f1(outcomes, result.prob_based_2[outcomes.index]) >= 0.62
