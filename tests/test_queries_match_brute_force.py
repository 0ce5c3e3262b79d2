"""Compare deterministic jobs that have no SQL equivalent with NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import regex
from pytest import approx

from tabsmith.queries import (
    cleaning,
    ensembles,
    features,
    imputation,
    outliers,
    selection,
    text,
)
from tabsmith.queries.inputs import CLAIM_AMOUNTS, SENSORS
from tests import brute_force
from tests.brute_force import local, read, ridge, standardize


@pytest.fixture(scope="module")
def runs(hostile_dir):
    return read(hostile_dir, "sensor_runs")


@pytest.fixture(scope="module")
def training(runs):
    return runs[~runs.is_test]


@pytest.fixture(scope="module")
def standard(training):
    return standardize(training[SENSORS], training)


def fold_predictions(standardized, training, fold, penalty):
    in_fold = standardized.index % 5 == fold
    return training.output_grams[in_fold], ridge(
        standardized[~in_fold],
        training.output_grams[~in_fold],
        penalty,
        standardized[in_fold],
    )


def test_screen_pairwise_features(spark, hostile_dir, standard):
    result = local(
        features.screen_pairwise_features(spark, hostile_dir),
        "first_parent",
        "second_parent",
        "operation",
    )
    selected = standard.copy()
    pairs = list(combinations([name for name in SENSORS[:7] if name in standard], 2))
    assert len(result) == 6 * len(pairs)
    for first, second in pairs:
        a, b = standard[first], standard[second]
        b_over_a = b / a.replace(0, 2.0**-52)
        a_over_b = a / b.replace(0, 2.0**-52)
        candidates = {
            "+": a + b,
            "-": a - b,
            "-rev": b - a,
            "*": a * b,
            "/": a_over_b,
            "/rev": b_over_a,
        }
        for operation, candidate in candidates.items():
            max_correlation = selected.corrwith(candidate).abs().max()
            expected = [approx(max_correlation), max_correlation <= 0.2]
            assert result.loc[first, second, operation].tolist() == expected
            if max_correlation <= 0.2:
                selected[first + operation + second] = candidate


def test_text_svd_features(spark, hostile_dir):
    tickets = read(hostile_dir, "help_tickets")
    tokenized = (
        pd.Series(regex.findall(r"[\p{L}\p{N}_]{2,}", body.lower()))
        for body in tickets.body.fillna("")
    )
    counts = pd.DataFrame(
        [tokens.value_counts().to_dict() for tokens in tokenized], tickets.index
    ).fillna(0)
    is_train = ~tickets.is_test
    doc_freq = (counts[is_train] > 0).sum()
    doc_freq = doc_freq[doc_freq.between(0.05 * is_train.sum(), 0.99 * is_train.sum())]
    tfidf = counts[doc_freq.index] * (np.log((1 + is_train.sum()) / (1 + doc_freq)) + 1)
    tfidf = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0).fillna(0).to_numpy()
    projected = tfidf @ np.linalg.svd(tfidf[is_train])[2].T
    explained = (
        projected[is_train].var(axis=0).cumsum() / tfidf[is_train].var(axis=0).sum()
    )
    num_components = (1 + len(doc_freq)) // 2
    while explained[num_components - 1] < 0.9:
        num_components = (num_components + len(doc_freq)) // 2

    result = local(text.text_svd_features(spark, hostile_dir), "row_id")
    assert set(result.components) == {num_components}
    assert result.explained.to_numpy() == approx(explained[num_components - 1])
    assert np.abs(np.stack(result.features)) == approx(
        np.abs(projected[:, :num_components]), abs=1e-7
    )
    assert result.vector_length.to_numpy() == approx(
        np.linalg.norm(projected[:, :num_components], axis=1)
    )


def test_approx_quartiles(spark, small_dir):
    readings = read(small_dir, "sensor_runs")
    for name, row in (
        local(outliers.approx_quartiles(spark, small_dir), "column_name")
        .loc[SENSORS]
        .iterrows()
    ):
        column = readings[name].dropna()
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            assert (column < estimate).sum() <= (probability + 0.001) * len(column) + 1
            assert (column <= estimate).sum() >= (probability - 0.001) * len(column) - 1
        expected = [len(column), (~column.between(row.low_fence, row.high_fence)).sum()]
        assert [row.value_count, row.outside_count] == expected


def test_approx_column_roles(spark, small_dir):
    result = local(
        cleaning.approx_column_roles(spark, small_dir), "table_name", "column_name"
    )
    for table in ("train_claims", "sensor_runs"):
        for name, column in read(small_dir, table).reset_index().items():
            row = result.loc[table, name]
            assert [row.row_count, row.missing_count] == [
                len(column),
                column.isna().sum(),
            ]
            assert row.distinct_estimate == approx(column.nunique(), rel=0.05)
    roles = result.role["train_claims"][["balance", "cover_level", "remarks"]].tolist()
    assert roles == ["continuous", *["categorical"] * 2]


def test_approx_impute_knn(spark, hostile_dir, runs, training):
    columns = SENSORS[:12]
    result = local(
        imputation.approx_impute_knn(spark, hostile_dir), "row_id", "column_name"
    )
    assert len(result) == runs[columns].isna().sum().sum()
    for (row_id, name), imputed in result.iterrows():
        point = runs.loc[row_id, columns].to_numpy(float)
        exact_distances = brute_force.donor_distances(
            point, training[columns].to_numpy(), training.index, columns.index(name)
        )
        assert len(set(imputed.donors)) == min(len(exact_distances), 5)
        assert (
            exact_distances[imputed.donors].to_numpy()
            <= 1.2**2 * exact_distances.to_numpy()[:5]
        ).all()
        assert imputed.filled == approx(
            training.loc[imputed.donors, name].mean(), nan_ok=True
        )


def test_classification_mutual_info_matches_knn_estimate(spark, hostile_dir):
    claims = read(hostile_dir, "train_claims")
    for name, row in (
        local(selection.mutual_info_continuous(spark, hostile_dir), "feature")
        .loc[CLAIM_AMOUNTS]
        .iterrows()
    ):
        non_null = claims.dropna(subset=name)
        expected = brute_force.mutual_info_classification(
            non_null[name], non_null.outcome
        )
        assert row.tolist() == [
            len(non_null),
            approx(expected, abs=0.02 + 2 / np.sqrt(len(non_null))),
        ]


def test_regression_mutual_info_matches_knn_estimate(spark, small_dir):
    training = read(small_dir, "sensor_runs").query("not is_test")
    result = local(selection.select_features_mutual_info(spark, small_dir), "feature")
    for name, row in result.loc[SENSORS].iterrows():
        non_null = training.dropna(subset=name)
        expected = (
            brute_force.mutual_info_regression(non_null[name], non_null.output_grams)
            if non_null[name].nunique() > 1
            else 0
        )
        expected_row = [
            len(non_null),
            approx(expected, abs=0.02 + 3 / np.sqrt(len(non_null))),
        ]
        assert [row.row_count, row.mutual_info] == expected_row
    assert result.kept.equals(result.mutual_info > 0.01 * result.mutual_info.max())


def test_stack_standard_classes(spark, hostile_dir):
    base_models = ensembles.STACKED_CLASSIFIERS
    predictions = read(hostile_dir, "fold_classes").dropna(subset=base_models)
    result = local(ensembles.stack_standard_classes(spark, hostile_dir), "row_id")
    assert result.index.equals(predictions.index)
    for (run_id, fold), holdout in predictions.groupby(["run_id", "fold"]):
        train = predictions[(predictions.run_id == run_id) & (predictions.fold != fold)]
        fold_result = result.loc[holdout.index]
        if train.empty:
            assert fold_result[["predicted", "confidence"]].isna().all(axis=None)
            continue
        probs = brute_force.balanced_logistic(
            train[base_models], train.actual, holdout[base_models], steps=1500
        )
        predicted_class_probs = probs[
            range(len(holdout)),
            np.searchsorted(np.unique(train.actual), fold_result.predicted),
        ]
        assert fold_result.confidence.to_numpy() == approx(probs.max(axis=1), abs=1e-3)
        assert predicted_class_probs == approx(probs.max(axis=1), abs=1e-3)


def test_stack_probabilities(spark, hostile_dir):
    prob_columns = [f"{name}_probs" for name in ensembles.STACKED_CLASSIFIERS]
    result = local(ensembles.stack_probabilities(spark, hostile_dir), "row_id")
    expected_count = 0
    for _, run in read(hostile_dir, "fold_classes").groupby("run_id"):
        num_classes = int(run.log_reg_probs.str.len().max())
        is_complete = run[prob_columns].map(
            lambda vector: vector is not None
            and np.isfinite(vector).sum() == len(vector) == num_classes
        )
        run = run[is_complete.all(axis=1)]
        probs = np.stack([np.stack(run[name]) for name in prob_columns], axis=2)
        expected_count = expected_count + len(run)
        for fold in run.fold.unique():
            in_fold = (run.fold == fold).to_numpy()
            fold_result = result.loc[run.index[run.fold == fold]]
            if in_fold.all():
                assert fold_result[["predicted", "top_value"]].isna().all(axis=None)
                continue
            class_scores = np.array(
                [
                    ridge(
                        probs[~in_fold, c],
                        run.actual[~in_fold] == c,
                        1.0,
                        probs[in_fold, c],
                    )
                    for c in range(num_classes)
                ]
            )
            assert fold_result.top_value.to_numpy() == approx(class_scores.max(axis=0))
            expected = (
                (class_scores >= class_scores.max(axis=0) - 1e-9)
                .argmax(axis=0)
                .tolist()
            )
            assert fold_result.predicted.tolist() == expected
    assert len(result) == expected_count


def _class_stack_f1(run: pd.DataFrame, base_models: list[str], method: str) -> float:
    def predict_from_labels(holdout: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
        probs = brute_force.balanced_logistic(
            train[base_models], train.actual, holdout[base_models], steps=1500
        )
        return np.unique(train.actual)[probs.argmax(axis=1)]

    def predict_from_probabilities(
        holdout: pd.DataFrame, train: pd.DataFrame
    ) -> np.ndarray:
        holdout_probs, train_probs = (
            np.dstack([np.stack(pdf[f"{name}_probs"]) for name in base_models])
            for pdf in (holdout, train)
        )
        class_scores = [
            ridge(
                train_probs[:, label],
                train.actual == label,
                1.0,
                holdout_probs[:, label],
            )
            for label in range(holdout_probs.shape[1])
        ]
        return np.argmax(class_scores, axis=0)

    predict = predict_from_labels
    if method.startswith("prob_based"):
        prob_vectors = run[[f"{name}_probs" for name in base_models]]
        num_classes = prob_vectors.iloc[:, 0].str.len().max()
        is_complete = prob_vectors.map(
            lambda vector: vector is not None
            and np.isfinite(vector).sum() == len(vector) == num_classes
        )
        predict, run = predict_from_probabilities, run[is_complete.all(axis=1)]
    return np.mean(
        [
            brute_force.weighted_f1(
                holdout.actual,
                pd.Series(predict(holdout, run.drop(holdout.index)), holdout.index),
            )
            for _, holdout in run.groupby("fold")
        ]
    )


def test_choose_best_class_ensemble(spark, hostile_dir):
    result = local(
        ensembles.choose_best_class_ensemble(spark, hostile_dir), "run_id", "method"
    )
    stacking_methods = ["standard_3", "standard_2", "prob_based_3", "prob_based_2"]
    assert set(stacking_methods) <= set(result.index.get_level_values("method"))
    for run_id, run in read(hostile_dir, "fold_classes").groupby("run_id"):
        folds = [holdout for _, holdout in run.groupby("fold")]
        base_scores = {
            name: np.mean(
                [
                    brute_force.weighted_f1(holdout.actual, holdout[name])
                    for holdout in folds
                ]
            )
            for name in ensembles.CLASSIFIERS
            if run[name].notna().all()
        }
        if not base_scores:
            assert run_id not in result.index
            continue
        ranked = sorted(base_scores, key=lambda name: -round(base_scores[name], 9))
        methods = result.loc[run_id]
        should_stack = len(folds) > 1 and round(base_scores[ranked[0]], 9) not in (0, 1)
        expected = [
            name
            for name in stacking_methods
            if should_stack and int(name[-1]) <= len(ranked)
        ]
        assert set(methods.index) == {"best_model", *expected}
        assert methods.score["best_model"] == approx(base_scores[ranked[0]])
        for name in expected:
            base_models = ranked[: int(name[-1])]
            assert list(methods.members[name]) == base_models
            assert methods.score[name] == approx(
                _class_stack_f1(run, base_models, name)
            )
        best_method = methods.score[["best_model", *expected]].round(9).idxmax()
        assert list(methods.index[methods.chosen]) == [best_method]


def test_choose_best_ensemble(spark, hostile_dir):
    model_names, expected = ensembles.REGRESSORS, {}
    for run_id, run in read(hostile_dir, "fold_values").dropna().groupby("run_id"):
        folds = [
            (holdout, run.drop(holdout.index)) for _, holdout in run.groupby("fold")
        ]
        if len(folds) < 2 or any(holdout.actual.nunique() < 2 for holdout, _ in folds):
            continue
        base_scores = {
            name: np.mean(
                [
                    brute_force.r_squared(holdout.actual, holdout[name])
                    for holdout, _ in folds
                ]
            )
            for name in model_names
        }
        ranked = sorted(model_names, key=lambda name: -base_scores[name])
        methods = {"best_model": (ranked[:1], base_scores[ranked[0]])}
        for base_models in [ranked, ranked[:2]] if base_scores[ranked[0]] != 1 else []:
            fold_results = [
                (
                    holdout.actual,
                    ridge(train[base_models], train.actual, 1.0, holdout[base_models]),
                )
                for holdout, train in folds
            ]
            methods[f"standard_{len(base_models)}"] = base_models, np.mean(
                [brute_force.r_squared(*pair) for pair in fold_results]
            )
        best_method = max(methods, key=lambda name: methods[name][1])
        expected |= {
            (run_id, name): (entry[0], approx(entry[1]), name == best_method)
            for name, entry in methods.items()
        }
    result = ensembles.choose_best_ensemble(spark, hostile_dir).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in result} == expected
