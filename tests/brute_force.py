"""Single-machine reference implementations of calculations that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table, deduplicated and sorted by ``row_id``, with non-finite floats replaced by NaN."""
    pdf = (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .drop_duplicates("row_id")
        .set_index("row_id")
        .sort_index()
    )
    floats = pdf.select_dtypes("float")
    return pdf.assign(**floats.where(np.isfinite(floats)))


def local(df: DataFrame, *keys: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(keys), verify_integrity=True).sort_index() if keys else pdf
    )


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def standardize(train_pdf: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
    train_pdf = train_pdf.loc[:, train_pdf.nunique() > 1]
    means = train_pdf.mean()
    return (pdf[train_pdf.columns].fillna(means) - means) / train_pdf.fillna(means).std(
        ddof=0
    )


def claim_features(claims: pd.DataFrame) -> pd.DataFrame:
    numeric_columns = [
        "claim_amount",
        "vehicle_value",
        "odometer_km",
        "trust_score",
        "balance",
        "cover_level",
        "prior_claims",
    ]
    return (
        claims[numeric_columns]
        .assign(police_report=claims.police_report.eq(True))
        .astype(float)
    )


def ridge(features, target, penalty: float, test_features) -> np.ndarray:
    """Fit ridge regression by augmented least squares and return predictions for ``test_features``."""
    features = np.asarray(features, float)
    target = np.asarray(target, float)
    means = features.mean(axis=0)
    num_features = features.shape[1]
    augmented = np.vstack([features - means, np.sqrt(penalty) * np.eye(num_features)])
    weights = np.linalg.lstsq(
        augmented, np.append(target - target.mean(), np.zeros(num_features))
    )[0]
    return (np.asarray(test_features, float) - means) @ weights + target.mean()


def balanced_logistic(features, labels, test_features, steps: int = 6000) -> np.ndarray:
    """Fit class-balanced logistic regression by accelerated gradient descent and predict class probabilities."""
    features = np.asarray(features, float)
    means = features.mean(axis=0)
    inputs, test_features = (
        np.column_stack([rows - means, np.ones(len(rows))])
        for rows in (features, np.asarray(test_features, float))
    )
    one_hot = pd.get_dummies(np.asarray(labels)).to_numpy(float)
    sample_weights = one_hot @ (len(one_hot) / (one_hot.shape[1] * one_hot.sum(axis=0)))
    update_mask = np.array([0.0, 1.0]) if one_hot.shape[1] == 2 else 1.0
    penalty_mask = np.append(np.ones(features.shape[1]), 0.0)[:, None]
    learning_rate = 1 / (
        np.linalg.norm(inputs * np.sqrt(sample_weights)[:, None], 2) ** 2 / 2 + 1
    )

    def predict_proba(rows, weights):
        scores = np.exp(rows @ weights - (rows @ weights).max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    weights = lookahead = np.zeros((inputs.shape[1], one_hot.shape[1]))
    for step in range(steps):
        errors = (predict_proba(inputs, lookahead) - one_hot) * sample_weights[:, None]
        gradient = inputs.T @ errors + penalty_mask * lookahead
        weights, previous_weights = (
            lookahead - learning_rate * gradient * update_mask,
            weights,
        )
        lookahead = weights + min(step / (step + 3), 0.99) * (
            weights - previous_weights
        )
    return predict_proba(test_features, weights)


def r_squared(actual, predicted) -> float:
    actual = np.asarray(actual, float)
    return (
        1
        - ((actual - np.asarray(predicted)) ** 2).sum()
        / ((actual - actual.mean()) ** 2).sum()
    )


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    def f1(label) -> float:
        return (
            2
            * ((actual == label) & (predicted == label)).sum()
            / ((actual == label).sum() + (predicted == label).sum())
        )

    return sum(
        f1(label) * weight
        for label, weight in actual.value_counts(normalize=True).items()
    )


def mean_recall(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual == predicted).groupby(actual).mean().mean()


def donor_distances(
    point: np.ndarray, donors: np.ndarray, ids: np.ndarray, column_index: int
) -> pd.Series:
    """Return the mean squared distance to each eligible donor, indexed by id and sorted by distance, then id."""
    is_eligible = ~np.isnan(donors[:, column_index]) & (~np.isnan(donors - point)).any(
        axis=1
    )
    distances = pd.Series(
        np.nanmean((donors[is_eligible] - point) ** 2, axis=1), ids[is_eligible]
    )
    return distances.sort_index().sort_values(kind="stable")


def _digamma(counts) -> np.ndarray:
    counts = np.asarray(counts)
    harmonic = np.append(0.0, np.cumsum(1 / np.arange(1, counts.max() + 1)))
    return harmonic[counts - 1] - np.euler_gamma


def _pairwise_distances(column, seed: int) -> np.ndarray:
    column = np.asarray(column, float)
    column = (column - column.mean()) / column.std() + 1e-10 * np.random.default_rng(
        seed
    ).normal(size=len(column))
    return np.abs(column[:, None] - column)


def mutual_info_regression(feature, target) -> float:
    """Estimate mutual information with the Kraskov-Stoegbauer-Grassberger k-NN estimator (k=3)."""
    x_distances = _pairwise_distances(feature, 1)
    y_distances = _pairwise_distances(target, 2)
    radius = np.partition(np.maximum(x_distances, y_distances), 3, axis=1)[:, [3]]
    marginal_terms = sum(
        _digamma((distances < radius).sum(axis=1)).mean()
        for distances in (x_distances, y_distances)
    )
    return max(_digamma([len(x_distances), 3]).sum() - marginal_terms, 0.0)


def mutual_info_classification(feature, labels) -> float:
    """Estimate mutual information with Ross's k-NN estimator (k=3)."""
    codes = pd.factorize(labels)[0]
    distances = _pairwise_distances(feature, 1)
    same_class = codes[:, None] == codes
    radius = np.partition(np.where(same_class, distances, np.inf), 3, axis=1)[:, [3]]
    marginal_terms = (
        _digamma(same_class.sum(axis=1)).mean()
        + _digamma((distances <= radius).sum(axis=1) - 1).mean()
    )
    return max(_digamma([len(distances), 3]).sum() - marginal_terms, 0.0)
