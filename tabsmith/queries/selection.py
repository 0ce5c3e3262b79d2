"""Feature selection jobs that rank features and drop the uninformative ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import get_output_dir, create_small_df, run_concurrently
from tabsmith.models.importance import BOOSTED, FOREST, INFORMATION, feature_importances
from tabsmith.operators.cleaning import DropColumns
from tabsmith.operators.imputation import fit_median_fill
from tabsmith.operators.selection import (
    MIN_RELATIVE_INFORMATION,
    discard_unimportant,
    relative_to_best,
)
from tabsmith.operators.target import Target, fit_class_target
from tabsmith.queries.inputs import (
    CLAIM_AMOUNTS,
    CLAIM_NUMBERS,
    ID,
    POLICE_REPORT_AS_NUMBER,
    SENSOR_TARGET,
    SENSORS,
    sensor_runs,
    train_claims,
    get_train_split,
)
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import write_table
from tabsmith.stats.information import (
    Information,
    estimated_information,
    exact_information,
)

CATEGORIES = [
    "broker_id",
    "district",
    "channel",
    "vehicle_model",
    "garage",
    "currency",
    "cover_level",
    "prior_claims",
    "police_report",
]


def mutual_info_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical claim features by their exact mutual information with the outcome."""
    mutual_info = exact_information(
        train_claims(spark, data_dir), CATEGORIES, "outcome"
    )
    return _select_by_mutual_info(spark, mutual_info)[1].drop("row_count")


def mutual_info_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutual information between each continuous claim feature and the outcome."""
    mutual_info = estimated_information(
        train_claims(spark, data_dir), CLAIM_AMOUNTS, "outcome", continuous_target=False
    )
    records = ((name, info.rows, info.nats) for name, info in mutual_info.items())
    return create_small_df(
        spark, records, "feature string, row_count bigint, mutual_info double"
    )


def select_features_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sensors for linear models by their mutual information with the target."""
    runs_df = sensor_runs(spark, data_dir, spread=True)
    mutual_info = estimated_information(
        get_train_split(runs_df), SENSORS, SENSOR_TARGET, continuous_target=True
    )
    selector, report_df = _select_by_mutual_info(spark, mutual_info)
    _save_selection(selector, runs_df, INFORMATION)
    return report_df


def select_features_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select claim features for tree models by their importance in a class-balanced random forest."""
    claims_df = train_claims(spark, data_dir)
    numeric_columns = [*CLAIM_NUMBERS, "form_version"]
    imputer, target = run_concurrently(
        lambda: fit_median_fill(claims_df, numeric_columns),
        lambda: fit_class_target(claims_df, "outcome"),
    )
    train_df = target.with_label(
        imputer.apply(POLICE_REPORT_AS_NUMBER.apply(claims_df))
    )
    features = [*numeric_columns, "police_report"]
    importances = feature_importances(
        train_df, ID, features, target.class_count, FOREST
    )
    return _select_by_importance(importances, claims_df, FOREST)


def select_features_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sensors by their importance in boosted regression trees."""
    runs_df = sensor_runs(spark, data_dir)
    train_df = Target(SENSOR_TARGET).with_label(get_train_split(runs_df))
    imputed_df = fit_median_fill(train_df, SENSORS).apply(train_df)
    return _select_by_importance(
        feature_importances(imputed_df, ID, SENSORS, 0, BOOSTED), runs_df, BOOSTED
    )


def _select_by_mutual_info(
    spark: SparkSession, mutual_info: Mapping[str, Information]
) -> tuple[DropColumns, DataFrame]:
    relative_scores = relative_to_best(
        {name: info.nats for name, info in mutual_info.items()}
    )
    selector = discard_unimportant(relative_scores, MIN_RELATIVE_INFORMATION)
    records = (
        (
            name,
            info.rows,
            info.nats,
            relative_scores[name],
            name not in selector.columns,
        )
        for name, info in mutual_info.items()
    )
    schema = "feature string, row_count bigint, mutual_info double, relative double, kept boolean"
    return selector, create_small_df(spark, records, schema)


def _select_by_importance(
    importances: Mapping[str, float], df: DataFrame, method: str
) -> DataFrame:
    selector = discard_unimportant(importances, 0.0)
    _save_selection(selector, df, method)
    records = (
        (name, importance, name not in selector.columns)
        for name, importance in importances.items()
    )
    return create_small_df(
        df.sparkSession, records, "feature string, importance double, kept boolean"
    )


def _save_selection(selector: DropColumns, df: DataFrame, method: str) -> None:
    output_dir = get_output_dir(df.sparkSession, f"selected-features/{method}")
    save_state(df.sparkSession, selector, f"{output_dir}/state")
    write_table(selector.apply(df), f"{output_dir}/rows")
