"""Jobs that impute missing values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import get_output_dir
from tabsmith.operators.imputation import (
    ImputeNumeric,
    fit_mean_fill,
    fit_median_fill,
    fit_mode_imputer,
)
from tabsmith.operators.neighbour_fill import (
    fit_neighbour_category_fill,
    fit_neighbour_fill,
)
from tabsmith.queries.inputs import (
    ID,
    SENSORS,
    score_claims,
    sensor_runs,
    train_claims,
    get_train_split,
)
from tabsmith.sources.state import save_state

MODE_IMPUTED_COLUMNS = ["broker_id", "district", "channel", "garage", "cover_level"]
KNN_IMPUTED_COLUMNS = ["claim_amount", "vehicle_value", "odometer_km"]


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sensor's missing values with its training mean."""
    return _impute_sensors(spark, data_dir, "means", fit_mean_fill)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sensor's missing values with its exact training median."""
    return _impute_sensors(spark, data_dir, "medians", fit_median_fill)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the scoring claims with the training mode."""
    imputer = fit_mode_imputer(train_claims(spark, data_dir), MODE_IMPUTED_COLUMNS)
    save_state(spark, imputer, get_output_dir(spark, "modes"))
    return imputer.apply(
        score_claims(spark, data_dir).select(ID, *MODE_IMPUTED_COLUMNS)
    )


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts in all claims with the mean of the five nearest training claims (exact KNN)."""
    train_df, claims_df = _load_all_claims(spark, data_dir, KNN_IMPUTED_COLUMNS)
    return (
        fit_neighbour_fill(train_df, KNN_IMPUTED_COLUMNS, ID)
        .gaps(claims_df, ["source", ID])
        .drop("donors")
    )


def impute_knn_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing channels and districts in all claims from the nearest training claim (exact 1-NN)."""
    categorical_columns = ["channel", "district"]
    numeric_columns = ["claim_amount", "odometer_km"]
    train_df, claims_df = _load_all_claims(
        spark, data_dir, categorical_columns + numeric_columns
    )
    imputer = fit_neighbour_category_fill(
        train_df, categorical_columns, numeric_columns, ID
    )
    return imputer.gaps(claims_df, ["source", ID]).withColumnRenamed(
        "donor", "donor_row_id"
    )


def approx_impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the first twelve sensors from five approximate nearest neighbours in the training split.

    The neighbours are at most 1.2 times as far away as the exact nearest neighbours.
    """
    runs_df = sensor_runs(spark, data_dir)
    return fit_neighbour_fill(
        get_train_split(runs_df), SENSORS[:12], ID, slack=1.2
    ).gaps(runs_df, [ID])


def _impute_sensors(
    spark: SparkSession,
    data_dir: str,
    output_name: str,
    fit_imputer: Callable[[DataFrame, Sequence[str]], ImputeNumeric],
) -> DataFrame:
    runs_df = sensor_runs(spark, data_dir)
    imputer = fit_imputer(get_train_split(runs_df), SENSORS)
    save_state(spark, imputer, get_output_dir(spark, output_name))
    return imputer.apply(runs_df.select(ID, *SENSORS))


def _load_all_claims(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the training claims and their union with the scoring claims, tagged by ``source``."""
    train_df = train_claims(spark, data_dir).selectExpr(
        "'train' AS source", ID, *columns
    )
    return train_df, train_df.union(
        score_claims(spark, data_dir).selectExpr("'score'", ID, *columns)
    )
