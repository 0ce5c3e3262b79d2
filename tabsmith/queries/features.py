"""Jobs that transform, construct and scale numeric features."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import materialize, get_output_dir, create_small_df
from tabsmith.operators.construction import (
    Combination,
    ConstructFeatures,
    fit_construction,
    screen_combinations,
)
from tabsmith.operators.imputation import ImputeNumeric, fit_mean_fill
from tabsmith.operators.scaling import fit_scaler, fit_standardize
from tabsmith.operators.skew import ReduceSkew, fit_skew
from tabsmith.queries.inputs import (
    ID,
    POLICE_REPORT_AS_NUMBER,
    SENSOR_TARGET,
    SENSORS,
    save_and_reload,
    score_claims,
    sensor_runs,
    get_test_split,
    train_claims,
    get_train_split,
)
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import write_table
from tabsmith.stats.cells import unpivot_features
from tabsmith.stats.information import estimated_information
from tabsmith.stats.moments import moments, vector_of
from tabsmith.stats.summary import summarize

MIN_MAX_SCALED_COLUMNS = [
    "claim_amount",
    "balance",
    "cover_level",
    "prior_claims",
    "form_version",
]
STORED_COMBINATIONS = [
    Combination("s01", "s02", "*"),
    Combination("s04", "s05", "-rev"),
    Combination("s03", "s27", "/"),
]
_COMBINATION_SCHEMA = "first_parent string, second_parent string, operation string"


def skew_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a skew-reducing transform per sensor, keeping it only if it improves target correlation."""
    train_df = get_train_split(sensor_runs(spark, data_dir))
    output_dir = get_output_dir(spark, "skew")
    imputer, skew_reducer = _fit_skew(train_df)
    save_state(spark, [imputer, skew_reducer], f"{output_dir}/state")
    write_table(skew_reducer.apply(imputer.apply(train_df)), f"{output_dir}/runs")
    choices_by_column = {
        name: (
            choice.skewness,
            choice.shift,
            choice.transform,
            choice.corr_before,
            choice.corr_after,
            choice.kept,
        )
        for name, choice in skew_reducer.choices.items()
    }
    schema = (
        "column_name string, skewness double, shift double, transform_name string,"
        " corr_before double, corr_after double, kept boolean"
    )
    return create_small_df(
        spark,
        (
            (name, *choices_by_column.get(name, (*[None] * 5, False)))
            for name in SENSORS
        ),
        schema,
    )


def skew_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the skew-reducing transforms selected on the training split to the test split."""
    runs_df = sensor_runs(spark, data_dir)
    imputer, skew_reducer = _fit_skew(get_train_split(runs_df))
    transformed_df = skew_reducer.apply(
        imputer.apply(get_test_split(runs_df).select(ID, *SENSORS))
    )
    return unpivot_features(transformed_df, ID, transformed_df.columns[1:])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the mean-imputed sensors and target from one moment matrix."""
    train_df = get_train_split(sensor_runs(spark, data_dir))
    columns = sorted([*SENSORS, SENSOR_TARGET])
    stats = moments(
        fit_mean_fill(train_df, columns).or_zero().apply(train_df), vector_of(columns)
    )
    matrix = (
        stats.correlations().tolist()
        if stats
        else [[math.nan] * len(columns)] * len(columns)
    )
    records = (
        (first, second, None if math.isnan(matrix[i][j]) else matrix[i][j])
        for (i, first), (j, second) in combinations(enumerate(columns), 2)
    )
    return create_small_df(
        spark, records, "first_column string, second_column string, correlation double"
    )


def screen_pairwise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen pairwise combinations of the first seven sensors.

    A candidate is accepted only if it is nearly uncorrelated with every feature retained so far.
    """
    train_df = get_train_split(sensor_runs(spark, data_dir, spread=True))
    standardizer = fit_standardize(train_df, SENSORS)
    parents = [name for name in SENSORS[:7] if name in standardizer.scales]
    results = screen_combinations(
        standardizer.apply(train_df), list(standardizer.scales), parents
    )
    records = (
        (
            result.first,
            result.second,
            result.operation,
            result.max_correlation,
            result.accepted,
        )
        for result in results
    )
    schema = f"{_COMBINATION_SCHEMA}, max_correlation double, accepted boolean"
    return create_small_df(spark, records, schema)


def construct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select parent features by mutual information, screen their combinations and keep the top three."""
    train_df = get_train_split(sensor_runs(spark, data_dir, spread=True))
    output_dir = get_output_dir(spark, "constructed")
    standardizer = fit_standardize(train_df, SENSORS)
    standardized_df = materialize(standardizer.apply(train_df))
    features = list(standardizer.scales)
    mutual_info = estimated_information(
        standardized_df, features, SENSOR_TARGET, continuous_target=True
    )
    importances = {name: info.nats for name, info in mutual_info.items()}
    step = fit_construction(
        standardized_df, features, importances, SENSOR_TARGET, continuous_target=True
    )
    scaler = fit_scaler(step.apply(standardized_df), list(step.named()), "standard")
    save_state(spark, [standardizer, step, scaler], f"{output_dir}/state")
    write_table(scaler.apply(step.apply(standardized_df)), f"{output_dir}/runs")
    records = (
        (
            name,
            combination.first,
            combination.second,
            combination.operation,
            combination.importance,
        )
        for name, combination in step.named().items()
    )
    schema = f"feature string, {_COMBINATION_SCHEMA}, importance double"
    return create_small_df(spark, records, schema)


def replay_constructed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored feature combinations on the test split and scale them with training statistics."""
    runs_df = sensor_runs(spark, data_dir)
    step = save_and_reload(
        spark,
        ConstructFeatures(STORED_COMBINATIONS),
        get_output_dir(spark, "combinations"),
    )
    parents = sorted({parent for pair in step.parents().values() for parent in pair})
    constructed_df = step.apply(
        fit_mean_fill(get_train_split(runs_df), parents).or_zero().apply(runs_df)
    )
    scaler = fit_scaler(get_train_split(constructed_df), list(step.named()), "standard")
    return scaler.apply(get_test_split(constructed_df).select(ID, *step.named()))


def scale_max_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each sensor by its maximum absolute training value, preserving zeros and signs."""
    return _scale_sensors(spark, data_dir, "max_abs")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each sensor using its training mean and population standard deviation."""
    return _scale_sensors(spark, data_dir, "standard")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each sensor by its exact training median and interquartile range."""
    return _scale_sensors(spark, data_dir, "robust")


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the scoring claims using training ranges, and encode ``police_report`` as 0 or 1."""
    scaler = fit_scaler(
        train_claims(spark, data_dir), MIN_MAX_SCALED_COLUMNS, "min_max"
    )
    save_state(spark, scaler, get_output_dir(spark, "scales/min_max"))
    claims_df = score_claims(spark, data_dir).select(
        ID, *MIN_MAX_SCALED_COLUMNS, "police_report"
    )
    return POLICE_REPORT_AS_NUMBER.apply(scaler.apply(claims_df))


def _scale_sensors(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    runs_df = sensor_runs(spark, data_dir)
    scaler = fit_scaler(get_train_split(runs_df), SENSORS, method)
    save_state(spark, scaler, get_output_dir(spark, f"scales/{method}"))
    return scaler.apply(runs_df.select(ID, *SENSORS))


def _fit_skew(train_df: DataFrame) -> tuple[ImputeNumeric, ReduceSkew]:
    summaries = summarize(train_df, SENSORS)
    imputer = ImputeNumeric.with_means(summaries)
    imputed_summaries = {
        name: summary.after_mean_fill() for name, summary in summaries.items()
    }
    return imputer, fit_skew(imputer.apply(train_df), imputed_summaries, SENSOR_TARGET)
