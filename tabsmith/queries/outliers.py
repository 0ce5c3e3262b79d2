"""Jobs that detect, report and nullify outliers and rare categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import materialize, get_output_dir, create_small_df
from tabsmith.operators.cleaning import distinct_rows
from tabsmith.operators.outliers import (
    count_outside_fences,
    fit_outliers,
    compute_iqr_fences,
    with_robust_z_scores,
)
from tabsmith.operators.rare import fit_rare_categories
from tabsmith.plans.reports import column_quality
from tabsmith.queries.inputs import (
    CLAIM_AMOUNTS,
    ID,
    SENSORS,
    save_and_reload,
    score_claims,
    sensor_runs,
    train_claims,
)
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import write_report
from tabsmith.stats.cells import unpivot_features
from tabsmith.stats.quantiles import QUARTILES, quantile_histograms

OUTLIER_COLUMNS = [*CLAIM_AMOUNTS, "repair_hours"]
Z_SCORE_COLUMNS = ["claim_amount", "odometer_km", "balance"]
RARE_CATEGORY_COLUMNS = [
    "broker_id",
    "district",
    "channel",
    "vehicle_model",
    "cover_level",
]
REPORT_CATEGORY_COLUMNS = [
    "broker_id",
    "district",
    "channel",
    "vehicle_model",
    "garage",
    "cover_level",
    "prior_claims",
]


def outliers_three_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify readings more than three standard deviations from the mean.

    A sensor left with too many nulls is replaced by a missing indicator.
    """
    readings_df = sensor_runs(spark, data_dir).select(ID, *SENSORS)
    step = fit_outliers(readings_df, SENSORS, "three_std")
    save_state(spark, step, get_output_dir(spark, "outlier-boundaries"))
    cleaned_df = step.apply(readings_df)
    return unpivot_features(cleaned_df, ID, cleaned_df.columns[1:])


def outliers_iqr_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IQR outlier bounds on the training claims and apply them to the scoring claims."""
    step = fit_outliers(train_claims(spark, data_dir), OUTLIER_COLUMNS, "iqr")
    cleaned_df = step.apply(score_claims(spark, data_dir).select(ID, *OUTLIER_COLUMNS))
    return unpivot_features(cleaned_df, ID, cleaned_df.columns[1:])


def robust_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the training claims from the median and MAD, which are robust to outliers."""
    claims_df = train_claims(spark, data_dir).select(ID, *Z_SCORE_COLUMNS)
    return with_robust_z_scores(claims_df, Z_SCORE_COLUMNS).drop(*Z_SCORE_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles within 0.1% rank error and count readings outside the IQR fences."""
    runs_df = sensor_runs(spark, data_dir)
    histograms = quantile_histograms(runs_df, SENSORS, QUARTILES, rank_error=0.001)
    quartiles = {
        name: list(map(histogram.quantile, QUARTILES))
        for name, histogram in histograms.items()
    }
    fences = {
        name: compute_iqr_fences(q1, q3) for name, (q1, _, q3) in quartiles.items()
    }
    outlier_counts = count_outside_fences(runs_df, fences)
    stats_by_column = {
        name: (
            histograms[name].count,
            *quartiles[name],
            *fences[name],
            outlier_counts[name],
        )
        for name in histograms
    }
    schema = (
        "column_name string, value_count bigint, q1 double, median double, q3 double,"
        " low_fence double, high_fence double, outside_count bigint"
    )
    return create_small_df(
        spark,
        ((name, *stats_by_column.get(name, (0, *[None] * 5, 0))) for name in SENSORS),
        schema,
    )


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify rare categories in the training claims."""
    claims_df = train_claims(spark, data_dir).select(ID, *RARE_CATEGORY_COLUMNS)
    step = fit_rare_categories(claims_df, RARE_CATEGORY_COLUMNS)
    save_state(spark, step, get_output_dir(spark, "rare-categories"))
    return step.apply(claims_df)


def rare_categories_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify categories that are rare in the scoring claims, using the training frequency thresholds."""
    step = fit_rare_categories(train_claims(spark, data_dir), RARE_CATEGORY_COLUMNS)
    claims_df = score_claims(spark, data_dir).select(ID, *RARE_CATEGORY_COLUMNS)
    return step.recounted(claims_df).apply(claims_df)


def rare_categories_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify categories in the scoring claims that were rare in training, without recounting them."""
    fitted_step = fit_rare_categories(
        train_claims(spark, data_dir), RARE_CATEGORY_COLUMNS
    )
    step = save_and_reload(spark, fitted_step, get_output_dir(spark, "rare-categories"))
    return step.apply(score_claims(spark, data_dir).select(ID, *RARE_CATEGORY_COLUMNS))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-column outlier counts, null counts and outlier bounds for the deduplicated training claims."""
    claims_df = materialize(
        distinct_rows(train_claims(spark, data_dir), ID).select(
            *OUTLIER_COLUMNS, *REPORT_CATEGORY_COLUMNS
        )
    )
    report_df = column_quality(claims_df, OUTLIER_COLUMNS, REPORT_CATEGORY_COLUMNS)
    write_report(report_df, get_output_dir(spark, "column-quality"))
    return report_df
