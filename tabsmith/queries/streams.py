"""Streaming jobs for incoming claims and out-of-fold predictions.

Each ``fit_*`` function saves the fitted state for its stream under ``output_dir``. The stream can then be
restarted any number of times with that directory; each run processes new files and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import run_concurrently
from tabsmith.models.learners import RIDGE_REG
from tabsmith.operators.cleaning import DropColumns, MissingIndicators
from tabsmith.operators.encoding import ORDINAL, fit_encoders
from tabsmith.operators.imputation import fit_median_fill
from tabsmith.operators.outliers import fit_outliers
from tabsmith.operators.scaling import fit_scaler
from tabsmith.operators.text import TextLengths
from tabsmith.plans.prepared import PreparedTable
from tabsmith.plans.trained import TrainedModel
from tabsmith.queries.ensembles import CLASSIFIERS
from tabsmith.queries.inputs import CLAIM_AMOUNTS, ID
from tabsmith.queries.models import standard_claims
from tabsmith.sources.state import load_state, save_state
from tabsmith.streaming.inbox import Inbox
from tabsmith.streaming.monitoring import track_fold_scores, track_quality
from tabsmith.streaming.scoring import predict_stream, prepare_stream

STREAMING_AMOUNT_COLUMNS = ["claim_amount", "trust_score", "balance"]


def fit_claim_preparation(claims_df: DataFrame, output_dir: str) -> None:
    """Fit and save the claims preprocessing pipeline.

    The pipeline imputes and scales three numeric columns, ordinal-encodes ``cover_level``, and adds
    missing-indicator and text-length features.
    """
    fitted_steps = run_concurrently(
        lambda: fit_median_fill(claims_df, STREAMING_AMOUNT_COLUMNS),
        lambda: fit_scaler(claims_df, STREAMING_AMOUNT_COLUMNS, "min_max"),
        lambda: fit_encoders(claims_df, {"cover_level": ORDINAL}, ID),
    )
    table = PreparedTable.start(
        claims_df,
        ID,
        dict.fromkeys(
            [*STREAMING_AMOUNT_COLUMNS, "cover_level", "tow_cost", "remarks"]
        ),
    )
    table = table.then(
        *fitted_steps,
        MissingIndicators(["tow_cost"]),
        TextLengths(["remarks"]),
        DropColumns(["remarks"]),
    )
    save_state(claims_df.sparkSession, table.preparation, f"{output_dir}/state")


def prepare_arriving_claims(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Preprocess each incoming claim and append its features to a table exactly once."""
    prepared_df = prepare_stream(
        spark,
        inbox,
        load_state(spark, f"{output_dir}/state"),
        output_dir,
        carried=["batch_no"],
    )
    return prepared_df.selectExpr(
        ID,
        "batch_no",
        *STREAMING_AMOUNT_COLUMNS,
        "CAST(cover_level_enc AS INT)",
        "tow_cost_is_missing",
        "remarks_chars_no",
    )


def fit_cost_model(claims_df: DataFrame, output_dir: str) -> None:
    """Fit a ridge regression model for ``final_cost`` and save it with its preprocessing pipeline."""
    table, target = standard_claims(claims_df, "final_cost")
    model = TrainedModel.single(
        target, "r2", table.preparation, RIDGE_REG.name, RIDGE_REG.fit(table.examples())
    )
    save_state(claims_df.sparkSession, model, f"{output_dir}/state")


def predict_arriving_claims(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Append each incoming claim's predicted final cost to a table exactly once."""
    return predict_stream(
        spark,
        inbox,
        load_state(spark, f"{output_dir}/state"),
        output_dir,
        carried=["batch_no"],
    )


def fit_outlier_bounds(claims_df: DataFrame, output_dir: str) -> None:
    """Fit and save outlier bounds for the claim amount columns."""
    save_state(
        claims_df.sparkSession,
        fit_outliers(claims_df, CLAIM_AMOUNTS, drop_sparse=False),
        f"{output_dir}/state",
    )


def watch_arriving_claims(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Incrementally update the row, null and outlier counts for each weekly batch."""
    return track_quality(
        spark, inbox, load_state(spark, f"{output_dir}/state"), "batch_no", output_dir
    )


def watch_arriving_folds(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Incrementally update each classifier's weighted F1 score, both per run and fold and overall."""
    return track_fold_scores(spark, inbox, CLASSIFIERS, output_dir)
