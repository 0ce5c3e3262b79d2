"""Jobs that encode the categorical and date columns of scoring claims with encoders fitted on training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import get_output_dir
from tabsmith.operators.dates import fit_date_features
from tabsmith.operators.encoding import (
    BINARY,
    ONE_HOT,
    ORDINAL,
    choose_encoders,
    fit_encoders,
)
from tabsmith.queries.inputs import ID, save_and_reload, score_claims, train_claims
from tabsmith.sources.state import save_state

BINARY_ENCODED_COLUMNS = ["broker_id", "vehicle_model"]
ONE_HOT_ENCODED_COLUMNS = ["channel", "district", "cover_level"]
ORDINAL_ENCODED_COLUMNS = ["broker_id", "cover_level", "prior_claims"]
MIXED_TYPE_COLUMNS = [
    "cover_level",
    "prior_claims",
    "channel",
    "district",
    "garage",
    "incident_date",
    "remarks",
]


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-encode brokers and vehicle models, indexing categories in order of first appearance."""
    return _encode(spark, data_dir, BINARY_ENCODED_COLUMNS, BINARY)


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode channel, district and cover level using the categories seen in training."""
    return _encode(spark, data_dir, ONE_HOT_ENCODED_COLUMNS, ONE_HOT)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode numeric categories by their training rank; unseen values get the rank of the mode."""
    return _encode(spark, data_dir, ORDINAL_ENCODED_COLUMNS, ORDINAL)


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each column's encoder by type and cardinality, and return each claim's non-zero features."""
    claims_df = train_claims(spark, data_dir)
    encoders = choose_encoders(
        claims_df, MIXED_TYPE_COLUMNS, numbers=None, labels=ONE_HOT, free_text=BINARY
    )
    output_dir = get_output_dir(spark, "encoders/mixed")
    step = save_and_reload(spark, fit_encoders(claims_df, encoders, ID), output_dir)
    return step.sparse(
        score_claims(spark, data_dir),
        ID,
        unchanged=[name for name in MIXED_TYPE_COLUMNS if name not in encoders],
    )


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the report date into its year and cyclically encoded month and day."""
    step = fit_date_features(train_claims(spark, data_dir), ["reported_at"])
    return step.apply(score_claims(spark, data_dir).select(ID, "reported_at"))


def _encode(
    spark: SparkSession, data_dir: str, columns: Sequence[str], encoder: str
) -> DataFrame:
    step = fit_encoders(
        train_claims(spark, data_dir), dict.fromkeys(columns, encoder), ID
    )
    save_state(spark, step, get_output_dir(spark, f"encoders/{encoder}"))
    return step.packed(score_claims(spark, data_dir).select(ID, *columns))
