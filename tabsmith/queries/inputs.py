"""Input table readers and column groups shared across jobs.

``spread`` repartitions a small table across all cores, which only helps with expensive per-row work.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import collect_at_most
from tabsmith.operators.conversion import Conversion, ConvertTypes
from tabsmith.sources.state import load_state, save_state
from tabsmith.sources.tables import read_parquet

State = TypeVar("State")

ID = "row_id"
CLAIM_TARGETS = ["outcome", "disputed", "final_cost"]
CLAIM_AMOUNTS = [
    "claim_amount",
    "vehicle_value",
    "odometer_km",
    "trust_score",
    "balance",
]
CLAIM_NUMBERS = [*CLAIM_AMOUNTS, "cover_level", "prior_claims"]
POLICE_REPORT_AS_NUMBER = ConvertTypes({"police_report": Conversion("boolean")})
SENSORS = [f"s{number:02d}" for number in range(1, 33)]
SENSOR_TARGET = "output_grams"
TICKET_TEXT_COLUMNS = ["subject", "device_tag", "body"]

_MAX_WORDS = 10_000


def table(
    spark: SparkSession, data_dir: str, table_name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", spread_by)


def train_claims(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return table(spark, data_dir, "train_claims", [ID] if spread else [])


def score_claims(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the scoring claims, deduplicated by row ID to drop repeated deliveries."""
    return table(
        spark, data_dir, "score_claims", [ID] if spread else []
    ).dropDuplicates([ID])


def sensor_runs(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return table(spark, data_dir, "sensor_runs", [ID] if spread else [])


def help_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the help tickets, deduplicated by row ID to drop repeated deliveries."""
    return table(spark, data_dir, "help_tickets", [ID]).dropDuplicates([ID])


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_test")


def get_test_split(df: DataFrame) -> DataFrame:
    return df.filter("is_test")


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return _load_word_list(spark, data_dir, "stop_words", "word")


def missing_tokens(spark: SparkSession, data_dir: str) -> list[str]:
    return _load_word_list(spark, data_dir, "missing_tokens", "token")


def save_and_reload(spark: SparkSession, state: State, state_dir: str) -> State:
    """Save fitted state and return it as a later job would load it."""
    save_state(spark, state, state_dir)
    return load_state(spark, state_dir)


def _load_word_list(
    spark: SparkSession, data_dir: str, table_name: str, column: str
) -> list[str]:
    words_df = spark.read.schema(f"{column} string").parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return sorted(word for (word,) in collect_at_most(words_df, _MAX_WORDS, table_name))
