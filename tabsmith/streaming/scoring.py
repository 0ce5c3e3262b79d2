"""Apply fitted preprocessing and trained models to streaming data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsmith.functions.sql import select_columns
from tabsmith.plans.prepared import Preparation
from tabsmith.plans.trained import TrainedModel
from tabsmith.streaming.inbox import Inbox


def prepare_stream(
    spark: SparkSession,
    inbox: Inbox,
    preparation: Preparation,
    output_dir: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Append each new row's ID, ``carried`` columns and features to a table and return the full table."""

    def prepare(df: DataFrame) -> DataFrame:
        columns = [inbox.id_column, *carried, *preparation.features]
        return select_columns(preparation.apply(df), columns)

    return _append_results(spark, inbox, prepare, [preparation], output_dir)


def predict_stream(
    spark: SparkSession,
    inbox: Inbox,
    model: TrainedModel,
    output_dir: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Append each new row's ID, ``carried`` columns and prediction to a table and return the full table.

    The inbox schema is validated against the training columns before any file is read.
    """

    def predict(df: DataFrame) -> DataFrame:
        columns = [inbox.id_column, *carried, model.prediction_column]
        return select_columns(model.predict(df), columns)

    return _append_results(spark, inbox, predict, model.preparations, output_dir)


def _append_results(
    spark: SparkSession,
    inbox: Inbox,
    transform: Callable[[DataFrame], DataFrame],
    preparations: Sequence[Preparation],
    output_dir: str,
) -> DataFrame:
    if any(preparation.needs_batch for preparation in preparations):
        return inbox.append_batches(inbox.rows(spark), transform, output_dir)
    return inbox.append(transform(inbox.rows(spark)), output_dir)
