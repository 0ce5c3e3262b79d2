"""Helpers for applying NumPy and Arrow functions to text DataFrames in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsmith.errors import TooLarge

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 4 * 2**20
_MAX_SHARED_BYTES = 128 * 2**20


class _PickledByValue:
    """Wrapper that unpickles as the wrapped value, embedding its classes so executors need not import them."""

    def __init__(self, value: Any):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model after checking its size; each worker deserializes it once for all its tasks."""
    pickled = _PickledByValue(model)
    if len(pickled.data) > _MAX_SHARED_BYTES:
        raise TooLarge(
            f"a {type(model).__name__} of {len(pickled.data)} bytes cannot be broadcast"
        )
    return spark.sparkContext.broadcast(pickled)


def slices(
    batches: Iterable[pa.RecordBatch], by: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices smaller than ``limit`` bytes, not counting each slice's last row.

    Column ``by`` holds either a row's content or its size in bytes.
    """
    for batch in batches:
        sizes = (
            batch[by]
            if pa.types.is_integer(batch[by].type)
            else pc.binary_length(batch[by])
        )
        sizes = sizes.fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's non-empty batches and cast the output columns to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``transform`` to each size-bounded slice of ``df``; it may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(transform, slices(batches, by)), schema
    )


def map_texts(
    texts_df: DataFrame, transform: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``transform`` to the ``text`` column, returning ``doc_id`` and the columns of ``schema``."""
    return map_slices(
        texts_df,
        lambda batch: [batch["doc_id"], *transform(batch["text"])],
        f"{get_column_ddl(texts_df, 'doc_id')}, {schema}",
    )


def get_column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL string."""
    return f"{name} {df.schema[name].dataType.simpleString()}"
