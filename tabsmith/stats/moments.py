"""Means and scatter matrices: sufficient statistics for correlations, ridge regression and SVD.

Moments of disjoint sets of rows merge exactly, so each task reduces its rows to one matrix per group.
Cross-validation gets each training set's moments by merging the other folds, without another scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tabsmith.cluster import get_task_slots
from tabsmith.functions.sql import quoted
from tabsmith.stats.arrays import group_indices, to_matrix

_SCHEMA = "group bigint, count bigint, mean array<double>, scatter array<double>"
# A task flushes its partial aggregates once they hold more than this many values.
_BUFFERED_NUMBERS = 4_000_000
# On clusters with more task slots than this, partial aggregates are merged in two stages.
_DIRECT_MERGE_SLOTS = 64


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        # Shift by the first row so that a constant column has exactly zero scatter.
        shifted = vectors - vectors[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(vectors), vectors[0] + offset, shifted.T @ shifted)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Moments:
        """Build moments from a record with ``count``, ``mean`` and a flattened ``scatter`` matrix."""
        mean = np.asarray(record["mean"], dtype=float)
        scatter = np.asarray(record["scatter"], dtype=float).reshape(
            len(mean), len(mean)
        )
        return cls(int(record["count"]), mean, scatter)

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return type(self)(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, positions: Sequence[int]) -> Moments:
        return type(self)(
            self.count,
            self.mean[list(positions)],
            self.scatter[np.ix_(positions, positions)],
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN rows and columns for constant features."""
        norms = np.sqrt(np.diag(self.scatter))
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.clip(self.scatter / norms / norms[:, None], -1.0, 1.0)


def merged(folds: Mapping[int, Moments], without: int | None = None) -> Moments | None:
    """Merge the moments of all folds except ``without``. Return None if no folds remain."""
    fold_moments = [folds[fold] for fold in sorted(folds) if fold != without]
    return (
        reduce(lambda left, right: left + right, fold_moments) if fold_moments else None
    )


def vector_of(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<DOUBLE>)")


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return ``count``, ``mean`` and ``scatter`` as SQL aggregates, which are cheaper for a few columns."""
    pairs = (sorted((first, second)) for first in columns for second in columns)
    cross_products = ", ".join(
        f"covar_pop({quoted(first)}, {quoted(second)}) * count(*)"
        for first, second in pairs
    )
    means = ", ".join(f"avg({quoted(name)})" for name in columns)
    return [
        expr("count(*) AS count"),
        expr(f"array({means}) AS mean"),
        expr(f"array({cross_products}) AS scatter"),
    ]


def grouped_moments(rows: DataFrame, vector: Column, group: Column) -> DataFrame:
    """Compute one row of moments per integer ``group``. A group's vectors need equal lengths and no nulls."""
    vectors_df = rows.select(
        group.cast("bigint").alias("group"), vector.alias("vector")
    )
    partials_df = vectors_df.mapInArrow(_reduce_vectors, _SCHEMA)
    task_slots = get_task_slots(rows.sparkSession)
    if task_slots > _DIRECT_MERGE_SLOTS:
        salt = pmod(xxhash64("mean"), lit(math.isqrt(task_slots)))
        partials_df = _merge_partial_moments(partials_df.repartition("group", salt))
    return _merge_partial_moments(partials_df.repartition("group"))


def moments_by_fold(
    rows: DataFrame, vector: Column, fold: Column
) -> dict[int, Moments]:
    """Collect the moments of each fold in a single scan. Intended for a small number of folds."""
    records = (
        grouped_moments(rows, vector, fold).toArrow().to_pandas().to_dict("records")
    )
    return {record["group"]: Moments.from_record(record) for record in records}


def moments(rows: DataFrame, vector: Column) -> Moments | None:
    """Return the moments of all rows, or None if the input is empty."""
    return moments_by_fold(rows, vector, lit(0)).get(0)


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    return partials_df.sortWithinPartitions("group").mapInArrow(
        _reduce_partials, _SCHEMA
    )


def _reduce_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _reduce(
        (group, Moments.of(to_matrix(batch["vector"].take(indices))))
        for batch in batches
        for group, indices in group_indices(batch["group"].to_numpy())
    )


def _reduce_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record for batch in batches for record in batch.to_pandas().to_dict("records")
    )
    return _reduce((record["group"], Moments.from_record(record)) for record in records)


def _reduce(partials: Iterable[tuple[int, Moments]]) -> Iterator[pa.RecordBatch]:
    """Merge partial moments by group in bounded memory. Sorted input yields exactly one row per group."""
    totals: dict[int, Moments] = {}
    buffer_size = 0
    for group, partial_moments in partials:
        if group in totals:
            totals[group] += partial_moments
            continue
        if buffer_size > _BUFFERED_NUMBERS:
            yield _to_record_batch(totals)
            totals, buffer_size = {}, 0
        totals[group] = partial_moments
        buffer_size += partial_moments.scatter.size + 1
    if totals:
        yield _to_record_batch(totals)


def _to_record_batch(totals: Mapping[int, Moments]) -> pa.RecordBatch:
    to_list_array = partial(pa.array, type=pa.list_(pa.float64()))
    return pa.record_batch(
        {
            "group": pa.array(list(totals), pa.int64()),
            "count": pa.array([total.count for total in totals.values()], pa.int64()),
            "mean": to_list_array([total.mean for total in totals.values()]),
            "scatter": to_list_array(
                [total.scatter.ravel() for total in totals.values()]
            ),
        }
    )
