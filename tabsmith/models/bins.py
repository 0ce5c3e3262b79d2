"""Feature binning for tree training. Rows are cached in blocks with one byte per feature value."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tabsmith.models.examples import FEATURES
from tabsmith.operators.target import LABEL
from tabsmith.stats.arrays import to_matrix

# As in Spark ML, use up to 32 bins per feature, with edges from a sample of about 10,000 rows. All rows are then binned.
NUM_BINS = 32
_EDGE_SAMPLE_ROWS = 10_000
# Small enough for a block's columns to fit in the CPU cache.
_BLOCK_ROWS = 40_000
_TASK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class BinnedBlock:
    """Binned rows: ``bins`` has shape (features, rows), ``key`` seeds row sampling, ``aside`` marks validation data."""

    key: int
    bins: np.ndarray
    labels: np.ndarray
    aside: bool
    part: int


@dataclass(frozen=True)
class TrainingSet:
    """The rows for one fit, their bin ``edges`` and an optional SQL predicate, ``aside``, selecting validation rows."""

    rows: DataFrame
    edges: np.ndarray
    aside: str | None = None


def compute_bin_edges(
    rows: DataFrame, size: int, seed: int, class_weights: Sequence[float] = ()
) -> np.ndarray:
    """Compute each feature's upper bin edges from approximate weighted quantiles, padded with infinity."""
    sampled = rows.sample(min(_EDGE_SAMPLE_ROWS / size, 1.0), seed)
    table = sampled.select(
        vector_to_array(col(FEATURES)).alias(FEATURES), LABEL
    ).toArrow()
    labels = table[LABEL].to_numpy()
    weights = (
        np.take(class_weights, labels.astype(int))
        if class_weights
        else np.ones(len(labels))
    )
    return np.array(
        [_quantile_edges(values, weights) for values in to_matrix(table[FEATURES]).T]
    )


@contextmanager
def binned(parts: Sequence[TrainingSet], class_count: int, tasks: int) -> Iterator[RDD]:
    """Yield an RDD of :class:`BinnedBlock`, each tagged with the index of its training set.

    Blocks are distributed evenly across ``tasks`` partitions and cached until the context exits.
    """
    label_type = np.min_scalar_type(class_count) if class_count else np.dtype(float)

    def pack_training_set(index: int, training_set: TrainingSet) -> DataFrame:
        is_validation = expr(training_set.aside or "false").alias("aside")
        selected = training_set.rows.select(
            vector_to_array(col(FEATURES)).alias(FEATURES), LABEL, is_validation
        )
        packed = selected.mapInArrow(
            partial(_pack_batches, training_set.edges, label_type),
            "bins binary, labels binary, aside binary",
        )
        return packed.withColumns(
            {"key": monotonically_increasing_id(), "part": lit(index)}
        )

    packed = reduce(DataFrame.union, starmap(pack_training_set, enumerate(parts)))
    repartitioned = packed.repartition(tasks).sortWithinPartitions("part", "key")
    blocks = cache_blocks(
        repartitioned.rdd.flatMap(partial(_unpack_blocks, label_type))
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks uncompressed, since every pass reads them."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def min_task_count(block_bytes: int) -> int:
    """Return the number of tasks needed for each to read at most ``_TASK_BYTES`` of block data."""
    return math.ceil(block_bytes / _TASK_BYTES)


def _quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    distinct, codes = np.unique(values, return_inverse=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > NUM_BINS:
        cum_weights = np.bincount(codes, weights).cumsum()
        ranks = np.arange(1, NUM_BINS)
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            ranks * cum_weights[-1] / NUM_BINS,
            side="right",
        )
        # If one value has more than a bin's worth of weight, shift later edges right to avoid duplicate edges.
        edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
        edges = edges[edge_indices[edge_indices < len(edges)]]
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _pack_batches(
    edges: np.ndarray, label_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, num_rows = [], 0
    for batch in batches:
        columns, labels = to_matrix(batch[FEATURES]).T.copy(), batch[LABEL].to_numpy()
        if not (np.isfinite(columns).all() and np.isfinite(labels).all()):
            raise ValueError("features and labels must be finite")
        bins = np.array([_assign_bins(*pair) for pair in zip(columns, edges)])
        pending.append((bins, labels.astype(label_type), np.array(batch["aside"])))
        if (num_rows := num_rows + len(batch)) >= _BLOCK_ROWS:
            yield _concat_pending(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield _concat_pending(pending)


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return (
        (values > edges[edges < np.inf, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _concat_pending(pending: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [[np.concatenate(chunks, axis=-1).tobytes()] for chunks in zip(*pending)]
    return pa.record_batch(columns, names=["bins", "labels", "aside"])


def _unpack_blocks(label_type: np.dtype, row: Row) -> Iterator[BinnedBlock]:
    labels = np.frombuffer(row.labels, label_type)
    validation_mask = np.frombuffer(row.aside, bool)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels))
    for is_validation in np.unique(validation_mask).tolist():
        yield BinnedBlock(
            row.key,
            bins.compress(validation_mask == is_validation, axis=1),
            labels[validation_mask == is_validation],
            is_validation,
            row.part,
        )
