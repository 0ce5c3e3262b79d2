"""Multilayer perceptron loss and gradient, summed per partition over cached blocks and then reduced."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from tabsmith.models.descent import Objective
from tabsmith.models.examples import FEATURES
from tabsmith.operators.target import LABEL
from tabsmith.stats.arrays import chunks, enable_memory_reuse, to_matrix

# As in Spark ML, the loss is averaged over groups of this many rows, including each partition's final partial group.
_GROUP_ROWS = 128
# Small enough for a block's activations to fit in the CPU cache.
_BLOCK_ROWS = 4 * _GROUP_ROWS
# Above this size, partial sums are combined on the executors first, using treeReduce.
_MAX_COLLECTED_BYTES = 16 * 2**20


@contextmanager
def cross_entropy(rows: DataFrame, layers: Sequence[int]) -> Iterator[Objective]:
    """Yield the objective for sigmoid ``layers`` with a softmax output. The data is cached until the context exits."""
    values_col = array_append(vector_to_array(col(FEATURES)), col(LABEL)).alias(
        "values"
    )
    packed_df = rows.select(values_col).mapInArrow(_pack_blocks, "block binary")
    blocks = packed_df.rdd.map(operator.itemgetter(0)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield partial(_loss_and_gradient, blocks, layers)
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    remainder = ()
    for batch in batches:
        values = np.vstack([*remainder, to_matrix(batch["values"])])
        aligned_len = len(values) - len(values) % _GROUP_ROWS
        remainder = values[aligned_len:]
        if aligned_len:
            yield pa.record_batch(
                {
                    "block": [
                        block.T.tobytes()
                        for block in chunks(values[:aligned_len], _BLOCK_ROWS)
                    ]
                }
            )
    if len(remainder):
        yield pa.record_batch({"block": [remainder.T.tobytes()]})


def _loss_and_gradient(
    blocks: RDD, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    partial_sums = blocks.mapPartitions(
        lambda partition: [_sums(partition, layers, weights)]
    )
    fits_on_driver = blocks.getNumPartitions() * weights.nbytes <= _MAX_COLLECTED_BYTES
    total = (
        partial_sums.reduce(operator.add)
        if fits_on_driver
        else partial_sums.treeReduce(operator.add)
    )
    return total[1] / total[0], total[2:] / total[0]


def _sums(
    blocks: Iterable[bytes], layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the group count, followed by the sums of the per-group mean losses and gradients."""
    enable_memory_reuse()
    sums = np.zeros(2 + len(weights))
    matrices = _split_weights_by_layer(weights, layers)
    gradients = _split_weights_by_layer(sums[2:], layers)
    # Negate the hidden layer weights up front, since the sigmoid only needs the negated pre-activations.
    forward_weights = [
        *(-matrix.T.copy() for matrix in matrices[:-1]),
        matrices[-1].T.copy(),
    ]
    for block in blocks:
        values = np.frombuffer(block).reshape(layers[0] + 1, -1).copy()
        num_rows = values.shape[1]
        label_indices = values[-1].astype(int) * num_rows + np.arange(num_rows)
        scale = 1 / min(num_rows, _GROUP_ROWS)
        values[-1] = 1
        *layer_inputs, deltas = _forward_pass(values, forward_weights)
        with np.errstate(divide="ignore"):
            sums[:2] += (
                math.ceil(num_rows / _GROUP_ROWS),
                -scale * np.log(deltas.take(label_indices)).sum(),
            )
        deltas.ravel()[label_indices] -= 1
        deltas *= scale
        for layer, layer_input in reversed(list(enumerate(layer_inputs))):
            gradients[layer] += layer_input @ deltas.T
            if layer:
                deltas = matrices[layer][:-1] @ deltas
                activations = layer_input[:-1]
                deltas *= activations
                deltas *= np.subtract(1, activations, out=activations)
    return sums


def _forward_pass(
    features: np.ndarray, forward_weights: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the features, hidden layer activations and class probabilities, with one column per sample.

    Every array except the probabilities ends in a row of ones, so the matrix products include the biases.
    """
    activations = [features]
    for matrix in forward_weights[:-1]:
        outputs = np.empty((len(matrix) + 1, features.shape[1]))
        outputs[-1] = 1
        hidden = np.matmul(matrix, activations[-1], out=outputs[:-1])
        with np.errstate(over="ignore"):
            np.exp(hidden, out=hidden)
        hidden += 1
        np.divide(1, hidden, out=hidden)
        activations.append(outputs)
    logits = forward_weights[-1] @ activations[-1]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return [*activations, exp_logits / exp_logits.sum(axis=0)]


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return a view of ``weights`` for each layer, with one row per input and a final row of biases."""
    offsets = np.cumsum(
        [(num_inputs + 1) * num_units for num_inputs, num_units in pairwise(layers)]
    )
    return [
        segment.reshape(-1, num_units)
        for segment, num_units in zip(np.split(weights, offsets[:-1]), layers[1:])
    ]
