"""Distributed random forest training. At each level, partial histograms are shuffled by tree and merged to find splits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
from pyspark import RDD
from pyspark.sql import Row, SparkSession

from tabsmith.cluster import get_task_slots
from tabsmith.models.bins import NUM_BINS, BinnedBlock, cache_blocks, min_task_count
from tabsmith.models.splitting import (
    SplitConditions,
    TreeParams,
    Splits,
    Tree,
    find_best_splits,
    build_histograms,
    take,
)

# Each level's candidate features are processed in slices of at most this many histogram cells.
_SLICE_CELLS = 2**20
# Parent histograms are reused at the next level only if no level needs more than this many slices.
_MAX_INHERITED_SLICES = 4
_HISTOGRAM_SCHEMA = "tree int, start int, inherited boolean, kind string, sums binary"
_SAMPLING_RESOLUTION = 2**16


def train_forest(
    spark: SparkSession, blocks: RDD, block_bytes: int, growth: TreeParams, count: int
) -> list[Tree]:
    """Train ``count`` trees in parallel, each on its own bootstrap sample of the full dataset."""
    # Histogram size is independent of partition size, so use as few partitions as the data size allows
    # and parallelize across trees on the remaining cores.
    coalesced_rdd = blocks.coalesce(min_task_count(block_bytes))
    task_slots = get_task_slots(spark)
    num_partitions = coalesced_rdd.getNumPartitions()
    poisson_quantiles = _draw_counts(growth.row_share)
    num_groups = min(
        count,
        task_slots // math.gcd(task_slots, num_partitions),
        math.ceil(3 * task_slots / num_partitions),
    )
    trees: list[list[Splits]] = [[] for _ in range(count)]
    node_masks, cached_rdds = [None] * count, []
    try:
        for level in range(growth.depth):
            tree_groups = (
                {
                    tree_id: (SplitConditions.of(trees[tree_id]), node_masks[tree_id])
                    for tree_id in range(group_id, count, num_groups)
                }
                for group_id in range(num_groups)
            )
            histogram_rdds = [
                coalesced_rdd.mapPartitions(
                    partial(_sums, growth, poisson_quantiles, level, group)
                )
                for group in tree_groups
            ]
            histogram_rdds += [
                splits_rdd.flatMap(itemgetter(3)) for splits_rdd in cached_rdds[-1:]
            ]
            histograms_df = spark.createDataFrame(
                spark.sparkContext.union(histogram_rdds), _HISTOGRAM_SCHEMA
            )
            by_tree_df = histograms_df.repartition(
                min(count, task_slots), "tree"
            ).sortWithinPartitions("tree", "start")
            splits_rdd = by_tree_df.rdd.mapPartitions(
                partial(_find_level_splits, growth, level)
            )
            if _can_subtract_histograms(growth, level):
                cached_rdds.append(cache_blocks(splits_rdd))
            for tree_id, splits, smaller_child_mask in splits_rdd.map(
                itemgetter(0, 1, 2)
            ).collect():
                trees[tree_id].append(splits.below(trees[tree_id]))
                node_masks[tree_id] = smaller_child_mask
            splits_rdd.cleanShuffleDependencies()
    finally:
        for splits_rdd in cached_rdds:
            splits_rdd.unpersist()
    pruned_trees = (
        map(_prune_redundant_splits, trees) if growth.class_weights else trees
    )
    return [Tree.of(levels, growth).unbinned(growth.edges) for levels in pruned_trees]


def _sums(
    growth: TreeParams,
    counts: np.ndarray,
    level: int,
    trees: Mapping[int, tuple[SplitConditions, np.ndarray | None]],
    blocks: Iterable[BinnedBlock],
) -> Iterator[tuple]:
    if not (blocks := list(blocks)):
        return
    slice_size = _slice_size(growth, level)
    for tree_id, (conditions, node_mask) in trees.items():
        candidates = growth.candidates(tree_id, level)
        bootstrap_counts = [
            _sample_bootstrap_counts(
                growth.row_random(tree_id, block), counts, len(block.labels)
            )
            for block in blocks
        ]
        for start in range(0, len(candidates), slice_size):
            histograms = sum(
                build_histograms(
                    block.bins,
                    block.labels,
                    sample_counts,
                    conditions,
                    candidates[start : start + slice_size],
                    growth,
                    node_mask,
                )
                for block, sample_counts in zip(blocks, bootstrap_counts)
            )
            yield tree_id, start, False, *_serialize_histograms(histograms, growth)


def _serialize_histograms(
    histograms: np.ndarray, growth: TreeParams
) -> tuple[str, bytes]:
    if growth.class_weights:
        histograms = histograms.astype(np.min_scalar_type(int(histograms.max())))
    return histograms.dtype.str, histograms.tobytes()


def _find_level_splits(
    growth: TreeParams, level: int, rows: Iterable[Row]
) -> Iterator[tuple]:
    """Yield each tree's ID, best splits, mask of child nodes to aggregate next, and parent histograms to reuse."""
    slice_size = _slice_size(growth, level)
    use_subtraction = _can_subtract_histograms(growth, level)
    for tree_id, tree_rows in groupby(rows, attrgetter("tree")):
        candidates = growth.candidates(tree_id, level)
        slice_splits = []
        slice_histograms = []
        for start, slice_rows in groupby(tree_rows, attrgetter("start")):
            slice_features = candidates[start : start + slice_size]
            histograms = _total(slice_rows, len(slice_features), level)
            slice_splits.append(find_best_splits(histograms, slice_features, growth))
            if use_subtraction:
                slice_histograms.append(histograms)
        splits = reduce(Splits.or_better, slice_splits)
        smaller_child_mask = None
        inherited_rows = []
        if use_subtraction:
            smaller_child_mask, histograms = _plan_histogram_subtraction(
                np.concatenate(slice_histograms), splits
            )
            next_slice_size = _slice_size(growth, level + 1)
            for start in range(0, len(histograms), next_slice_size):
                inherited_rows.append(
                    (
                        tree_id,
                        start,
                        True,
                        *_serialize_histograms(
                            histograms[start : start + next_slice_size], growth
                        ),
                    )
                )
        yield tree_id, splits, smaller_child_mask, inherited_rows


def _total(histogram_rows: Iterable[Row], features: int, level: int) -> np.ndarray:
    """Merge partial histograms. Where a node inherits its parent's histogram, subtract its sibling's."""
    totals = {}
    for row in histogram_rows:
        histograms = np.frombuffer(row.sums, row.kind).reshape(
            features, -1, 2**level, NUM_BINS
        )
        totals[row.inherited] = totals.get(row.inherited, 0) + histograms.astype(float)
    if True not in totals:
        return totals[False]
    return (
        totals[True]
        + totals[False]
        - totals[False].take(np.arange(2**level) ^ 1, axis=2)
    )


def _can_subtract_histograms(growth: TreeParams, level: int) -> bool:
    """Check whether histogram subtraction applies. It needs exact counts and the same features at the next level."""
    return (
        bool(growth.class_weights)
        and level < growth.depth - 1
        and len(growth.edges)
        <= min(
            growth.tried, _MAX_INHERITED_SLICES * _slice_size(growth, growth.depth - 1)
        )
    )


def _plan_histogram_subtraction(
    histograms: np.ndarray, splits: Splits
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each split's smaller child, and the parent histograms assigned to the larger children."""
    nodes = np.arange(len(splits.cuts))
    cumulative_counts = histograms[splits.features, :, nodes].sum(axis=1).cumsum(axis=1)
    left_is_smaller = (
        2 * cumulative_counts[nodes, splits.cuts] < cumulative_counts[:, -1]
    )
    smaller_child_mask = np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()
    return (
        smaller_child_mask,
        histograms.repeat(2, axis=2) * ~smaller_child_mask[:, None],
    )


def _slice_size(growth: TreeParams, level: int) -> int:
    return max(
        _SLICE_CELLS // (2**level * NUM_BINS * (len(growth.class_weights) or 2)), 1
    )


def _draw_counts(row_share: float) -> np.ndarray:
    """Build a lookup table of evenly spaced Poisson quantiles. Sampling it is much cheaper than a Poisson draw."""
    probabilities = [
        math.exp(-row_share) * row_share**count / math.factorial(count)
        for count in range(16)
    ]
    return np.searchsorted(
        np.cumsum(probabilities),
        (np.arange(_SAMPLING_RESOLUTION) + 0.5) / _SAMPLING_RESOLUTION,
    ).astype(np.uint8)


def _sample_bootstrap_counts(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    return take(
        counts, rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size]
    )


def _prune_redundant_splits(levels: Sequence[Splits]) -> list[Splits]:
    """Prune splits whose two leaves predict the same class, as Spark ML does."""
    pruned_levels = []
    is_leaf = np.ones(2 ** len(levels), bool)
    for level in reversed(levels):
        left_class, right_class = level.children.argmax(axis=2).T
        pruned_levels.append(
            level.only(
                (left_class != right_class) | ~is_leaf.reshape(-1, 2).all(axis=1)
            )
        )
        is_leaf = pruned_levels[-1].gains == 0
    return pruned_levels[::-1]
