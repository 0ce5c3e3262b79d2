"""Split finding for one tree level: tasks build histograms, and the best splits are chosen from their totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tabsmith.models.bins import NUM_BINS, BinnedBlock
from tabsmith.stats.arrays import enable_memory_reuse

# Up to this depth, evaluating every node's split on all rows is faster than looking up the split for each row.
_MASKED_LEVELS = 3
# Features are bundled as long as their joint histogram has at least this many rows per cell.
_ROWS_PER_JOINT_CELL = 4


@dataclass(frozen=True)
class TreeParams:
    """Tree training parameters. Each split considers ``tried`` features; only classifiers set ``class_weights``."""

    edges: np.ndarray
    depth: int
    tried: int
    row_share: float
    min_leaf_rows: int
    seed: int
    class_weights: Sequence[float] = ()

    def row_random(self, tree_index: int, block: BinnedBlock) -> np.random.Generator:
        """Return the RNG that samples a block's rows for a tree, deterministic across tasks and repeated calls."""
        return np.random.default_rng([self.seed % 2**64, 1, tree_index, block.key])

    def bin_counts(self, features: np.ndarray) -> np.ndarray:
        return (self.edges < np.inf).sum(axis=1)[features] + 1

    def candidates(self, tree_index: int, level: int) -> np.ndarray:
        """Return the candidate features for a level, with one column per node."""
        features = np.tile(np.arange(len(self.edges)), (2**level, 1))
        if self.tried < len(self.edges):
            rng = np.random.default_rng([self.seed % 2**64, 2, tree_index, level])
            features = rng.permuted(features, axis=1)[:, : self.tried]
            # Sort by bin count so that low-cardinality features can be bundled.
            features = np.take_along_axis(
                features, self.bin_counts(features).argsort(kind="stable"), axis=1
            )
        return features.T


@dataclass(frozen=True)
class SplitConditions:
    """Split conditions by level and node. A row goes from node n to 2n, or to 2n + 1 if above the threshold."""

    features: Sequence[np.ndarray]
    cuts: Sequence[np.ndarray]

    @classmethod
    def of(cls, levels: Sequence[Splits]) -> SplitConditions:
        return cls(
            [level.features for level in levels], [level.cuts for level in levels]
        )

    def reached(
        self, columns: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the node IDs after the last level for ``rows`` (default: all). ``columns`` is feature-major."""
        levels = list(zip(self.features, self.cuts))
        nodes = np.zeros(columns.shape[1], np.uint8)
        path_bits = []
        for features, thresholds in levels[:_MASKED_LEVELS]:
            masks = [
                columns[feature] > threshold
                for feature, threshold in zip(features.tolist(), thresholds.tolist())
            ]
            path_bits.append(
                _select_by_path([mask.view(np.uint8) for mask in masks], path_bits)
            )
            nodes += nodes
            nodes += path_bits[-1]
        nodes = nodes if rows is None else take(nodes, rows)
        nodes = nodes.astype(np.min_scalar_type(2 ** len(levels) - 1), copy=False)
        for features, thresholds in levels[_MASKED_LEVELS:]:
            node_indices = nodes.astype(np.intp)
            nodes += nodes
            nodes += (
                _picked(columns, features, node_indices, rows)
                > take(thresholds, node_indices)
            ).view(np.uint8)
        return nodes


@dataclass(frozen=True)
class Splits:
    """Best split per node, with predictions for the node (``values``) and its ``children``. Leaves have zero gain."""

    gains: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    children: np.ndarray

    def only(self, mask: np.ndarray) -> Splits:
        return replace(
            self,
            gains=np.where(mask, self.gains, 0.0),
            cuts=np.where(mask, self.cuts, NUM_BINS - 1),
        )

    def below(self, levels: Sequence[Splits]) -> Splits:
        """Prune splits that descend from a leaf in the preceding ``levels``."""
        return self.only(np.repeat(levels[-1].gains > 0, 2)) if levels else self

    def or_better(self, other: Splits) -> Splits:
        """Select the split with the higher gain for each node, preferring ``self`` on ties."""
        selector = (other.gains > self.gains).astype(int), np.arange(len(self.gains))
        return Splits(
            *(
                np.stack(pair)[selector]
                for pair in zip(vars(self).values(), vars(other).values())
            )
        )


@dataclass(frozen=True)
class Tree:
    """Decision tree with outputs per last-level node (``leaves``) and impurity ``decrease`` per feature."""

    branches: SplitConditions
    leaves: np.ndarray
    decrease: np.ndarray

    @classmethod
    def of(
        cls, levels: Sequence[Splits], params: TreeParams, weight: float = 1.0
    ) -> Tree:
        leaves = levels[0].values
        impurity_decrease = np.zeros(len(params.edges))
        for level in levels:
            children = np.where(
                level.gains[:, None, None] > 0, level.children, leaves[:, None]
            )
            leaves = children.reshape(2 * len(leaves), -1)
            np.add.at(impurity_decrease, level.features, level.gains)
        return cls(
            SplitConditions.of(levels), weight * leaves, weight * impurity_decrease
        )

    def outputs(self, columns: np.ndarray) -> np.ndarray:
        return take(self.leaves, self.branches.reached(columns))

    def unbinned(self, edges: np.ndarray) -> Tree:
        """Return a copy with thresholds converted from bin indices to raw feature values."""
        thresholds = [
            edges[pair] for pair in zip(self.branches.features, self.branches.cuts)
        ]
        return replace(self, branches=replace(self.branches, cuts=thresholds))


def take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range. Skipping the bounds check is twice as fast."""
    return values.take(indices, axis=0, mode="wrap")


def build_histograms(
    bins: np.ndarray,
    targets: np.ndarray,
    sample_counts: np.ndarray | None,
    branches: SplitConditions,
    candidates: np.ndarray,
    params: TreeParams,
    node_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Build histograms indexed by candidate, statistic, node and bin, weighting rows by ``sample_counts`` if given.

    The statistics are per-class row counts for classification, or the row count and target sum for regression.
    If ``node_mask`` is given, the histograms of unselected nodes stay empty.
    """
    enable_memory_reuse()
    rows = None if sample_counts is None else np.flatnonzero(sample_counts > 0)
    nodes = branches.reached(bins, rows)
    num_nodes = candidates.shape[1]
    num_classes = len(params.class_weights)
    if node_mask is not None:
        selected = np.flatnonzero(take(node_mask, nodes))
        rows = selected if rows is None else take(rows, selected)
        nodes = take(nodes, selected)
    targets = targets if rows is None else take(targets, rows)
    counts = (
        1.0
        if sample_counts is None or sample_counts.dtype == bool
        else take(sample_counts, rows).astype(float)
    )
    num_groups = (num_classes or 1) * num_nodes
    groups = nodes.astype(np.min_scalar_type(num_groups))
    if num_classes:
        groups += targets.astype(groups.dtype) * num_nodes
        weights = counts
    else:
        # Pack both statistics into a complex number to sum them in a single pass.
        weights = np.empty(len(nodes), complex)
        weights.real, weights.imag = counts, targets * counts

    histograms = np.zeros(
        (len(candidates), num_groups, NUM_BINS), np.result_type(weights)
    )
    bin_counts = params.bin_counts(candidates).max(axis=1).tolist()
    bin_values = _values(bins, candidates, nodes, rows)
    for bundle, joint_size in _bundle_features(
        bin_counts, len(nodes) // (_ROWS_PER_JOINT_CELL * num_groups)
    ):
        cell_indices = groups.astype(np.min_scalar_type(num_groups * joint_size))
        for i in bundle:
            cell_indices *= bin_counts[i]
            cell_indices += next(bin_values)
        joint_histogram = np.zeros(num_groups * joint_size, histograms.dtype)
        np.add.at(joint_histogram, cell_indices.astype(np.intp), weights)
        for i in bundle:
            joint_histogram = joint_histogram.reshape(num_groups, bin_counts[i], -1)
            histograms[i, :, : bin_counts[i]] = np.einsum("gbr->gb", joint_histogram)
            joint_histogram = np.einsum("gbr->gr", joint_histogram)
    statistics = (
        histograms
        if num_classes
        else np.stack([histograms.real, histograms.imag], axis=1)
    )
    return statistics.reshape(len(candidates), -1, num_nodes, NUM_BINS)


def find_best_splits(
    histograms: np.ndarray, candidates: np.ndarray, params: TreeParams
) -> Splits:
    """Find the splits that most reduce Gini impurity or variance, given :func:`build_histograms` over all rows."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    (
        (left_count, left_weight, left_mean),
        (right_count, right_weight, right_mean),
        (_, weight, mean),
    ) = (
        _compute_node_stats(sums, params.class_weights)
        for sums in (left, total - left, total)
    )
    squared_distance = np.square(left_mean - right_mean).sum(axis=1)
    # Reject splits whose child means differ only by rounding error.
    is_valid = squared_distance > 1e-24 * np.square(mean).sum(axis=1)
    is_valid &= np.minimum(left_count, right_count) >= params.min_leaf_rows
    gains = is_valid * _safe_divide(
        left_weight * right_weight * squared_distance, weight
    )

    nodes = np.arange(candidates.shape[1])
    best, thresholds = np.divmod(
        gains.swapaxes(0, 1).reshape(len(nodes), -1).argmax(axis=1), NUM_BINS
    )
    children = np.stack(
        [
            child_mean[best, :, nodes, thresholds]
            for child_mean in (left_mean, right_mean)
        ],
        axis=1,
    )
    values = mean[0, :, :, 0].T
    splits = Splits(
        gains[best, nodes, thresholds],
        candidates[best, nodes],
        thresholds.astype(np.uint8),
        values,
        children,
    )
    return splits.only(splits.gains > 0)


def _bundle_features(
    bin_counts: Sequence[int], limit: int
) -> Iterator[tuple[range, int]]:
    """Yield ranges of candidates with their joint bin count. Only a single-candidate bundle may exceed ``limit``."""
    start, joint_size = 0, 1
    for i, num_bins in enumerate(bin_counts):
        if i > start and joint_size * num_bins > limit:
            yield range(start, i), joint_size
            start, joint_size = i, 1
        joint_size *= num_bins
    yield range(start, len(bin_counts)), joint_size


def _compute_node_stats(
    sums: np.ndarray, class_weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, total weight, and class proportions or mean target."""
    if not class_weights:
        return sums[:, 0], sums[:, 0], _safe_divide(sums[:, 1:], sums[:, :1])
    weighted_counts = sums * np.reshape(class_weights, (-1, 1, 1))
    total_weight = weighted_counts.sum(axis=1)
    return (
        sums.sum(axis=1),
        total_weight,
        _safe_divide(weighted_counts, total_weight[:, None]),
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1.0)


def _values(
    bins: np.ndarray, candidates: np.ndarray, nodes: np.ndarray, rows: np.ndarray | None
) -> Iterator[np.ndarray]:
    """For each row of ``candidates``, yield each sample's bin index for its node's candidate feature."""
    depth = candidates.shape[1].bit_length() - 1
    if (
        rows is not None
        or depth > _MASKED_LEVELS
        or (candidates == candidates[:, :1]).all()
    ):
        node_indices = nodes.astype(np.intp)
        return (_picked(bins, features, node_indices, rows) for features in candidates)
    path_bits = [(nodes & 2**bit > 0).view(np.uint8) for bit in reversed(range(depth))]
    return (
        _select_by_path([bins[feature] for feature in features], path_bits)
        for features in candidates.tolist()
    )


def _select_by_path(
    node_values: Sequence[np.ndarray], path_bits: Sequence[np.ndarray]
) -> np.ndarray:
    """Select each row's byte from the values of the node identified by its ``path_bits`` (0 or 1 per level)."""
    for bit in reversed(path_bits):
        node_values = [
            left ^ (left ^ right) * bit
            for left, right in zip(node_values[::2], node_values[1::2])
        ]
    return node_values[0]


def _picked(
    columns: np.ndarray,
    features: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray | None,
) -> np.ndarray:
    """Gather each row's value for the feature assigned to its node."""
    num_rows = columns.shape[1]
    if (features == features[0]).all():
        return (
            columns[features[0]] if rows is None else take(columns[features[0]], rows)
        )
    flat_indices = take(features * num_rows, nodes)
    flat_indices += np.arange(num_rows) if rows is None else rows
    return take(columns.ravel(), flat_indices)
