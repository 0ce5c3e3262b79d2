"""Distributed gradient-boosted trees. Each pass over the cached blocks grows one level for multiple folds and classes."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product

import numpy as np
from pyspark import RDD

from tabsmith.models.bins import BinnedBlock, cache_blocks, min_task_count
from tabsmith.models.splitting import (
    SplitConditions,
    TreeParams,
    Splits,
    Tree,
    find_best_splits,
    build_histograms,
)

# The positive class in one-vs-rest classification, or None for regression.
ClassCode = int | None
# Identifies one of the models trained together: (training set index, class code).
FitKey = tuple[int, ClassCode]

# Each loss and its negative gradient as functions of targets and margins, scaled as in Spark ML.
LOSSES = {
    "squared": (lambda y, f: np.square(y - f), lambda y, f: 2 * (y - f)),
    "absolute": (lambda y, f: np.abs(y - f), lambda y, f: 1.0 - 2.0 * (y < f)),
    "logistic": (
        lambda y, f: 2 * np.logaddexp(0, -2 * y * f),
        lambda y, f: 2 * (y - np.tanh(f)),
    ),
}
# Refresh the cached margins after this many rounds; in between, each pass applies the new trees on the fly.
_ROUNDS_PER_REFRESH = 4
_REFRESHES_PER_CHECKPOINT = 40
# Below this many values (rows x classes x candidate features), task overhead dominates.
_MIN_VALUES_PER_TASK = 2_000_000
# A task holds one block in memory at a time, so it can read this many input splits before another wave is added.
_SPLITS_PER_TASK = 4
# Above this many tasks, use treeReduce to combine partial sums on the executors first.
_MAX_COLLECTED_TASKS = 128


@dataclass(frozen=True)
class _BlockState:
    """A block's current margins and, for validation blocks, the total loss after each recent round."""

    block: BinnedBlock
    margins: Mapping[ClassCode, np.ndarray]
    losses: Mapping[FitKey, np.ndarray] | None = None


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer.

    The first tree fits the targets with weight 1; later trees fit the negative gradient and are scaled by ``rate``.
    ``growths`` holds the tree parameters for each training set. They differ only in their bin edges.
    """

    growths: Sequence[TreeParams]
    loss: str
    rate: float
    rounds: int

    def fit(
        self,
        blocks: RDD,
        class_codes: Sequence[ClassCode],
        should_stop: Callable[[FitKey, list[float]], bool],
    ) -> dict[FitKey, tuple[list[Tree], list[float]]]:
        """Return each model's trees and per-round validation losses, using ``should_stop`` for early stopping."""
        active_keys = list(product(range(len(self.growths)), class_codes))
        trees = {key: [] for key in active_keys}
        losses = {key: [] for key in active_keys}
        state = prev_state = blocks.map(
            lambda block: _BlockState(
                block, dict.fromkeys(class_codes, np.zeros(len(block.labels)))
            )
        )
        try:
            for refresh_count, round_numbers in enumerate(
                batched(range(self.rounds), _ROUNDS_PER_REFRESH), start=1
            ):
                new_trees = {key: [] for key in active_keys}
                for number in round_numbers:
                    new_trees = {
                        key: [*new_trees[key], tree]
                        for key, tree in self._round(state, new_trees, number).items()
                    }
                prev_state, state = state, cache_blocks(
                    state.flatMap(partial(self._advanced, new_trees))
                )
                if refresh_count % _REFRESHES_PER_CHECKPOINT == 0:
                    state.checkpoint()
                for (part, code), round_losses in _total(
                    state.map(operator.attrgetter("losses"))
                ).items():
                    trees[part, code] += [
                        tree.unbinned(self.growths[part].edges)
                        for tree in new_trees[part, code]
                    ]
                    losses[part, code] += round_losses.tolist()
                prev_state.unpersist()
                if not (
                    active_keys := [
                        key for key in active_keys if not should_stop(key, losses[key])
                    ]
                ):
                    break
        finally:
            prev_state.unpersist()
            state.unpersist()
        return {key: (trees[key], losses[key]) for key in trees}

    def _round(
        self, state: RDD, new_trees: Mapping[FitKey, Sequence[Tree]], number: int
    ) -> dict[FitKey, Tree]:
        levels_by_fit: dict[FitKey, list[Splits]] = {key: [] for key in new_trees}
        for level in range(self.growths[0].depth):
            candidates = [params.candidates(number, level) for params in self.growths]
            split_conditions = {
                key: SplitConditions.of(levels) for key, levels in levels_by_fit.items()
            }
            compute_histograms = partial(
                self._sums, new_trees, number, split_conditions, candidates
            )
            for (part, code), histograms in _total(
                state.filter(lambda block_state: not block_state.block.aside).map(
                    compute_histograms
                )
            ).items():
                levels = levels_by_fit[part, code]
                levels.append(
                    find_best_splits(
                        histograms, candidates[part], self.growths[part]
                    ).below(levels)
                )
        weight = self.rate if number else 1.0
        return {
            (part, code): Tree.of(levels, self.growths[part], weight)
            for (part, code), levels in levels_by_fit.items()
        }

    def _sums(
        self,
        new_trees: Mapping[FitKey, Sequence[Tree]],
        number: int,
        split_conditions: Mapping[FitKey, SplitConditions],
        candidates: Sequence[np.ndarray],
        block_state: _BlockState,
    ) -> dict[FitKey, np.ndarray]:
        block = block_state.block
        sample_mask = None
        histograms = {}
        part = block.part
        params = self.growths[block.part]
        if params.row_share < 1:
            sample_mask = (
                params.row_random(number, block).random(len(block.labels))
                < params.row_share
            )
        for code, trees in _trees_for_training_set(new_trees, part).items():
            targets = _boosting_targets(block, code)
            if number:
                margins = sum(
                    (tree.outputs(block.bins)[:, 0] for tree in trees),
                    block_state.margins[code],
                )
                targets = LOSSES[self.loss][1](targets, margins)
            histograms[part, code] = build_histograms(
                block.bins,
                targets,
                sample_mask,
                split_conditions[part, code],
                candidates[part],
                params,
            )
        return histograms

    def _advanced(
        self, new_trees: Mapping[FitKey, Sequence[Tree]], block_state: _BlockState
    ) -> list[_BlockState]:
        """Apply the new trees to the block's margins, or drop the block if all fits on its training set have stopped."""
        block, margins, losses = block_state.block, {}, {}
        for code, trees in _trees_for_training_set(new_trees, block.part).items():
            margins[code], losses[block.part, code] = block_state.margins[
                code
            ].copy(), np.zeros(len(trees))
            for index, tree in enumerate(trees):
                margins[code] += tree.outputs(block.bins)[:, 0]
                if block.aside:
                    losses[block.part, code][index] = LOSSES[self.loss][0](
                        _boosting_targets(block, code), margins[code]
                    ).sum()
        return [_BlockState(block, margins, losses)] if margins else []


def choose_boosting_task_count(values: int, block_bytes: int, slots: int) -> int:
    """Choose a task count that limits overhead. Above ``slots``, use full waves, as each pass waits for its last task."""
    num_tasks = max(
        min(slots, values // _MIN_VALUES_PER_TASK), min_task_count(block_bytes)
    )
    return (
        num_tasks
        if num_tasks <= slots
        else math.ceil(num_tasks / (_SPLITS_PER_TASK * slots)) * slots
    )


def _trees_for_training_set(
    trees: Mapping[FitKey, Sequence[Tree]], part: int
) -> dict[ClassCode, Sequence[Tree]]:
    return {
        code: class_trees
        for (set_index, code), class_trees in trees.items()
        if set_index == part
    }


def _boosting_targets(block: BinnedBlock, code: ClassCode) -> np.ndarray:
    return block.labels if code is None else 2.0 * (block.labels == code) - 1.0


def _total(sums: RDD) -> dict[FitKey, np.ndarray]:
    is_small = sums.getNumPartitions() <= _MAX_COLLECTED_TASKS
    return sums.reduce(_merge_sums) if is_small else sums.treeReduce(_merge_sums)


def _merge_sums(
    sums: dict[FitKey, np.ndarray], more: dict[FitKey, np.ndarray]
) -> dict[FitKey, np.ndarray]:
    return sums | {
        key: sums[key] + value if key in sums else value for key, value in more.items()
    }
