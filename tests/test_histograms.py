"""Test the histograms for a tree level against brute-force, row-by-row sums."""

import numpy as np
import pytest
from pytest import approx

from tabsmith.models import splitting
from tabsmith.models.bins import NUM_BINS
from tabsmith.models.splitting import SplitConditions, TreeParams, build_histograms


def assert_matches_brute_force(level, sample_counts):
    rng = np.random.default_rng(level)
    bins = rng.integers(0, NUM_BINS, (5, 300), np.uint8)
    targets = rng.normal(size=300)
    tree_params = TreeParams(
        np.tile([*range(NUM_BINS - 1), np.inf], (5, 1)), level + 1, 2, 1.0, 1, seed=1
    )
    splits = SplitConditions(
        [rng.integers(0, 5, 2**depth) for depth in range(level)],
        [rng.integers(0, NUM_BINS, 2**depth, np.uint8) for depth in range(level)],
    )
    candidates = tree_params.candidates(0, level)
    expected = np.zeros((2, 2, 2**level, NUM_BINS))
    for row, count in enumerate(
        np.ones(300) if sample_counts is None else sample_counts
    ):
        node = 0
        for features, thresholds in zip(splits.features, splits.cuts):
            node = 2 * node + int(bins[features[node], row] > thresholds[node])
        for candidate_index, feature in enumerate(candidates[:, node]):
            expected[candidate_index, :, node, bins[feature, row]] += (
                count,
                count * targets[row],
            )
    assert build_histograms(
        bins, targets, sample_counts, splits, candidates, tree_params
    ) == approx(expected)


@pytest.mark.parametrize("level", range(4))
def test_shallow_levels_avoid_per_row_feature_lookups(monkeypatch, level):
    original_picked = splitting._picked

    def assert_single_feature_lookup(columns, features, nodes, rows):
        assert len(set(features)) == 1
        return original_picked(columns, features, nodes, rows)

    monkeypatch.setattr(splitting, "_picked", assert_single_feature_lookup)
    assert_matches_brute_force(level, None)


@pytest.mark.parametrize("level", [2, 8, 9])
def test_rows_are_weighted_by_sample_count(level):
    assert_matches_brute_force(
        level, np.random.default_rng(0).poisson(1, 300).astype(np.uint8)
    )


def test_block_without_sampled_rows_has_zero_histograms():
    assert_matches_brute_force(4, np.zeros(300, bool))
