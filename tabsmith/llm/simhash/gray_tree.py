"""A hierarchical index for Hamming distance search over fingerprints in Gray order (Tang et al., 2015).

Adjacent fingerprints in Gray order share many bits. Each node stores a mask and a pattern for the bits
common to its whole subtree that no ancestor already covers. A search accumulates the Hamming distance as
it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FAN_OUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass(frozen=True)
class GrayTree:
    """An index of fingerprints in Gray order, with per-level masks and patterns from leaves to root."""

    codes: np.ndarray
    masks: list[np.ndarray]
    patterns: list[np.ndarray]

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> GrayTree:
        codes = fingerprints[np.argsort(gray_rank(fingerprints))]
        ones, zeros = codes, ~codes
        masks, patterns = [ones | zeros], [ones]
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
            )
            masks[-1] &= ~np.repeat(ones | zeros, _FAN_OUT)[: len(masks[-1])]
            masks.append(ones | zeros)
            patterns.append(ones)
        return cls(codes, masks, patterns)

    def links(
        self, max_distance: int, equal_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all fingerprints within ``max_distance`` that match on ``equal_bits``.

        Each fingerprint is matched only against later ones. Depth-first traversal keeps memory bounded.
        """
        indices = np.arange(len(self.codes))
        stack = [
            (
                len(self.masks) - 1,
                indices,
                np.zeros_like(indices),
                np.zeros_like(indices),
            )
        ]
        while stack:
            level, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_BATCH:
                stack.append(
                    (level, *(values[_VISITS_PER_BATCH:] for values in visits))
                )
            queries, nodes, distances = (
                values[:_VISITS_PER_BATCH] for values in visits
            )

            diff_bits = (
                self.codes[queries] ^ self.patterns[level][nodes]
            ) & self.masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (
                diff_bits & np.uint64(equal_bits) == 0
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if level == 0:
                yield queries[queries < nodes], nodes[queries < nodes]
            elif len(queries):
                children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
                last_leaves = (children + 1) * _FAN_OUT ** (level - 1) - 1
                should_visit = (children < len(self.masks[level - 1])) & (
                    last_leaves > queries[:, None]
                )
                parents = np.nonzero(should_visit)[0]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[should_visit],
                        distances[parents],
                    )
                )

    def leaders(self, max_distance: int, equal_bits: int = 0) -> np.ndarray:
        """Return the lowest index in each fingerprint's component, using union-find without storing pairs."""
        roots = np.arange(len(self.codes))
        for left, right in self.links(max_distance, equal_bits):
            while (needs_merge := roots[left] != roots[right]).any():
                left = roots[left[needs_merge]]
                right = roots[right[needs_merge]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots
