"""Partition a Hamming distance search by banding, with no false negatives (Manku et al., 2007).

When split into d + k bands, two fingerprints within distance d match on at least k bands. Each combination of
k bands is a route, represented as a bitmask, so near-duplicates are equal under at least one route mask. A
larger k gives more routes but much smaller candidate groups. It affects only the cost, not the result.
"""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import numpy as np

from tabsmith.errors import InvalidRequestError

BITS = 64

# Cost of shuffling and sorting one fingerprint, in units of tree branches visited during a search.
_ROUTE_COST = 50


def route_masks(max_distance: int, equal_bands: int) -> np.ndarray:
    """Return the bitmask for every combination of ``equal_bands`` bands."""
    n_bands = max_distance + equal_bands
    if not max_distance < n_bands <= BITS:
        raise InvalidRequestError(
            f"1 to {BITS - max_distance} bands can be required to be equal"
        )
    boundaries = (BITS * band // n_bands for band in range(n_bands + 1))
    band_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return np.array(
        [sum(subset) for subset in combinations(band_masks, equal_bands)], np.uint64
    )


def choose_equal_bands(n_fingerprints: int, max_distance: int) -> int:
    """Choose the number of matching bands that minimizes the cost for uniformly distributed fingerprints."""

    def estimate_cost(equal_bands: int) -> int:
        n_bands = max_distance + equal_bands
        group_bits = max(n_fingerprints.bit_length() - BITS * equal_bands // n_bands, 0)
        n_branches = sum(
            math.comb(group_bits, distance) for distance in range(max_distance + 1)
        )
        return math.comb(n_bands, equal_bands) * (_ROUTE_COST + n_branches)

    return min(range(1, BITS - max_distance + 1), key=estimate_cost)


def mask_first_permutation(mask: int) -> np.ndarray:
    """Return a permutation that moves the bits in ``mask`` to the front; index 0 is the most significant bit."""
    return np.argsort(
        [not (mask >> shift) & 1 for shift in reversed(range(BITS))], kind="stable"
    )


def permute_bits(codes: np.ndarray, permutation: np.ndarray) -> np.ndarray:
    """Reorder the bits of each code by ``permutation``, which preserves Hamming distances."""
    bits = np.unpackbits(codes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    return np.packbits(bits.take(permutation, axis=1)).view(">u8").astype(np.uint64)
