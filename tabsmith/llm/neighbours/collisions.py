"""Query-aware LSH with collision counting over one shard of vectors (Huang et al., 2015).

Each hash function is one random projection, stored as a sorted array. A vector collides with a query if it
lies in a window centred on the query's projection, and is scored exactly once it collides in enough
projections. Widening the windows searches a larger radius with the same arrays (virtual rehashing). A
search terminates when k scored candidates lie within its radius.

Each array is split into equal-sized pages, and a window includes every page that it overlaps. No collisions
are missed, and counting reads one byte per vector and projection.

Maximum inner product search is reduced to nearest neighbour search by adding a coordinate that gives all
vectors the same norm (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np

from tabsmith.errors import InvalidRequestError
from tabsmith.stats.arrays import chunks

# Larger than the rounding error of a distance, so that exact duplicates collide.
_MIN_RADIUS = 1e-6
_PAGES = 256
# Number of projection arrays compared at a time, chosen to keep the working set in the CPU cache.
_ARRAYS_PER_BATCH = 16


@dataclass(frozen=True)
class LSHParams:
    """Parameters of the LSH search.

    A window's half-width is ``reach`` times the radius, which is multiplied by ``growth`` each round.
    Regardless of the data, a true neighbour misses the collision threshold with probability at most about
    ``miss_rate``. More ``projections`` leave fewer false positives to score.
    """

    projections: int = 128
    reach: float = 1.5
    growth: float = 1.15
    miss_rate: float = 0.05
    seed: int = 42

    def __post_init__(self):
        if self.projections < 1 or self.growth <= 1 or not 0 < self.miss_rate < 1:
            raise InvalidRequestError(f"{self} cannot end a search")

    @cached_property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(self.reach / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            int(
                NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                    self.miss_rate
                )
            ),
            0,
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate projection directions from the rows of random rotation matrices.

        Orthogonal projections give lower-variance collision counts than independent ones.
        """
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        rotations = range(math.ceil(self.projections / dimensions))
        stacked = np.vstack(
            [np.linalg.qr(rng.normal(size=shape))[0].T for _ in rotations]
        )
        return stacked[: self.projections] * math.sqrt(dimensions)


class CollisionIndex:
    """LSH index of non-zero, finite vectors: the sorted projections and each vector's page in each."""

    def __init__(self, vectors: np.ndarray, lsh_params: LSHParams):
        self._vectors = vectors
        self._hashing = lsh_params
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        self._points = np.column_stack([scaled, extra_coordinate])

        self._directions = lsh_params.directions(self._points.shape[1])
        projected = self._directions @ self._points.T
        self._order = np.argsort(projected, axis=1).astype(
            np.min_scalar_type(len(vectors))
        )
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(
            self._pages, self._order, self._page_at(np.arange(len(vectors))), axis=1
        )

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, its top ``k`` rows and their exact inner products.

        Each query skips its entry in ``excluded_rows`` (-1 for none). Ties go to the lower row index.
        """
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries = np.pad(
            unit_queries / np.linalg.norm(unit_queries, axis=1, keepdims=True),
            ((0, 0), (0, 1)),
        )
        centres = unit_queries @ self._directions.T
        radii = self._first_radii(unit_queries, centres, excluded_rows, k)

        active = list(range(len(queries)))
        while active:
            half_widths = self._hashing.reach * radii[active, None]
            lows, highs = (
                self._page_at(self._places(centres[active] + sign * half_widths))
                for sign in (-1, 1)
            )
            current, active = active, []
            for query_index, low, high in zip(current, lows, highs):
                candidates = self._colliding(low, high)
                candidates = candidates[candidates != excluded_rows[query_index]]
                # Unlike a BLAS product, einsum gives identical vectors bitwise-identical scores.
                scores = np.einsum(
                    "ij,j->i",
                    self._vectors.take(candidates, axis=0),
                    queries[query_index],
                )
                top_k = _top_k_indices(scores, k)
                kth_distance = self._kth_distance(
                    candidates[top_k], unit_queries[query_index], k
                )
                if kth_distance <= radii[query_index]:
                    yield query_index, candidates[top_k], scores[top_k]
                else:
                    radii[query_index] = min(
                        radii[query_index] * self._hashing.growth, kth_distance
                    )
                    active.append(query_index)

    def _colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the rows that reach the collision threshold.

        The range check relies on unsigned wraparound to reject pages below the window.
        """
        counts = np.zeros(len(self._vectors), np.min_scalar_type(len(self._pages)))
        per_projection = self._pages, low[:, None], (high - low)[:, None]
        for pages, first_page, width in zip(
            *(chunks(values, _ARRAYS_PER_BATCH) for values in per_projection)
        ):
            counts += (
                (pages - first_page <= width)
                .view(np.uint8)
                .sum(axis=0, dtype=counts.dtype)
            )
        return np.flatnonzero(counts >= self._hashing.threshold)

    def _page_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in a sorted array, including one past the end, to page numbers."""
        return (positions * _PAGES // (len(self._vectors) + 1)).astype(np.uint8)

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion point of each query's value (row) in each sorted projection (column)."""
        positions = [
            np.searchsorted(projection, value)
            for projection, value in zip(self._sorted, values.T)
        ]
        return np.column_stack(positions)

    def _first_radii(
        self,
        unit_queries: np.ndarray,
        centres: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Estimate each query's initial radius, to skip rounds that would find nothing.

        The entries at the window centres give an upper bound on the k-th distance. The search starts one
        growth step below that bound.
        """
        num_projections, num_vectors = self._order.shape
        offsets = np.arange(-(k // num_projections + 1), k // num_projections + 1)
        bounds = []
        for unit_query, positions, excluded_row in zip(
            unit_queries, self._places(centres), excluded_rows
        ):
            nearby_positions = np.clip(positions[:, None] + offsets, 0, num_vectors - 1)
            rows = np.unique(np.take_along_axis(self._order, nearby_positions, axis=1))
            bounds.append(self._kth_distance(rows[rows != excluded_row], unit_query, k))
        return np.array(bounds) / self._hashing.growth

    def _kth_distance(self, rows: np.ndarray, unit_query: np.ndarray, k: int) -> float:
        if len(rows) < k:
            return math.inf
        cosine = np.partition(self._points[rows] @ unit_query, -k)[-k]
        return math.sqrt(max(2 - 2 * cosine, 0)) + _MIN_RADIUS


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first. Ties go to the lower index."""
    kth_score = -np.partition(-scores, k - 1)[k - 1] if len(scores) > k else -math.inf
    # An inner product that overflowed may be NaN. The negated comparison keeps it, and it sorts last.
    candidates = np.flatnonzero(~(scores < kth_score))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
