"""Tests for collision-counting LSH against brute-force nearest neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabsmith.llm import queries
from tabsmith.llm.neighbours.collisions import CollisionIndex, LSHParams
from tabsmith.llm.neighbours.search import nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(pairs, vectors: np.ndarray, k: int) -> float:
    """Return recall@k for the retrieved ``pairs``, using every twentieth vector as a query."""
    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1)[:, :k]
    return (
        len(
            {(query, row) for query, rows in zip(query_ids, top_k) for row in rows}
            & set(pairs)
        )
        / top_k.size
    )


def search_locally(index: CollisionIndex, vectors: np.ndarray):
    query_ids = np.arange(0, len(vectors), 20)
    return [
        (query_ids[i], row)
        for i, rows, _ in index.search(vectors[query_ids], query_ids, 20)
        for row in rows
    ]


@pytest.mark.parametrize("dimensions", [1, 3, 64, 300])
@pytest.mark.parametrize("spread", [0, 2])
def test_recall_holds_across_dimensions_and_norms(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(2_000, dimensions)) * rng.lognormal(
        0, spread, size=(2_000, 1)
    )
    assert (
        recall(
            search_locally(CollisionIndex(vectors, LSHParams()), vectors), vectors, 20
        )
        >= 0.95
    )


def test_index_prunes_most_vectors_on_unclustered_data():
    candidate_counts = []

    class CandidateCountingIndex(CollisionIndex):
        def _colliding(self, low, high):
            candidate_counts.append(len(candidates := super()._colliding(low, high)))
            return candidates

    vectors = np.random.default_rng(0).normal(size=(8_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        recall(
            search_locally(CandidateCountingIndex(vectors, LSHParams()), vectors),
            vectors,
            20,
        )
        >= 0.95
    )
    assert np.mean(candidate_counts) < 0.15 * len(vectors)


def test_results_are_merged_across_shards_and_blocks(frame):
    vectors = np.random.default_rng(1).normal(size=(1_200, 16))
    df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 5, shard_rows=300, block_rows=25
    )
    rows = sorted(neighbours_df.collect())
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * 60
    assert recall([(row.query_id, row.vec_id) for row in rows], vectors, 5) >= 0.95
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    df = frame(VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3] * 7) for vec_id in range(500)])
    neighbours_df = nearest_neighbours(df.filter("vec_id = 2"), df, 4, shard_rows=100)
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_invalid_vectors_are_ignored(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 0.0]),
        (3, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 1.0]), (4, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = frame(
        f"{VECTORS_SCHEMA}, score int, shard int", [(*row, 0, None) for row in rows]
    )
    assert sorted(nearest_neighbours(df.filter("vec_id != 3"), df).collect()) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -6.0),
    ]
    assert nearest_neighbours(df, df.limit(0)).count() == 0
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_job_meets_recall_threshold(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    pairs = (
        queries.nearest_embeddings(spark, large_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(pairs) == len(embeddings)
    assert (
        recall(map(tuple, pairs), np.array(embeddings["embedding"].to_pylist()), 20)
        >= 0.95
    )
