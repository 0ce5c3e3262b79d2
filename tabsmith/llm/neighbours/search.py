"""Distributed maximum inner product search between a table of queries and a table of vectors.

Vectors are hash-partitioned into shards and queries into blocks, both by id, so duplicate vectors cause no
skew. Each task indexes one shard and searches it for one block of queries. Only each shard's top k results
per query are shuffled again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tabsmith.cluster import get_shuffle_partitions, run_concurrently
from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import column
from tabsmith.llm.batches import get_column_ddl
from tabsmith.llm.corpus import deduplicate_by_id
from tabsmith.llm.neighbours.collisions import CollisionIndex, LSHParams
from tabsmith.stats.arrays import to_matrix

_TILE_KEY = ("shard", "block", "dimensions")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    lsh_params: LSHParams = LSHParams(),
    *,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and exact ``score``.

    Scores are double-precision inner products, and ties go to the smaller id. A query never matches the
    vector with its own id and only matches vectors of the same dimension; if there are fewer than ``k``,
    all are returned. Rows with a null id are ignored, as are vectors that are null, empty, all zero or not
    entirely finite. Rows that share an id are deduplicated, keeping the vector that sorts first.
    """
    if k < 1:
        raise InvalidRequestError("ask for at least one neighbour")

    def prepare_input(
        df: DataFrame, id_alias: str, rows_per_partition: int
    ) -> tuple[DataFrame, int]:
        valid_df = _select_valid_vectors(
            df, column(id_column).alias(id_alias), column(vector_column)
        )
        return deduplicate_by_id(valid_df, id_alias, col("vector")), math.ceil(
            df.count() / rows_per_partition
        )

    (vector_df, num_shards), (query_df, num_blocks) = run_concurrently(
        lambda: prepare_input(vectors, "vec_id", shard_rows),
        lambda: prepare_input(queries, "query_id", block_rows),
    )
    num_shards = max(num_shards, 1)
    num_blocks = max(num_blocks, 1)
    vector_df = vector_df.withColumns(
        {
            "shard": _hash_partition_id("vec_id", num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = query_df.withColumns(
        {
            "block": _hash_partition_id("query_id", num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard.sort_by("vec_id"), block, k, lsh_params)

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    left, right = (
        df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (vector_df, query_df)
    )
    schema = f"{get_column_ddl(query_df, 'query_id')}, {get_column_ddl(vector_df, 'vec_id')}, score double"
    candidates = left.cogroup(right).applyInArrow(search_shard, schema)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame, row_id: Column, vector: Column) -> DataFrame:
    selected = df.select(
        row_id, vector.alias("vector"), size(vector).alias("dimensions")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return selected.dropna().filter(
        is_finite & exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(key_column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key_column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, lsh_params: LSHParams
) -> pa.Table:
    query_rows = [np.empty(0, int)]
    vector_rows = [np.empty(0, int)]
    scores = [np.empty(0)]
    if len(shard) and len(block):
        index = CollisionIndex(to_matrix(shard["vector"]).astype(float), lsh_params)
        excluded_rows = (
            pc.index_in(block["query_id"], shard["vec_id"]).fill_null(-1).to_numpy()
        )
        queries = to_matrix(block["vector"]).astype(float)
        for query_index, top_rows, top_scores in index.search(
            queries, excluded_rows, k
        ):
            query_rows.append(np.full(len(top_rows), query_index))
            vector_rows.append(top_rows)
            scores.append(top_scores)
    return pa.table(
        {
            "query_id": block["query_id"].take(np.concatenate(query_rows)),
            "vec_id": shard["vec_id"].take(np.concatenate(vector_rows)),
            "score": np.concatenate(scores),
        }
    )
