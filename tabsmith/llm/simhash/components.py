"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014).

The edge count never grows, the number of rounds is roughly logarithmic in component size, and neither a
component nor a node's neighbourhood is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, pmod, xxhash64

from tabsmith.cluster import get_shuffle_partitions, new_work_dir
from tabsmith.sources.files import FolderAllocator
from tabsmith.sources.tables import write_parquet


def with_min_per_key(
    df: DataFrame, key_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the per-key minimum of ``value_column`` as ``output_column``, salting keys to mitigate skew."""
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    partial_mins = salted.groupBy(key_column, "salt").agg(
        F.min(value_column).alias(output_column)
    )
    key_mins = partial_mins.withColumn(
        output_column, F.min(output_column).over(Window.partitionBy(key_column))
    )
    return salted.join(key_mins.hint("merge"), [key_column, "salt"]).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node (``root``), given edges as two bigint columns.

    Root nodes have no row of their own. Every round is checkpointed to the shared work directory.
    """
    spark = edges.sparkSession
    allocator = FolderAllocator(spark, new_work_dir(spark, "components"))
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    round_dir = allocator.new("round")
    current_edges = write_parquet(
        oriented_edges.filter("node != root").distinct(), round_dir
    )
    while not _is_star_forest(current_edges):
        previous_dir = round_dir
        round_dir = allocator.new("round")
        current_edges = write_parquet(
            _small_star(_large_star(current_edges)), round_dir
        )
        allocator.discard(previous_dir)
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_min_per_key(
        _symmetrize_edges(edges), "centre", "neighbour", "least"
    )
    larger_neighbours = edges_with_min.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, least) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_min_per_key(edges, "node", "root", "least")
    return edges_with_min.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("degree > 1 AND least < centre").count() == 0
