"""Helpers for selecting, filtering, deduplicating and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from tabsmith.cluster import collect_at_most, create_small_df
from tabsmith.functions.sql import column
from tabsmith.llm.batches import get_column_ddl
from tabsmith.stats.lookup import Lookup

MAX_SAMPLED_GROUPS = 1_000


def text_or_empty(text_column: str) -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(text_column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and a non-null ``text``."""
    return docs.select(
        column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )


def wrap_rows_in_struct(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``helper_cols`` can be added without name collisions."""
    aliased_cols = (col.alias(name) for name, col in helper_cols.items())
    return docs.select(struct("*").alias("row"), *aliased_cols)


def exclude_ids(docs: DataFrame, id_column: str, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``doc_id`` in ``excluded_df``; rows with a null id are kept."""
    id_lookup = Lookup.of(excluded_df.select("doc_id").distinct(), ["doc_id"])
    return id_lookup.join(
        wrap_rows_in_struct(docs, doc_id=column(id_column)), "left_anti"
    ).select("row.*")


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Keep the row with the smallest ``order_by`` value for each id, plus all rows with a null id.

    If there are no duplicates, only the ids are shuffled.
    """
    row_id = column(id_column)
    keyed_df = wrap_rows_in_struct(
        df.filter(row_id.isNotNull()), id=row_id, least=order_by
    )
    if keyed_df.groupBy("id").count().filter(F.col("count") > 1).isEmpty():
        return df
    deduped_df = (
        keyed_df.groupBy("id").agg(min_by("row", "least").alias("row")).select("row.*")
    )
    return deduped_df.union(df.filter(row_id.isNull()))


def sample_per_group(
    df: DataFrame, group_column: str, value_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct values per group, deterministically regardless of partitioning.

    The values with the smallest hashes are selected. Each group's approximate distinct count sets a hash
    threshold that prefilters it to about ``2 * limit`` values, so a large group is never shuffled in full.
    """
    hashed_df = df.select(
        group_column,
        value_column,
        (xxhash64(value_column) / 2.0**64 + 0.5).alias("draw"),
    )
    counts_df = hashed_df.groupBy(group_column).agg(approx_count_distinct("draw"))
    thresholds_df = create_small_df(
        df.sparkSession,
        [
            (group_key, (2 * limit + 50) / max(distinct_count, 1))
            for group_key, distinct_count in collect_at_most(
                counts_df, MAX_SAMPLED_GROUPS, group_column
            )
        ],
        f"{get_column_ddl(df, group_column)}, threshold double",
    )
    candidates_df = (
        hashed_df.join(broadcast(thresholds_df), group_column)
        .filter("draw <= threshold")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy("draw", value_column)
    )
    return (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .select(group_column, value_column)
    )
