"""Lookup joins that broadcast small tables and salt skewed join keys for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tabsmith.cluster import materialize, get_shuffle_partitions, create_small_df
from tabsmith.functions.sql import column

# Session config key and default value for the lookup broadcast threshold.
BROADCAST_SETTING = "spark.tabsmith.broadcastBytes"
_BROADCAST_BYTES = 64 * 2**20
_SLICES_PER_TASK = 4

# Per-row overhead in a broadcast hash table, excluding the row's data.
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per join key, and its estimated size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup by materializing ``table`` and estimating its size."""
        return cls.of_stored(materialize(table), keys)

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from an already written or materialized table, estimating its size."""
        row_bytes = f"octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}"
        [(size_bytes,)] = table.selectExpr(f"sum({row_bytes})").collect()
        return cls(table, list(keys), size_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(_BROADCAST_BYTES)
        )
        return self.size <= int(threshold)

    def join(
        self, df: DataFrame, how: str = "left", keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``, using a broadcast join if it is small and a shuffle otherwise.

        A shuffle join first counts rows per key to detect skew; ``keys_of`` can supply a cheaper source
        of the same keys. Streams cannot be counted, so steps with a large table request batch input.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(self.keys), how)
        if df.isStreaming:
            return df.join(self.table, list(self.keys), how)
        return self._salted_join(
            df, how, self._hot_keys(df if keys_of is None else keys_of)
        )

    def _key_hash(self) -> Column:
        return xxhash64(
            *(column(key).cast(self.table.schema[key].dataType) for key in self.keys)
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the hash and number of salt buckets for each skewed join key."""
        counts_df = materialize(df.groupBy(self._key_hash().alias("hash")).count())
        [(total_rows,)] = counts_df.selectExpr("coalesce(sum(count), 1)").collect()
        # The collect is bounded: fewer than n keys can each have more than 1/n of the rows.
        bucket_size = math.ceil(
            total_rows / (_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession))
        )
        hot_keys = counts_df.filter(col("count") > bucket_size).collect()
        bucket_counts = [
            (key_hash, math.ceil(count / bucket_size)) for key_hash, count in hot_keys
        ]
        return create_small_df(
            df.sparkSession, bucket_counts, "_hot bigint, _slices int"
        )

    def _salted_join(
        self, df: DataFrame, how: str, hot_keys_df: DataFrame
    ) -> DataFrame:
        """Join with each hot key's rows spread across salt buckets and its lookup rows replicated to each.

        The salt is a hash of the row's content and partition ID, so duplicate rows from different
        partitions are salted independently. Unlike a row counter, it is deterministic across task retries.
        """
        num_buckets = coalesce("_slices", lit(1))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.join(
                broadcast(hot_keys_df), self._key_hash() == col("_hot"), "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_hot", "_slices")

        hashable_columns = [
            column(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        row_salt = pmod(F.hash(spark_partition_id(), *hashable_columns), num_buckets)
        salted_df = add_salt(df, when(num_buckets > 1, row_salt).otherwise(0))
        replicated_df = add_salt(self.table, explode(sequence(lit(0), num_buckets - 1)))
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")
