"""An index that maps document keys to shard locations without storing the keys.

Keys are hash-partitioned into files of bounded size. Each file holds a minimal perfect hash function
followed by one fixed-width slot per key. A fingerprint in each slot rejects unknown keys that hash to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.llm.blobs import create_file, unique_file_name, open_file
from tabsmith.llm.tokens.perfect_hash import PerfectHash, hash_keys
from tabsmith.stats.arrays import group_indices

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("length", "<u4"), ("shard", "<u4")]
)

# Must match the seed of Spark's xxhash64, which assigns keys to partitions.
_SPARK_SEED = 42
_NON_NEGATIVE_MASK = 2**63 - 1


@dataclass(frozen=True)
class KeyIndex:
    """A partitioned index in ``folder``. ``parts`` holds each partition's file name, or None if it is empty."""

    folder: str
    parts: list[str | None]

    def part_of(self, key: Column) -> Column:
        return _key_partition_id(key, len(self.parts))

    def locate(self, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the input positions and slot records of those found."""
        hashes = hash_keys(keys)
        found = np.zeros(len(keys), bool)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        partition_hashes = [
            xxhash.xxh64_intdigest(key.encode(), _SPARK_SEED) & _NON_NEGATIVE_MASK
            for key in keys
        ]
        for partition_id, key_indices in group_indices(
            np.array(partition_hashes, np.int64) % len(self.parts)
        ):
            if self.parts[partition_id] is not None:
                has_slot, candidates = self._read_slots(
                    self.parts[partition_id], hashes[key_indices]
                )
                slots[key_indices[has_slot]] = candidates
                found[key_indices[has_slot]] = (
                    candidates["fingerprint"] == hashes[key_indices[has_slot], 1]
                )
        return np.flatnonzero(found), slots[found]

    def _read_slots(
        self, filename: str, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that hash to a slot in this partition, and those slots' records."""
        with open_file(f"{self.folder}/{filename}") as file:
            slot_ids = PerfectHash.read(file).slots(hashes)
            valid_ids = slot_ids[slot_ids >= 0]
            start, stop = (
                (valid_ids.min(), valid_ids.max() + 1) if len(valid_ids) else (0, 0)
            )
            data = file.read_at(
                (stop - start) * SLOT_DTYPE.itemsize,
                file.tell() + start * SLOT_DTYPE.itemsize,
            )
        return slot_ids >= 0, np.frombuffer(data, SLOT_DTYPE)[valid_ids - start]


def write_key_index(
    locations_df: DataFrame, folder: str, keys_per_part: int
) -> KeyIndex:
    """Write an index from ``key`` to ``shard``, ``offset`` and ``length``. Keys must be unique strings."""
    n_partitions = max(
        math.ceil(locations_df.count() / keys_per_part),
        get_shuffle_partitions(locations_df.sparkSession),
    )

    def write_partition(table: pa.Table) -> pa.Table:
        hashes = hash_keys(table["key"].to_pylist())
        perfect_hash = PerfectHash.build(hashes)
        slot_ids = perfect_hash.slots(hashes)
        slots = np.empty(len(table), SLOT_DTYPE)
        slots["fingerprint"][slot_ids] = hashes[:, 1]
        for field in ("offset", "length", "shard"):
            slots[field][slot_ids] = table[field].to_numpy()
        filename = unique_file_name(f"{table['part'][0].as_py():06d}", ".idx")
        with create_file(f"{folder}/{filename}") as file:
            file.write(perfect_hash.to_bytes() + slots.tobytes())
        return pa.table({"part": table["part"][:1], "name": [filename]})

    partitioned_df = locations_df.withColumn(
        "part", _key_partition_id(col("key"), n_partitions)
    )
    filenames = dict(
        partitioned_df.groupBy("part")
        .applyInArrow(write_partition, "part int, name string")
        .collect()
    )
    return KeyIndex(
        folder, [filenames.get(partition_id) for partition_id in range(n_partitions)]
    )


def _key_partition_id(key: Column, n_partitions: int) -> Column:
    return (xxhash64(key).bitwiseAND(_NON_NEGATIVE_MASK) % n_partitions).cast("int")
