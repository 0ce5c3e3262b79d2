"""Sharded storage for a tokenized corpus, with constant-time lookup by document key.

``ids/*.bin`` files contain only little-endian token ids in key order, so a trainer can memory-map them.
``index/*.idx`` files map each key to its ids. The manifest lists the committed files and is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.functions.sql import column
from tabsmith.llm.batches import (
    Columns,
    get_column_ddl,
    map_partitions,
    map_slices,
    share,
    slices,
)
from tabsmith.llm.blobs import create_file, unique_file_name, read_ranges
from tabsmith.llm.corpus import select_id_and_text, deduplicate_by_id
from tabsmith.llm.sequences import as_numpy
from tabsmith.llm.tokens import ID_TYPE
from tabsmith.llm.tokens.encoder import TextEncoder
from tabsmith.llm.tokens.key_index import KeyIndex, write_key_index
from tabsmith.sources.files import qualify_path
from tabsmith.sources.state import load_state, save_state
from tabsmith.sources.tables import stage_to_parquet

_LOCATION_SCHEMA = "shard int, offset bigint, length bigint"


@dataclass(frozen=True)
class TokenShards:
    """Manifest of a tokenized corpus, with each shard's file name (None if empty) and global token offset."""

    folder: str
    id_type: str
    names: list[str | None]
    starts: list[int]
    index: KeyIndex

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> TokenShards:
        """Load the latest corpus written under ``root``."""
        return load_state(spark, f"{root}/manifest")

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses three bounded reads and no Spark job."""
        _, slots = self.index.locate([str(key)])
        return next(
            iter(self._read(slots["shard"], slots["offset"], slots["length"])), None
        )

    def fetch(self, keys_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct key found in the index.

        ``start`` is the document's global token offset. Keys are shuffled by index partition and then by
        shard, so that each file is read sequentially.
        """
        broadcast_corpus = share(keys_df.sparkSession, self)
        n_partitions = get_shuffle_partitions(keys_df.sparkSession)
        requested_df = (
            keys_df.select(column(id_column).alias("doc_id")).dropna().distinct()
        )
        requested_df = requested_df.withColumn("key", col("doc_id").cast("string"))
        doc_id_ddl = get_column_ddl(requested_df, "doc_id")
        index_partition = self.index.part_of(col("key"))

        def locate_keys(batch: pa.RecordBatch) -> Columns:
            found_indices, slots = broadcast_corpus.value.index.locate(
                batch["key"].to_pylist()
            )
            return [
                batch["doc_id"].take(found_indices),
                slots["shard"],
                slots["offset"],
                slots["length"],
            ]

        def read_tokens(batch: pa.RecordBatch) -> Columns:
            shard_ids, offsets, lengths = map(as_numpy, batch.columns[1:])
            ids = broadcast_corpus.value._read(shard_ids, offsets, lengths)
            global_offsets = (
                np.array(broadcast_corpus.value.starts)[shard_ids] + offsets
            )
            packed = [doc_tokens.astype(ID_TYPE).tobytes() for doc_tokens in ids]
            return [batch["doc_id"], global_offsets, list(map(len, ids)), packed]

        partitioned_df = requested_df.repartition(
            n_partitions, index_partition
        ).sortWithinPartitions(index_partition)
        locations_df = map_slices(
            partitioned_df, locate_keys, f"{doc_id_ddl}, {_LOCATION_SCHEMA}", by="key"
        )
        sorted_df = locations_df.repartition(
            n_partitions, "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = f"{doc_id_ddl}, start bigint, n_tokens bigint, ids binary"
        return map_slices(sorted_df, read_tokens, schema, by="length")

    def _read(
        self, shard_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        bytes_per_id = np.dtype(self.id_type).itemsize
        filenames = [self.names[shard_id] for shard_id in shard_ids]
        byte_ranges = (offsets * bytes_per_id).tolist(), (
            lengths.astype(np.int64) * bytes_per_id
        ).tolist()
        buffers = read_ranges(self.folder, filenames, *byte_ranges)
        return [np.frombuffer(buffer, self.id_type) for buffer in buffers]


def write_token_shards(
    docs: DataFrame,
    encoder: TextEncoder,
    root: str,
    *,
    end_id: int,
    shards: int | None = None,
    keys_per_part: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenShards:
    """Tokenize each document in full, append ``end_id``, and write the ids in ascending key order.

    Keys may be integers or strings. Rows are deduplicated by key, keeping the lexicographically smallest
    text, and null keys are dropped. Null or empty text is stored as just ``end_id``, and an empty input
    produces an empty corpus. Ids are stored as uint16 if they all fit, otherwise as uint32. ``shards``
    defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, root)
    shards = shards or get_shuffle_partitions(spark)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    broadcast_encoder = share(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        filename = unique_file_name(f"{shard_id:06d}", ".bin")
        with create_file(f"{uri}/ids/{filename}") as file:
            for batch in slices(chain([first_batch], batches), "text"):
                ids = broadcast_encoder.value.encode(batch["text"])
                doc_bounds = as_numpy(ids.offsets).astype(np.int64)
                terminated_ids = np.insert(
                    as_numpy(ids.values).astype(id_type), doc_bounds[1:], end_id
                )
                file.write(terminated_ids.tobytes())
                offsets = tokens_written + doc_bounds[:-1] + np.arange(len(batch))
                shard_columns = [filename] * len(batch), [shard_id] * len(batch)
                yield [batch["key"], *shard_columns, offsets, np.diff(doc_bounds) + 1]
                tokens_written += len(terminated_ids)

    texts_df = select_id_and_text(docs, id_column, text_column).dropna(subset="doc_id")
    partitioned_df = deduplicate_by_id(
        texts_df, "doc_id", col("text")
    ).repartitionByRange(shards, "doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id").selectExpr(
        "string(doc_id) AS key", "text"
    )
    locations_df = stage_to_parquet(
        map_partitions(
            sorted_df, write_shard, f"key string, name string, {_LOCATION_SCHEMA}"
        ),
        "token-places",
    )

    filenames, start_offsets = _collect_shard_metadata(locations_df)
    index = write_key_index(locations_df.drop("name"), f"{uri}/index", keys_per_part)
    corpus = TokenShards(f"{uri}/ids", id_type, filenames, start_offsets, index)
    save_state(spark, corpus, f"{root}/manifest")
    return corpus


def _collect_shard_metadata(
    locations_df: DataFrame,
) -> tuple[list[str | None], list[int]]:
    """Return file names and global token offsets, indexed by shard id. Collects one row per shard."""
    token_counts = locations_df.groupBy("shard", "name").sum("length").collect()
    non_empty_shards = {
        shard_id: (filename, size) for shard_id, filename, size in token_counts
    }
    all_shards = [
        non_empty_shards.get(shard_id, (None, 0))
        for shard_id in range(max(non_empty_shards, default=0) + 1)
    ]
    start_offsets = accumulate((size for _, size in all_shards[:-1]), initial=0)
    return [filename for filename, _ in all_shards], list(start_offsets)
