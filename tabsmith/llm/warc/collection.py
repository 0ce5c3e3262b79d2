"""Read a collection of WARC archives through its index.

The index uses the CDXJ format: one line per capture with a URL key, timestamp and JSON, sorted bytewise.
Entries for the same host are therefore contiguous, and each URL's captures are in chronological order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, lit, split

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.llm.batches import Columns, map_partitions, map_slices
from tabsmith.llm.blobs import read_ranges
from tabsmith.llm.warc.records import Record, escape_url, url_key
from tabsmith.llm.warc.sorted_runs import read_blocks
from tabsmith.sources.state import load_state

_DETAILS_SCHEMA = (
    "url string, page_id string, record_type string, payload_digest string, payload_bytes bigint, "
    "filename string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id string, url string, captured_at string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to string, payload binary"
)

# Record reads are partitioned by archive byte ranges of this size.
_RANGE_BYTES = 32 * 2**20


def format_index_line(record: Record, filename: str, offset: int, length: int) -> bytes:
    """Format a record's CDXJ index line. The file name and offset make each line unique."""
    capture = record.capture
    details = {
        "url": escape_url(capture.url),
        "page_id": capture.page_id,
        "record_type": record.kind,
        "payload_digest": record.payload_digest,
        "payload_bytes": record.payload_bytes,
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    timestamp = re.sub("[^0-9]", "", capture.date)
    return f"{url_key(capture.url)} {timestamp} {json.dumps(details)}".encode()


@dataclass(frozen=True)
class WarcCollection:
    """An indexed WARC collection: the archive directory and the index blocks, numbered in order by ``block``."""

    archives: str
    blocks: DataFrame
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> WarcCollection:
        """Load the latest collection written under ``root``."""
        return load_state(spark, f"{root}/manifest")

    def captures(self) -> DataFrame:
        """Return all index entries, with ``url_key``, ``timestamp``, record metadata and archive location.

        ``block`` and ``line`` give each entry's position in the global sort order.
        """
        return self._entries(self.blocks)

    def history(self, url: str) -> DataFrame:
        """Return a URL's index entries in chronological order, pruning blocks by key range."""
        key = url_key(url)
        # Each key is followed by a space, and "!" sorts right after space, giving an exclusive upper bound.
        lower_bound = lit(f"{key} ".encode())
        upper_bound = lit(f"{key}!".encode())
        blocks_df = self.blocks.filter(
            (col("last") >= lower_bound) & (col("first") < upper_bound)
        )
        return (
            self._entries(blocks_df)
            .filter(col("url_key") == key)
            .orderBy("block", "line")
        )

    def records(self, captures_df: DataFrame | None = None) -> DataFrame:
        """Read and parse the WARC records for the given index entries, or all records by default.

        The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``payload_bytes``,
        ``payload_digest``, ``refers_to`` (a revisit's original page id) and ``payload`` (for responses).
        """
        entries_df = self.captures() if captures_df is None else captures_df
        archive_dir = self.archives

        def read_records(batch: pa.RecordBatch) -> Columns:
            locations = (
                batch[name].to_pylist() for name in ("filename", "offset", "length")
            )
            rows = (
                _row(Record.parse(member))
                for member in read_ranges(archive_dir, *locations)
            )
            return list(map(list, zip(*rows)))

        range_id = expr(f"offset DIV {_RANGE_BYTES}")
        sorted_df = (
            entries_df.select("filename", "offset", "length", "payload_bytes")
            .repartition(
                get_shuffle_partitions(entries_df.sparkSession), "filename", range_id
            )
            .sortWithinPartitions("filename", "offset")
        )
        column_types = {
            "page_id": self.id_type,
            "refers_to": self.id_type,
            "captured_at": "timestamp",
        }
        parsed_df = map_slices(
            sorted_df, read_records, _RECORD_SCHEMA, by="payload_bytes"
        )
        return parsed_df.withColumns(
            {
                name: col(name).cast(data_type)
                for name, data_type in column_types.items()
            }
        )

    def _entries(self, blocks_df: DataFrame) -> DataFrame:
        def read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                lines = list(read_blocks([block]))
                yield [[block["block"]] * len(lines), list(range(len(lines))), lines]

        partitioned_df = blocks_df.select(
            "block", "uri", "offset", "length"
        ).repartition(get_shuffle_partitions(blocks_df.sparkSession), "block")
        fields = split("text", " ", 3)
        parsed_df = map_partitions(
            partitioned_df, read_index_lines, "block bigint, line int, text string"
        ).select(
            fields[0].alias("url_key"),
            fields[1].alias("timestamp"),
            inline(array(from_json(fields[2], _DETAILS_SCHEMA))),
            "block",
            "line",
        )
        return parsed_df.withColumn("page_id", col("page_id").cast(self.id_type))


def _row(record: Record) -> tuple:
    capture = record.capture
    refers_to = record.original and record.original.page_id
    metadata = record.kind, record.payload_bytes, record.payload_digest
    return (
        capture.page_id,
        capture.url,
        capture.date,
        *metadata,
        refers_to,
        record.payload,
    )
