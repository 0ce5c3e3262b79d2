"""External merge sort for index lines. Only block metadata passes through Spark.

A run is a sorted sequence of distinct lines, stored as separately compressed blocks. A metadata table holds
each block's first and last line. Each pass merges groups of about ``fan_in`` runs into one run per group.
Groups are range-partitioned with an equal number of blocks per partition, which bounds the work per task
even in the final merge or under heavy skew, such as one URL accounting for a third of a run.
"""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.errors import InvalidRequestError
from tabsmith.llm.blobs import create_file, unique_file_name, open_file
from tabsmith.llm.warc.loser_tree import merge_sorted
from tabsmith.llm.warc.records import gzip_compress
from tabsmith.sources.files import FolderAllocator
from tabsmith.sources.tables import stage_to_parquet
from tabsmith.stats.ranking import with_row_number

Block = dict[str, Any]

BLOCK_SCHEMA = (
    "run string, uri string, offset bigint, length bigint, first binary, last binary"
)
_PARTITION_KEY = ("merged", "part")


@dataclass(frozen=True)
class RunLayout:
    """Merge sort settings: lines per block, input runs per merge and output blocks per task."""

    block_lines: int = 256
    fan_in: int = 32
    part_blocks: int = 128

    def __post_init__(self):
        if self.fan_in < 2 or min(self.block_lines, self.part_blocks) < 1:
            raise InvalidRequestError(f"{self} cannot merge anything")


def write_run(
    lines: Iterable[bytes], run_id: str, folder: str, layout: RunLayout
) -> list[Block]:
    """Write sorted lines to a new file and return the metadata of its blocks."""
    uri = f"{folder}/{unique_file_name('part', '.cdxj.gz')}"
    blocks = []
    with create_file(uri) as file:
        for block in batched(lines, layout.block_lines):
            data = gzip_compress(b"\n".join(block) + b"\n")
            location = {
                "run": run_id,
                "uri": uri,
                "offset": file.tell(),
                "length": len(data),
            }
            blocks.append({**location, "first": block[0], "last": block[-1]})
            file.write(data)
    return blocks


def read_blocks(blocks: Iterable[Block]) -> Iterator[bytes]:
    """Yield the lines of the given blocks, keeping one block in memory at a time."""
    for uri, file_blocks in groupby(blocks, itemgetter("uri")):
        with open_file(uri) as file:
            for block in file_blocks:
                data = file.read_at(block["length"], block["offset"])
                yield from gzip.decompress(data).splitlines()


def merge_runs(
    blocks: DataFrame, folder: str, allocator: FolderAllocator, layout: RunLayout
) -> tuple[DataFrame, str]:
    """Merge the given runs into a single run and return its block metadata and folder.

    Each pass writes to a new folder from ``allocator`` and discards the previous one, starting with ``folder``.
    """
    while (num_runs := blocks.select("run").distinct().count()) > 1:
        num_groups = math.ceil(num_runs / layout.fan_in)
        output_folder = allocator.new("pass")
        grouped = blocks.withColumn("merged", pmod(xxhash64("run"), lit(num_groups)))
        blocks = stage_to_parquet(
            _merge_partitions(
                _range_partition_blocks(grouped, layout), output_folder, layout
            ),
            "run-blocks",
        )
        allocator.discard(folder)
        folder = output_folder
    return blocks, folder


def _range_partition_blocks(blocks: DataFrame, layout: RunLayout) -> DataFrame:
    """Return one row per block and overlapping range partition, with the partition's bounds.

    Block endpoints (first and last lines) are numbered in sort order, and each partition covers a fixed number
    of them. It therefore overlaps at most that many blocks, plus one per run that spans it. Its range is
    ``low`` (inclusive) to ``high`` (exclusive); ``high`` is null for a group's last partition.
    """
    endpoints = blocks.selectExpr(
        "*", "stack(2, false, first, true, last) AS (is_last, line)"
    )
    sort_columns = ["merged", "line", "is_last", "uri", "offset"]
    numbered = with_row_number(endpoints.drop("last"), sort_columns, "number")
    endpoints = numbered.withColumn(
        "part", expr(f"number DIV {2 * layout.part_blocks}")
    )

    lower_bounds = endpoints.groupBy(*_PARTITION_KEY).agg(F.min("line").alias("low"))
    upper_bounds = lower_bounds.selectExpr("merged", "part - 1 AS part", "low AS high")
    last_partition = F.max("part").over(Window.partitionBy("uri", "offset"))
    block_ranges = endpoints.withColumn("last_part", last_partition).filter(
        "NOT is_last"
    )
    overlaps = block_ranges.selectExpr(
        *("merged", "run", "uri", "offset", "length", "first"),
        "explode(sequence(part, last_part)) AS part",
    )
    return overlaps.join(lower_bounds, list(_PARTITION_KEY)).join(
        upper_bounds, list(_PARTITION_KEY), "left"
    )


def _merge_partitions(
    partition_blocks: DataFrame, output_folder: str, layout: RunLayout
) -> DataFrame:
    def merge_partition(partition: pa.Table) -> pa.Table:
        blocks = sorted(partition.to_pylist(), key=itemgetter("run", "first"))
        merged_run_id, low, high = itemgetter("merged", "low", "high")(blocks[0])

        def is_in_range(line: bytes) -> bool:
            return low <= line and (high is None or line < high)

        blocks_by_run = (list(run) for _, run in groupby(blocks, itemgetter("run")))
        lines = merge_sorted(
            filter(is_in_range, read_blocks(run)) for run in blocks_by_run
        )
        return pa.Table.from_pylist(
            write_run(lines, str(merged_run_id), output_folder, layout)
        )

    # Each range has few rows but is expensive to merge, so fix the partition count to prevent AQE coalescing.
    repartitioned = partition_blocks.repartition(
        get_shuffle_partitions(partition_blocks.sparkSession), *_PARTITION_KEY
    )
    return repartitioned.groupBy(*_PARTITION_KEY).applyInArrow(
        merge_partition, BLOCK_SCHEMA
    )
