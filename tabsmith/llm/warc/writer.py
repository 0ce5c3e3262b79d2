"""Write pages to deduplicated WARC archives and merge their indexes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
)

from tabsmith.errors import ArtifactNotFoundError, SchemaMismatchError
from tabsmith.functions.sql import column
from tabsmith.llm.batches import Columns, map_partitions, slices
from tabsmith.llm.blobs import create_file, unique_file_name
from tabsmith.llm.warc.collection import WarcCollection, format_index_line
from tabsmith.llm.warc.records import Capture, Record, build_warcinfo_record
from tabsmith.llm.warc.sorted_runs import BLOCK_SCHEMA, RunLayout, merge_runs, write_run
from tabsmith.sources.files import FolderAllocator, qualify_path
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import stage_to_parquet
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.ranking import with_row_number

NO_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    root: str,
    *,
    append: bool = False,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 10**9,
    archive_records: int = 100_000,
    layout: RunLayout = RunLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> WarcCollection:
    """Write and index one WARC record per row, using the UTF-8 encoded HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the smallest ID become responses
    and the rest become revisits that refer to them. A row with a null ID is never a revisit target. Null HTML
    defaults to an empty payload, a null URL to ``about:blank``, and a missing timestamp to the Unix epoch.
    Empty input produces an empty collection. Each task rolls over to a new archive at ``archive_bytes`` or
    ``archive_records``, and writes each archive's index lines as a sorted run.

    By default, the new collection replaces the one under ``root``. With ``append``, an extra pass merges in
    the existing index so that capture history spans all crawls; existing archives are not modified. A
    revisit always refers to a record from the same crawl.
    """
    spark = pages.sparkSession
    [(_, id_type)] = pages.select(column(id_column)).dtypes
    existing_blocks = _load_existing_run(spark, root, id_type) if append else None
    uri = qualify_path(spark, root)
    archive_folder = f"{uri}/archives"
    allocator = FolderAllocator(spark, f"{uri}/index")
    run_folder = allocator.new("pass")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = map(
            _row_to_record,
            (row for chunk in slices(batches, "payload") for row in chunk.to_pylist()),
        )
        for first_record in records:
            file_name = unique_file_name("pages", ".warc.gz")
            index_lines = []
            with create_file(f"{archive_folder}/{file_name}") as file:
                file.write(build_warcinfo_record(file_name, first_record.capture.date))
                for record in chain([first_record], records):
                    member = record.to_bytes()
                    index_lines.append(
                        format_index_line(record, file_name, file.tell(), len(member))
                    )
                    file.write(member)
                    if (
                        file.tell() >= archive_bytes
                        or len(index_lines) >= archive_records
                    ):
                        break
            yield pa.RecordBatch.from_pylist(
                write_run(sorted(index_lines), file_name, run_folder, layout)
            ).columns

    captures = pages.select(
        struct(
            column(id_column).alias("page_id"),
            coalesce(make_valid_utf8(column(url_column)), lit(NO_URL)).alias("url"),
            _format_warc_date(column(time_column) if time_column else lit(None)).alias(
                "date"
            ),
        ).alias("capture"),
        coalesce(column(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    captures_with_originals = _with_originals(captures, min_revisit_bytes)
    blocks = stage_to_parquet(
        map_partitions(captures_with_originals, write_partition, BLOCK_SCHEMA),
        "run-blocks",
    )
    blocks, merged_folder = merge_runs(blocks, run_folder, allocator, layout)
    if existing_blocks is not None:
        blocks, _ = merge_runs(
            blocks.unionByName(existing_blocks), merged_folder, allocator, layout
        )

    numbered_blocks = with_row_number(blocks.drop("run"), ["first"], "block")
    save_state(
        spark,
        WarcCollection(archive_folder, numbered_blocks, id_type),
        f"{root}/manifest",
    )
    return WarcCollection.open(spark, root)


def _load_existing_run(
    spark: SparkSession, root: str, id_type: str
) -> DataFrame | None:
    """Load the index blocks of the collection under ``root`` as one run, or return None if it does not exist."""
    try:
        collection = WarcCollection.open(spark, root)
    except ArtifactNotFoundError:
        return None
    if collection.id_type != id_type:
        raise SchemaMismatchError(
            f"the page ids under {root} are {collection.id_type}, not {id_type}"
        )
    return collection.blocks.drop("block").withColumn("run", lit("earlier"))


def _format_warc_date(timestamp: Column) -> Column:
    """Format a timestamp as a WARC date (UTC, second precision), regardless of the session time zone."""
    seconds = coalesce(unix_seconds(timestamp.cast("timestamp")), lit(0))
    day = date_from_unix_date(floor(seconds / 86_400).cast("int"))
    second_of_day = pmod(seconds, 86_400)
    time_parts = (
        floor(second_of_day / 3_600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string("%sT%02d:%02d:%02dZ", day.cast("string"), *time_parts)


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` capture that each revisit refers to. Duplicate payloads are matched by SHA-256."""
    meets_min_size = length("payload") >= min_revisit_bytes
    hashed = captures.withColumn(
        "content", when(meets_min_size, unhex(sha2("payload", 256)))
    )
    first_capture = F.min(when(col("capture.page_id").isNotNull(), col("capture")))
    groups = (
        hashed.filter(meets_min_size)
        .groupBy("content")
        .agg(first_capture.alias("first"), count("*").alias("n"))
    )
    joined = Lookup.of(groups.filter("n > 1").drop("n"), ["content"]).join(hashed)

    capture_schema = "struct<page_id: string, url: string, date: string>"
    is_revisit = ~col("capture.page_id").eqNullSafe(col("first.page_id"))
    return joined.select(
        col("capture").cast(capture_schema),
        when(is_revisit, col("first").cast(capture_schema)).alias("original"),
        "payload",
    )


def _row_to_record(row: dict) -> Record:
    original = row["original"] and Capture(**row["original"])
    return Record.of(Capture(**row["capture"]), row["payload"], original)
