"""Registry of the current files in each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tabsmith.functions.sql import aggregate
from tabsmith.sources.tables import write_parquet
from tabsmith.sources.versions import VersionStore
from tabsmith.stats.lookup import Lookup
from tabsmith.uploads.requests import dataset_events


class DatasetStore:
    """Versioned file registry in which uploads upsert by file name and a delete removes the whole dataset.

    The state holds each dataset's latest delete and the uploads after it. A merge is a union and a
    filter, so it is idempotent and unaffected by batch boundaries or late-arriving requests. Each
    batch is published atomically; a new instance resumes from the latest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)

    def merge(self, requests: DataFrame) -> None:
        """Merge a batch of requests into the stored state and publish a new version."""
        event_order = struct("received_at", "request_id").alias("moment")
        events = dataset_events(requests)
        deletes = events.filter("run_type = 'delete'").select("dataset", event_order)
        uploads = events.filter("run_type != 'delete'")
        uploads = uploads.select("dataset", "file_name", "file_id", event_order)
        if self._versions.numbers():
            deletes = deletes.union(self._stored("deletes"))
            uploads = uploads.union(self._stored("uploads")).distinct()

        with self._versions.publish() as version_dir:
            latest_deletes = aggregate(deletes, ["dataset"], deleted="max(moment)")
            tombstones = Lookup.of_stored(
                write_parquet(latest_deletes, f"{version_dir}/deletes"), ["dataset"]
            )
            active_uploads = tombstones.join(uploads).filter(
                "deleted IS NULL OR moment > deleted"
            )
            active_uploads.drop("deleted").write.parquet(f"{version_dir}/uploads")

    def files(self) -> DataFrame:
        """Return one row per file with its latest ``request_id`` and ``file_id`` and its ``uploads`` count."""
        files = aggregate(
            self._stored("uploads"),
            ["dataset", "file_name"],
            last="max(struct(moment, file_id))",
            uploads="count(*)",
        )
        latest_columns = ("last.moment.request_id", "last.file_id")
        return files.select("dataset", "file_name", *latest_columns, "uploads")

    def _stored(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._versions.latest()}/{table_name}")


def with_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, the number of distinct line numbers for each row's ``file_id``."""
    line_counts = aggregate(lines, ["file_id"], lines="count(DISTINCT line_no)")
    joined = Lookup.of(line_counts, ["file_id"]).join(files)
    return joined.selectExpr(*files.columns, "coalesce(lines, 0) AS line_count")
