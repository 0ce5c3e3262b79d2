"""Read and write Parquet tables and CSV reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, min_by, struct
from pyspark.sql.types import StructType

from tabsmith.cluster import get_task_slots, new_work_dir
from tabsmith.sources import files
from tabsmith.sources.versions import VersionStore

# A Parquet input below this size may contain only one row group.
_SMALL_INPUT_BYTES = 256 * 2**20
_MIN_TASK_BYTES = 128 * 2**10


def read_parquet(
    spark: SparkSession, path: str, repartition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory.

    Scan parallelism is limited to one task per row group. If ``repartition_by`` is set, small inputs
    are repartitioned by those columns so that expensive row-level work runs on more cores. Large
    inputs are never repartitioned.
    """
    df = spark.read.parquet(path)
    if (
        not repartition_by
        or (size_bytes := files.size_in_bytes(spark, path)) > _SMALL_INPUT_BYTES
    ):
        return df
    num_partitions = min(get_task_slots(spark), size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, *repartition_by)
        if num_partitions > len(df.inputFiles())
        else df
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work directory.

    Unlike a checkpoint, the result is compressed and supports column pruning in later scans.
    """
    return write_parquet(df, new_work_dir(df.sparkSession, prefix))


def write_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the latest version of the table under ``root`` and read it back."""
    with VersionStore(df.sparkSession, root).publish() as version_dir:
        return write_parquet(df, version_dir, partition_by)


def publish_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> None:
    """Like :func:`write_table`, but skip the read-back to avoid listing every partition directory."""
    with VersionStore(df.sparkSession, root).publish() as version_dir:
        df.write.parquet(version_dir, partitionBy=list(partition_by) or None)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of the table under ``root``."""
    return spark.read.parquet(VersionStore(spark, root).latest())


def write_report(report_df: DataFrame, root: str) -> None:
    """Write a small report as a single CSV file with a header. Arrays become pipe-delimited strings."""
    joined_arrays = {
        name: array_join(name, "|")
        for name, dtype in report_df.dtypes
        if dtype.startswith("array")
    }
    with VersionStore(report_df.sparkSession, root).publish() as version_dir:
        report_df.withColumns(joined_arrays).coalesce(1).write.csv(
            version_dir, header=True, escape='"'
        )


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of the report under ``root``."""
    return spark.read.csv(
        VersionStore(spark, root).latest(), header=True, escape='"', inferSchema=True
    )


class UpsertTable:
    """A keyed, merge-on-read table that is updated by numbered batches of upserts.

    Each batch writes only its changed rows, and reads return the latest row per key. Every
    ``compact_every`` batches, the table is compacted into a full snapshot, which bounds the number of
    batches merged on read. Filters on the ``partition_by`` keys benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self._reader = lambda *paths: spark.read.schema(schema).parquet(*paths)
        self._versions = VersionStore(spark, root)
        self._keys = list(keys)
        self._compact_every = compact_every
        self._partition_by = list(partition_by)

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._versions.numbers()

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``updates_df``, whose keys must be unique."""
        if batch_id % self._compact_every == 0:
            updates_df = self._newest([*self._batches(), updates_df])
        with self._versions.publish(batch_id) as version_dir:
            updates_df.write.parquet(
                version_dir, partitionBy=self._partition_by or None
            )

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if no batch has been written."""
        return self._newest(self._batches() or [self._reader()])

    def _batches(self) -> list[DataFrame]:
        batch_ids = self._versions.numbers()
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self._compact_every == 0),
            default=0,
        )
        return [
            self._reader(self._versions.folder(batch_id))
            for batch_id in batch_ids
            if batch_id >= snapshot_id
        ]

    def _newest(self, batches: Sequence[DataFrame]) -> DataFrame:
        if len(batches) == 1:
            return batches[0]
        dfs_with_age = (
            batch.withColumn("_age", lit(-index)) for index, batch in enumerate(batches)
        )
        latest_row = min_by(struct(*batches[0].columns), "_age").alias("_row")
        return (
            reduce(DataFrame.unionByName, dfs_with_age)
            .groupBy(*self._keys)
            .agg(latest_row)
            .select("_row.*")
        )
