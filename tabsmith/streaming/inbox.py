"""A streaming file source with append and upsert sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabsmith.cluster import materialize
from tabsmith.sources.tables import UpsertTable
from tabsmith.sources.versions import VersionStore

# RocksDB keeps state on disk, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming Parquet source with a declared ``schema`` and at-least-once row delivery.

    By default, a job processes all available files, ``files_per_batch`` at a time, and returns. The next
    run resumes from the checkpoint. With a trigger ``interval`` such as "1 minute", it keeps running.

    Spark fixes the number of ``state_partitions`` when a stream first starts and processes all of them
    in every batch. If unset, it defaults to the session's number of shuffle partitions.
    """

    folder: str
    schema: StructType
    id_column: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the input stream deduplicated by ``id_column``, keeping the first occurrence.

        Duplicates can arrive arbitrarily late, so there is no watermark. The state holds one ID per
        row, partitioned evenly by that ID and stored off-heap in RocksDB.
        """
        spark = _clone_session(spark)
        for key, value in _STATE_SETTINGS.items():
            spark.conf.set(key, value)
        if self.state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return (
            reader.schema(self.schema)
            .parquet(self.folder)
            .dropDuplicates([self.id_column])
        )

    def append(self, stream_df: DataFrame, output_dir: str) -> DataFrame:
        """Append the stream to a table in ``output_dir``. Its commit log hides uncommitted batches."""
        self._run(
            stream_df.writeStream.format("parquet").option(
                "path", f"{output_dir}/rows"
            ),
            output_dir,
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            f"{output_dir}/rows"
        )

    def append_batches(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output_dir: str,
    ) -> DataFrame:
        """Like :meth:`append`, but for batch-only transforms. Each result is published under its batch ID."""
        spark = stream_df.sparkSession
        schema = transform(spark.createDataFrame([], stream_df.schema)).schema
        batch_store = VersionStore(spark, f"{output_dir}/batches")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluate replayed batches too, since the state store only advances when a batch is computed.
            materialized_df = materialize(batch_df)
            if batch_id not in batch_store.numbers():
                with batch_store.publish(batch_id) as batch_dir:
                    transform(materialized_df).write.parquet(batch_dir)

        self._run(stream_df.writeStream.foreachBatch(write_batch), output_dir)
        return spark.read.schema(schema).parquet(
            *map(batch_store.folder, batch_store.numbers())
        )

    def upsert(
        self,
        stream_df: DataFrame,
        table: UpsertTable,
        output_dir: str,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Upsert each transformed micro-batch, using the batch ID to make replays idempotent."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Force evaluation, since the state store only advances when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df), batch_id)

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
            output_dir,
        )

    def _run(self, writer: DataStreamWriter, output_dir: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
            **trigger
        )
        writer.start().awaitTermination()


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, so config changes do not affect other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
