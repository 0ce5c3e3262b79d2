"""LSM-style store of all line hashes seen so far, organized as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, and no hash appears in two runs. Each batch is shuffled
into the same buckets and anti-joined with every run by sort-merge join, so stored data is never reshuffled.
The new hashes become a level 0 run. Whenever a level has ``fan_in`` runs they are compacted into one run at
the next level, which keeps both the number of runs and the write amplification logarithmic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.errors import InvalidRequestError, ArtifactNotFoundError
from tabsmith.functions.sql import literal
from tabsmith.sources.state import load_state, save_state

HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class Run:
    name: str
    level: int


@dataclass(frozen=True)
class Manifest:
    """The active runs, oldest first, and the run written by each batch."""

    buckets: int
    owner_type: str
    runs: list[Run]
    batches: dict[str, Run]


class LineRunStore:
    """A single-writer store of sorted runs under an absolute path or URI.

    A batch is committed once the manifest listing it is published, so an interrupted job has no effect.
    The first batch fixes the number of ``buckets``, which defaults to the number of shuffle partitions.
    Runs are retained after compaction because they supply the result when a batch is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise InvalidRequestError("a compaction merges at least two runs")
        self._spark = spark
        self._root = root.rstrip("/")
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._fan_in = fan_in

    def runs(self) -> list[Run]:
        """Return the active runs that a new batch is joined against."""
        return self._manifest().runs

    def add(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Add a batch of (``high``, ``low``, ``doc_id``) rows and return the previously unseen hashes.

        Each hash is returned with its ``owner``, the smallest ``doc_id`` in the batch that contains it.
        Idempotent: if ``batch_name`` is already committed, nothing is added and its original result is
        returned.
        """
        manifest = self._manifest(lines.schema["doc_id"].dataType.simpleString())
        if batch_name not in manifest.batches:
            owner = F.min("doc_id").cast(manifest.owner_type).alias("owner")
            new_hashes = (
                lines.groupBy(*HASH_COLUMNS)
                .agg(owner)
                .repartition(manifest.buckets, *HASH_COLUMNS)
            )
            for run in manifest.runs:
                new_hashes = new_hashes.join(
                    self._read(run, manifest).hint("merge"), HASH_COLUMNS, "left_anti"
                )
            new_run = self._write(new_hashes, 0, manifest)
            manifest = replace(
                manifest,
                runs=self._compacted([*manifest.runs, new_run], manifest),
                batches={**manifest.batches, batch_name: new_run},
            )
            save_state(self._spark, manifest, f"{self._root}/manifest")
        return self._read(manifest.batches[batch_name], manifest)

    def _manifest(self, owner_type: str = "bigint") -> Manifest:
        try:
            return load_state(self._spark, f"{self._root}/manifest")
        except ArtifactNotFoundError:
            return Manifest(self._buckets, owner_type, [], {})

    def _compacted(self, runs: list[Run], manifest: Manifest) -> list[Run]:
        # Runs are ordered by non-increasing level, so a full level is always at the end of the list.
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            older_runs, runs_to_merge = runs[: -self._fan_in], runs[-self._fan_in :]
            merged = reduce(
                _merge_bucketed_runs,
                (self._read(run, manifest) for run in runs_to_merge),
            )
            runs = [
                *older_runs,
                self._write(merged, runs_to_merge[0].level + 1, manifest),
            ]
        return runs

    def _write(self, df: DataFrame, level: int, manifest: Manifest) -> Run:
        run = Run(f"level{level}-{uuid.uuid4().hex[:12]}", level)
        with self._table_name() as table:
            writer = df.write.bucketBy(manifest.buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(table, format="parquet", path=f"{self._root}/{run.name}")
        return run

    def _read(self, run: Run, manifest: Manifest) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(f"""
                CREATE TABLE {table} (high bigint, low bigint, owner {manifest.owner_type}) USING parquet
                CLUSTERED BY (high, low) SORTED BY (high, low) INTO {manifest.buckets} BUCKETS
                LOCATION {literal(f"{self._root}/{run.name}")}
            """)
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_bucketed_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two runs bucket by bucket, without a shuffle."""
    joined = first.join(
        second.withColumnRenamed("owner", "other").hint("merge"), HASH_COLUMNS, "full"
    )
    return joined.select(*HASH_COLUMNS, coalesce("owner", "other").alias("owner"))
