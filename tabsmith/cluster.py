"""Cluster utilities: shared storage, checkpointing, concurrent actions and small DataFrames."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsmith.errors import InvalidRequestError, TooLarge
from tabsmith.sources.files import FolderAllocator

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
# Session config key for the output root of the built-in jobs.
OUTPUT_DIR_CONF = "spark.tabsmith.outputDir"
_WORK_DIR_PROPERTY = "tabsmith.workFolder"

HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# By default the JVM does not JIT-compile methods whose bytecode exceeds this size.
_JIT_METHOD_LIMIT_BYTES = 8000
_WIDE_ROW_REF_COUNTS: Counter[SparkSession] = Counter()
_WIDE_ROW_LOCK = threading.Lock()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise InvalidRequestError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tabsmith-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return a job's output directory: ``name`` under ``spark.tabsmith.outputDir``, stable across runs.

    If that config is unset, the run is treated as a trial and writes to a new work directory.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else new_work_dir(spark, name)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path under the shared root."""
    scoped_dir = spark.sparkContext.getLocalProperty(_WORK_DIR_PROPERTY)
    parent_dir = scoped_dir or f"{get_shared_root(spark).rstrip('/')}/tabsmith"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Place work directories under a temporary directory that is deleted when the context exits.

    This also covers work directories created in :func:`map_concurrently` calls within the context.
    """
    sc = spark.sparkContext
    allocator = FolderAllocator(spark, new_work_dir(spark, "temporary"))
    previous_dir = sc.getLocalProperty(_WORK_DIR_PROPERTY)
    temp_dir = allocator.new("work")
    sc.setLocalProperty(_WORK_DIR_PROPERTY, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_WORK_DIR_PROPERTY, previous_dir)
        allocator.discard(temp_dir)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark split generated code that is too large for the JVM to JIT-compile.

    An explicitly configured limit is left unchanged. Contexts may overlap; the last to exit unsets the config.
    """
    with _WIDE_ROW_LOCK:
        should_override = (
            spark in _WIDE_ROW_REF_COUNTS
            or spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None
        )
        if should_override:
            spark.conf.set(HUGE_METHOD_LIMIT_CONF, _JIT_METHOD_LIMIT_BYTES)
            _WIDE_ROW_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _WIDE_ROW_LOCK:
                _WIDE_ROW_REF_COUNTS[spark] -= 1
                if not _WIDE_ROW_REF_COUNTS[spark]:
                    del _WIDE_ROW_REF_COUNTS[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_CONF)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def map_concurrently(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item, running their Spark jobs concurrently; return results in input order."""
    items = list(items)
    if len(items) < 2 or max_workers < 2:
        return [action(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(max_workers, len(items))) as pool:
        # Wrap per item: each thread needs its own copy of the job group and scheduler pool properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooLarge`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"{description} has more than {limit} entries")
    return rows


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as one per column or trial, without running a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )
