"""SparkSession builders with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Spark's generated code for wide tables exceeds the JVM's method size limit for JIT compilation.
_COMPILE_WIDE_ROWS = "-XX:-DontCompileHugeMethods"
_LOCAL_JAVA_OPTIONS = (
    _COMPILE_WIDE_ROWS,
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:+IgnoreUnrecognizedVMOptions",
)

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.executor.defaultJavaOptions": _COMPILE_WIDE_ROWS,
    # Enlarge the codegen cache: a recipe runs hundreds of small query plans, many of them similar.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tabsmith").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, memory: str = "6g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JAVA_OPTIONS),
    }
    return get_session(f"local[{cores}]", {**local_settings, **(settings or {})})
