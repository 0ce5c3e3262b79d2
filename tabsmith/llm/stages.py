"""Run named pipeline stages over a corpus, with checkpoints so an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import temporary_work
from tabsmith.errors import InvalidRequestError, ArtifactNotFoundError
from tabsmith.sources.files import FolderAllocator
from tabsmith.sources.state import load_state, save_state
from tabsmith.sources.tables import write_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class FinishedStage:
    """Checkpoint metadata for a stage: its name, input directory, output row count and output folder."""

    name: str
    data_dir: str
    rows: int
    folder: str


def list_finished_stages(spark: SparkSession, root: str) -> list[FinishedStage]:
    """Return the finished stages of the latest run under ``root``.

    Only the last stage's output folder is guaranteed to exist.
    """
    try:
        return load_state(spark, f"{root}/progress")
    except ArtifactNotFoundError:
        return []


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    root: str,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the stages in order, writing each output to Parquet under ``root`` as the next stage's input.

    Output written by this call is deleted once the next stage is recorded as finished. With ``resume``,
    finished stages are skipped; the caller must ensure that the input tables have not changed.
    """
    spark = docs.sparkSession
    allocator = FolderAllocator(spark, root)
    finished = list_finished_stages(spark, root) if resume else []
    planned = [(name, data_dir) for name, _ in stages]
    if [(stage.name, stage.data_dir) for stage in finished] != planned[: len(finished)]:
        raise InvalidRequestError(f"the run under {root} had other stages or tables")
    if finished:
        docs = spark.read.parquet(finished[-1].folder)
    else:
        # Reset progress so that a run failing in its first stage does not resume from the previous run's state.
        save_state(spark, finished, f"{root}/progress")

    for name, stage in stages[len(finished) :]:
        output_dir = allocator.new(name)
        with temporary_work(spark):
            docs = write_parquet(stage(spark, docs, data_dir), output_dir)
        finished.append(FinishedStage(name, data_dir, docs.count(), output_dir))
        save_state(spark, finished, f"{root}/progress")
        for previous_stage in finished[:-1]:
            allocator.discard(previous_stage.folder)
    return docs
