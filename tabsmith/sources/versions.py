"""Versioned output with atomic commits: write a new version, then publish a pointer to it.

Overwriting a directory in place deletes the old result before the new one exists and breaks concurrent
readers. Here a version becomes visible only once its pointer file is written, so a job that fails
midway has no effect on readers. Superseded versions are retained until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tabsmith.errors import ArtifactNotFoundError
from tabsmith.sources import files


class VersionStore:
    """Manages the numbered, committed versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def numbers(self) -> list[int]:
        names = files.list_directory(self._spark, f"{self._root}/_published")
        return sorted(int(name) for name in names if name.isdigit())

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def folder(self, version: int) -> str:
        return f"{self._root}/{files.read_text(self._spark, self._pointer(version))}"

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.numbers()
        if not versions:
            raise ArtifactNotFoundError(f"nothing is saved under {self._root}")
        return self.folder(versions[-1])

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and, on success, commit it as ``version`` (default: the next)."""
        version = self.next_number() if version is None else version
        dir_name = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self._root}/{dir_name}"
        files.create_text_atomically(self._spark, self._pointer(version), dir_name)

    def _pointer(self, version: int) -> str:
        return f"{self._root}/_published/{version:06d}"
