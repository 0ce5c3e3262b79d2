"""What all fitted steps have in common."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


class Step(ABC):
    """A fitted, immutable transformation that :mod:`tabsmith.sources.state` can save.

    Applying a step never learns from the rows, and passes unknown columns through.
    """

    @property
    def needs_batch(self) -> bool:
        """Whether :meth:`apply` runs jobs of its own, so that it cannot take a stream directly."""
        return False

    @abstractmethod
    def apply(self, rows: DataFrame) -> DataFrame:
        """The transformed rows."""

    def parents(self) -> Mapping[str, Sequence[str]]:
        """Each column that the step adds, with the columns it is made from."""
        return {}
