"""Prepared rows in the form that every learner takes."""

from __future__ import annotations

import functools
import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, expr, from_json, lit
from pyspark.sql.types import StructType

from tabsmith.cluster import materialize, get_task_slots
from tabsmith.errors import TooLarge
from tabsmith.functions.sparse import get_feature_widths, is_block, concat_sparse_blocks
from tabsmith.functions.sql import add_columns, aggregate, column, constant
from tabsmith.functions.values import to_finite_double
from tabsmith.operators.splits import FOLD
from tabsmith.operators.target import LABEL
from tabsmith.stats.moments import Moments, moments_by_fold

Result = TypeVar("Result")

EXAMPLE_ID = "_id"
FEATURES = "_features"
# Every model holds something per class, so their number must be bounded.
MAX_CLASSES = 1000

_VALUES_PER_PARTITION = 8_000_000
_MIN_PARTITION_ROWS = 1_000
_MIN_SCORED_ROWS = 5_000
# Much wider vectors are sparse term weights, and take no more room.
_DENSE_WIDTH = 500


def feature_vector(values: Column, width: int) -> Column:
    """An array as ``_features``. Stating the width saves Spark ML a job per fit."""
    return _alias_as_features(array_to_vector(values.cast("array<double>")), width)


def with_features(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named columns as ``_features``. Whatever preparation left missing counts as 0."""
    blocks = [name for name in names if is_block(rows.schema[name])]
    values = [
        f"coalesce({to_finite_double(name)}, 0.0D)"
        for name in names
        if name not in blocks
    ]
    plain = f"array({', '.join(values)})"
    if not blocks:
        return rows.select("*", feature_vector(expr(plain), len(values)))

    width = sum(get_feature_widths(rows, names).values())
    positions = f"concat({constant(list(range(len(values))), 'array<bigint>')}, _entries.position)"
    fields = f"0 AS type, {width} AS size, {positions} AS indices, concat({plain}, _entries.weight) AS values"
    # No function builds a sparse vector, but the JSON reader does, and without leaving the JVM.
    text = expr(f"to_json(struct(struct({fields}) AS vector))")
    vector = from_json(text, StructType().add("vector", VectorUDT()))["vector"]
    listed = add_columns(
        rows, {"_entries": concat_sparse_blocks(rows, blocks, start=len(values))}
    )
    return listed.select("*", _alias_as_features(vector, width)).drop("_entries")


def _alias_as_features(vector: Column, width: int) -> Column:
    return vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": width}})


def _computed_once(
    compute: Callable[[Examples], Result],
) -> Callable[[Examples], Result]:
    """Remember a method's result; threads that ask meanwhile wait for it instead of repeating its job."""

    @functools.wraps(compute)
    def remembered(examples: Examples) -> Result:
        lock, results = examples._memory.setdefault(
            compute.__name__, (threading.Lock(), [])
        )
        with lock:
            if not results:
                results.append(compute(examples))
        return results[0]

    return remembered


@dataclass(frozen=True)
class Examples:
    """Rows of ``_id``, ``_fold``, ``_label`` and ``_features``, and what many fits on them can share.

    ``class_count`` is 0 for regression. ``groups`` holds the size, and the labels' mean, variance and
    extremes, of every fold and class.
    """

    source: DataFrame
    width: int
    class_count: int
    groups: Sequence[Row]
    _memory: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of_columns(
        cls, rows: DataFrame, id_column: str, features: Sequence[str], class_count: int
    ) -> Examples:
        """Like :meth:`of_vectors`, from numeric columns and sparse blocks."""
        width = sum(get_feature_widths(rows, features).values())
        return cls.of_vectors(
            with_features(rows, features), id_column, width, class_count
        )

    @classmethod
    def of_vectors(
        cls, rows: DataFrame, id_column: str, width: int, class_count: int
    ) -> Examples:
        """From rows with ``_features``, ``_label`` and, for cross-validation, ``_fold``."""
        if class_count > MAX_CLASSES:
            raise TooLarge(
                f"the target has {class_count} classes; the most is {MAX_CLASSES}"
            )
        classes = (
            {"ml_attr": {"type": "nominal", "num_vals": class_count}}
            if class_count
            else {}
        )
        rows = rows.where(col(LABEL).isNotNull()).select(
            column(id_column).alias(EXAMPLE_ID),
            col(FOLD) if FOLD in rows.columns else lit(0).alias(FOLD),
            col(LABEL).cast("double").alias(LABEL, metadata=classes),
            FEATURES,
        )
        keys = {"fold": FOLD, "code": f"CAST({LABEL} AS INT)" if class_count else "0"}
        groups = aggregate(
            add_columns(rows, keys),
            list(keys),
            size="count(*)",
            mean=f"avg({LABEL})",
            variance=f"var_pop({LABEL})",
            low=f"min({LABEL})",
            high=f"max({LABEL})",
        )
        return cls(rows, width, class_count, groups.collect())

    @property
    @_computed_once
    def rows(self) -> DataFrame:
        """The rows materialized for iterative fits, in an order independent of the input's."""
        partitions = self._partition_count(self.size(), _MIN_PARTITION_ROWS)
        spread = self.source.repartition(partitions, EXAMPLE_ID)
        return materialize(spread.sortWithinPartitions(EXAMPLE_ID))

    @property
    def folds(self) -> list[int]:
        return sorted({group.fold for group in self.groups})

    @property
    def label_range(self) -> float:
        highs = [group.high for group in self.groups]
        lows = [group.low for group in self.groups]
        return max(highs, default=0.0) - min(lows, default=0.0)

    def size(self, held_out: int | None = None) -> int:
        """The number of rows outside the fold ``held_out``, as for the methods below."""
        return sum(group.size for group in self.groups if group.fold != held_out)

    def class_sizes(self, held_out: int | None = None) -> list[int]:
        sizes = [0] * self.class_count
        for group in self.groups:
            sizes[group.code] += group.size if group.fold != held_out else 0
        return sizes

    def class_weights(self, held_out: int | None = None) -> list[float]:
        """Weights under which every class that occurs counts the same, and which average 1 over the rows."""
        sizes = self.class_sizes(held_out)
        occurring = sum(map(bool, sizes))
        return [sum(sizes) / (occurring * size) if size else 0.0 for size in sizes]

    def label_mean(self, held_out: int | None = None) -> float | None:
        total = sum(
            group.mean * group.size for group in self.groups if group.fold != held_out
        )
        return total / self.size(held_out) if self.size(held_out) else None

    def label_deviation(self, held_out: int | None = None) -> float:
        mean = self.label_mean(held_out)
        groups = [g for g in self.groups if g.fold != held_out]
        squares = sum(
            group.size * (group.variance + (group.mean - mean) ** 2) for group in groups
        )
        return math.sqrt(squares / max(self.size(held_out), 1))

    def training_rows(
        self, held_out: int | None, least_rows_per_task: int
    ) -> DataFrame:
        """All folds but one, in no more tasks than are worth their overhead in an iterative fit."""
        rows = (
            self.rows if held_out is None else self.rows.where(f"{FOLD} != {held_out}")
        )
        return rows.coalesce(
            self._partition_count(self.size(held_out), least_rows_per_task)
        )

    def fold_rows(self, fold: int) -> DataFrame:
        """One fold, in as many tasks as suit its size."""
        partitions = self._partition_count(
            self.size() - self.size(fold), _MIN_SCORED_ROWS
        )
        return self.rows.where(f"{FOLD} = {fold}").coalesce(partitions)

    @_computed_once
    def fold_moments(self) -> dict[int, Moments]:
        """Each fold's moments of the features followed by the label, or by its class indicators."""
        indicators = [
            f"CAST({LABEL} = {code} AS DOUBLE)" for code in range(self.class_count)
        ]
        outputs = expr(f"array({', '.join(indicators or [LABEL])})")
        vector = concat(vector_to_array(col(FEATURES)), outputs)
        return moments_by_fold(self.source, vector, col(FOLD))

    @_computed_once
    def cell_counts(self) -> pd.DataFrame:
        """The ``count`` of each fold, label and ``point``; only for features with few values."""
        cells = self.source.groupBy(
            FOLD, LABEL, vector_to_array(col(FEATURES)).alias("point")
        )
        return cells.count().toArrow().to_pandas()

    def _partition_count(self, size: int, least_rows: int) -> int:
        to_use_cluster = min(
            get_task_slots(self.source.sparkSession), size // least_rows
        )
        numbers = size * (min(self.width, _DENSE_WIDTH) + 3)
        return max(1, to_use_cluster, math.ceil(numbers / _VALUES_PER_PARTITION))
