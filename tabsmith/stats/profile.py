"""Exact, approximate and adaptive profiling of distinct and missing counts for columns of any type."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tabsmith.cluster import map_concurrently
from tabsmith.functions.values import fingerprint, present
from tabsmith.stats.arrays import chunks
from tabsmith.stats.cells import (
    IS_PRESENT,
    SLOTS,
    in_column_batches,
    aggregate_per_column,
    typed_cells,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%; the margin is twelve times that.
_SKETCH_BITS = 14
SKETCH_MARGIN = 0.1
# Limits memory use: each task holds the distinct values of every column in an exact scan.
_EXACT_COLUMNS_PER_SCAN = 4


@dataclass(frozen=True)
class Profile:
    """Row, missing and distinct counts for a column. The distinct count excludes missing values."""

    rows: int = 0
    missing: int = 0
    distinct: int = 0

    @property
    def unique_ratio(self) -> float:
        return self.distinct / self.rows if self.rows else 0.0


def distinct_estimate(hash_expr: str) -> str:
    """Return a SQL aggregate that estimates the number of distinct non-null hashes with HyperLogLog."""
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"


def exact_profiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Profile]:
    """Compute exact profiles. Tasks shuffle only their distinct values, so frequent values cause no skew."""
    batches = chunks(columns, _EXACT_COLUMNS_PER_SCAN)
    batch_profiles = map_concurrently(
        lambda batch: _compute_exact_profiles(rows, batch), batches
    )
    return {
        name: profile for batch in batch_profiles for name, profile in batch.items()
    }


def _compute_exact_profiles(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Profile]:
    column_stats = aggregate_per_column(
        typed_cells(rows, columns).groupBy("position", *SLOTS).count(),
        columns,
        rows="sum(count)",
        missing=f"sum(IF({IS_PRESENT}, 0, count))",
        distinct=f"count_if({IS_PRESENT})",
    )
    return {name: Profile(**column_stats.get(name, {})) for name in columns}


@in_column_batches
def sketched_profiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Profile]:
    """Compute exact row and missing counts and approximate distinct counts, shuffling only sketches."""
    fields = [rows.schema[name] for name in columns]
    agg_exprs = (
        f"struct(count({present(field)}), {distinct_estimate(fingerprint(field))})"
        for field in fields
    )
    row_count, *column_stats = rows.selectExpr("count(*)", *agg_exprs).collect()[0]
    return {
        name: Profile(row_count, row_count - count, min(estimate, count))
        for name, (count, estimate) in zip(columns, column_stats)
    }


def compute_adaptive_profiles(
    rows: DataFrame,
    columns: Sequence[str],
    decision_fn: Callable[[str, Profile], Hashable],
) -> dict[str, Profile]:
    """Compute profiles accurate enough for ``decision_fn`` to give the same result as on exact counts.

    All columns are sketched first. Exact counts are computed only where the decision changes within
    the sketch's margin of error, so most tables are profiled without shuffling their values.
    """

    def is_borderline(name: str, profile: Profile) -> bool:
        margin = math.floor(profile.distinct * SKETCH_MARGIN)
        non_missing_count = profile.rows - profile.missing
        lower_bound = replace(profile, distinct=profile.distinct - margin)
        upper_bound = replace(
            profile, distinct=min(profile.distinct + margin, non_missing_count)
        )
        return decision_fn(name, lower_bound) != decision_fn(name, upper_bound)

    profiles = sketched_profiles(rows, columns)
    borderline_columns = [
        name for name, profile in profiles.items() if is_borderline(name, profile)
    ]
    return profiles | exact_profiles(rows, borderline_columns)
