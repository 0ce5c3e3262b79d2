"""Compute exact or bounded-error quantiles for many columns without sorting their values.

Spark's ``percentile`` merges all distinct values of a column in one task. This module instead builds a
log-scale histogram of each column in an initial scan to locate the bucket containing each target rank.
Later scans refine only those buckets, by a factor of a few thousand each time: two scans for small
tables, four for a hundred billion rows. Only bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsmith.functions.sql import add_columns, constant
from tabsmith.stats.arrays import group_indices
from tabsmith.stats.cells import unpivot_numeric, with_bin

QUARTILES = (0.25, 0.5, 0.75)
# Maximum sub-buckets per bucket in one scan. Smaller buckets are split by distinct value.
MAX_PARTS = 4096
_BUCKETS_PER_DECADE = 100


@dataclass(frozen=True)
class Histogram:
    """Disjoint, ascending buckets of a column's finite values, each with a count, min and max."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Histogram:
        order = np.argsort(lows)
        return cls(counts[order], lows[order], highs[order])

    @property
    def count(self) -> int:
        return int(self.counts.sum())

    def buckets_of(self, ranks: Sequence[int]) -> np.ndarray:
        """Return the index of the bucket containing each 0-based rank."""
        return np.searchsorted(np.cumsum(self.counts), ranks, side="right")

    def quantile(self, prob: float) -> float:
        """Interpolate between the two adjacent ranks; exact if each bucket has one distinct value."""
        lower, upper = self.lows[
            self.buckets_of(_neighbouring_ranks([prob], self.count))
        ].tolist()
        return lower + (upper - lower) * (prob * (self.count - 1) % 1)

    def refined(self, buckets: np.ndarray, splits: Histogram) -> Histogram:
        """Return a new histogram with ``buckets`` replaced by the sub-buckets in ``splits``."""
        pairs = (
            (self.counts, splits.counts),
            (self.lows, splits.lows),
            (self.highs, splits.highs),
        )
        return Histogram.of(
            *(np.concatenate([np.delete(old, buckets), new]) for old, new in pairs)
        )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    get_targets: Callable[[int], tuple[Sequence[int], float]],
    max_parts: int = MAX_PARTS,
) -> dict[str, Histogram]:
    """Build a histogram for each column with a finite value, refined around the target ranks.

    ``get_targets`` maps a column's value count to target ranks and a tolerance. In the result, each
    target rank's bucket has either a single distinct value or a count no greater than the tolerance.
    """
    if not columns:
        return {}
    magnitude = f"IF(value = 0, 0, floor(log10(abs(value)) * {_BUCKETS_PER_DECADE}))"
    by_column = _aggregate_buckets(
        unpivot_numeric(df, columns), columns, "CAST(signum(value) AS INT)", magnitude
    )
    while True:
        coarse_buckets, split_plans = {}, {}
        for name, histogram in by_column.items():
            ranks, tolerance = get_targets(histogram.count)
            buckets = np.unique(histogram.buckets_of(ranks))
            needs_split = (histogram.counts[buckets] > tolerance) & (
                histogram.lows[buckets] < histogram.highs[buckets]
            )
            if needs_split.any():
                coarse_buckets[name] = buckets[needs_split]
                split_plans[name] = [
                    _plan_bucket_split(histogram, bucket, tolerance, max_parts)
                    for bucket in coarse_buckets[name]
                ]
        if not coarse_buckets:
            return by_column
        by_column |= {
            name: by_column[name].refined(coarse_buckets[name], splits)
            for name, splits in _split_buckets(df, split_plans).items()
        }


def quantile_histograms(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Histogram]:
    """Build histograms whose quantiles at ``probs`` have a relative rank error of at most ``rank_error``."""
    return histograms(
        df,
        columns,
        lambda count: (_neighbouring_ranks(probs, count), rank_error * count),
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles for each column with a finite value."""
    by_column = quantile_histograms(df, columns, probs)
    return {
        name: [histogram.quantile(prob) for prob in probs]
        for name, histogram in by_column.items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median, or ``None`` if it has no finite values."""
    medians = exact_quantiles(df, columns, [0.5])
    return {name: medians[name][0] if name in medians else None for name in columns}


def _neighbouring_ranks(probs: Sequence[float], count: int) -> list[int]:
    return [
        round_fn(prob * (count - 1))
        for prob in probs
        for round_fn in (math.floor, math.ceil)
    ]


def _plan_bucket_split(
    histogram: Histogram, bucket: int, tolerance: float, max_parts: int
) -> list[float]:
    """Return a bucket's bounds and number of equal-width sub-buckets (0 to split by distinct value)."""
    count = int(histogram.counts[bucket])
    required_parts = 4 * count / tolerance if tolerance else math.inf
    if required_parts <= min(max_parts, count):
        num_parts = math.ceil(required_parts)
    else:
        # A large bucket needs another scan anyway, so just make its sub-buckets small enough for that scan.
        num_parts = (
            0
            if count <= max_parts
            else min(math.ceil(16 * count / max_parts), max_parts)
        )
    return [float(histogram.lows[bucket]), float(histogram.highs[bucket]), num_parts]


def _split_buckets(
    df: DataFrame, split_plans: Mapping[str, Sequence[Sequence[float]]]
) -> dict[str, Histogram]:
    columns = list(split_plans)
    lows = [[low for low, _, _ in plans] for plans in split_plans.values()]
    cells_df = with_bin(unpivot_numeric(df, columns), "value", "position", lows, "bin")
    plan_expr = (
        constant(
            [[None, *plans] for plans in split_plans.values()],
            "array<array<array<double>>>",
        )
        + "[position][bin]"
    )
    low = "cut[0]"
    high = "cut[1]"
    num_parts = "cut[2]"
    part_expr = f"IF({num_parts} = 0, value, floor((value - {low}) / ({high} - {low}) * {num_parts}))"
    return _aggregate_buckets(
        add_columns(cells_df, {"cut": plan_expr}),
        columns,
        "bin",
        f"IF(value <= {high}, {part_expr}, NULL)",
    )


def _aggregate_buckets(
    cells_df: DataFrame, columns: Sequence[str], region_expr: str, part_expr: str
) -> dict[str, Histogram]:
    """Aggregate cells into one bucket per column, region and part, excluding cells whose part is null."""
    agg_exprs = ("count(*) AS count", "min(value) AS low", "max(value) AS high")
    keys = ("position", f"{region_expr} AS region", f"{part_expr} AS part")
    buckets_df = cells_df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))
    table = buckets_df.toArrow().drop_null()
    counts, lows, highs = (table[name].to_numpy() for name in ("count", "low", "high"))
    groups = group_indices(table["position"].to_numpy())
    return {
        columns[position]: Histogram.of(counts[indices], lows[indices], highs[indices])
        for position, indices in groups
    }
