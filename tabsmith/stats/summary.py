"""Single-pass counts, moments and min/max statistics for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tabsmith.functions.values import to_finite_double
from tabsmith.stats.cells import unpivot_numeric, aggregate_per_column


@dataclass(frozen=True)
class Summary:
    """Population statistics of a column's finite values; moments and bounds are ``None`` if it has none."""

    rows: int = 0
    count: int = 0
    mean: float | None = None
    deviation: float | None = None
    skewness: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the column is non-constant. Uses min and max to avoid rounding error in the variance."""
        return self.low != self.high

    def after_mean_fill(self) -> Summary:
        """Return the summary after mean imputation, without rescanning the data."""
        if not self.count:
            return self
        scale = math.sqrt(self.count / self.rows)
        skewness = None if self.skewness is None else self.skewness / scale
        return replace(
            self, count=self.rows, deviation=self.deviation * scale, skewness=skewness
        )


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Compute summary statistics for ``columns`` in one scan."""
    stats = aggregate_per_column(
        unpivot_numeric(df, columns),
        columns,
        rows="count(*)",
        count="count(value)",
        # Clamp the mean: rounding can make it differ slightly from a constant column's only value.
        mean="least(greatest(avg(value), min(value)), max(value))",
        deviation="stddev_pop(value)",
        skewness="skewness(value)",
        low="min(value)",
        high="max(value)",
    )
    return {name: Summary(**stats.get(name, {})) for name in columns}


def correlations_with(
    df: DataFrame, columns: Sequence[str], target: str
) -> dict[str, float | None]:
    """Return each column's Pearson correlation with ``target``, or ``None`` if either is constant."""
    cells_df = unpivot_numeric(
        df, columns, keep=[f"{to_finite_double(target)} AS target"]
    ).dropna()
    # Spark's built-in corr raises an error on constant columns.
    corr_expr = (
        "try_divide(covar_pop(value, target), stddev_pop(value) * stddev_pop(target))"
    )
    stats = aggregate_per_column(
        cells_df,
        columns,
        corr=f"IF(abs({corr_expr}) > 1, signum({corr_expr}), {corr_expr})",
    )
    return {name: stats.get(name, {}).get("corr") for name in columns}
