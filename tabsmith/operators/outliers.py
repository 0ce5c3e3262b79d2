"""Outlier detection and removal for continuous columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import add_columns, number, quoted, update_columns
from tabsmith.functions.values import to_finite_double
from tabsmith.operators.cleaning import DropColumns, MissingIndicators, is_sparse
from tabsmith.operators.step import Step
from tabsmith.stats.cells import (
    value_by_position,
    in_column_batches,
    unpivot_numeric,
    aggregate_per_column,
)
from tabsmith.stats.profile import SKETCH_MARGIN, distinct_estimate
from tabsmith.stats.quantiles import exact_medians, exact_quantiles
from tabsmith.stats.summary import summarize

STDDEV_FACTOR = 3
IQR_FACTOR = 1.5
# Values outside the fences are not outliers if they make up at least this fraction of distinct values.
MAX_OUTLIER_RATIO = Fraction(3, 10)
# Scale factor for the robust z-score; deliberately not the textbook 0.6745.
ROBUST_Z_FACTOR = 0.6475

Fences = Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class OutlierStats:
    """Training statistics for one column. ``low`` and ``high`` are its least extreme outliers, if any."""

    rows: int = 0
    missing: int = 0
    count: int = 0
    low: float | None = None
    high: float | None = None

    def is_normal(self, value_expr: str) -> str:
        """Return a SQL predicate matching finite values strictly between ``low`` and ``high``."""
        lower_bound = number(float("-inf") if self.low is None else self.low)
        upper_bound = number(float("inf") if self.high is None else self.high)
        return f"({value_expr} > {lower_bound} AND {value_expr} < {upper_bound})"


@dataclass(frozen=True)
class NullifyOutliers(Step):
    """Sets outliers to null. Columns in ``dropped`` are instead removed or become missing indicators."""

    found: Mapping[str, OutlierStats]
    dropped: Sequence[str] = ()
    indicators: bool = True

    def apply(self, rows: DataFrame) -> DataFrame:
        nullify_exprs = {}
        for name in self.found.keys() - set(self.dropped):
            value_expr = f"CAST({quoted(name)} AS DOUBLE)"
            nullify_exprs[name] = (
                f"IF({self.found[name].is_normal(value_expr)}, {value_expr}, NULL)"
            )
        return self._removal().apply(update_columns(rows, nullify_exprs))

    def parents(self) -> Mapping[str, Sequence[str]]:
        return self._removal().parents()

    def _removal(self) -> Step:
        return (
            MissingIndicators(self.dropped)
            if self.indicators
            else DropColumns(self.dropped)
        )


def fit_outliers(
    rows: DataFrame,
    columns: Sequence[str],
    method: str = "three_std",
    drop_sparse: bool = True,
    add_indicators: bool = True,
) -> NullifyOutliers:
    """Fit outlier bounds using 'three_std' or 'iqr' fences.

    With ``drop_sparse``, columns with too many outliers and missing values combined are dropped.
    """
    outlier_stats = _find_outliers(
        rows, columns, _compute_fences(rows, columns, method)
    )
    sparse_columns = [
        name
        for name, stats in outlier_stats.items()
        if is_sparse(stats.missing + stats.count, stats.rows)
    ]
    return NullifyOutliers(
        outlier_stats, sparse_columns if drop_sparse else [], add_indicators
    )


def compute_iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    """Return the lower and upper Tukey fences, given the first and third quartiles."""
    return q1 - IQR_FACTOR * (q3 - q1), q3 + IQR_FACTOR * (q3 - q1)


def count_outside_fences(rows: DataFrame, fences: Fences) -> dict[str, int]:
    """Count the finite values in each column that lie strictly outside its fences."""
    columns = list(fences)
    column_stats = aggregate_per_column(
        _flag_outlier_cells(rows, columns, fences), columns, outside="count(outlier)"
    )
    return {name: stats["outside"] for name, stats in column_stats.items()}


def _compute_fences(rows: DataFrame, columns: Sequence[str], method: str) -> Fences:
    if method == "iqr":
        column_quartiles = exact_quantiles(rows, columns, [0.25, 0.75])
        return {
            name: compute_iqr_fences(*quartiles)
            for name, quartiles in column_quartiles.items()
        }
    if method != "three_std":
        raise InvalidRequestError(f"unknown outlier method {method!r}")
    return {
        name: (
            stats.mean - STDDEV_FACTOR * stats.deviation,
            stats.mean + STDDEV_FACTOR * stats.deviation,
        )
        for name, stats in summarize(rows, columns).items()
        if stats.count
    }


def _flag_outlier_cells(
    rows: DataFrame, columns: Sequence[str], fences: Fences
) -> DataFrame:
    """Unpivot the columns, copying values outside the fences to ``outlier`` and to ``below`` or ``above``."""
    fences_expr = value_by_position(
        [fences.get(name) for name in columns], "array<double>"
    )
    below_expr = f"IF(value < {fences_expr}[0], value, NULL) AS below"
    above_expr = f"IF(value > {fences_expr}[1], value, NULL) AS above"
    flagged_df = unpivot_numeric(rows, columns).selectExpr("*", below_expr, above_expr)
    return add_columns(flagged_df, {"outlier": "coalesce(below, above)"})


@in_column_batches
def _find_outliers(
    rows: DataFrame, columns: Sequence[str], fences: Fences
) -> dict[str, OutlierStats]:
    """Compute outlier statistics with approximate distinct counts, recounting exactly near the threshold."""
    distinct_outliers = distinct_estimate(
        "IF(outlier IS NULL, NULL, xxhash64(outlier))"
    )
    distinct_values = distinct_estimate("IF(value IS NULL, NULL, xxhash64(value))")
    column_stats = aggregate_per_column(
        _flag_outlier_cells(rows, columns, fences),
        columns,
        rows="count(*)",
        missing="count_if(value IS NULL)",
        count="count(outlier)",
        low="max(below)",
        high="min(above)",
        distinct=f"array({distinct_outliers}, greatest({distinct_values}, 1))",
    )
    ratios = {
        name: Fraction(*stats.pop("distinct")) for name, stats in column_stats.items()
    }
    margin = 2 * SKETCH_MARGIN * MAX_OUTLIER_RATIO
    borderline_columns = [
        name
        for name, ratio in ratios.items()
        if abs(ratio - MAX_OUTLIER_RATIO) <= margin
    ]
    if borderline_columns:
        ratios |= _exact_outlier_ratios(rows, borderline_columns, fences)

    for name, ratio in ratios.items():
        if ratio >= MAX_OUTLIER_RATIO:
            column_stats[name] |= {"count": 0, "low": None, "high": None}
    return {name: OutlierStats(**column_stats.get(name, {})) for name in columns}


def _exact_outlier_ratios(
    rows: DataFrame, columns: Sequence[str], fences: Fences
) -> dict[str, Fraction]:
    distinct_df = (
        _flag_outlier_cells(rows, columns, fences)
        .select("position", "value", "outlier")
        .distinct()
    )
    column_stats = aggregate_per_column(
        distinct_df, columns, outliers="count(outlier)", values="count(value)"
    )
    return {
        name: Fraction(stats["outliers"], stats["values"])
        for name, stats in column_stats.items()
    }


def with_robust_z_scores(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_z``, a z-score based on the median absolute deviation (MAD); null if the MAD is 0."""
    medians = exact_medians(rows, columns)
    deviation_exprs = {
        f"{name}_z": f"({to_finite_double(name)} - {number(medians[name])})"
        for name in columns
    }
    abs_deviations_df = add_columns(
        rows, {name: f"abs{expr}" for name, expr in deviation_exprs.items()}
    )
    mads = exact_medians(abs_deviations_df, list(deviation_exprs))
    return add_columns(
        rows,
        {
            name: f"try_divide({number(ROBUST_Z_FACTOR)} * {expr}, {number(mads[name])})"
            for name, expr in deviation_exprs.items()
        },
    )
