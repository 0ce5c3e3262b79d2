"""Feature scaling for numeric columns.

Spark ML's scalers work on vectors, use the sample standard deviation and approximate quartiles, and map
constant columns to 0.5. These scalers work on named columns and use exact population statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import number, replace_columns, update_columns
from tabsmith.functions.values import to_finite_double
from tabsmith.operators.step import Step
from tabsmith.stats.quantiles import QUARTILES, exact_quantiles
from tabsmith.stats.summary import Summary, summarize


@dataclass(frozen=True)
class Scale:
    """Computes ``(x - centre) / width``. A width of 0 is treated as 1; a centre of None yields null."""

    centre: float | None = None
    width: float = 1.0

    def of(self, name: str) -> str:
        return f"({to_finite_double(name)} - {number(self.centre)}) / {number(self.width or 1.0)}"


_SCALE_FACTORIES = {
    "max_abs": lambda summary: Scale(0.0, max(abs(summary.low), abs(summary.high))),
    "min_max": lambda summary: Scale(summary.low, summary.high - summary.low),
    "standard": lambda summary: Scale(
        summary.mean, summary.deviation if summary.varies else 0.0
    ),
}
SCALING_METHODS = (*_SCALE_FACTORIES, "robust")


@dataclass(frozen=True)
class ScaleColumns(Step):
    """Scales columns without clipping; missing values stay missing."""

    scales: Mapping[str, Scale]

    def apply(self, df: DataFrame) -> DataFrame:
        return update_columns(
            df, {name: scale.of(name) for name, scale in self.scales.items()}
        )


@dataclass(frozen=True)
class Standardize(Step):
    """Mean-imputes and standardizes, so missing values become exactly 0. Drops the ``left_out`` columns."""

    scales: Mapping[str, Scale]
    left_out: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: {name: f"coalesce({scale.of(name)}, 0.0D)"}
            for name, scale in self.scales.items()
        }
        return replace_columns(df, scaled_exprs | dict.fromkeys(self.left_out, {}))


def fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    method: str,
    summaries: Mapping[str, Summary] | None = None,
) -> ScaleColumns:
    """Fit one of :data:`SCALING_METHODS`. With precomputed ``summaries``, only 'robust' scans the data."""
    if method not in SCALING_METHODS:
        raise InvalidRequestError(f"unknown scaling method {method!r}")
    if method == "robust":
        quartiles = exact_quantiles(df, columns, QUARTILES)
        scales = {
            name: Scale(median, q3 - q1) for name, (q1, median, q3) in quartiles.items()
        }
    else:
        summaries = summaries or summarize(df, columns)
        scales = {
            name: _SCALE_FACTORIES[method](summaries[name])
            for name in columns
            if summaries[name].count
        }
    return ScaleColumns({name: scales.get(name, Scale()) for name in columns})


def fit_standardize(df: DataFrame, columns: Sequence[str]) -> Standardize:
    """Fit standardization for linear models in one scan. Constant and all-missing columns are dropped."""
    summaries = summarize(df, columns)
    scales = {
        name: _SCALE_FACTORIES["standard"](summary.after_mean_fill())
        for name, summary in summaries.items()
        if summary.varies
    }
    return Standardize(scales, [name for name in columns if name not in scales])
