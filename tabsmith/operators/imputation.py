"""Missing value imputation with one fitted fill value per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabsmith.functions.sql import literal, number, update_columns
from tabsmith.functions.values import to_finite_double, present
from tabsmith.operators.step import Step
from tabsmith.stats.categories import most_frequent
from tabsmith.stats.quantiles import exact_medians
from tabsmith.stats.summary import Summary, summarize


@dataclass(frozen=True)
class ImputeNumeric(Step):
    """Imputes null and non-finite numbers. They become null if the column has no fitted fill value."""

    fills: Mapping[str, float | None]

    @classmethod
    def with_means(cls, summaries: Mapping[str, Summary]) -> ImputeNumeric:
        return cls({name: summary.mean for name, summary in summaries.items()})

    def or_zero(self) -> ImputeNumeric:
        """Return a copy that imputes 0 in columns with no fill value."""
        return ImputeNumeric(
            {name: fill_value or 0.0 for name, fill_value in self.fills.items()}
        )

    def of(self, name: str) -> str:
        return f"coalesce({to_finite_double(name)}, {number(self.fills[name])})"

    def apply(self, rows: DataFrame) -> DataFrame:
        return update_columns(rows, {name: self.of(name) for name in self.fills})


@dataclass(frozen=True)
class ImputeCategorical(Step):
    """Imputes missing values in columns of any type, preserving the data type."""

    fills: Mapping[str, str | int | float | None]

    def apply(self, rows: DataFrame) -> DataFrame:
        dtypes = dict(rows.dtypes)
        return update_columns(
            rows,
            {
                name: f"coalesce({present(rows.schema[name])}, CAST({literal(fill_value)} AS {dtypes[name]}))"
                for name, fill_value in self.fills.items()
            },
        )


def fit_mean_fill(rows: DataFrame, columns: Sequence[str]) -> ImputeNumeric:
    return ImputeNumeric.with_means(summarize(rows, columns))


def fit_median_fill(rows: DataFrame, columns: Sequence[str]) -> ImputeNumeric:
    return ImputeNumeric(exact_medians(rows, columns))


def fit_mode_imputer(rows: DataFrame, columns: Sequence[str]) -> ImputeCategorical:
    """Fit a mode imputer, breaking ties by smallest value. Empty strings are skipped as missing."""
    return ImputeCategorical(
        {
            name: next((entry.value for entry in top_values if entry.value != ""), None)
            for name, top_values in most_frequent(rows, columns, 2).items()
        }
    )
