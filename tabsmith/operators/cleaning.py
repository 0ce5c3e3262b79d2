"""Data cleaning: drop constant, identifier and sparse columns, and deduplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField

from tabsmith.cluster import run_concurrently
from tabsmith.functions.sql import (
    column,
    exceeds_fraction,
    quoted,
    replace_columns,
    select_columns,
)
from tabsmith.functions.values import (
    fingerprint,
    is_integer,
    nullify_non_finite,
    present,
)
from tabsmith.operators.step import Step
from tabsmith.stats.cells import aggregate_per_column
from tabsmith.stats.profile import Profile, compute_adaptive_profiles

# Columns with a higher ratio of missing values are not worth imputing.
MAX_MISSING_RATIO = Fraction(3, 10)
DUPLICATE_COUNT = "_copies"


@dataclass(frozen=True)
class DropColumns(Step):
    columns: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        return replace_columns(df, dict.fromkeys(self.columns, {}))


@dataclass(frozen=True)
class MissingIndicators(Step):
    """Replace each column with a 0/1 ``<column>_is_missing`` indicator."""

    columns: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        return replace_columns(
            df,
            {
                name: {indicator: f"IF({present(df.schema[name])} IS NULL, 1, 0)"}
                for indicator, (name,) in self.parents().items()
            },
        )

    def parents(self) -> Mapping[str, Sequence[str]]:
        return {f"{name}_is_missing": [name] for name in self.columns}


def is_sparse(num_missing: int, num_rows: int) -> bool:
    return num_missing > MAX_MISSING_RATIO * num_rows


def get_uninformative_reason(field: StructField, profile: Profile) -> str | None:
    """Return 'constant' or 'identifier' if the column has no predictive value, otherwise None."""
    if profile.distinct <= 1:
        return "constant"
    return (
        "identifier" if is_integer(field) and profile.distinct == profile.rows else None
    )


def classify_column(field: StructField, profile: Profile) -> str:
    """Return the reason to drop a feature column ('constant', 'identifier', 'sparse'), or 'keep'."""
    return get_uninformative_reason(field, profile) or (
        "sparse" if is_sparse(profile.missing, profile.rows) else "keep"
    )


def find_uninformative_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each uninformative column to its reason: 'constant' or 'identifier'."""
    integer_cols = [name for name in columns if is_integer(df.schema[name])]
    constant_cols, profiles = run_concurrently(
        lambda: constant_columns(df, columns),
        lambda: compute_adaptive_profiles(
            df,
            integer_cols,
            lambda name, profile: get_uninformative_reason(df.schema[name], profile),
        ),
    )
    reasons = {
        name: get_uninformative_reason(df.schema[name], profile)
        for name, profile in profiles.items()
    }
    reasons |= dict.fromkeys(constant_cols, "constant")
    return {name: reasons[name] for name in columns if reasons.get(name)}


def constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at most one distinct value, ignoring missing values."""
    hash_exprs = {name: fingerprint(df.schema[name]) for name in columns}
    non_constant_cols = _find_matching_columns(df, hash_exprs, "min(cell) != max(cell)")
    return [name for name in columns if name not in non_constant_cols]


def sparse_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose ratio of missing values exceeds ``MAX_MISSING_RATIO``."""
    missing_exprs = {name: f"{present(df.schema[name])} IS NULL" for name in columns}
    return _find_matching_columns(
        df,
        missing_exprs,
        exceeds_fraction("count_if(cell)", MAX_MISSING_RATIO, "count(*)"),
    )


def _find_matching_columns(
    df: DataFrame, cell_exprs: Mapping[str, str], condition: str
) -> list[str]:
    """Return the columns whose ``cell`` expression satisfies the aggregate ``condition``, in input order."""
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(cell_exprs.values())})) AS (position, cell)"
    )
    results = aggregate_per_column(exploded_df, list(cell_exprs), holds=condition)
    return [name for name, result in results.items() if result["holds"]]


def distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all columns except ``id_column``, keeping the lowest ID and adding a ``_copies`` count.

    Map-side aggregation means that even a row repeated millions of times is shuffled only once per task.
    """
    value_cols = [quoted(name) for name in df.columns if name != id_column]
    deduped_df = (
        nullify_non_finite(df)
        .groupBy(*value_cols)
        .agg(
            F.min(column(id_column)).alias(id_column), count("*").alias(DUPLICATE_COUNT)
        )
    )
    # With no value columns this is a global aggregation, which returns a row even for empty input.
    return select_columns(
        deduped_df if value_cols else deduped_df.filter(f"{DUPLICATE_COUNT} > 0"),
        [*df.columns, DUPLICATE_COUNT],
    )
