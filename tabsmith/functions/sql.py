"""Helpers for building SQL expressions over wide tables.

A step may transform hundreds of columns. An expression written as a SQL string costs one JVM call,
whereas the Column API costs several calls per operator.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# "$" is escaped because Spark substitutes ${...} variables in SQL text.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return col(quoted(name))


def number(value: float | None) -> str:
    """Build a double literal that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D"
        if math.isfinite(value)
        else f"CAST('{float(value)}' AS DOUBLE)"
    )


def literal(value: str | int | float | None) -> str:
    """Build a string, bigint or double literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"{value}L" if isinstance(value, int) else number(value)


def constant(value: Any, data_type: str) -> str:
    """Build a nested literal, such as per-column settings, that the optimizer constant-folds."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def is_in(value: str, choices: Sequence[str]) -> str:
    """Check whether ``value`` is one of the given strings."""
    return f"{value} IN ({', '.join(map(literal, choices))})" if choices else "FALSE"


def case_when(value: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression matching ``value`` against the keys of ``branches``; null if none match."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {when_clauses} END"


def exceeds_fraction(count: str, fraction: Fraction, total_count: str) -> str:
    """Check whether ``count > fraction * total_count``, using exact integer arithmetic."""
    return (
        f"({count}) * {fraction.denominator} > ({total_count}) * {fraction.numerator}"
    )


def is_below_fraction(count: str, fraction: Fraction, total_count: str) -> str:
    """Check whether ``count < fraction * total_count``, using exact integer arithmetic."""
    return (
        f"({count}) * {fraction.denominator} < ({total_count}) * {fraction.numerator}"
    )


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    agg_cols = (expr(f"{sql} AS {quoted(name)}") for name, sql in aggregations.items())
    return rows.groupBy(*keys).agg(*agg_cols)


def add_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append a column for each named expression."""
    if not expressions:
        return rows
    return rows.selectExpr(
        "*", *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def replace_columns(
    rows: DataFrame, replacements: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace each listed column with zero or more named expressions at the same position."""
    if not replacements:
        return rows
    select_exprs = []
    for name in rows.columns:
        if name in replacements:
            select_exprs += [
                f"{sql} AS {quoted(alias)}" for alias, sql in replacements[name].items()
            ]
        else:
            select_exprs.append(quoted(name))
    return rows.selectExpr(*select_exprs)


def update_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Recompute existing columns, preserving their names and order."""
    return replace_columns(
        rows, {name: {name: sql} for name, sql in expressions.items()}
    )


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return rows.selectExpr(*map(quoted, names))
