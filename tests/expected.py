"""Run DuckDB queries over a directory of Parquet tables and compare results against their output."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def diff_results(actual: pa.Table, expected: pa.Table) -> list[str]:
    """Return up to three differences, ignoring row order and floating-point error; empty if the results match."""
    if actual.column_names != expected.column_names:
        return [f"columns {actual.column_names} != {expected.column_names}"]
    if len(actual) != len(expected):
        return [f"{len(actual)} rows != {len(expected)}"]
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual_rows, expected_rows = (
        table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()
        for table in (actual, expected)
    )
    return [
        f"{left} != {right}"
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ][:3]


def _values_match(one: Any, other: Any) -> bool:
    if one == other:
        return True
    if isinstance(one, dict):
        return _values_match(list(one.values()), list(other.values()))
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return (
        isinstance(one, float)
        and isinstance(other, float)
        and math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    )
