"""Unpivot tables to long format: one row per cell, with the column's ``position`` in the given list.

Grouping by position computes a statistic for every column in a single scan with one small, compiled
aggregate. Using one aggregate per column would make the generated code grow with the column count.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabsmith.cluster import map_concurrently
from tabsmith.functions.sql import aggregate, constant, quoted, update_columns
from tabsmith.functions.values import (
    SLOT_TYPES,
    category_key,
    finite_or_null,
    get_value_slot,
)
from tabsmith.stats.arrays import chunks

SLOTS = tuple(SLOT_TYPES)
IS_PRESENT = "(" + " OR ".join(f"{slot} IS NOT NULL" for slot in SLOTS) + ")"

# Above this many groups per task, Spark falls back to sort-based aggregation for sketches.
SKETCHES_PER_SCAN = 120


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``position`` and a double ``value`` (null if missing), plus the ``keep`` expressions."""
    values = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    explode_expr = (
        f"posexplode(CAST(array({values}) AS ARRAY<DOUBLE>)) AS (position, value)"
    )
    return update_columns(
        rows.selectExpr(*keep, explode_expr), {"value": finite_or_null("value")}
    )


def typed_cells(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``position`` and one slot column per type. All slots are null for a missing value."""
    structs = []
    for position, name in enumerate(columns):
        field = rows.schema[name]
        slot_exprs = {
            slot: f"CAST(NULL AS {dtype})" for slot, dtype in SLOT_TYPES.items()
        }
        slot_exprs[get_value_slot(field)] = category_key(field)
        struct_fields = ", ".join(
            f"{expr} AS {slot}" for slot, expr in slot_exprs.items()
        )
        structs.append(f"struct({position} AS position, {struct_fields})")
    return rows.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def unpivot_features(
    rows: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to ID, ``feature`` and ``value``, so the schema is stable across fits."""
    cells_df = unpivot_numeric(rows, columns, keep=[quoted(id_column)])
    feature_expr = value_by_position(columns, "string")
    return cells_df.selectExpr(quoted(id_column), f"{feature_expr} AS feature", "value")


def value_by_position(values: Sequence[Any], data_type: str) -> str:
    """Return a SQL expression that indexes ``values`` by a cell's column ``position``."""
    return f"{constant(list(values), f'array<{data_type}>')}[position]"


def aggregate_per_column(
    cells_df: DataFrame, columns: Sequence[str], /, **agg_exprs: str
) -> dict[str, dict[str, Any]]:
    """Collect the named aggregates for each column, omitting columns with no cells."""
    agg_rows = (
        aggregate(cells_df, ["position"], **agg_exprs).collect() if columns else []
    )
    stats_by_position = {
        position: dict(zip(agg_exprs, values)) for position, *values in agg_rows
    }
    return {
        columns[position]: stats_by_position[position]
        for position in sorted(stats_by_position)
    }


def with_bin(
    rows: DataFrame,
    value: str,
    position: str,
    bin_edges: Sequence[Sequence[float]],
    output_name: str,
) -> DataFrame:
    """Add a bin index, the number of ``bin_edges[position]`` at or below ``value``, using binary search.

    Edges must be in ascending order. Group by the result rather than filtering on it, because
    predicate pushdown would duplicate every search step in the filter.
    """
    num_bits = max(map(len, bin_edges)).bit_length()
    padded_edges = [
        [*edges, *[math.inf] * (2**num_bits - len(edges))] for edges in bin_edges
    ]
    edges_literal = constant(
        [edge for edges in padded_edges for edge in edges], "array<double>"
    )
    rows = rows.withColumn(output_name, lit(0))
    for step in (2**bit for bit in reversed(range(num_bits))):
        # Use bitwise operations: the overflow checks on + and * would cost more than the search.
        edge = f"{edges_literal}[shiftleft({position}, {num_bits}) | {output_name} | {step - 1}]"
        rows = rows.withColumn(
            output_name, F.expr(f"{output_name} | IF({edge} <= {value}, {step}, 0)")
        )
    return rows


def in_column_batches(statistic: Callable[..., dict]) -> Callable[..., dict]:
    """Run a per-column sketch on at most :data:`SKETCHES_PER_SCAN` columns at a time, and merge the results."""

    @functools.wraps(statistic)
    def wrapper(rows: DataFrame, columns: Sequence[str], *args) -> dict:
        results = map_concurrently(
            lambda batch: statistic(rows, batch, *args),
            chunks(columns, SKETCHES_PER_SCAN),
        )
        return {name: value for result in results for name, value in result.items()}

    return wrapper
