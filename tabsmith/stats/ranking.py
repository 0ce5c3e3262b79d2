"""Row numbers and running aggregates that avoid processing an entire table or key in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from tabsmith.cluster import materialize
from tabsmith.functions.sql import constant

BLOCK_ROWS = 100_000

# monotonically_increasing_id stores the partition ID above the lower 33 bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number sorted by ``order_by``, which must have no ties between distinct rows.

    Rows are range-partitioned and numbered within each partition. Only partition sizes are
    collected, to compute the offsets. The result is materialized so row numbers are stable.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = expr(constant(list(offsets), "array<bigint>"))[partition_id]
    return numbered_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    aggs: Mapping[str, tuple[Callable[[Column], Column], Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``row_number_col`` and including the current row.

    ``aggs`` maps each output column to ``F.sum``, ``F.max`` or ``F.min`` and its argument. Each key's
    rows are split into blocks of at most ``block_rows``. The totals of preceding blocks are prepended
    to each block as one extra row, so a hot key is distributed across many tasks.
    """
    values_df = df.withColumns({name: value for name, (_, value) in aggs.items()})
    values_df = values_df.withColumn(
        "_block", expr(f"{row_number_col} DIV {block_rows}")
    )

    def build_window_aggs(window: Window) -> dict[str, Column]:
        return {
            name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in aggs.items()
        }

    totals_df = values_df.groupBy(*keys, "_block").agg(
        *(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    prefix_df = totals_df.withColumns(
        build_window_aggs(key_window.rowsBetween(Window.unboundedPreceding, -1))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first(row_number_col)
    )
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_df = values_df.unionByName(prefix_df, allowMissingColumns=True).withColumns(
        build_window_aggs(block_window)
    )
    return merged_df.filter(col(row_number_col).isNotNull()).drop("_block")
