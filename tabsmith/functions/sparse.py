"""Sparse blocks for feature sets too wide to store as individual columns.

A block is a single column holding a row's non-zero features as structs of ``position`` and ``weight``,
in ascending position order. The block width is stored in the column metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from tabsmith.functions.sql import quoted

_ENTRIES_TYPE = "array<struct<position: bigint, weight: double>>"
_WIDTH_KEY = "block_width"


def block(entries: str, name: str, width: int) -> Column:
    """Build a sparse block column, treating a null ``entries`` array as empty."""
    entries_col = expr(f"CAST(coalesce({entries}, array()) AS {_ENTRIES_TYPE})")
    return entries_col.alias(name, metadata={_WIDTH_KEY: width})


def is_block(field: StructField) -> bool:
    return _WIDTH_KEY in field.metadata


def get_feature_widths(df: DataFrame, names: Sequence[str]) -> dict[str, int]:
    """Return each column's width in feature vector order: scalar columns first, then sparse blocks."""
    fields = sorted((df.schema[name] for name in names), key=is_block)
    return {field.name: field.metadata.get(_WIDTH_KEY, 1) for field in fields}


def concat_sparse_blocks(df: DataFrame, names: Sequence[str], start: int = 0) -> str:
    """Concatenate sparse blocks, offsetting their positions so the blocks are contiguous from ``start``."""
    offsets = accumulate(get_feature_widths(df, names).values(), initial=start)
    shifted_blocks = (
        f"transform({quoted(name)}, own -> struct(own.position + {offset} AS position, own.weight))"
        for name, offset in zip(names, offsets)
    )
    return (
        f"concat({', '.join([f'CAST(array() AS {_ENTRIES_TYPE})', *shifted_blocks])})"
    )
