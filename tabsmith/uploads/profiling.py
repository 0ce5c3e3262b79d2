"""Profile uploaded files for column types, uninformative columns and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabsmith.cluster import materialize
from tabsmith.functions.parsing import resolve_type_flags, infer_type_flag
from tabsmith.functions.sql import aggregate, exceeds_fraction, literal
from tabsmith.operators.cleaning import MAX_MISSING_RATIO
from tabsmith.stats.lookup import Lookup

_INTEGER = r"^[+-]?[0-9]++\z"

COLUMN_KEYS = ["file_id", "position"]
# Aggregate expression over a column's value counts: 'constant', 'identifier', or null to keep the column.
DROP_REASON = f"""CASE WHEN count(value) <= 1 THEN 'constant'
    WHEN count_if(value RLIKE {literal(_INTEGER)}) = sum(count) THEN 'identifier' END"""


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``value``, including null, per file and column ``position``."""
    return _explode_cells(df).groupBy(*COLUMN_KEYS, "value").count()


def collect_in_column_order(value_expr: str) -> str:
    """Build an aggregate expression that collects one value per column into an array in header order."""
    return f"sort_array(collect_list(struct(position, {value_expr} AS value))).value"


def column_types(df: DataFrame, layouts: Lookup) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of every readable file."""
    stats_df = aggregate(
        _explode_cells(df),
        COLUMN_KEYS,
        kinds=f"bit_or({infer_type_flag('value')})",
        missing="count_if(value IS NULL)",
    )
    header_df = layouts.table.selectExpr(
        "file_id", "posexplode(column_names) AS (position, name)"
    )
    return header_df.join(stats_df, COLUMN_KEYS, "left").selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "name AS column_name",
        f"{resolve_type_flags('kinds')} AS data_type",
        "coalesce(missing, 0) AS missing_count",
    )


def summarize_files(df: DataFrame, layouts: Lookup) -> DataFrame:
    """Report each file's size, uninformative columns, duplicate row count and sparse columns.

    Uninformative columns are ignored when checking for duplicates and sparsity.
    """
    df = materialize(df.select("file_id", "line_no", "cells"))
    file_profiles = Lookup.of(_find_uninformative_columns(df), ["file_id"])
    stats_df = _find_sparse_columns(_deduplicate_rows(df, file_profiles)).join(
        file_profiles.table, "file_id"
    )
    return stats_df.join(layouts.table, "file_id").selectExpr(
        "file_id",
        "row_count",
        "size(column_names) AS column_count",
        "filter(column_names, (name, i) -> reasons[i] = 'constant') AS constant_columns",
        "filter(column_names, (name, i) -> reasons[i] = 'identifier') AS id_columns",
        "row_count - distinct_rows AS duplicate_rows",
        "filter(column_names, (name, i) -> used[i] AND sparse[i]) AS sparse_columns",
    )


def clean_rows(df: DataFrame) -> DataFrame:
    """Null out each file's uninformative columns, deduplicate keeping the first row, and materialize."""
    return materialize(
        _deduplicate_rows(df, Lookup.of(_find_uninformative_columns(df), ["file_id"]))
    )


def _deduplicate_rows(df: DataFrame, file_profiles: Lookup) -> DataFrame:
    mask_expr = (
        "zip_with(cells, used, (cell, is_used) -> IF(is_used, cell, NULL)) AS cells"
    )
    masked_df = file_profiles.join(df, "inner").selectExpr(
        "file_id", "line_no", mask_expr
    )
    return aggregate(masked_df, ["file_id", "cells"], line_no="min(line_no)")


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.selectExpr("file_id", "posexplode(cells) AS (position, value)")


def _find_uninformative_columns(df: DataFrame) -> DataFrame:
    stats_df = aggregate(
        value_counts(df), COLUMN_KEYS, cells="sum(count)", reason=DROP_REASON
    )
    return aggregate(
        stats_df,
        ["file_id"],
        row_count="max(cells)",
        reasons=collect_in_column_order("reason"),
        used=collect_in_column_order("reason IS NULL"),
    )


def _find_sparse_columns(distinct_df: DataFrame) -> DataFrame:
    is_sparse = exceeds_fraction(
        "count_if(value IS NULL)", MAX_MISSING_RATIO, "count(*)"
    )
    stats_df = aggregate(
        _explode_cells(distinct_df), COLUMN_KEYS, cells="count(*)", is_sparse=is_sparse
    )
    return aggregate(
        stats_df,
        ["file_id"],
        distinct_rows="max(cells)",
        sparse=collect_in_column_order("is_sparse"),
    )
