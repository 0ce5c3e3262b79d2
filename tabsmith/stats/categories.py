"""Category frequencies and codebooks for ordinal encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tabsmith.functions.sql import add_columns, aggregate, constant, quoted
from tabsmith.functions.values import SLOT_TYPES, category_key, get_value_slot
from tabsmith.stats.cells import (
    IS_PRESENT,
    SLOTS,
    value_by_position,
    aggregate_per_column,
    typed_cells,
)
from tabsmith.stats.lookup import ROW_OVERHEAD_BYTES, Lookup
from tabsmith.stats.ranking import with_row_number

# Codebooks with up to this many categories are inlined as an array literal to avoid a join.
MAX_INLINE_CATEGORIES = 256
# SQL aggregate that estimates the size in bytes of a lookup table built from category rows.
LOOKUP_BYTES = f"sum(coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES + 16})"


@dataclass(frozen=True)
class Codebook:
    """A mapping from one column's categories to 0-based codes.

    Low-cardinality columns store their categories in ``values``, ordered by code. High-cardinality
    columns use a distributed ``table`` of ``key`` and ``code``, with estimated size ``table_bytes``.
    """

    slot: str
    size: int
    mode_code: int | None = None
    values: Sequence[str | int | float] = ()
    table: DataFrame | None = None
    table_bytes: int = 0

    @property
    def needs_shuffle(self) -> bool:
        """Whether the table is too large to broadcast."""
        return (
            self.table is not None
            and not Lookup(self.table, ["key"], self.table_bytes).is_small
        )


def category_counts(
    df: DataFrame, columns: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Compute ``count`` and ``first_id`` (minimum ID) per column ``position`` and value, including nulls."""
    cells_df = typed_cells(
        df, columns, keep=[f"{quoted(id_column) if id_column else '0L'} AS id"]
    )
    return aggregate(
        cells_df, ["position", *SLOTS], count="count(*)", first_id="min(id)"
    )


def most_frequent(
    df: DataFrame, columns: Sequence[str], limit: int, id_column: str | None = None
) -> dict[str, list[Row]]:
    """Return each column's ``limit`` most frequent categories as (value, frequency, first_id) rows.

    Ties are broken by ascending value.
    """
    top_categories: dict[str, list[Row]] = {name: [] for name in columns}
    if not columns:
        return top_categories
    # Spark pushes the limit down to each task before the window shuffle.
    rank = row_number().over(
        Window.partitionBy("position").orderBy(desc("count"), *SLOTS)
    )
    counts_df = category_counts(df, columns, id_column).filter(IS_PRESENT)
    top_rows = (
        counts_df.withColumn("place", rank).filter(col("place") <= limit).collect()
    )
    for row in sorted(top_rows, key=lambda row: row.place):
        name = columns[row.position]
        value = row[get_value_slot(df.schema[name])]
        top_categories[name].append(
            Row(value=value, frequency=row["count"], first_id=row.first_id)
        )
    return top_categories


def fit_codebooks(
    df: DataFrame,
    columns: Sequence[str],
    by_appearance: Sequence[str] = (),
    id_column: str | None = None,
) -> dict[str, Codebook]:
    """Fit a codebook per column, ordered by ascending value, or by minimum ID for ``by_appearance`` columns."""
    top_categories = most_frequent(df, columns, MAX_INLINE_CATEGORIES + 1, id_column)
    high_cardinality = [
        name for name in columns if len(top_categories[name]) > MAX_INLINE_CATEGORIES
    ]
    codebooks = (
        _fit_tables(df, high_cardinality, by_appearance, id_column)
        if high_cardinality
        else {}
    )
    for name in set(columns) - set(high_cardinality):
        sort_key = "first_id" if name in by_appearance else "value"
        values = [
            row.value
            for row in sorted(top_categories[name], key=lambda row: row[sort_key])
        ]
        mode_code = values.index(top_categories[name][0].value) if values else None
        codebooks[name] = Codebook(
            get_value_slot(df.schema[name]), len(values), mode_code, values
        )
    return {name: codebooks[name] for name in columns}


def _fit_tables(
    df: DataFrame,
    columns: Sequence[str],
    by_appearance: Sequence[str],
    id_column: str | None,
) -> dict[str, Codebook]:
    """Fit table-backed codebooks with one global sort. Codes are offsets from each column's minimum rank."""
    sort_by_id = value_by_position(
        [name in by_appearance for name in columns], "boolean"
    )
    sort_keys = ["position", expr(f"IF({sort_by_id}, first_id, NULL)"), *SLOTS]
    counts_df = category_counts(df, columns, id_column).filter(IS_PRESENT)
    ranked_df = with_row_number(counts_df, sort_keys, "rank")
    column_stats = aggregate_per_column(
        ranked_df,
        columns,
        start="min(rank)",
        size="count(*)",
        mode_code="min_by(rank, struct(-count, rank)) - min(rank)",
        table_bytes=LOOKUP_BYTES,
    )
    codebooks = {}
    for name, stats in column_stats.items():
        slot = get_value_slot(df.schema[name])
        categories_df = ranked_df.filter(f"position = {columns.index(name)}")
        lookup_df = categories_df.selectExpr(
            f"{slot} AS key", f"rank - {stats.pop('start')} AS code"
        )
        codebooks[name] = Codebook(slot, table=lookup_df, **stats)
    return codebooks


def with_codes(
    df: DataFrame, codebooks: Mapping[str, Codebook], output_names: Mapping[str, str]
) -> DataFrame:
    """Add bigint code columns named by ``output_names``. Missing or unseen categories encode to null."""
    encoded_df, inline_exprs = df, {}
    for name, codebook in codebooks.items():
        key = (
            f"try_cast({category_key(df.schema[name])} AS {SLOT_TYPES[codebook.slot]})"
        )
        if codebook.table is None:
            inline_exprs[output_names[name]] = (
                f"nullif(array_position({_codebook_literal(codebook)}, {key}), 0) - 1"
            )
        else:
            lookup_df = codebook.table.select("key", "code").toDF(
                "_probe", output_names[name]
            )
            encoded_df = _join_lookup(
                encoded_df, df, key, Lookup(lookup_df, ["_probe"], codebook.table_bytes)
            )
    return add_columns(encoded_df, inline_exprs)


def with_values(
    df: DataFrame, codebooks: Mapping[str, Codebook], output_names: Mapping[str, str]
) -> DataFrame:
    """Add the decoded category for each code column, in its slot's type. Inverse of :func:`with_codes`."""
    decoded_df, inline_exprs = df, {}
    for name, codebook in codebooks.items():
        code = f"CAST({quoted(name)} AS BIGINT)"
        if codebook.table is None:
            inline_exprs[output_names[name]] = (
                f"get({_codebook_literal(codebook)}, CAST({code} AS INT))"
            )
        else:
            lookup_df = codebook.table.select("code", "key").toDF(
                "_probe", output_names[name]
            )
            decoded_df = _join_lookup(
                decoded_df,
                df,
                code,
                Lookup(lookup_df, ["_probe"], codebook.table_bytes),
            )
    return add_columns(decoded_df, inline_exprs)


def _codebook_literal(codebook: Codebook) -> str:
    return constant(list(codebook.values), f"array<{SLOT_TYPES[codebook.slot]}>")


def _join_lookup(
    df: DataFrame, source_df: DataFrame, key_expr: str, lookup: Lookup
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``key_expr``.

    Skew is detected on ``source_df``, which has the same join keys without the cost of earlier joins.
    """
    keys_df = source_df.selectExpr(f"{key_expr} AS _probe")
    return lookup.join(add_columns(df, {"_probe": key_expr}), keys_of=keys_df).drop(
        "_probe"
    )
