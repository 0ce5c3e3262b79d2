"""Vocabularies for text columns, filtered by minimum and maximum document frequency."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from tabsmith.cluster import materialize, get_task_slots
from tabsmith.functions.sql import (
    add_columns,
    aggregate,
    column,
    constant,
    literal,
    number,
    quoted,
)
from tabsmith.functions.text import terms
from tabsmith.stats.cells import value_by_position
from tabsmith.stats.lookup import ROW_OVERHEAD_BYTES, Lookup
from tabsmith.stats.ranking import with_row_number

Bounds = tuple[float, float]

# If no term qualifies, the lower bound is relaxed to the minimum in this many steps per upper bound.
_RELAXATION_STEPS = 9
_MIN_DOC_FREQUENCY = 0.001
_UPPER_DOC_FREQUENCIES = (0.99, 0.999)
# Keep partitions small: counting and sorting terms uses many times more memory than the raw text.
_TEXT_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class ColumnTermStats:
    """The selected document-frequency bounds, term count and lookup table size for one column."""

    min_share: float
    max_share: float
    size: int
    table_bytes: int


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of ``column_name``, ``term`` and ``doc_count``, fitted on ``documents`` rows.

    The table can be as large as the input (e.g. a column of unique codes), so it is not collected to
    the driver. ``columns`` only includes columns with at least one term.
    """

    table: DataFrame
    documents: int
    columns: Mapping[str, ColumnTermStats]

    def inverse_frequencies(self, name: str) -> DataFrame:
        """Return each ``term`` in a column with its smoothed ``idf``."""
        idf_expr = f"ln({number(1 + self.documents)} / (1 + doc_count)) + 1 AS idf"
        return self.table.filter(f"column_name = {literal(name)}").selectExpr(
            "term", idf_expr
        )

    def listing(self) -> DataFrame:
        """Return the table with a per-column alphabetical ``term_index`` and document-frequency bounds."""
        offset, offsets, bounds = 0, {}, {}
        for name, stats in sorted(self.columns.items()):
            offsets[name], bounds[name] = offset, [stats.min_share, stats.max_share]
            offset += stats.size
        bounds_expr = f"{constant(bounds, 'map<string,array<double>>')}[column_name]"
        return with_row_number(self.table, ["column_name", "term"], "rank").selectExpr(
            "column_name",
            "term",
            f"rank - {constant(offsets, 'map<string,bigint>')}[column_name] AS term_index",
            "doc_count",
            f"{bounds_expr}[0] AS min_share",
            f"{bounds_expr}[1] AS max_share",
        )

    def weights(self, rows: DataFrame, id_column: str, name: str) -> DataFrame:
        """Return L2-normalized TF-IDF in long format (id, ``term``, ``weight``) for any vocabulary size."""
        table_bytes = self.columns[name].table_bytes if name in self.columns else 0
        [(text_bytes,)] = rows.selectExpr(
            f"coalesce(sum(octet_length({quoted(name)})), 0)"
        ).collect()
        num_partitions = max(
            get_task_slots(rows.sparkSession),
            math.ceil(text_bytes / _TEXT_BYTES_PER_TASK),
        )
        partitioned_df = rows.repartition(num_partitions, column(id_column))
        terms_df = partitioned_df.selectExpr(
            quoted(id_column), f"explode({terms(quoted(name))}) AS term"
        )
        counts_df = terms_df.groupBy(column(id_column), "term").count()
        matched_df = Lookup(self.inverse_frequencies(name), ["term"], table_bytes).join(
            counts_df, "inner"
        )
        # A broadcast join preserves the partitioning, in which case Spark skips this shuffle.
        matched_df = matched_df.repartition(num_partitions, column(id_column))
        tf_idf = col("count") * col("idf")
        l2_norm = sqrt(
            F.sum(tf_idf * tf_idf).over(Window.partitionBy(column(id_column)))
        )
        return matched_df.select(
            column(id_column), "term", (tf_idf / l2_norm).alias("weight")
        )


def build_relaxation_schedule(min_doc_freq: float, max_doc_freq: float) -> list[Bounds]:
    """Return the given document-frequency bounds, then progressively relaxed ones ending at (0, 1)."""
    lower_bounds = (
        np.linspace(
            min_doc_freq - min_doc_freq / 10, _MIN_DOC_FREQUENCY, _RELAXATION_STEPS
        )
        .round(3)
        .tolist()
    )
    return [
        (min_doc_freq, max_doc_freq),
        *((low, high) for high in _UPPER_DOC_FREQUENCIES for low in lower_bounds),
        (0.0, 1.0),
    ]


def fit_vocabulary(
    rows: DataFrame, columns: Sequence[str], schedule: Sequence[Bounds]
) -> Vocabulary:
    """Filter each column's terms by the first document-frequency bounds in ``schedule`` that match any.

    The text is scanned once; all bounds are evaluated against the resulting counts.
    """
    counts_df, num_documents = _count_document_frequencies(rows, columns)
    candidates_df = add_columns(
        counts_df, {"attempt": _first_bounds_met(schedule, num_documents)}
    ).dropna()
    bytes_expr = f"sum(octet_length(term) + {ROW_OVERHEAD_BYTES})"
    sizes_df = aggregate(
        candidates_df, ["position", "attempt"], size="count(*)", table_bytes=bytes_expr
    )

    selected_attempts = [None] * len(columns)
    column_stats = {}
    for position, attempt, *size_stats in sorted(sizes_df.collect()):
        if selected_attempts[position] is None:
            selected_attempts[position] = attempt
            column_stats[columns[position]] = ColumnTermStats(
                *schedule[attempt], *size_stats
            )
    selected_df = candidates_df.filter(
        f"attempt = {value_by_position(selected_attempts, 'int')}"
    )
    name_expr = f"{value_by_position(columns, 'string')} AS column_name"
    return Vocabulary(
        selected_df.selectExpr(name_expr, "term", "doc_count"),
        num_documents,
        column_stats,
    )


def _count_document_frequencies(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the ``doc_count`` per column ``position`` and ``term``, and the total row count."""
    # Append a null sentinel term to each document to get the row count from the same scan.
    term_set_exprs = (
        f"array_append(array_distinct({terms(quoted(name))}), NULL)" for name in columns
    )
    documents_df = rows.selectExpr(
        f"posexplode(array({', '.join(term_set_exprs)})) AS (position, terms)"
    )
    terms_df = documents_df.selectExpr("position", "explode(terms) AS term")
    counts_df = materialize(
        aggregate(terms_df, ["position", "term"], doc_count="count(*)")
    )
    num_documents = max(
        (row.doc_count for row in counts_df.filter("term IS NULL").collect()), default=0
    )
    return counts_df.filter("term IS NOT NULL"), num_documents


def _first_bounds_met(schedule: Sequence[Bounds], num_documents: int) -> str:
    """Return a SQL expression for the index of the first bounds that ``doc_count`` satisfies.

    Bounds are parsed as exact decimals, so that 0.07 of 100 rows is 7 and not slightly more.
    """
    cases = []
    for attempt, bounds in enumerate(schedule):
        min_count, max_count = (
            Fraction(str(bound)) * num_documents for bound in bounds
        )
        cases.append(
            f"WHEN doc_count BETWEEN {math.ceil(min_count)} AND {int(max_count)} THEN {attempt}"
        )
    return f"CASE {' '.join(cases)} END"
