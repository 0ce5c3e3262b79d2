"""Parse raw delimited lines into rows of cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tabsmith.functions.fields import DELIMITERS, count_fields, split_fields
from tabsmith.functions.sql import add_columns, aggregate, case_when, is_in, literal
from tabsmith.stats.lookup import Lookup


def detect_file_layouts(lines_df: DataFrame) -> Lookup:
    """Detect each file's ``header_line`` and, if it is readable, its ``delimiter`` and ``column_names``.

    The header is the first non-empty line. The delimiter is the first candidate that splits the header
    and gives no line more fields than the header. One aggregation tests all candidates on all lines.
    """
    candidates = {
        f"widest_{index}": delimiter for index, delimiter in enumerate(DELIMITERS)
    }
    files_df = aggregate(
        lines_df.filter("line_text != ''"),
        ["file_id"],
        header_line="min(line_no)",
        header="min_by(line_text, line_no)",
        **{
            name: f"max({count_fields('line_text', sep)})"
            for name, sep in candidates.items()
        },
    )
    when_clauses = (
        f"WHEN {name} > 1 AND {name} = {count_fields('header', sep)} THEN {literal(sep)}"
        for name, sep in candidates.items()
    )
    layouts_df = add_columns(
        files_df, {"delimiter": f"CASE {' '.join(when_clauses)} END"}
    ).selectExpr(
        "file_id",
        "header_line",
        "delimiter",
        f"{_split_fields('header')} AS column_names",
    )
    return Lookup.of(layouts_df, ["file_id"])


@dataclass(frozen=True)
class Uploads:
    """The raw ``lines`` of complete files, with their ``layouts`` and the tokens to parse as null."""

    lines: DataFrame
    layouts: Lookup
    missing_tokens: Sequence[str]

    @classmethod
    def of(cls, lines_df: DataFrame, missing_tokens: Sequence[str]) -> Uploads:
        return cls(lines_df, detect_file_layouts(lines_df), missing_tokens)

    def rows(self, only: DataFrame | None = None) -> DataFrame:
        """Parse the data lines of readable files, optionally limited to the ``file_id`` values in ``only``.

        Each row has its file's layout and one entry in ``cells`` per column. Absent fields and missing
        tokens become null. Redelivered lines are deduplicated, and all-null rows are dropped.
        """
        layouts = self.layouts
        if only is not None:
            selected_df = layouts.table.join(
                only.select("file_id").distinct(), "file_id", "semi"
            )
            layouts = replace(layouts, table=selected_df)
        lines_df = self.lines.filter("line_text != ''").select(
            "file_id", "line_no", "line_text"
        )
        data_df = layouts.join(lines_df.distinct(), "inner")
        data_df = data_df.filter("delimiter IS NOT NULL AND line_no > header_line")

        cell_expr = f"IF({is_in('field', self.missing_tokens)}, NULL, field)"
        cells_expr = f"zip_with({_split_fields('line_text')}, column_names, (field, name) -> {cell_expr})"
        # Filter inside the generator, since a separate filter would duplicate the parsing expression.
        non_empty_expr = f"filter(array({cells_expr}), cells -> exists(cells, cell -> cell IS NOT NULL))"
        return data_df.selectExpr(
            "file_id",
            "line_no",
            "delimiter",
            "column_names",
            f"explode({non_empty_expr}) AS cells",
        )


def _split_fields(line_col: str) -> str:
    """Build a SQL expression that splits ``line_col`` on the row's ``delimiter``."""
    return case_when(
        "delimiter",
        {delimiter: split_fields(line_col, delimiter) for delimiter in DELIMITERS},
    )
