"""Fit preprocessing for all uploaded files at once, storing the state in tables keyed by file and column.

Features use long format, one row each, so a file can have any number of columns, categories and terms.
Each column is encoded by the first matching rule:

- mostly missing: ``is_missing``
- boolean literals: ``flag``
- dates: mode-imputed, then encoded as ``year`` and the sine and cosine of month and day
- numbers: mean-imputed and standardised, as ``number``
- text: normalised and mode-imputed, then encoded as a TF-IDF weight per ``term_<term>`` if it has high
  cardinality, or one-hot encoded as ``enc_<category>`` otherwise
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tabsmith.cluster import materialize
from tabsmith.functions.parsing import BOOLEAN_LITERALS, bool_to_int
from tabsmith.functions.sql import (
    add_columns,
    aggregate,
    case_when,
    exceeds_fraction,
    is_in,
    is_below_fraction,
)
from tabsmith.functions.text import normalized, terms
from tabsmith.functions.values import finite_or_null
from tabsmith.operators.cleaning import MAX_MISSING_RATIO
from tabsmith.operators.conversion import MAX_FAILURE_RATIO, CANDIDATE_CONVERSIONS
from tabsmith.operators.roles import FREE_TEXT_RATIO
from tabsmith.operators.vocabulary import build_relaxation_schedule
from tabsmith.stats.lookup import Lookup
from tabsmith.uploads.profiling import COLUMN_KEYS, value_counts

FEATURE_KEYS = [*COLUMN_KEYS, "feature"]

_TERM_BOUNDS = build_relaxation_schedule(0.05, 0.99)
_FILLED = {"filled": "coalesce(text, fill)"}


@dataclass(frozen=True)
class FilePreparations:
    """Each retained column's type, fill value and scale, plus the ``known`` categories and terms."""

    columns: Lookup
    known: Lookup
    stop_words: Sequence[str]

    def apply(self, df: DataFrame, keys: Sequence[str] = ("line_no",)) -> DataFrame:
        """Transform rows of ``cells`` into ``file_id``, ``keys``, ``position``, ``feature`` and ``value``.

        ``keys`` must uniquely identify rows within a file. Unseen categories and terms are ignored.
        """
        cell_keys = ["file_id", *keys, "position"]
        typed_df = add_columns(
            _typed_cells(df, keys, self.columns, self.stop_words), _FILLED
        )
        cells_df = materialize(
            typed_df.selectExpr(
                *cell_keys,
                f"{_numeric_features_expr()} AS measures",
                f"{_text_features_expr()} AS names",
            )
        )
        numeric_df = cells_df.selectExpr(
            *cell_keys, "explode(measures) AS (feature, value)"
        )

        occurrences_df = self.known.join(
            cells_df.selectExpr(*cell_keys, "explode(names) AS feature"), "inner"
        )
        l2_norm = f"sqrt(sum(raw * raw) OVER (PARTITION BY {', '.join(cell_keys)}))"
        # Repartition by cell so the aggregation and the L2 norm window share one shuffle.
        weights_df = aggregate(
            occurrences_df.repartition(*cell_keys),
            [*cell_keys, "feature"],
            raw="sum(weight)",
        )
        return numeric_df.union(
            weights_df.selectExpr(*cell_keys, "feature", f"raw / {l2_norm}")
        )


def prepare_files(
    df: DataFrame, stop_words: Sequence[str] = ()
) -> tuple[FilePreparations, DataFrame]:
    """Fit on the output of :func:`~tabsmith.uploads.profiling.clean_rows`; return the state and features."""
    column_types = Lookup.of(_infer_column_types(df), COLUMN_KEYS)
    typed_df = _typed_cells(df, ["line_no"], column_types, stop_words)
    # A numeric column forms a single group here because its text is always null.
    counts_df = materialize(
        aggregate(
            typed_df,
            [*COLUMN_KEYS, "text"],
            count="count(*)",
            mean=finite_or_null("avg(number)"),
            squares=f"IF(min(number) < max(number), {finite_or_null('var_pop(number) * count(number)')}, 0)",
        )
    )
    column_stats = Lookup.of(_fit_column_stats(counts_df, column_types), COLUMN_KEYS)
    vocabulary = Lookup.of(
        _build_vocabulary(_impute_cells(counts_df, column_stats)), FEATURE_KEYS
    )
    preparations = FilePreparations(column_stats, vocabulary, list(stop_words))
    return preparations, preparations.apply(df)


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each column's type (``reading``) and ``conversion`` index, omitting all-null columns."""

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, count, 0))"

    parsed_counts = ", ".join(
        count_where(f"{conversion.of('value')} IS NOT NULL")
        for conversion in CANDIDATE_CONVERSIONS
    )
    stats_df = aggregate(
        value_counts(df),
        COLUMN_KEYS,
        cells="sum(count)",
        present=count_where("value IS NOT NULL"),
        booleans=count_where(is_in("value", BOOLEAN_LITERALS)),
        fits=f"array({parsed_counts})",
    )
    valid_flags = f"transform(fits, own -> {is_below_fraction('present - own', MAX_FAILURE_RATIO, 'present')})"
    type_expr = f"""CASE WHEN {exceeds_fraction("cells - present", MAX_MISSING_RATIO, "cells")} THEN 'is_missing'
        WHEN booleans = present THEN 'flag'
        WHEN conversion < 0 THEN 'text'
        WHEN conversion < {sum(conversion.data_type == "date" for conversion in CANDIDATE_CONVERSIONS)} THEN 'date'
        ELSE 'number' END"""
    inferred_df = add_columns(
        stats_df, {"conversion": f"array_position({valid_flags}, TRUE) - 1"}
    )
    return inferred_df.filter("present > 0").selectExpr(
        *COLUMN_KEYS, "conversion", f"{type_expr} AS reading"
    )


def _typed_cells(
    df: DataFrame, keys: Sequence[str], column_types: Lookup, stop_words: Sequence[str]
) -> DataFrame:
    """Parse each cell into ``number`` or ``text``. Dates become ISO strings and are imputed like categories."""

    def build_cast_expr(data_type: str) -> str:
        candidates = (
            pair
            for pair in enumerate(CANDIDATE_CONVERSIONS)
            if pair[1].data_type == data_type
        )
        return f"CASE conversion {' '.join(f'WHEN {i} THEN {conversion.of('cell')}' for i, conversion in candidates)} END"

    numeric_exprs = {
        "is_missing": "IF(cell IS NULL, 1.0D, 0.0D)",
        "flag": bool_to_int("cell"),
        "number": build_cast_expr("double"),
    }
    text_expr = f"""CASE WHEN reading = 'date' THEN CAST({build_cast_expr("date")} AS STRING)
        WHEN NOT {is_in("reading", list(numeric_exprs))} THEN {normalized("cell", stop_words)} END"""
    return add_columns(
        _explode_cells(df, keys, column_types),
        {"number": case_when("reading", numeric_exprs), "text": text_expr},
    )


def _explode_cells(df: DataFrame, keys: Sequence[str], columns: Lookup) -> DataFrame:
    """Return each ``cell`` of ``columns`` with its column's settings, joining per line before exploding."""
    settings_struct = f"struct({', '.join(name for name in columns.table.columns if name != 'file_id')})"
    settings_map = (
        f"map_from_entries(collect_list(struct(position, {settings_struct})))"
    )
    settings_df = aggregate(
        columns.table, ["file_id"], last="max(position)", listed=settings_map
    ).selectExpr(
        "file_id", "transform(sequence(0, last), place -> listed[place]) AS settings"
    )
    lines_df = Lookup(settings_df, ["file_id"], columns.size).join(
        df.select("file_id", *keys, "cells"), "inner"
    )
    explode_expr = "inline(arrays_zip(cells, slice(settings, 1, array_size(cells)))) AS (cell, own)"
    cells_df = lines_df.selectExpr("file_id", *keys, explode_expr).filter(
        "own IS NOT NULL"
    )
    return cells_df.select("file_id", *keys, "cell", "own.*")


def _fit_column_stats(counts_df: DataFrame, column_types: Lookup) -> DataFrame:
    date_expr = "try_cast(IF(text LIKE '____-__-__', text, NULL) AS DATE)"
    stats_df = aggregate(
        counts_df,
        COLUMN_KEYS,
        cells="sum(count)",
        kinds="count(text)",
        fill="min_by(text, struct(-count, text)) FILTER (WHERE text != '')",
        mean="max(mean)",
        deviation="sqrt(max(squares) / sum(count))",
        month_period=f"max(month({date_expr})) - 1",
        day_period=f"max(day({date_expr})) - 1",
    ).join(column_types.table, COLUMN_KEYS)
    return add_columns(
        stats_df, {"is_varied": exceeds_fraction("kinds", FREE_TEXT_RATIO, "cells")}
    )


def _impute_cells(cells_df: DataFrame, column_stats: Lookup) -> DataFrame:
    return add_columns(column_stats.join(cells_df, "inner"), _FILLED)


def _build_vocabulary(counts_df: DataFrame) -> DataFrame:
    """Keep all categories, and each column's terms within the first document frequency bounds any term meets."""
    occurrences_df = counts_df.selectExpr(
        "*", f"explode(array_distinct({_text_features_expr()})) AS feature"
    )
    doc_freq_df = aggregate(
        occurrences_df, [*FEATURE_KEYS, "is_varied", "cells"], holding="sum(count)"
    )
    when_clauses = " ".join(
        f"WHEN NOT ({is_below_fraction('holding', Fraction(str(min_freq)), 'cells')}"
        f" OR {exceeds_fraction('holding', Fraction(str(max_freq)), 'cells')}) THEN {attempt}"
        for attempt, (min_freq, max_freq) in enumerate(_TERM_BOUNDS)
    )
    candidates_df = materialize(
        add_columns(
            doc_freq_df, {"attempt": f"IF(is_varied, CASE {when_clauses} END, 0)"}
        )
    )
    first_attempts = Lookup.of(
        aggregate(candidates_df, COLUMN_KEYS, first_attempt="min(attempt)"), COLUMN_KEYS
    )
    weight_expr = "IF(is_varied, ln((1 + cells) / (1 + holding)) + 1, 1.0D) AS weight"
    return (
        first_attempts.join(candidates_df)
        .filter("attempt = first_attempt")
        .selectExpr(*FEATURE_KEYS, weight_expr)
    )


def _text_features_expr() -> str:
    """Build a SQL expression for the feature names of an imputed text cell, including duplicates."""
    terms_expr = f"transform({terms('filled')}, term -> concat('term_', term))"
    category_expr = "array_compact(array(concat('enc_', filled)))"
    return f"IF(reading = 'text', IF(is_varied, {terms_expr}, {category_expr}), NULL)"


def _numeric_features_expr() -> str:
    """Build a SQL expression that maps feature names to values for a non-text cell."""
    date_expr = "CAST(filled AS DATE)"
    cyclical_entries = ", ".join(
        f"'{part}_{trig_fn}', {trig_fn}(try_divide(2 * pi() * ({part}({date_expr}) - 1), {part}_period))"
        for part in ("month", "day")
        for trig_fn in ("sin", "cos")
    )
    z_score = (
        f"coalesce({finite_or_null('try_divide(number - mean, deviation)')}, 0.0D)"
    )
    return case_when(
        "reading",
        {
            "is_missing": "map('is_missing', number)",
            "flag": "map('flag', number)",
            "number": f"map('number', {z_score})",
            "date": f"map('year', CAST(year({date_expr}) AS DOUBLE), {cyclical_entries})",
        },
    )
