"""Seeded train/test splits and cross-validation folds.

Rows are assigned by a hash of their id and the seed (``_lot``), so the result does not depend on input
order or partitioning. Stratification is exact and never moves a whole class into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, pmod, xxhash64

from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import (
    add_columns,
    aggregate,
    column,
    number,
    quoted,
    select_columns,
)
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.ranking import with_row_number

SEED = 42
FOLD = "_fold"
# Small tables get more folds, so that each model still trains on most of the rows.
SMALL_TABLE_ROWS = 1000
SMALL_TABLE_FOLDS = 10
LARGE_TABLE_FOLDS = 5
# An empirical quantile of n uniform hashes deviates by more than _BAND_STDDEVS / sqrt(n) with
# probability at most 2 exp(-50), by the Dvoretzky-Kiefer-Wolfowitz inequality.
_BAND_STDDEVS = 5


def default_fold_count(row_count: int) -> int:
    return SMALL_TABLE_FOLDS if row_count <= SMALL_TABLE_ROWS else LARGE_TABLE_FOLDS


def with_folds(
    df: DataFrame,
    id_column: str,
    num_folds: int,
    stratify: str | None = None,
    seed: int = SEED,
    fold_column: str = FOLD,
) -> DataFrame:
    """Assign folds whose sizes differ by at most one, overall and within each class of ``stratify``.

    Only the stratum and hash of the distinct ids are sorted, to split each stratum into hash ranges
    with equal row counts. The full rows are neither sorted nor shuffled. A stratum's larger ranges
    come first, starting at the fold where the previous stratum's larger ranges ended.
    """
    keyed_df = _with_sampling_keys(df, id_column, stratify, seed)
    sort_keys = ["_stratum", "_lot"]
    ranked_df = with_row_number(keyed_df.select(sort_keys), sort_keys, "turn")
    strata_df = aggregate(ranked_df, ["_stratum"], start="min(turn)", size="count(*)")
    start_expr = (
        f"start + part * (size DIV {num_folds}) + least(part, size % {num_folds})"
    )
    starts_df = add_columns(
        strata_df,
        {"starts": f"transform(sequence(0, {num_folds - 1}), part -> {start_expr})"},
    )
    boundaries_df = (
        Lookup.of(starts_df, ["_stratum"])
        .join(ranked_df)
        .filter("array_contains(starts, turn)")
    )
    cutoffs_df = aggregate(
        boundaries_df, ["_stratum"], _start="min(turn)", _cuts="collect_list(_lot)"
    )
    fold_expr = f"CAST((_start + size(filter(_cuts, cut -> cut <= _lot)) - 1) % {num_folds} AS INT)"
    assigned_df = (
        Lookup.of(cutoffs_df, ["_stratum"])
        .join(keyed_df)
        .withColumn(fold_column, expr(fold_expr))
    )
    return select_columns(assigned_df, list(dict.fromkeys([*df.columns, fold_column])))


def with_hashed_folds(
    df: DataFrame,
    id_column: str,
    num_folds: int,
    seed: int = SEED,
    fold_column: str = FOLD,
) -> DataFrame:
    """Assign folds without a shuffle. Sizes are only approximately equal, which suffices for large tables."""
    return df.withColumn(
        fold_column, pmod(_lot(id_column, seed), lit(num_folds)).cast("int")
    )


def with_test_flag(
    df: DataFrame,
    id_column: str,
    fraction: float,
    stratify: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``fraction`` of every class, rounded to the nearest row.

    The rows with the lowest hashes form the test set. Finding the cutoff hash takes two scans of only
    the id and class columns, so the full rows are neither sorted nor shuffled.
    """
    if not 0 <= fraction < 1:
        raise InvalidRequestError(
            f"the test fraction must be at least 0 and below 1, not {fraction}"
        )
    if not fraction:
        return df.withColumn("is_test", lit(False))
    keyed_df = _with_sampling_keys(df, id_column, stratify, seed)
    joined_df = _find_stratum_cutoffs(
        keyed_df.select("_stratum", "_lot"), fraction
    ).join(keyed_df)
    return joined_df.selectExpr(
        *map(quoted, df.columns), "coalesce(_lot <= _last, FALSE) AS is_test"
    )


def _lot(id_column: str, seed: int) -> Column:
    return xxhash64(column(id_column), lit(seed))


def _with_sampling_keys(
    df: DataFrame, id_column: str, stratify: str | None, seed: int
) -> DataFrame:
    # Wrap the class in an array to make the join key null-safe.
    stratum = array(column(stratify) if stratify else lit(0))
    return df.withColumns({"_stratum": stratum, "_lot": _lot(id_column, seed)})


def _find_stratum_cutoffs(keys_df: DataFrame, fraction: float) -> Lookup:
    """Return each stratum's cutoff (``_last``): the largest of the lowest ``fraction`` of its hashes.

    Hashes are uniform, so the cutoff lies in a narrow band around ``fraction`` of their range. Only
    that band is sorted, about 10 sqrt(n) of n hashes; those below it are just counted.
    """
    stratum_sizes = Lookup.of(
        aggregate(keys_df, ["_stratum"], size="count(*)"), ["_stratum"]
    )
    deviation_expr = f"(_lot / pow(2, 64) + 0.5D - {number(fraction)}) * sqrt(size)"
    candidates_df = stratum_sizes.join(keys_df, "inner").filter(
        f"{deviation_expr} <= {_BAND_STDDEVS}"
    )
    candidates_df = add_columns(
        candidates_df, {"step": f"IF({deviation_expr} < -{_BAND_STDDEVS}, NULL, _lot)"}
    )
    counts_df = aggregate(
        candidates_df,
        ["_stratum", "size", "step"],
        lots="count(*)",
        highest="max(_lot)",
    )
    ranked_df = add_columns(
        counts_df, {"rank": "sum(lots) OVER (PARTITION BY _stratum ORDER BY highest)"}
    )
    selected_df = ranked_df.filter(f"rank <= round(size * {number(fraction)})")
    return Lookup.of(
        aggregate(selected_df, ["_stratum"], _last="max(highest)"), ["_stratum"]
    )
