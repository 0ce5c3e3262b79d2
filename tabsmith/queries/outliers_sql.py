"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.outliers`."""

from tabsmith.queries.inputs_sql import (
    DISTINCT_TRAIN,
    READINGS,
    SCORE,
    TRAIN,
    cells,
    expand_template,
    outliers,
    three_std_outliers,
    pivot_wide,
)
from tabsmith.queries.outliers import (
    RARE_CATEGORY_COLUMNS,
    OUTLIER_COLUMNS,
    REPORT_CATEGORY_COLUMNS,
    Z_SCORE_COLUMNS,
)


def _nullify_outliers(source: str, outlier_stats: str) -> str:
    return f"""
    SELECT row_id, if(dropped, name || '_is_missing', name) AS feature,
           CASE WHEN dropped THEN (x IS NULL)::DOUBLE WHEN x <= low OR x >= high THEN NULL ELSE x END AS value
    FROM {source} JOIN {outlier_stats} USING (name)"""


def _rare_category_thresholds(source: str, columns: list[str]) -> str:
    return f"""(
        SELECT name, list(f ORDER BY f) AS frequencies, count(*) AS k,
               frequencies[(k - 1) // 100 + 1] AS at_rank, frequencies[(k - 1) // 100 + 2] AS after_rank,
               if(k < 3, 0, at_rank + (after_rank - at_rank) * ((k - 1) % 100) // 100) AS threshold
        FROM (SELECT name, count(*) AS f FROM {cells(source, columns, "VARCHAR")} WHERE x IS NOT NULL
            GROUP BY name, x)
        GROUP BY name)"""


def _nullify_rare_categories(
    source: str,
    comparison_op: str,
    frequency_expr: str = "count(*) OVER (PARTITION BY @)",
) -> str:
    column_filter = "name = '@' AND (name IN ('broker_id', 'cover_level') OR 10 * k < (SELECT count(*) FROM train_claims))"
    is_rare = f"{frequency_expr} {comparison_op} (SELECT threshold FROM thresholds WHERE {column_filter})"
    return f"""
    WITH thresholds AS {_rare_category_thresholds("train_claims", RARE_CATEGORY_COLUMNS)}
    SELECT row_id, {expand_template(f"if({is_rare}, NULL, @) AS @", RARE_CATEGORY_COLUMNS)} FROM {source} s"""


_IQR = "(quantile_cont(x, 0.75) - quantile_cont(x, 0.25))"
_IQR_FENCES = (
    f"quantile_cont(x, 0.25) - 1.5 * {_IQR}",
    f"quantile_cont(x, 0.75) + 1.5 * {_IQR}",
)

READINGS_WITHOUT_OUTLIERS = _nullify_outliers(READINGS, three_std_outliers(READINGS))
CLAIMS_WITHOUT_OUTLIERS = _nullify_outliers(
    cells(SCORE, OUTLIER_COLUMNS), outliers(cells(TRAIN, OUTLIER_COLUMNS), *_IQR_FENCES)
)
TRAINING_WITHOUT_RARE = _nullify_rare_categories("train_claims", "<")
SCORING_WITHOUT_RARE = _nullify_rare_categories(SCORE, "<=")
SCORING_WITHOUT_STORED_RARE = _nullify_rare_categories(
    SCORE, "<", "(SELECT sum(1) FROM train_claims t WHERE t.@ = s.@)"
)

ROBUST_Z_SCORES = f"""
WITH offsets AS (SELECT row_id, name, x - median(x) OVER (PARTITION BY name) AS gap
    FROM {cells(TRAIN, Z_SCORE_COLUMNS)}),
scores AS (
    SELECT row_id, name || '_z' AS name,
           0.6475 * gap / nullif(median(abs(gap)) OVER (PARTITION BY name), 0) AS x
    FROM offsets)
{pivot_wide("scores", [f"{name}_z" for name in Z_SCORE_COLUMNS])}
"""

COLUMN_QUALITY = f"""
WITH claims AS {DISTINCT_TRAIN},
gaps AS (SELECT name, count(*) - count(x) AS missing FROM {cells("claims", REPORT_CATEGORY_COLUMNS, "VARCHAR")}
    GROUP BY name)
SELECT name AS column_name, 'continuous' AS role, outliers AS outlier_count, missing AS missing_count,
       low AS lower_limit, high AS upper_limit
FROM {three_std_outliers(cells("claims", OUTLIER_COLUMNS))}
UNION ALL
SELECT name, 'categorical', coalesce(list_sum(list_filter(frequencies, lambda f: f < threshold)), 0)::BIGINT,
       missing, CASE WHEN frequencies[1] < threshold THEN threshold END, NULL
FROM gaps LEFT JOIN {_rare_category_thresholds("claims", REPORT_CATEGORY_COLUMNS)} USING (name)
"""
