"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.features`."""

from tabsmith.queries.features import MIN_MAX_SCALED_COLUMNS
from tabsmith.queries.inputs import SENSOR_TARGET, SENSORS
from tabsmith.queries.inputs_sql import (
    READINGS,
    RUNS,
    SCORE,
    TRAIN,
    cells,
    expand_template,
    pivot_wide,
)

_SKEW_CTES = f"""
means AS (SELECT name, avg(x) AS mean, count(DISTINCT x) > 1 AS varies FROM {READINGS} WHERE NOT is_test
    GROUP BY name),
filled AS (SELECT * REPLACE (coalesce(x, mean) AS x) FROM {READINGS} LEFT JOIN means USING (name)),
shapes AS (
    SELECT name, avg((x - mean) ^ 3) / stddev_pop(x) ^ 3 AS skewness, if(min(x) < 1, 1 - min(x), 0) AS shift,
           max(x) + shift AS top,
           CASE WHEN abs(skewness) < 0.5 THEN 'sqrt' WHEN abs(skewness) < 1 THEN 'ln' ELSE 'log10' END
               AS transform_name
    FROM filled WHERE NOT is_test AND varies GROUP BY name),
transformed AS (
    SELECT *, greatest(if(skewness < 0, top + 1 - (x + shift), x + shift), 1) AS v,
           CASE transform_name WHEN 'sqrt' THEN sqrt(v) WHEN 'ln' THEN ln(v) WHEN 'log10' THEN log10(v) END AS t
    FROM filled LEFT JOIN shapes USING (name)),
choices AS (
    SELECT name, skewness, shift, transform_name,
           nullif(corr(x, output_grams) FILTER (varies), 'nan') AS corr_before,
           nullif(corr(t, output_grams), 'nan') AS corr_after,
           coalesce(abs(corr_after) - abs(corr_before) > 1e-9, FALSE) AS kept
    FROM transformed WHERE NOT is_test GROUP BY name, skewness, shift, transform_name)"""

SKEW_CHOICES = f"WITH {_SKEW_CTES} SELECT * RENAME (name AS column_name) FROM choices"

SKEW_TRANSFORMED = f"""
WITH {_SKEW_CTES}
SELECT row_id, if(kept, name || '_wo_skew', name) AS feature, if(kept, t, x) AS value
FROM transformed LEFT JOIN choices USING (name) WHERE is_test
"""

CORRELATIONS = f"""
WITH filled AS (
    SELECT row_id, name, coalesce(x, avg(x) OVER own) AS x, min(x) OVER own < max(x) OVER own AS varies
    FROM {cells(f"{RUNS} WHERE NOT is_test", [*SENSORS, SENSOR_TARGET])} WINDOW own AS (PARTITION BY name))
SELECT a.name AS first_column, b.name AS second_column,
       corr(a.x, b.x) FILTER (a.varies AND b.varies) AS correlation
FROM filled a JOIN filled b ON a.row_id = b.row_id AND a.name < b.name GROUP BY ALL
"""

_PARENT_FEATURES = ["s01", "s02", "s03", "s04", "s05", "s27"]
_NEW_FEATURES = ["new_feat_0", "new_feat_1", "new_feat_2"]
CONSTRUCTED_FEATURES = f"""
WITH filled AS (
    SELECT row_id, is_test,
           {expand_template("coalesce(@, avg(@) FILTER (NOT is_test) OVER (), 0) AS @", _PARENT_FEATURES)}
    FROM {RUNS}),
combined AS (
    SELECT row_id, is_test, s01 * s02 AS new_feat_0, s05 - s04 AS new_feat_1,
           s03 / if(s27 = 0, pow(2, -52), s27) AS new_feat_2
    FROM filled),
entries AS {cells("combined", _NEW_FEATURES, keep="row_id, is_test")},
scales AS (SELECT name, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS width FROM entries
    WHERE NOT is_test GROUP BY name)
{pivot_wide("(SELECT row_id, name, (x - mean) / width AS x FROM entries LEFT JOIN scales USING (name) WHERE is_test)", _NEW_FEATURES)}
"""


def _scale_values(
    source: str, train_source: str, center_expr: str, scale_expr: str
) -> str:
    return f"""(
        SELECT row_id, name, (x - centre) / if(width = 0, 1, width) AS x
        FROM {source}
        LEFT JOIN (SELECT name, {center_expr} AS centre, {scale_expr} AS width FROM {train_source} GROUP BY name)
        USING (name))"""


_TRAINING_READINGS = f"{READINGS} WHERE NOT is_test"
MAX_ABS_SCALED = pivot_wide(
    _scale_values(READINGS, _TRAINING_READINGS, "0", "max(abs(x))"), SENSORS
)
STANDARD_SCALED = pivot_wide(
    _scale_values(READINGS, _TRAINING_READINGS, "avg(x)", "stddev_pop(x)"), SENSORS
)
ROBUST_SCALED = pivot_wide(
    _scale_values(
        READINGS,
        _TRAINING_READINGS,
        "median(x)",
        "quantile_cont(x, 0.75) - quantile_cont(x, 0.25)",
    ),
    SENSORS,
)
_MIN_MAX_SCALED_CELLS = _scale_values(
    cells(SCORE, MIN_MAX_SCALED_COLUMNS),
    cells(TRAIN, MIN_MAX_SCALED_COLUMNS),
    "min(x)",
    "max(x) - min(x)",
)
MIN_MAX_SCALED_CLAIMS = f"""
FROM ({pivot_wide(_MIN_MAX_SCALED_CELLS, MIN_MAX_SCALED_COLUMNS)})
JOIN (SELECT row_id, if(police_report, 1, 0) AS police_report FROM {SCORE}) USING (row_id)
"""
