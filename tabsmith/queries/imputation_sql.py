"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.imputation`.

The KNN queries compare every incomplete row with every donor row, so they only suit small tables.
"""

from tabsmith.queries.imputation import MODE_IMPUTED_COLUMNS, KNN_IMPUTED_COLUMNS
from tabsmith.queries.inputs import SENSORS
from tabsmith.queries.inputs_sql import (
    READINGS,
    SCORE,
    TRAIN,
    expand_template,
    mode_sql,
    union,
    pivot_wide,
)


def _impute_with(aggregate: str) -> str:
    fill_expr = f"{aggregate}(x) FILTER (NOT is_test) OVER (PARTITION BY name)"
    return pivot_wide(
        f"(SELECT row_id, name, coalesce(x, {fill_expr}) AS x FROM {READINGS})", SENSORS
    )


def _distance(columns: list[str]) -> str:
    squared_distance = expand_template(
        "coalesce((r.@ - d.@) * (r.@ - d.@), 0)", columns, " + "
    )
    return f"({squared_distance}) / nullif({expand_template('(r.@ - d.@ IS NOT NULL)::INT', columns, ' + ')}, 0)"


_ALL_CLAIMS = f"(SELECT 'train' AS source, * FROM {TRAIN} UNION ALL SELECT 'score', * EXCLUDE (batch_no) FROM {SCORE})"

MEAN_IMPUTED = _impute_with("avg")
MEDIAN_IMPUTED = _impute_with("median")

_MODE = mode_sql("@", "train_claims", "@::VARCHAR != ''")
MODE_IMPUTED_CLAIMS = f"SELECT row_id, {expand_template(f'coalesce(@, {_MODE}) AS @', MODE_IMPUTED_COLUMNS)} FROM {SCORE}"

_KNN_MEAN = f"""
    SELECT r.source, r.row_id, '@' AS column_name,
           coalesce(list_avg(min_by(d.@, ({_distance(KNN_IMPUTED_COLUMNS)}, d.row_id), 5)),
                    (SELECT avg(@) FROM donors)) AS filled
    FROM (FROM claims WHERE @ IS NULL) r
    LEFT JOIN (FROM donors WHERE @ IS NOT NULL) d ON {_distance(KNN_IMPUTED_COLUMNS)} IS NOT NULL
    GROUP BY r.source, r.row_id"""
KNN_IMPUTED_AMOUNTS = f"WITH claims AS {_ALL_CLAIMS}, donors AS {TRAIN} FROM {union(_KNN_MEAN, KNN_IMPUTED_COLUMNS)}"

_CATEGORY_CODE = "list_position((SELECT list_sort(list_distinct(list(@))) FROM train_claims), @)::DOUBLE AS @_code"
_MEAN_IMPUTE_EXPR = f"coalesce(@, (SELECT avg(@) FROM {TRAIN}), 0) AS @"
_NEIGHBOUR_ORDER = f"({_distance(['channel_code', 'district_code', 'claim_amount', 'odometer_km'])}, d.row_id)"
_NEAREST_DONOR = f"""
    SELECT r.source, r.row_id, '@' AS column_name, min_by(d.row_id, {_NEIGHBOUR_ORDER}) AS donor_row_id,
           min_by(d.@, {_NEIGHBOUR_ORDER}) AS filled
    FROM (FROM coded WHERE @ IS NULL) r
    LEFT JOIN (FROM coded WHERE source = 'train' AND @ IS NOT NULL) d ON TRUE
    GROUP BY r.source, r.row_id"""
KNN_IMPUTED_CATEGORIES = f"""
WITH coded AS (
    SELECT source, row_id, channel, district, {expand_template(_CATEGORY_CODE, ["channel", "district"])},
           {expand_template(_MEAN_IMPUTE_EXPR, ["claim_amount", "odometer_km"])}
    FROM {_ALL_CLAIMS})
FROM {union(_NEAREST_DONOR, ["channel", "district"])}
"""
