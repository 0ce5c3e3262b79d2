"""DuckDB reference queries for the manually defined recipes in :mod:`tabsmith.queries.recipes`."""

from tabsmith.queries.inputs_sql import (
    DISTINCT_TRAIN,
    SCORE,
    cells,
    parse_date_sql,
    mode_sql,
    parse_number_sql,
    rank_sql,
    tokenize_sql,
    three_std_outliers,
    pivot_wide,
)
from tabsmith.queries.recipes import FIXED_FEATURES, FIXED_MEASURES

_PREPARATION_CTES = f"""
typed AS (
    SELECT * REPLACE ({parse_number_sql("premium")} AS premium,
        {parse_date_sql("policy_start::VARCHAR", "%Y%m%d")} AS policy_start)
    FROM (SELECT TRUE AS trains, * FROM {DISTINCT_TRAIN} UNION ALL BY NAME SELECT FALSE AS trains, *
        FROM {SCORE})),
training AS (FROM typed WHERE trains),
blanked AS (
    SELECT trains, row_id, name, CASE WHEN x <= low OR x >= high THEN NULL ELSE x END AS x
    FROM {cells("typed", FIXED_MEASURES, keep="trains, row_id")}
    JOIN {three_std_outliers(cells("training", FIXED_MEASURES))} USING (name)),
derived AS (
    SELECT trains, row_id, (tow_cost IS NULL)::INT AS tow_cost_is_missing,
           if(police_report, 1, 0) AS police_report,
           {rank_sql("cover_level", "t.cover_level", "training")} AS cover_level_enc,
           year(coalesce(policy_start, {mode_sql("policy_start", "training")})) AS policy_start_year
    FROM typed t),
features AS (
    SELECT trains, row_id, name, coalesce(x, avg(x) FILTER (trains) OVER (PARTITION BY name)) AS x FROM blanked
    UNION ALL {cells("derived", FIXED_FEATURES[3:], keep="trains, row_id")}),
scaled AS (
    SELECT trains, row_id, name, (x - mean) / if(deviation < 1e-9, 1, deviation) AS x
    FROM features
    JOIN (SELECT name, avg(x) AS mean, stddev_pop(x) AS deviation FROM features WHERE trains GROUP BY name)
    USING (name))"""

PREPARED_TRAINING = f"""
WITH {_PREPARATION_CTES}
FROM ({pivot_wide("scaled WHERE trains", FIXED_FEATURES)})
JOIN (SELECT row_id, (dense_rank() OVER (ORDER BY outcome) - 1)::INT AS outcome_enc_target
    FROM training) USING (row_id)
"""

PREPARED_SCORING = (
    f"WITH {_PREPARATION_CTES} {pivot_wide('scaled WHERE NOT trains', FIXED_FEATURES)}"
)

_WIDE_CATEGORIES = ["broker_id", "vehicle_model", "district"]
_CATEGORY_POSITIONS = " UNION ALL ".join(
    f"""SELECT {block} AS block, {name}::VARCHAR AS meaning, row_number() OVER (ORDER BY {name}) AS place,
        1::DOUBLE AS idf FROM train_claims WHERE {name} IS NOT NULL GROUP BY {name}"""
    for block, name in enumerate(_WIDE_CATEGORIES)
)
_CATEGORY_OCCURRENCES = " UNION ALL ".join(f"""SELECT source, row_id, {block} AS block,
        coalesce({name}, {mode_sql(name, "train_claims", f"{name}::VARCHAR != ''")})::VARCHAR AS meaning
    FROM claims""" for block, name in enumerate(_WIDE_CATEGORIES))

WIDE_FEATURES = f"""
WITH claims AS (
    SELECT 'train' AS source, * FROM train_claims UNION ALL BY NAME SELECT 'score' AS source, * FROM {SCORE}),
uses AS ({_CATEGORY_OCCURRENCES} UNION ALL SELECT source, row_id, 3, unnest({tokenize_sql("remarks")}) FROM claims),
frequencies AS (
    SELECT meaning, count(DISTINCT row_id) AS df, (SELECT count(*) FROM train_claims) AS n
    FROM uses WHERE block = 3 AND source = 'train' GROUP BY meaning),
layout AS (
    SELECT *, row_number() OVER (ORDER BY block, place, meaning) - 1 AS spot
    FROM ({_CATEGORY_POSITIONS} UNION ALL
          SELECT 3, meaning, 0, ln((1 + n) / (1 + df)) + 1 FROM frequencies
          WHERE 1000 * df BETWEEN n AND 999 * n)),
weighted AS (
    SELECT source, row_id, spot,
           sum(idf) / sqrt(sum(sum(idf) * sum(idf)) OVER (PARTITION BY source, row_id, block)) AS weight
    FROM uses JOIN layout USING (block, meaning) GROUP BY source, row_id, block, spot)
SELECT source, row_id, (SELECT count(*) FROM layout) AS width,
       coalesce(list(spot ORDER BY spot) FILTER (spot IS NOT NULL), []) AS positions,
       coalesce(list(weight ORDER BY spot) FILTER (spot IS NOT NULL), []) AS weights
FROM claims LEFT JOIN weighted USING (source, row_id) GROUP BY source, row_id
"""
