"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.encoding`."""

from tabsmith.queries.encoding import (
    BINARY_ENCODED_COLUMNS,
    MIXED_TYPE_COLUMNS,
    ONE_HOT_ENCODED_COLUMNS,
    ORDINAL_ENCODED_COLUMNS,
)
from tabsmith.queries.inputs_sql import SCORE, cells, expand_template, rank_sql

_CATEGORIES_BY_APPEARANCE = """(
    SELECT coalesce(list(@ ORDER BY first_id), []) AS @_values,
           if(count(*) = 0, 0, length(bin(count(*)))) AS @_width
    FROM (SELECT @, min(row_id) AS first_id FROM train_claims WHERE @ IS NOT NULL GROUP BY @))"""
_DIGITS = """list_transform(
    range(@_width), lambda i: ((coalesce(list_position(@_values, @), 0) >> (@_width - 1 - i)) & 1)::INT
) AS @_enc"""
BINARY_DIGITS = f"SELECT row_id, {expand_template(_DIGITS, BINARY_ENCODED_COLUMNS)} FROM {SCORE}, {expand_template(_CATEGORIES_BY_APPEARANCE, BINARY_ENCODED_COLUMNS)}"

ONE_HOT_LISTS = f"""
SELECT row_id, {expand_template("list_transform(@_values, lambda v: if(v = @, 1, 0)) AS @_enc", ONE_HOT_ENCODED_COLUMNS)}
FROM {SCORE},
    (SELECT {expand_template("coalesce(list_sort(list_distinct(list(@))), []) AS @_values", ONE_HOT_ENCODED_COLUMNS)}
        FROM train_claims)
"""

_RANK = rank_sql("@", "s.@", "train_claims") + "::BIGINT AS @_enc"
ORDINAL_CODES = (
    f"SELECT row_id, {expand_template(_RANK, ORDINAL_ENCODED_COLUMNS)} FROM {SCORE} s"
)

NON_ZERO_FEATURES = f"""
WITH categories AS (
    SELECT name, x, row_number() OVER (PARTITION BY name ORDER BY x) - 1 AS place,
           row_number() OVER (PARTITION BY name ORDER BY min(row_id)) AS appearance,
           count(*) OVER (PARTITION BY name) AS k
    FROM {cells("train_claims", MIXED_TYPE_COLUMNS[2:], "VARCHAR")} WHERE x IS NOT NULL GROUP BY name, x),
known AS (
    SELECT *, 10 * k > (SELECT count(*) FROM train_claims) AS is_binary, length(bin(k)) AS width
    FROM {cells(SCORE, MIXED_TYPE_COLUMNS[2:], "VARCHAR")} JOIN categories USING (name, x))
SELECT row_id, name AS feature, x AS value FROM {cells(SCORE, MIXED_TYPE_COLUMNS[:2], "INT")} WHERE x != 0
UNION ALL
SELECT row_id, name || '_enc_' || place, 1 FROM known WHERE NOT is_binary
UNION ALL
SELECT row_id, name || '_enc_' || i, 1 FROM (SELECT *, unnest(range(width)) AS i FROM known WHERE is_binary)
WHERE (appearance >> (width - 1 - i)) & 1 = 1
"""

_ANGLE = "2 * pi() * (@(reported_at) - 1) / (SELECT nullif(max(@(reported_at)) - 1, 0) FROM train_claims)"
DATE_FEATURES = f"""
SELECT row_id, year(reported_at)::INT AS reported_at_year,
       {expand_template(f"sin({_ANGLE}) AS reported_at_@_sin, cos({_ANGLE}) AS reported_at_@_cos", ["month", "day"])}
FROM {SCORE}
"""
