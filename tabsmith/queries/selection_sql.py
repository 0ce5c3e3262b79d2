"""DuckDB reference query for the exact mutual information job in :mod:`tabsmith.queries.selection`."""

from tabsmith.queries.inputs_sql import cells
from tabsmith.queries.selection import CATEGORIES

CATEGORY_INFORMATION = f"""
WITH shares AS (
    SELECT name, count(*) / sum(count(*)) OVER (PARTITION BY name) AS joint,
           sum(count(*)) OVER (PARTITION BY name, x) / sum(count(*)) OVER (PARTITION BY name) AS of_value,
           sum(count(*)) OVER (PARTITION BY name, outcome) / sum(count(*)) OVER (PARTITION BY name) AS of_class
    FROM {cells("train_claims", CATEGORIES, "VARCHAR", keep="outcome")} GROUP BY name, x, outcome),
sums AS (SELECT name, sum(joint * ln(joint / (of_value * of_class))) AS nats FROM shares GROUP BY name),
ranked AS (
    SELECT name AS feature, if(nats < 1e-12, 0, nats) AS mutual_info,
           mutual_info / nullif(max(mutual_info) OVER (), 0) AS relative
    FROM sums)
SELECT *, coalesce(relative > 0.01, TRUE) AS kept FROM ranked
"""
