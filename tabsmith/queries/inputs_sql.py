"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tabsmith.queries.inputs import CLAIM_AMOUNTS, SENSORS

CLAIM_COLUMNS = [
    "row_id",
    "broker_id",
    "district",
    "channel",
    "vehicle_model",
    "garage",
    "currency",
    "cover_level",
    "prior_claims",
    "police_report",
    "policy_start",
    "renewal_day",
    "incident_date",
    "reported_at",
    "claim_amount",
    "vehicle_value",
    "odometer_km",
    "trust_score",
    "balance",
    "repair_hours",
    "tow_cost",
    "premium",
    "deductible",
    "form_version",
    "legacy_code",
    "remarks",
    "outcome",
    "disputed",
    "final_cost",
]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return "(" + expand_template(f"({template})", names, " UNION ALL ") + ")"


def cells(
    source: str, columns: Sequence[str], data_type: str = "DOUBLE", keep: str = "row_id"
) -> str:
    """Build SQL that unpivots ``columns`` to long format, with the column ``name`` and its value ``x``."""
    labels = expand_template("'@'", columns)
    values = expand_template(f"@::{data_type}", columns)
    return f"(SELECT {keep}, unnest([{labels}]) AS name, unnest([{values}]) AS x FROM {source})"


def pivot_wide(source: str, columns: Sequence[str]) -> str:
    """Build SQL that pivots the output of :func:`cells` back to wide format."""
    return f"""SELECT row_id, {expand_template("max(x) FILTER (name = '@') AS @", columns)} FROM {source} GROUP BY row_id"""


def parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def parse_comma_decimal_sql(expr: str) -> str:
    return parse_number_sql(
        f"CASE WHEN regexp_full_match({expr}, '[0-9,+-]+') THEN replace({expr}, ',', '.') ELSE {expr} END"
    )


def parse_date_sql(expr: str, *formats: str) -> str:
    """Build SQL that parses a date, accepting it only if it round-trips to the original string."""
    parsed = f"try_strptime({expr}, '@')"
    template = f"CASE WHEN strftime({parsed}, '@') = {expr} AND year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed}::DATE END"
    return f"coalesce({expand_template(template, formats)})"


def outliers(source: str, lower_fence: str, upper_fence: str) -> str:
    """Build SQL that summarizes outliers per column of the long-format ``source``.

    The summary includes row, null and outlier counts, and the outlier closest to each fence.
    """
    return f"""(
        WITH fences AS (SELECT name, {lower_fence} AS low, {upper_fence} AS high FROM {source} GROUP BY name),
        found AS (
            SELECT name, count(*) AS n, count(*) - count(x) AS missing,
                   count(*) FILTER (x < low OR x > high) AS outside,
                   max(x) FILTER (x < low) AS below, min(x) FILTER (x > high) AS above,
                   10 * count(DISTINCT x) FILTER (x < low OR x > high) < 3 * count(DISTINCT x) AS few
            FROM {source} JOIN fences USING (name) GROUP BY name)
        SELECT name, n, missing, if(few, outside, 0) AS outliers, if(few, below, NULL) AS low,
               if(few, above, NULL) AS high, 10 * (missing + outliers) > 3 * n AS dropped
        FROM found)"""


def three_std_outliers(source: str) -> str:
    return outliers(source, "avg(x) - 3 * stddev_pop(x)", "avg(x) + 3 * stddev_pop(x)")


def mode_sql(column: str, source: str, condition: str = "TRUE") -> str:
    return f"""(
        SELECT {column} FROM {source} WHERE {column} IS NOT NULL AND {condition}
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def rank_sql(column: str, value: str, source: str) -> str:
    """Build SQL for the zero-based dense rank of ``value`` in ``column``, using the mode for unseen values."""
    value_or_mode = f"if({value} IN (SELECT {column} FROM {source}), {value}, {mode_sql(column, source)})"
    return f"(list_position((SELECT list_sort(list_distinct(list({column}))) FROM {source}), {value_or_mode}) - 1)"


def tokenize_sql(expr: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({expr}, '')), '[\pL\pN_]{{2,}}')"


_FINITE = "CASE WHEN isfinite(@) THEN @ END AS @"
_CLAIM_DOUBLES = expand_template(_FINITE, [*CLAIM_AMOUNTS, "repair_hours", "tow_cost"])

TRAIN = f"(SELECT * REPLACE ({_CLAIM_DOUBLES}) FROM train_claims)"
DISTINCT_TRAIN = (
    f"(SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {TRAIN} GROUP BY ALL)"
)
SCORE = f"(SELECT DISTINCT * REPLACE ({_CLAIM_DOUBLES}) FROM score_claims)"
RUNS = f"(SELECT * REPLACE ({expand_template(_FINITE, SENSORS)}) FROM sensor_runs)"
READINGS = cells(RUNS, SENSORS, keep="row_id, is_test, output_grams")
TICKETS = "(SELECT DISTINCT * FROM help_tickets)"
