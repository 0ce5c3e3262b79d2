"""What the jobs in :mod:`tabsmith.queries.cleaning` return, in DuckDB's SQL."""

from tabsmith.queries.inputs import SENSORS
from tabsmith.queries.inputs_sql import (
    CLAIM_COLUMNS,
    READINGS,
    RUNS,
    SCORE,
    TRAIN,
    cells,
    parse_comma_decimal_sql,
    parse_date_sql,
    expand_template,
    mode_sql,
    parse_number_sql,
    union,
)

_COLUMN_POSITION = f"list_position({CLAIM_COLUMNS}, name)"
_DELIMITED_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y")
_COMPACT_DATE_FORMATS = {
    "yyyyddMM": "%Y%d%m",
    "yyyyMMdd": "%Y%m%d",
    "ddyyyyMM": "%d%Y%m",
    "ddMMyyyy": "%d%m%Y",
    "MMyyyydd": "%m%Y%d",
    "MMddyyyy": "%m%d%Y",
}
_CONVERTIBLE_COLUMNS = [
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
    "premium",
    "deductible",
    "form_version",
    "legacy_code",
    "remarks",
]
_LINEITEM_COLUMNS = [
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_linestatus",
    "l_shipdate",
]


def _profile_columns(source: str, names: list[str]) -> str:
    measures = "count(*) AS n, count(DISTINCT @) AS distinct_count, count(*) - count(@) AS missing_count"
    return union(
        f"SELECT '@' AS name, typeof(min(@)) AS kind, {measures} FROM {source}", names
    )


COLUMN_DROP_DECISIONS = f"""
WITH claims AS {TRAIN}
SELECT name AS column_name, {_COLUMN_POSITION} AS column_no, distinct_count, missing_count,
       CASE WHEN name IN ('outcome', 'disputed', 'final_cost') THEN 'target'
           WHEN distinct_count <= 1 THEN 'constant'
            WHEN kind IN ('INTEGER', 'BIGINT') AND distinct_count = n THEN 'identifier'
            WHEN 10 * missing_count > 3 * n THEN 'sparse' ELSE 'keep' END AS verdict
FROM {_profile_columns("claims", CLAIM_COLUMNS)}
"""

DUPLICATE_GROUPS = f"""
WITH claims AS {TRAIN},
variety AS (SELECT {expand_template("count(DISTINCT @) > 1 AS @", CLAIM_COLUMNS[1:])} FROM claims)
SELECT min(row_id) AS row_id, count(*) AS copies
FROM claims c, variety v GROUP BY {expand_template("CASE WHEN v.@ THEN c.@ END", CLAIM_COLUMNS[1:])}
"""

MISSING_INDICATORS = f"""
WITH claims AS {TRAIN}
SELECT row_id, name || '_is_missing' AS feature, {_COLUMN_POSITION} AS column_no, (x IS NULL)::INT AS value
FROM {cells(SCORE, CLAIM_COLUMNS, "VARCHAR")} JOIN {_profile_columns("claims", CLAIM_COLUMNS)} USING (name)
WHERE 10 * missing_count > 3 * n
"""

CONSTANT_FEATURES = f"""
WITH training AS (FROM sensor_runs WHERE NOT is_test),
dates AS (SELECT coalesce(started_at, {mode_sql("started_at", "training")}) AS moment FROM training),
features AS (
    SELECT name, coalesce(x, median(x) OVER (PARTITION BY name)) AS x FROM {READINGS} WHERE NOT is_test
    UNION ALL {union("SELECT 'started_at_@', @(moment) FROM dates", ["year", "month", "day"])})
SELECT name AS feature, count(DISTINCT x) AS distinct_count, distinct_count = 1 AS dropped FROM features
GROUP BY name
"""

KNOWN_CLASSES = f"""
SELECT row_id, batch_no, outcome, code::INT AS outcome_enc_target
FROM {SCORE} JOIN (SELECT DISTINCT outcome, dense_rank() OVER (ORDER BY outcome) - 1 AS code
    FROM train_claims) USING (outcome)
"""

_CANDIDATE_CONVERSIONS = [
    ("date", "NULL", parse_date_sql("x", *_DELIMITED_DATE_FORMATS)),
    *(
        ("compact_date", f"'{layout}'", parse_date_sql("x", pattern))
        for layout, pattern in _COMPACT_DATE_FORMATS.items()
    ),
    ("number", "NULL", parse_number_sql("x")),
    ("comma_number", "NULL", parse_comma_decimal_sql("x")),
]
_CONVERSION_ATTEMPTS = " UNION ALL ".join(
    f"SELECT name, {turn} AS turn, '{reading}' AS reading, {layout} AS layout, count(x) - count({value}) AS failed"
    " FROM texts GROUP BY name"
    for turn, (reading, layout, value) in enumerate(_CANDIDATE_CONVERSIONS)
)
CONVERSIONS = f"""
WITH texts AS {cells("train_claims", _CONVERTIBLE_COLUMNS, "VARCHAR")},
trials AS ({_CONVERSION_ATTEMPTS})
SELECT p.name AS column_name,
       coalesce(reading,
           CASE kind WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text' ELSE 'integer' END) AS conversion,
       layout AS date_format, n - missing_count AS present_count, coalesce(failed, 0) AS failed_count
FROM {_profile_columns("train_claims", _CONVERTIBLE_COLUMNS)} p LEFT JOIN trials t
  ON t.name = p.name AND 20 * failed < n - missing_count AND (kind = 'VARCHAR' OR reading = 'compact_date')
QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY turn) = 1
"""

CONVERTED_CLAIMS = f"""
SELECT row_id, if(police_report, 1, 0) AS police_report,
       {parse_date_sql("policy_start::VARCHAR", "%Y%m%d")} AS policy_start,
       {parse_date_sql("renewal_day", "%d%m%Y")} AS renewal_day,
       {parse_date_sql("incident_date", *_DELIMITED_DATE_FORMATS)} AS incident_date, {parse_number_sql("premium")} AS premium,
       {parse_comma_decimal_sql("deductible")} AS deductible
FROM {SCORE}
"""

COLUMN_ROLES = f"""
WITH claims AS {TRAIN}, runs AS {RUNS}
SELECT table_name, name AS column_name, distinct_count, distinct_count / greatest(n, 1) AS unique_ratio,
       if(kind IN ('INTEGER', 'BIGINT', 'DOUBLE') AND distinct_count >= greatest(5, 0.002 * n),
          'continuous', 'categorical') AS role
FROM (SELECT 'train_claims' AS table_name, * FROM {_profile_columns("claims", CLAIM_COLUMNS)}
      UNION ALL SELECT 'sensor_runs', *
      FROM {_profile_columns("runs", ["row_id", "is_test", "started_at", *SENSORS, "output_grams"])}
      UNION ALL SELECT 'lineitem', * FROM {_profile_columns("lineitem", _LINEITEM_COLUMNS)})
"""
