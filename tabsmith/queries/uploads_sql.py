"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.uploads`."""

from tabsmith.queries.inputs_sql import (
    parse_comma_decimal_sql,
    parse_date_sql,
    parse_number_sql,
    tokenize_sql,
)
from tabsmith.queries.text_sql import TERM_BOUNDS, normalized

_FILES = """
lines AS (SELECT DISTINCT * FROM upload_lines WHERE line_text != ''),
marks(choice, mark) AS (VALUES (1, ','), (2, ', '), (3, ';'), (4, '; '), (5, chr(9))),
splits AS (
    SELECT file_id, line_no, choice, mark,
           list_transform(
               regexp_extract_all(line_text || mark, '(?s)((?:"(?:[^"]|"")*")?.*?)' || mark, 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM lines, marks),
layouts AS (
    SELECT file_id, choice, mark, min(line_no) AS header_line, arg_min(fields, line_no) AS names
    FROM splits GROUP BY file_id, choice, mark HAVING len(names) >= 2 AND max(len(fields)) = len(names)
    QUALIFY choice = min(choice) OVER (PARTITION BY file_id))"""

_ROWS = f"""{_FILES},
tokens AS (SELECT list(token) AS missing FROM missing_tokens),
parsed AS (
    SELECT file_id, line_no, mark, names,
           list_transform(list_resize(fields, len(names)), lambda f: if(list_contains(missing, f), NULL, f))
               AS cells
    FROM splits JOIN layouts USING (file_id, choice, mark), tokens
    WHERE line_no > header_line),
records AS (FROM parsed WHERE list_count(cells) > 0),
entries AS (
    SELECT file_id, line_no, generate_subscripts(cells, 1) AS column_no, unnest(names) AS name,
           unnest(cells) AS v
    FROM records)"""

_EVENTS = """
events AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn,
           CASE run_type WHEN 'train' THEN left(file_name, -4) WHEN 'test' THEN left(train_file_name, -4)
                WHEN 'delete' THEN dataset_name END AS dataset
    FROM (SELECT DISTINCT * FROM upload_requests)
    WHERE dataset IS NOT NULL
      AND (run_type = 'delete' OR file_id IS NOT NULL AND file_name IS NOT NULL AND target_column IS NOT NULL))"""

PARSED_ROWS = f"WITH {_ROWS} SELECT file_id, line_no, mark AS delimiter, names AS column_names, cells FROM records"

COLUMN_TYPES = rf"""
WITH {_ROWS},
header AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM layouts)
SELECT file_id, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(v IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(v, ' *[+-]?[0-9]{{1,18}} *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v,
                ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'float'
            ELSE 'text' END AS data_type,
       count(line_no) - count(v) AS missing_count
FROM header LEFT JOIN entries USING (file_id, column_no) GROUP BY ALL
"""

_CLEANED_ROWS = f"""{_ROWS},
kinds AS (
    SELECT file_id, column_no, name, count(*) AS n,
           CASE WHEN count(DISTINCT v) <= 1 THEN 'constant'
                WHEN count(DISTINCT v) = count(*) AND bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'id'
                ELSE 'useful' END AS kind
    FROM entries GROUP BY ALL),
firsts AS (
    SELECT file_id, min(line_no) AS line_no
    FROM (SELECT file_id, line_no, list(if(kind = 'useful', v, '') ORDER BY column_no) AS content
          FROM entries JOIN kinds USING (file_id, column_no) GROUP BY ALL)
    GROUP BY file_id, content)"""

FILE_SUMMARIES = f"""
WITH {_CLEANED_ROWS},
gaps AS (
    SELECT file_id, column_no, count(*) AS kept, count(*) - count(v) AS missing
    FROM entries JOIN firsts USING (file_id, line_no) GROUP BY ALL)
SELECT file_id, max(n) AS row_count, count(*)::INT AS column_count,
       coalesce(list(name ORDER BY column_no) FILTER (kind = 'constant'), []) AS constant_columns,
       coalesce(list(name ORDER BY column_no) FILTER (kind = 'id'), []) AS id_columns,
       max(n - kept) AS duplicate_rows,
       coalesce(list(name ORDER BY column_no) FILTER (kind = 'useful' AND 10 * missing > 3 * kept), [])
           AS sparse_columns
FROM kinds JOIN gaps USING (file_id, column_no) GROUP BY file_id
"""

_COMPACT_DATES = ("%Y%d%m", "%Y%m%d", "%d%Y%m", "%d%m%Y", "%m%Y%d", "%m%d%Y")
_DATES = [
    parse_date_sql("v", "%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"),
    *(parse_date_sql("v", fmt) for fmt in _COMPACT_DATES),
]
_CONVERSIONS = [*_DATES, parse_number_sql("v"), parse_comma_decimal_sql("v")]
_FIRST_VALID_CONVERSION = " ".join(
    f"WHEN 20 * count(tried[{index}]) > 19 * count(v) THEN {index}"
    for index in range(1, len(_CONVERSIONS) + 1)
)

PREPARED_FEATURES = f"""
WITH {_CLEANED_ROWS},
kept AS MATERIALIZED (
    SELECT file_id, line_no, column_no, v, [{", ".join(f"({expr})::VARCHAR" for expr in _CONVERSIONS)}] AS tried
    FROM entries JOIN firsts USING (file_id, line_no) JOIN kinds USING (file_id, column_no)
    WHERE kind = 'useful' AND file_id IN (SELECT file_id FROM upload_requests WHERE run_type = 'train')),
readings AS (
    SELECT file_id, column_no, count(*) AS n, CASE {_FIRST_VALID_CONVERSION} END AS passing,
           CASE WHEN 10 * count(v) < 7 * n THEN 'is_missing'
                WHEN bool_and(v IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'flag'
                WHEN passing IS NULL THEN 'text' WHEN passing <= {len(_DATES)} THEN 'date'
                ELSE 'number' END AS reading
    FROM kept GROUP BY file_id, column_no),
typed AS MATERIALIZED (
    SELECT *, CASE WHEN reading = 'number' THEN tried[passing]::DOUBLE END AS x,
           CASE reading WHEN 'date' THEN tried[passing] WHEN 'text' THEN normalized END AS t
    FROM {normalized("kept", "v")} JOIN readings USING (file_id, column_no)),
modes AS (
    SELECT file_id, column_no, t AS fill FROM typed WHERE t != '' GROUP BY file_id, column_no, t
    QUALIFY row_number() OVER (PARTITION BY file_id, column_no ORDER BY count(*) DESC, t) = 1),
filled AS MATERIALIZED (
    SELECT file_id, line_no, column_no, reading, n, v, coalesce(t, fill) AS label,
           coalesce(x, avg(x) OVER own) AS amount, min(x) OVER own < max(x) OVER own AS varies,
           10 * count(DISTINCT t) OVER own > n AS free
    FROM typed LEFT JOIN modes USING (file_id, column_no) WINDOW own AS (PARTITION BY file_id, column_no)),
dates AS (
    SELECT *, 2 * pi() * (month(d) - 1) / nullif(max(month(d)) OVER own - 1, 0) AS a,
           2 * pi() * (day(d) - 1) / nullif(max(day(d)) OVER own - 1, 0) AS b
    FROM (SELECT *, try_cast(label AS DATE) AS d FROM filled WHERE reading = 'date')
    WINDOW own AS (PARTITION BY file_id, column_no)),
uses AS (
    SELECT file_id, line_no, column_no, n, term, count(*) AS tf,
           count(*) OVER (PARTITION BY file_id, column_no, term) AS df
    FROM (SELECT *, unnest({tokenize_sql("label")}) AS term FROM filled WHERE reading = 'text' AND free)
    GROUP BY file_id, line_no, column_no, n, term),
{TERM_BOUNDS},
products AS (
    SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS product FROM uses, bounds WHERE df BETWEEN low * n AND high * n
    QUALIFY rank() OVER (PARTITION BY file_id, column_no ORDER BY high, low DESC) = 1)
SELECT file_id, line_no, column_no::INT AS column_no, reading AS feature,
       CASE WHEN reading = 'is_missing' THEN (v IS NULL)::DOUBLE
            WHEN reading = 'flag' THEN if(lower(v) = 'true', 1, 0)
            WHEN varies THEN (amount - avg(amount) OVER own) / stddev_pop(amount) OVER own ELSE 0 END AS value
FROM filled WHERE reading NOT IN ('date', 'text') WINDOW own AS (PARTITION BY file_id, column_no)
UNION ALL
SELECT file_id, line_no, column_no::INT, unnest(['year', 'month_sin', 'month_cos', 'day_sin', 'day_cos']),
       unnest([year(d), sin(a), cos(a), sin(b), cos(b)])
FROM dates
UNION ALL
SELECT file_id, line_no, column_no::INT, 'enc_' || label, 1 FROM filled
WHERE reading = 'text' AND NOT free AND label IS NOT NULL
UNION ALL
SELECT file_id, line_no, column_no::INT, 'term_' || term,
       product / sqrt(sum(product * product) OVER (PARTITION BY file_id, line_no, column_no))
FROM products
"""

TASK_TYPES = f"""
WITH {_ROWS},
asked AS (
    SELECT DISTINCT file_id, target_column FROM upload_requests
    WHERE run_type = 'train' AND file_id IS NOT NULL AND target_column IS NOT NULL),
targets AS (
    SELECT file_id, target_column, line_no, list_position(names, target_column) AS place, cells[place] AS v,
           {parse_number_sql("v")} AS x
    FROM asked LEFT JOIN records USING (file_id))
SELECT file_id, target_column,
       CASE WHEN count(line_no) = 0 THEN 'no_data' WHEN count(place) = 0 THEN 'no_target'
            WHEN count(v) < count(*) THEN 'missing_values'
            WHEN count(x) > 0.95 * count(*) AND count(DISTINCT x) >= greatest(5,
                0.002 * count(*)) THEN 'regression'
            ELSE 'classification' END AS task_type,
       count(line_no) AS row_count
FROM targets GROUP BY ALL
"""

REQUEST_VERDICTS = """
WITH judged AS (
    SELECT *, CASE WHEN metric_name IN ('r2', 'nrmse') THEN 'regression'
                   WHEN metric_name IN ('f1_weighted', 'balanced_accuracy', 'precision_weighted',
                       'recall_weighted')
                   THEN 'classification' END AS metric_task,
           CASE WHEN run_type IS NULL OR run_type NOT IN ('train', 'test', 'delete') THEN 'bad_run_type'
                WHEN run_type = 'delete' THEN if(dataset_name IS NULL, 'missing_field', 'ok')
                WHEN file_id IS NULL OR file_name IS NULL OR target_column IS NULL
                     OR run_type = 'test' AND train_file_name IS NULL THEN 'missing_field'
                WHEN file_id NOT IN (SELECT file_id FROM upload_lines) THEN 'no_content'
                WHEN task_type NOT IN ('classification', 'regression') THEN 'bad_task'
                WHEN metric_name != '-' AND (metric_task IS NULL OR metric_task != task_type) THEN 'bad_metric'
                WHEN budget.configurations_no NOT BETWEEN 2 AND 10000 OR budget.iterations < 2
                     OR budget.folds_number NOT BETWEEN 3 AND 10 THEN 'bad_budget'
                ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT * FROM upload_requests))
SELECT request_id, verdict,
       CASE WHEN verdict != 'ok' OR run_type = 'delete' THEN NULL WHEN metric_name != '-' THEN metric_name
            WHEN task_type = 'classification' THEN 'f1_weighted' WHEN task_type = 'regression' THEN 'r2' END
                AS metric
FROM judged
"""

COLUMN_VERDICTS = f"""
WITH {_FILES},
requests AS (SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM upload_requests)),
matched AS (
    SELECT t.request_id, t.file_id, t.target_column AS target, arg_max(m.file_id, m.turn) AS train_file_id
    FROM requests t LEFT JOIN (FROM requests WHERE run_type = 'train' AND file_id IS NOT NULL) m
      ON m.file_name = t.train_file_name AND m.target_column = t.target_column AND m.turn < t.turn
    WHERE t.run_type = 'test' GROUP BY ALL),
headers AS (
    SELECT matched.*, s.names, list_filter(s.names, lambda n: n != target) AS given,
           list_filter(t.names, lambda n: n != target) AS wanted
    FROM matched LEFT JOIN layouts s USING (file_id) LEFT JOIN layouts t ON t.file_id = train_file_id)
SELECT request_id, train_file_id,
       CASE WHEN train_file_id IS NULL THEN 'no_model' WHEN given IS NULL OR wanted IS NULL THEN 'unreadable'
            WHEN NOT list_has_all(given, wanted) THEN 'absent_columns'
            WHEN NOT list_has_all(wanted, given) THEN 'extra_columns'
            WHEN given != wanted THEN 'other_order' ELSE 'match' END AS verdict,
       CASE WHEN verdict NOT IN ('no_model', 'unreadable') THEN list_contains(names, target) END AS has_target
FROM headers
"""

STORED_FILES = f"""
WITH {_EVENTS},
alive AS (
    FROM events e WHERE run_type != 'delete'
    AND NOT EXISTS (FROM events d WHERE d.run_type = 'delete' AND d.dataset = e.dataset AND d.turn > e.turn)),
latest AS (
    SELECT dataset, file_name, arg_max(request_id, turn) AS request_id, arg_max(file_id, turn) AS file_id,
           count(*) AS uploads
    FROM alive GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT line_no) FROM upload_lines l WHERE l.file_id = latest.file_id) AS line_count
FROM latest
"""

NUMBERED_RUNS = f"""
WITH {_EVENTS},
lives AS (SELECT *, count(*) FILTER (run_type = 'delete') OVER (PARTITION BY dataset ORDER BY turn) AS life
    FROM events),
matched AS (
    SELECT *, count(*) FILTER (run_type = 'train') OVER (PARTITION BY dataset, life ORDER BY turn) AS models,
           arg_max(request_id, turn) FILTER (run_type = 'train')
               OVER (PARTITION BY dataset, life, target_column ORDER BY turn) AS model_request_id
    FROM lives)
SELECT request_id, dataset,
       CASE WHEN models = 0 THEN 'no_dataset' WHEN model_request_id IS NULL THEN 'no_target'
           ELSE 'scored' END AS status,
       model_request_id,
       nullif(count(model_request_id) OVER (PARTITION BY dataset, life, target_column ORDER BY turn), 0) - 1
           AS run_no
FROM matched WHERE run_type = 'test'
"""
