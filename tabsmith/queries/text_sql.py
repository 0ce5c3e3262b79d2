"""DuckDB reference queries for the jobs in :mod:`tabsmith.queries.text`."""

from tabsmith.queries.inputs import TICKET_TEXT_COLUMNS
from tabsmith.queries.inputs_sql import TICKETS, cells, tokenize_sql

_TEXTS = cells(TICKETS, TICKET_TEXT_COLUMNS, "VARCHAR", keep="row_id, is_test")
_TRAINING_ROW_COUNT = f"(SELECT count(*) AS n FROM {TICKETS} WHERE NOT is_test)"

TERM_BOUNDS = """bounds(low, high) AS (
    VALUES (0.05, 0.99), (0, 1)
    UNION ALL
    FROM unnest([0.045, 0.04, 0.034, 0.029, 0.023, 0.018, 0.012, 0.006, 0.001]) lows,
        unnest([0.99, 0.999]) highs)"""


def normalized(source: str, column: str) -> str:
    """Build a subquery that adds the normalized text of ``column`` to ``source`` as ``normalized``."""
    contractions = ", ".join(
        f"$${suffix}$$" for suffix in ("'m", "'re", "'s", "n't", "'ve", "'d", "'ll")
    )
    lowercased = rf"lower(regexp_replace({column}, '[^\x00-\x7f]', '', 'g'))"
    without_contractions = f"list_reduce([{contractions}], lambda t, part: replace(t, part, ''), {lowercased})"
    return f"""(
    SELECT *, CASE WHEN regexp_full_match({column}, '[0-9,+-]+') THEN replace({column}, ',', '.')
            WHEN NOT contains(plain, ' ') THEN plain
            WHEN {column} IS NOT NULL THEN coalesce(array_to_string(
                list_filter(string_split(plain, ' '), lambda w: w != '' AND NOT list_contains(words, w)),
                ' '), '')
        END AS normalized
    FROM (SELECT *, regexp_replace({without_contractions}, '[[:punct:]]', ' ', 'g') AS plain FROM {source}),
        (SELECT coalesce(list(word), []) AS words FROM stop_words))"""


NORMALIZED_BODIES = f"SELECT row_id, normalized FROM {normalized(TICKETS, 'body')}"

TEXT_LENGTHS = f"""
WITH measured AS (
    SELECT row_id, is_test, name, coalesce(x, 'nan') AS t, length(t) AS chars,
           len(string_split(t, ' ')) AS pieces
    FROM {_TEXTS}),
varied AS (
    SELECT name, count(DISTINCT chars) > 1 AS by_chars, count(DISTINCT pieces) > 1 AS by_pieces
    FROM measured WHERE NOT is_test GROUP BY name HAVING 10 * count(DISTINCT t) > count(*))
SELECT row_id, name || '_chars_no' AS feature, chars::DOUBLE AS value FROM measured JOIN varied USING (name)
WHERE by_chars
UNION ALL
SELECT row_id, name || '_avg_word_len', chars / pieces FROM measured JOIN varied USING (name) WHERE by_pieces
"""

VOCABULARIES = f"""
WITH counts AS (
    SELECT name, term, count(DISTINCT row_id) AS doc_count
    FROM (SELECT row_id, name, unnest({tokenize_sql("x")}) AS term FROM {_TEXTS} WHERE NOT is_test) GROUP BY ALL),
{TERM_BOUNDS},
survivors AS (
    FROM counts, bounds, {_TRAINING_ROW_COUNT} WHERE doc_count BETWEEN low * n AND high * n
    QUALIFY rank() OVER (PARTITION BY name ORDER BY high, low DESC) = 1)
SELECT name AS column_name, term, row_number() OVER (PARTITION BY name ORDER BY term) - 1 AS term_index,
       doc_count,
       low::DOUBLE AS min_share, high::DOUBLE AS max_share
FROM survivors
"""

TERM_WEIGHTS = f"""
WITH counts AS (
    SELECT row_id, is_test, term, count(*) AS tf
    FROM (SELECT row_id, is_test, unnest({tokenize_sql("body")}) AS term FROM {TICKETS}) GROUP BY ALL),
products AS (
    SELECT row_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS product
    FROM counts JOIN (SELECT term, count(*) AS df FROM counts WHERE NOT is_test GROUP BY term) USING (term),
        {_TRAINING_ROW_COUNT}
    WHERE df BETWEEN 0.01 * n AND 0.99 * n)
SELECT row_id, term, product / sqrt(sum(product * product) OVER (PARTITION BY row_id)) AS weight FROM products
"""
