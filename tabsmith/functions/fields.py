"""SQL expressions that split a delimited line into fields, respecting CSV double-quoting.

``from_csv`` requires a single schema and delimiter for the whole table; these expressions allow both
to vary by row.
"""

from __future__ import annotations

from tabsmith.functions.sql import literal

# The supported delimiters, in the order in which they are tried.
DELIMITERS = (",", ", ", ";", "; ", "\t")

# Matches the rest of a quoted field after its opening quote. A quote is special only at the start of a field.
_UP_TO_CLOSING_QUOTE = r'(?:[^"]++|"")*+"'


def count_fields(line: str, delimiter: str) -> str:
    """Count the fields in a line, ignoring delimiters inside quoted fields."""
    quoted_pattern = f'"(?<=^"|{delimiter}"){_UP_TO_CLOSING_QUOTE}'
    masked_line = f"regexp_replace({line}, {literal(quoted_pattern)}, '_')"
    unquoted_line = f"""IF(contains({line}, '"'), {masked_line}, {line})"""
    return f"IF(contains({line}, {literal(delimiter)}), size(split({unquoted_line}, {literal(delimiter)})), 1)"


def _split_raw_fields(line: str, delimiter: str) -> str:
    """Split a line into fields, preserving their quotes."""
    unquoted_pattern = f"[^{delimiter}]*+" if len(delimiter) == 1 else "(?s:.*?)"
    pattern = f'((?:"{_UP_TO_CLOSING_QUOTE})?+{unquoted_pattern}){delimiter}'
    return f"regexp_extract_all(concat({line}, {literal(delimiter)}), {literal(pattern)}, 1)"


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into fields and unquote them. Whitespace is not trimmed."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted_field = (
        f"""IF(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    quote_aware_split = (
        f"transform({_split_raw_fields(line, delimiter)}, field -> {unquoted_field})"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, {literal(delimiter)}))"""
