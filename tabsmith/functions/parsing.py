"""Strict parsing of strings as numbers, dates and booleans. Invalid values become null.

Spark's casts are too permissive ('12d' is a double, '2023' a date) and throw an exception for every
failure, so each cast is guarded by a regex.
"""

from __future__ import annotations

import re
import string

from tabsmith.functions.sql import is_in, literal

# Date formats with separators; a column may mix them.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy")
# Eight-digit date formats, in the order in which they are tried; a column uses only one.
COMPACT_DATE_FORMATS = (
    "yyyyddMM",
    "yyyyMMdd",
    "ddyyyyMM",
    "ddMMyyyy",
    "MMyyyydd",
    "MMddyyyy",
)
# Boolean literals recognised in delimited files.
BOOLEAN_LITERALS = ("True", "TRUE", "true", "False", "FALSE", "false")
# The range of years fully covered by nanosecond timestamps; dates outside it are treated as invalid.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DECIMAL = r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER = r"^ *[+-]?[0-9]{1,18} *\z"
_DIGITS_COMMAS_SIGNS = r"^[0-9,+-]++\z"
_DATE_FIELDS = {
    "yyyy": "[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_PLAIN_TIME = rf"{_TIME}:[0-5][0-9]"
_ANY_TIME = rf"{_TIME}(?::[0-5][0-9](?:\.[0-9]{{1,9}})?)?(?:Z| ?UTC|[+-][0-9]{{2}}:?[0-9]{{2}})?"
_NON_ASCII = r"[^\x00-\x7F]+"

# One bit flag per inferred type, so that a column's flags can be aggregated with ``bit_or``.
_BOOLEAN_BIT = 1
_INTEGER_BIT = 2
_FLOAT_BIT = 4
_TEXT_BIT = 8


def _matches_numeric_pattern(text: str, numeric_pattern: str) -> str:
    """Check whether the text matches a numeric regex.

    Digits, signs, points and spaces sort before ":", so a string comparison skips the regex for words.
    """
    return f"({text} < ':' AND {text} RLIKE {literal(numeric_pattern)})"


def parse_decimal(text: str) -> str:
    """Parse an ASCII decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    return f"IF({_matches_numeric_pattern(text, _DECIMAL)}, try_cast({text} AS DOUBLE), NULL)"


def parse_number(text: str) -> str:
    """Parse like :func:`parse_decimal`, but also return null if the number overflows a double."""
    value = f"try_cast({text} AS DOUBLE)"
    # Overflow requires an exponent or hundreds of digits, so most values skip the second cast.
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    cannot_overflow = f"octet_length({text}) < 300 AND NOT ({has_exponent})"
    is_finite = f"{cannot_overflow} OR abs({value}) < CAST('inf' AS DOUBLE)"
    return f"IF({_matches_numeric_pattern(text, _DECIMAL)} AND ({is_finite}), {value}, NULL)"


def has_only_digits_and_commas(text: str) -> str:
    """Check whether the text contains only digits, commas and signs, as in a decimal-comma number."""
    return _matches_numeric_pattern(text, _DIGITS_COMMAS_SIGNS)


def parse_comma_number(text: str) -> str:
    """Parse a number with either a point or a comma as its decimal separator."""
    parsed = parse_number(f"replace({text}, ',', '.')")
    comma_number = f"IF({has_only_digits_and_commas(text)}, {parsed}, NULL)"
    return f"IF(contains({text}, ','), {comma_number}, {parse_number(text)})"


def parse_date(text: str, date_format: str) -> str:
    """Parse a valid, zero-padded date that exactly matches ``date_format``."""
    pattern = (
        "^"
        + re.sub("yyyy|MM|dd", lambda match: _DATE_FIELDS[match[0]], date_format)
        + r"\z"
    )
    year, month, day = (
        f"substr({text}, {date_format.index(field) + 1}, {len(field)})"
        for field in _DATE_FIELDS
    )
    is_valid = (
        f"octet_length({text}) = {len(date_format)} AND {year} >= '{FIRST_YEAR}' AND {year} <= '{LAST_YEAR}'"
        f" AND {text} RLIKE {literal(pattern)}"
    )
    return f"IF({is_valid}, try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE), NULL)"


def parse_separated_date(text: str) -> str:
    """Parse a date in any of :data:`DATE_FORMATS`."""
    return f"coalesce({', '.join(parse_date(text, date_format) for date_format in DATE_FORMATS)})"


def parse_loose_date(text: str, any_time: bool = False) -> str:
    """Parse a yyyy-M-d, yyyy/M/d or M/d/yyyy date with optional zero-padding and HH:mm:ss suffix.

    With ``any_time``, the time may omit seconds or include fractional seconds and a time zone.
    No time zone conversion is applied.
    """
    year, month_or_day = "[0-9]{4}", "[0-9]{1,2}"
    date_pattern = f"{year}-{month_or_day}-{month_or_day}|{year}/{month_or_day}/{month_or_day}|{month_or_day}/{month_or_day}/{year}"
    pattern = rf"^(?:{date_pattern})(?:[ T]{_ANY_TIME if any_time else _PLAIN_TIME})?\z"
    date_text = (
        f"replace(substring_index(substring_index({text}, ' ', 1), 'T', 1), '/', '-')"
    )
    year_first = f"regexp_replace({date_text}, {literal(f'^({month_or_day}-{month_or_day})-({year})')}, {literal('$2-$1')})"
    in_range = (
        f"regexp_extract({text}, '{year}', 0) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    )
    return f"IF({_matches_numeric_pattern(text, pattern)} AND {in_range}, try_cast({year_first} AS DATE), NULL)"


def strip_non_ascii(text: str) -> str:
    return f"regexp_replace({text}, {literal(_NON_ASCII)}, '')"


def parse_cleaned_number(text: str) -> str:
    """Parse a number, ignoring non-ASCII characters and surrounding punctuation or spaces: "$700" is 700."""
    punctuation_pattern = f"[ {re.escape(string.punctuation)}]*+"
    pattern = rf"^{punctuation_pattern}([0-9]++(?:[eE][0-9]++)?){punctuation_pattern}\z"
    digits = (
        f"nullif(regexp_extract({strip_non_ascii(text)}, {literal(pattern)}, 1), '')"
    )
    return f"nullif(try_cast({digits} AS DOUBLE), CAST('inf' AS DOUBLE))"


def bool_to_int(value: str) -> str:
    """Convert a boolean or string to 1 if it is true, and to 0 otherwise (including null)."""
    return f"IF(try_cast({value} AS BOOLEAN), 1, 0)"


def infer_type_flag(text: str) -> str:
    """Return the bit flag of the narrowest type that can represent the text, or 0 for null."""
    return f"""CASE WHEN {text} IS NULL THEN 0
        WHEN {is_in(text, BOOLEAN_LITERALS)} THEN {_BOOLEAN_BIT}
        WHEN {_matches_numeric_pattern(text, _INTEGER)} THEN {_INTEGER_BIT}
        WHEN {_matches_numeric_pattern(text, _DECIMAL)} THEN {_FLOAT_BIT}
        ELSE {_TEXT_BIT} END"""


def resolve_type_flags(flags: str) -> str:
    """Return the name of the narrowest type compatible with a column's combined type flags."""
    return f"""CASE WHEN coalesce({flags}, 0) = 0 THEN 'empty'
        WHEN {flags} = {_BOOLEAN_BIT} THEN 'boolean'
        WHEN {flags} = {_INTEGER_BIT} THEN 'integer'
        WHEN {flags} IN ({_FLOAT_BIT}, {_FLOAT_BIT | _INTEGER_BIT}) THEN 'float'
        ELSE 'text' END"""
