"""SQL expressions for free text: normalization, tokenization and length features."""

from __future__ import annotations

import string
from collections.abc import Sequence

from tabsmith.functions.parsing import has_only_digits_and_commas, strip_non_ascii
from tabsmith.functions.sql import is_in, literal

# English contraction suffixes, in the order in which they are removed.
CONTRACTIONS = ("'m", "'re", "'s", "n't", "'ve", "'d", "'ll")
# Placeholder used when computing the length of a missing value.
MISSING_TEXT = "nan"

_TERM = r"[\p{L}\p{N}_]{2,}"
_PUNCTUATION = "[" + "".join("\\" + char for char in string.punctuation) + "]"


def normalized(text: str, stop_words: Sequence[str]) -> str:
    """Lowercase the text and remove non-ASCII characters, contractions, punctuation and stop words.

    Single-word values skip stop word removal to preserve short category labels. Numbers with decimal
    commas only have their commas replaced with points.
    """
    cleaned = f"lower({strip_non_ascii(text)})"
    for contraction in CONTRACTIONS:
        cleaned = f"replace({cleaned}, {literal(contraction)}, '')"
    without_stop_words = f"array_join(filter(words, word -> NOT {is_in('word', ['', *stop_words])}), ' ')"
    # Replace first: unlike regexp_replace, split recompiles its regex per value unless it is a plain character.
    without_punctuation = f"regexp_replace({cleaned}, {literal(_PUNCTUATION)}, ' ')"
    # The one-element array lets transform bind the split to a lambda variable, so it is evaluated once.
    wrapped_words = f"array(split({without_punctuation}, ' '))"
    joined = f"transform({wrapped_words}, words -> IF(size(words) = 1, words[0], {without_stop_words}))[0]"
    return (
        f"IF({has_only_digits_and_commas(text)}, replace({text}, ',', '.'), {joined})"
    )


def terms(text: str) -> str:
    """Extract lowercase tokens of two or more Unicode letters, digits or underscores."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {literal(_TERM)}, 0)"


def fill_missing_text(text: str) -> str:
    return f"coalesce({text}, {literal(MISSING_TEXT)})"


def count_characters(text: str) -> str:
    """Count the Unicode code points in the text."""
    return f"length({fill_missing_text(text)})"


def count_space_separated_tokens(text: str) -> str:
    """Count space-separated tokens, including empty ones."""
    return f"(coalesce(octet_length({text}) - octet_length(replace({text}, ' ', '')), 0) + 1)"
