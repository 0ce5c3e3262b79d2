"""Regex-based detection and validation of email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII match over the code point range ``[start, end)``; ``source`` is "pattern" or "model"."""

    kind: str
    start: int
    end: int
    source: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def passes_luhn(digits: str) -> bool:
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# The lookbehinds do not affect what matches. They prevent a failed match from being retried at every
# later character of a long run, which would take quadratic time.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_RULES = {
    "email": ("@", _EMAIL, bool),
    "ip": (
        ".",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = list(_RULES)

# Every match contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def iter_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, dropping those that fail validation."""
    for kind, (required_substring, pattern, is_valid) in _RULES.items():
        for match in pattern.finditer(text) if required_substring in text else ():
            if is_valid(match[0]):
                yield Span(kind, *match.span(), "pattern")
