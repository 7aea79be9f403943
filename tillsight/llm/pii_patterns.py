"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
DIGITS = "0123456789"
# One pattern per kind. The ``rest`` group distinguishes a full match from a bare prefix. Consuming a prefix
# that fails to match fully, instead of retrying from each of its characters, keeps the search linear.
PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    re.compile(r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?"),
    re.compile(r"[0-9](?P<rest>(?:[\x20-]?[0-9])+)"),
    re.compile(r"\+(?P<rest>[0-9][\x20().0-9-]+[0-9])"),
)


class Span(NamedTuple):
    """A code point range ``[start, end)`` containing ``PII_KINDS[kind]``. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, value: str, check_digit: bool) -> bool:
    digits = [int(char) for char in value if char in DIGITS]
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and (passes_luhn(digits) or not check_digit)
    return kind == "email" or 10 <= len(digits) <= 15


def find_pattern_spans(text: str, check_digit: bool = True) -> Iterator[Span]:
    """Yield each kind's leftmost matches that pass validation. ``check_digit=False`` skips the Luhn check for cards."""
    has_digit = any(digit in text for digit in DIGITS)
    for kind_index, (kind, pattern) in enumerate(zip(PII_KINDS, PATTERNS, strict=True)):
        if "@" in text if kind == "email" else has_digit:
            matches = (match for match in pattern.finditer(text) if match["rest"])
            valid_matches = (
                match for match in matches if _is_valid(kind, match[0], check_digit)
            )
            yield from (
                Span(match.start(), kind_index, match.end()) for match in valid_matches
            )
