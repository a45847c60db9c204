"""Regex patterns and validation rules for PII in standard formats."""

from __future__ import annotations

import regex

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# The lookbehinds don't affect which matches are found. They stop the regex engine from retrying
# at every character of a long run of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that validate, sorted by start and kind."""
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return "".join(character for character in text if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length represents a value of at most 255."""
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(map(is_octet, text.split(".")))
    if kind == "card":
        return 14 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(extract_digits(text)) <= 15
