"""Regex patterns for standard PII formats, and validation rules for each kind."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Each pattern is split into a prefix (a leading run of characters) and a required suffix.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": (r"[0-9]+", r"\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": (r"[0-9]", r"(?:[ -]?[0-9])+"),
    "phone": (r"\+", r"[0-9][ ().0-9-]+[0-9]"),
}

# If the suffix fails to match after a prefix, it also fails after any part of that prefix. Making
# the suffix optional consumes the whole prefix at once, avoiding quadratic time on long words.
_SCANNERS = {
    kind: re.compile(f"{prefix}({suffix})?")
    for kind, (prefix, suffix) in _PATTERNS.items()
}

# Text that does not match this cannot match any of the PII patterns.
PREFILTER_PATTERN = r"[0-9@]"

_NUMBER = re.compile(r"[0-9]+")
_EMAIL_LIKE = re.compile(
    r"\w ?(?:@|[\[({](?i:at)[\])}]| AT ) ?\w.*(?:\.|\b(?i:dot)\b).*\w"
)


class Span(NamedTuple):
    """A PII value's kind and zero-based code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind in PII_KINDS
        if kind != "email" or "@" in text
        for match in _SCANNERS[kind].finditer(text)
        if match[1] and is_plausible(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check that a value has the structure and checksum of its kind, regardless of formatting."""
    if kind == "email":
        return (
            "@" in value
            and "." in value.partition("@")[2]
            or bool(_EMAIL_LIKE.search(value))
        )
    if any(map(str.isalpha, value)):
        return False
    numbers = _NUMBER.findall(value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in numbers
        )
    digits = "".join(numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10
