"""Find e-mail addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable

Span = tuple[str, int, int]

DIGIT_PATTERN = re.compile("[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _is_valid_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(found))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(LUHN_DOUBLES[d] for d in digits[1::2])) % 10 == 0
    )


# The email and IP patterns also match a bare prefix, which their validators reject. This consumes a long run
# of letters or digits in one pass, whereas a failed match would be retried from every character in the run.
IDENTIFIER_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 10 <= len(DIGIT_PATTERN.findall(found)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(IDENTIFIER_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans in code points, sorted by start and then in ``IDENTIFIER_KINDS`` order.

    Matches of the same kind are leftmost and non-overlapping, but different kinds may overlap. A match that
    fails validation is dropped without searching it for a shorter match.
    """
    has_digit = any(digit in text for digit in "0123456789")
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in IDENTIFIER_RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def canonicalise_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` form: digits only for card and phone numbers, lowercase otherwise."""
    kind, start, end = span
    found = text[start:end]
    return f"{kind}:{''.join(DIGIT_PATTERN.findall(found)) if kind in ('card', 'phone') else found.lower()}"
