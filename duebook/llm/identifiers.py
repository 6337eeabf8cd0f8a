"""Regex-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers.

The patterns never rescan a long run of letters or digits, so matching takes linear time in the text length.
"""

import re
from typing import NamedTuple

# Matches every possible local part; a match is an email address only if the domain group is present.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, sorted by start offset and then by ``KINDS`` order."""
    emails = (
        match for match in _EMAIL.finditer(text if "@" in text else "") if match[1]
    )
    ip_addresses = (
        match
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    cards = (
        match for match in _CARD.finditer(text) if _is_card(_extract_digits(match[0]))
    )
    phones = (
        match
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )
    by_kind = zip(KINDS, (emails, ip_addresses, cards, phones))
    return sorted(
        (Span(kind, *match.span()) for kind, matches in by_kind for match in matches),
        key=lambda s: s.start,
    )


def canonicalize(kind: str, identifier: str) -> str:
    """Return a canonical key, so that differently formatted versions of an identifier compare equal."""
    return f"{kind}:{_extract_digits(identifier) if kind in ('card', 'phone') else identifier.lower()}"


def _extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_card(digits: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    summands = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(summands) % 10 == 0
