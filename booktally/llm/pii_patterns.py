"""Regex-based detection and validation of emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name")

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds don't affect matches. They avoid retrying at every position of a long token.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A PII span covering code points ``[start, end)``. ``kind`` is an index into ``PII_KINDS``."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Invalid matches are dropped without retrying their
    substrings.
    """
    matches_by_kind = {"email": _find_emails(text)}
    if _DIGIT_PATTERN.search(text):
        matches_by_kind["ip"] = (
            match for match in _IP_PATTERN.finditer(text) if _is_valid_ip(match[0])
        )
        matches_by_kind["card"] = (
            match for match in _CARD_PATTERN.finditer(text) if is_card(match[0])
        )
        matches_by_kind["phone"] = (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15
        )
    return sorted(
        Span(match.start(), PII_KINDS.index(kind), match.end())
        for kind, matches in matches_by_kind.items()
        for match in matches
    )


def is_card(number: str) -> bool:
    """Return whether the number has a valid payment card length and passes the Luhn check."""
    if len(number) > 2 * 19:
        return False
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(doubled)) % 10 == 0


def _is_valid_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while text.find("@", pos) >= 0:
        match = _EMAIL_PATTERN.match(text, pos) or _EMAIL_AT_BOUNDARY_PATTERN.search(
            text, pos
        )
        if not match:
            return
        yield match
        pos = match.end()
