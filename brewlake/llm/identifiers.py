"""Detect email addresses, IPv4 addresses, card numbers and phone numbers in a string."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

# The email and IP patterns also match a bare prefix, which their parsers then reject. Consuming
# the prefix finds the same addresses and avoids retrying from every character of a long run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = "0123456789"
_LUHN_DOUBLES = str.maketrans(_DIGITS, "0246813579")


class Identifier(NamedTuple):
    """A detected identifier, with its code point span (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost non-overlapping matches of each kind, excluding invalid ones."""
    return [
        Identifier(kind, *match.span(), value)
        for kind, (trigger_chars, pattern, parse) in _DETECTORS.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if (value := parse(match[0]))
    ]


def _parse_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _parse_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _parse_card(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLES)
    return None if sum(map(int, luhn_digits)) % 10 else digits


def _parse_phone(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 9 <= len(digits) <= 15 else None


# kind -> (trigger characters, pattern, parser). Every valid match contains a trigger character.
_DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[str], str | None]]] = {
    "email": ("@", _EMAIL, _parse_email),
    "ip": (_DIGITS, _IP, _parse_ip),
    "card": (_DIGITS, _CARD, _parse_card),
    "phone": ("+", _PHONE, _parse_phone),
}
KINDS = tuple(_DETECTORS)
