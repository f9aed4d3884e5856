"""Pattern-based detection of personal data: email and IP addresses, card and phone numbers.

The patterns are written to run in linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

PATTERN_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = f"{ascii_letters}{digits}._%+-".encode()
DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = bytes(byte for byte in range(256) if chr(byte) not in digits)


def find_pattern_spans(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield the kind and byte range of each valid match. Matches are leftmost and non-overlapping within a kind.

    A match that fails validation is dropped and its range is not rescanned. Matches never contain a line feed.
    """
    yield from (("email", start, end) for start, end in _find_emails(data))
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, is_card),
        ("phone", PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(data)
            if is_valid(match[0])
        )


def _find_emails(data: bytes) -> Iterator[tuple[int, int]]:
    """Yield email byte ranges: each domain plus the longest local part that does not overlap an earlier address."""
    min_start = 0
    for domain in DOMAIN.finditer(data):
        start = min_start + len(data[min_start : domain.start()].rstrip(LOCAL_PART))
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= b"255") for octet in octets
    )


def is_card(match: bytes, min_digits: int = 16) -> bool:
    """Return whether the match has ``min_digits`` to 19 digits and passes the Luhn check."""
    number = match.translate(None, NOT_DIGITS)
    products = (
        (digit - ord("0")) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return (
        min_digits <= len(number) <= 19
        and sum(product // 10 + product % 10 for product in products) % 10 == 0
    )


def _is_phone(match: bytes) -> bool:
    return 8 <= len(match.translate(None, NOT_DIGITS)) <= 15
