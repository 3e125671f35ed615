"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers. Each scan takes linear time."""

import re
import string
from collections.abc import Iterator

from recordflow.llm.spans import Span, sort_spans

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a match of this pattern, which is much cheaper to check than running the full scan.
IDENTIFIER_PREFILTER = r"@|[0-9]\.[0-9]|\+[0-9]|([0-9][ -]?){14}"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The digit sum of each doubled digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning backwards from each ``@`` avoids trying every character as the start of a local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span.masked("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    return (
        14 <= len(digits) <= 19
        and (
            sum(digits[::-2])
            + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2])
        )
        % 10
        == 0
    )


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = (
        Span.masked(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans], IDENTIFIER_KINDS)
