"""Pattern-based detection of PII and of candidate spans that may contain other identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Every span this module detects contains a match, so texts without one can be skipped.
PII_PREFILTER_PATTERN = r"[0-9@_]|[\[(](?i:at)[\])]"

BASE_KINDS = ("email", "ip", "card", "phone")

# Emails are matched only at the start of a run of local-part characters or right after another
# email, and IP addresses only at their first digit. This finds the same spans as trying every
# offset, but in linear time.
_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_MIN_IDENTIFIER_LENGTH = 6
_IDENTIFIER = re.compile(
    r"""(?<![\w.+@-])(?:
        [\w.+-]++ \ ?[\[(]at[\])]\ ? [\w-]++ (?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)++  # spelled out
      | \(?[0-9] (?:[ ().-]{0,2}[0-9]){5,} (?![\w@])  # groups of digits
      | (?=[\w.+-]*?[0-9@_]) [\w.+@-]*\w  # a handle or a code
    )""",
    re.VERBOSE | re.IGNORECASE,
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORD = re.compile(r"\w+")


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each email address, IP address, card number and phone number."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield "email", *match.span()
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, _is_phone_number),
    ):
        yield from ((kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0]))


def find_candidate_spans(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Yield the base spans, then any non-overlapping identifier-like spans with kind None."""
    covered = bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        covered[start:end] = b"\1" * (end - start)
        yield kind, start, end
    for start, end in (match.span() for match in _IDENTIFIER.finditer(text)):
        if end - start >= _MIN_IDENTIFIER_LENGTH and covered.find(1, start, end) < 0:
            yield None, start, end


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, such as "at _", "me at _" and "at _ today"."""
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _CONTEXT_WORD.findall(before.lower())
    right = _CONTEXT_WORD.findall(after.lower())
    return [
        " ".join([*left[len(left) - num_left :], "_", *right[:num_right]])
        for num_left, num_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_left <= len(left) and num_right <= len(right)
    ]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 16 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= sum(map(str.isdigit, text)) <= 15
