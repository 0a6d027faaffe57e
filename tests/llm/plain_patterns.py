"""Naive reference implementation for detecting the base PII types."""

import re


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(digits):
    weighted_digits = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(_extract_digits(text)) <= 19
        and _passes_luhn(_extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
