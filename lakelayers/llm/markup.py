"""An HTML tokenizer that runs in linear time, even on malformed markup."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | !(?=--) .*? (?:-->|\Z)
      | [!?/][^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMERIC_REFERENCE = re.compile(r"&#([0-9]{8,})")


def tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding raw text, tag name, is end tag, raw attributes) for each tag.

    Comments, declarations and elements with no visible text, such as scripts, get an empty name
    and their content is skipped. The final token also has an empty name and holds the text after
    the last tag.
    """
    position = 0
    for match in _MARKUP.finditer(page):
        _, slash, name, raw_attributes = match.groups("")
        yield page[position : match.start()], name.lower(), bool(slash), raw_attributes
        position = match.end()
    yield page[position:], "", False, ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to raw values, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


def decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating very long numeric ones that Python would reject."""
    if "&#" in text:
        text = _LONG_NUMERIC_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    return html.unescape(text)
