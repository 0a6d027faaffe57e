"""Text normalization for words obfuscated with homoglyphs or leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Lowercase Cyrillic, Greek and rare Latin letters, keyed by the ASCII letter that they or their
# uppercase forms resemble.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сς",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Digits and symbols, keyed by the letter they replace. "1" can mean "i" or "l", so both letters
# are normalized to "i".
_LEETSPEAK_VARIANTS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7",
}


def _invert_variants(variants: dict[str, str]) -> dict[str, str]:
    return {
        variant: letter
        for letter, spellings in variants.items()
        for variant in spellings
    }


_HOMOGLYPH_TO_LATIN = _invert_variants(_HOMOGLYPHS)
_ASCII_REPLACEMENTS = {chr(code): " " for code in range(128) if not chr(code).isalnum()}
_ASCII_REPLACEMENTS |= _invert_variants(_LEETSPEAK_VARIANTS)
_ASCII_TABLE = bytes.maketrans(
    "".join(_ASCII_REPLACEMENTS).encode(),
    "".join(_ASCII_REPLACEMENTS.values()).encode(),
)

_NEEDS_NORMALIZATION = re.compile(r"[^\x00-\x7fß-öø-ÿ]")
_SYMBOLS = re.compile(r"[!@$]+")


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters are removed, and other punctuation separates words. Accented letters are
    preserved because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    text = _SYMBOLS.sub(
        _normalize_symbols, _NEEDS_NORMALIZATION.sub(_normalize_character, text)
    )
    return text.encode().translate(_ASCII_TABLE).decode().split()


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Cf" or "̀" <= character <= "ͯ":
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )


def _normalize_symbols(match: re.Match) -> str:
    """Replace a symbol run with a space if it has 3+ symbols, or has "!" and is not mid-word."""
    text, (start, end) = match.string, match.span()
    inside_word = text[start - 1 : start].isalnum() and text[end : end + 1].isalnum()
    return match[0] if end - start < 3 and (inside_word or "!" not in match[0]) else " "
