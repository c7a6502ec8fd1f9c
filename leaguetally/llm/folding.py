"""Normalise obfuscated spellings (homoglyphs and leetspeak) used to evade word filters."""

import re
import unicodedata

# Maps each Latin letter to the digits and lower-case Cyrillic and Greek letters that resemble it.
# "1" and a capital "I" also resemble "l", so "i" and "l" are treated as the same letter.
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "r": "г",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Symbols treated as letters when the word continues after them, and as punctuation otherwise.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_SYMBOL_OR_NUMBER = re.compile(
    r"[@$!0-9](?:(?<=[@$!])(?=[@$!]?\w)|(?<=\d)(?<!\w\d)\d*+(?![\w@$]))"
)


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        char = chr(code_point).lower()[0]
        if unicodedata.category(char) in ("Cf", "Mn"):
            normalised = None
        elif char.isalnum():
            normalised = next(
                (
                    latin
                    for latin, homoglyphs in HOMOGLYPHS.items()
                    if char in homoglyphs
                ),
                char,
            )
        else:
            normalised = " "
        self[code_point] = normalised
        return normalised


_TRANSLATION_TABLE = _LazyTranslationTable()


def extract_normalised_words(text: str | None) -> list[str]:
    """Split text into lower-case words, replacing homoglyphs and digits with the letters they resemble.

    Full-width and styled letters become plain ones, and invisible characters are removed. Accented letters are
    preserved because they distinguish words in many languages. Standalone numbers are all normalised like ``0``.
    """
    nfkc_text = unicodedata.normalize("NFKC", text or "")
    return (
        _SYMBOL_OR_NUMBER.sub(
            lambda match: SYMBOL_SUBSTITUTIONS.get(match[0], "0"), nfkc_text
        )
        .translate(_TRANSLATION_TABLE)
        .split()
    )
