"""Normalise obfuscated spellings, so that "1d10t" matches the same word in Cyrillic homoglyphs."""

import re
import unicodedata

# Maps each Latin letter to the Cyrillic letters, Greek letters and digits that resemble it. Since
# "1" can stand for either "i" or "l", both letters normalise to "i".
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вьβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "lıіӏι1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оο0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_NUMBER = re.compile(r"[0-9](?<![\w@$].)[0-9]*+(?![\w@$])")
_AT_INSIDE_WORD = re.compile(r"@(?<=\w.)(?=\$?\w)")
_DOLLAR_BEFORE_LETTER = re.compile(r"\$(?=\$?\w)")
_COMBINING_ACCENTS = range(0x300, 0x370)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        normalised = unicodedata.normalize("NFKC", chr(code)).lower()
        self[code] = _HOMOGLYPH_TO_LETTER.get(chr(code)) or "".join(
            map(_fold_character, normalised)
        )
        return self[code]


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalise_words(text: str) -> list[str]:
    """Split text into words, normalising case, styled letters and homoglyphs.

    Invisible characters are removed. Accented letters are preserved because they distinguish
    words. All standalone numbers map to the same single letter, so they never turn into words.
    """
    text = _NUMBER.sub("0", unicodedata.normalize("NFC", text))
    text = _DOLLAR_BEFORE_LETTER.sub("s", _AT_INSIDE_WORD.sub("a", text))
    return text.translate(_TRANSLATION_TABLE).split()


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in _COMBINING_ACCENTS:
        return ""
    return (
        _HOMOGLYPH_TO_LETTER.get(character, character) if category[0] in "LMN" else " "
    )
