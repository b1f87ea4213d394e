"""Normalize obfuscated text: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Cyrillic, Greek and rare Latin homoglyphs, keyed by the ASCII letter they resemble. Accented,
# full-width, circled and mathematical letters are not listed, since NFKD decomposes them.
HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвΒβʙ",
    "c": "Ссᴄ",
    "d": "ԁĐđᴅ",
    "e": "ЕеΕεᴇ",
    "g": "ɡɢ",
    "h": "НнΗһʜ",
    "i": "ІіΙιıɪ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "l": "ӏŁłʟ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "ОоΟοØøᴏ",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "ʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "Ԝԝᴡ",
    "x": "ХхΧχ",
    "y": "УуΥʏ",
    "z": "Ζᴢ",
}

# Leetspeak substitutions. 1 can mean either i or l, so l is mapped to i as well.
SUBSTITUTIONS = str.maketrans("0134578@$l", "oieastbasi")

# Matches a token with no letters. The lookbehind comes second so the search can skip to digits.
NUMBER_PATTERN = re.compile(r"[0-9@$](?<![^ ].)[0-9@$]*+(?![^ ])")
NUMBER_PLACEHOLDER = "#"


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self):
        self._letters = {
            ord(glyph): letter
            for letter, glyphs in HOMOGLYPHS.items()
            for glyph in glyphs
        }

    def __missing__(self, code_point: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(code_point))
            .translate(self._letters)
            .casefold()
        )
        self[code_point] = "".join(map(self._plain, decomposed))
        return self[code_point]

    @staticmethod
    def _plain(character: str) -> str:
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            return ""
        return character if category[0] in "LMN" or character in "@$" else " "


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_text(text: str) -> str:
    """Return the text as normalized words separated by single spaces.

    Numbers and prices are not treated as leetspeak and become ``#``. A leading ``@`` marks a
    mention and is stripped.
    """
    normalized = text.translate(_TRANSLATION_TABLE).replace(" @", " ").removeprefix("@")
    return " ".join(
        NUMBER_PATTERN.sub(NUMBER_PLACEHOLDER, normalized)
        .translate(SUBSTITUTIONS)
        .split()
    )
