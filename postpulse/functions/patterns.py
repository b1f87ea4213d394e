r"""Keyword regex matching with SQL warehouse semantics.

Spark uses Java's regex engine, which treats a few tokens differently. Patterns are translated so:

- ``\s`` matches a space, tab, line feed, form feed or carriage return.
- ``\b`` treats only ASCII letters, digits and the underscore as word characters.
- ``$`` matches only at the end of the text, not before a trailing line break.
- ``.`` matches anything except a line feed.
"""

import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lower

_WHITESPACE_CLASSES = {r"\s": r"[\x20\t\n\f\r]", r"\S": r"[^\x20\t\n\f\r]"}
_ANCHORS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "$": r"\z",
}

# Matches a quoted literal, a character class, the boundary before a literal word, an escape or `$`.
_REGEX_TOKEN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\[\^?\]?(?:\\.|[^\\\]])*\]|\\b(?P<initial>\w)(?=\w)|\\.|\$",
    re.DOTALL | re.ASCII,
)
_ESCAPE = re.compile(r"\\.", re.DOTALL)


def to_java_pattern(pattern: str) -> str:
    """Translate a pattern to a case-insensitive Java regex for matching lowercased text."""

    def translate_token(token: re.Match) -> str:
        if token["initial"]:
            # Put the letter first so the lookbehind only runs where that letter matches.
            return rf"{token['initial']}(?<!\w\w)"
        if token[0].startswith("["):
            return _ESCAPE.sub(
                lambda escape: _WHITESPACE_CLASSES.get(escape[0], escape[0]), token[0]
            )
        return (_WHITESPACE_CLASSES | _ANCHORS).get(token[0], token[0])

    lowered = "".join(char if char.isascii() else char.lower() for char in pattern)
    return f"(?id){_REGEX_TOKEN.sub(translate_token, lowered)}"


def validate_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` if Spark cannot compile the pattern. Does not trigger a job."""
    query = "SELECT rlike('', :given), rlike('', :spelled_out) FROM VALUES (0)"
    try:
        spark.sql(
            query, {"given": pattern, "spelled_out": to_java_pattern(pattern)}
        ).collect()
    except PySparkException as error:
        raise ValueError(f"not a regular expression: {pattern!r}") from error


def matches(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches anywhere in the lowercased text, or null for null text."""
    return lower(text).rlike(to_java_pattern(pattern))
