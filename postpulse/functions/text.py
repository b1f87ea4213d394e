"""Text cleaning and tokenization for posts."""

import string
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    transform,
    trim,
    unhex,
)

from postpulse.settings import DEFAULTS

# A link ends at any Unicode whitespace or ASCII separator; Java's \S would match past them.
_LINK_CHARACTER = r"[^\p{IsWhite_Space}\x1C-\x1F]"

# Listed explicitly instead of as ranges: Java matches listed characters with a faster table lookup.
_PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation if char != "\\")
_WORD_CHARACTERS = string.ascii_lowercase + string.digits

# Lowercased prefix that marks a repost in the source data.
_REPOST_MARKER = "rt @"


def strip_urls(text: Column) -> Column:
    """Remove URLs, from a lowercase ``http`` to the end of the token."""
    return regexp_replace(text, f"http{_LINK_CHARACTER}+", "")


def strip_short_links(text: Column) -> Column:
    """Remove ``bit.ly/`` links. The dot matches any character except a line feed."""
    return regexp_replace(text, rf"bit[^\n]ly/{_LINK_CHARACTER}+", "")


def strip_edge_chars(text: Column, chars: str) -> Column:
    """Strip any of ``chars`` from both ends."""
    return btrim(text, lit(chars)) if chars else text


def strip_emoticons(text: Column) -> Column:
    """Remove characters in the Unicode Emoticons block, preserving other non-ASCII characters."""
    return regexp_replace(text, r"\p{InEmoticons}+", "")


def strip_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters without transliterating them."""
    return regexp_replace(text, r"[\x80-\x{10FFFF}]", "")


def replace_line_feeds(text: Column, replacement: str = "") -> Column:
    """Replace each line feed, preserving tabs and carriage returns."""
    return replace(text, lit("\n"), lit(replacement))


def punctuation_to_space(text: Column) -> Column:
    """Replace each run of ASCII punctuation with a single space, preserving backslashes."""
    return regexp_replace(text, f"[{_PUNCTUATION}]+", " ")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one."""
    return regexp_replace(text, "  +", " ")


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim both ends."""
    return trim(collapse_spaces(text))


def separators_to_space(text: Column) -> Column:
    """Apply the equivalent of ``punctuation_to_space`` then ``squeeze_spaces`` in a single pass."""
    return trim(regexp_replace(text, f"[ {_PUNCTUATION}]+", " "))


def clean_text(
    text: Column,
    edge_chars: str = DEFAULTS.edge_chars,
    line_feed: str = DEFAULTS.line_feed,
) -> Column:
    """Normalize a post to plain ASCII words without links, preserving case and nulls.

    The defaults keep new rows comparable with historical data, but have two side effects on
    keyword counts. ``edge_chars`` is a character set, so a trailing ``sukuk`` becomes ``suku``.
    Line feeds are removed, so ``reksa`` and ``dana`` on two lines become ``reksadana``. Pass
    ``edge_chars=""`` and ``line_feed=" "`` to avoid both.
    """
    without_links = strip_edge_chars(strip_short_links(strip_urls(text)), edge_chars)
    return separators_to_space(
        replace_line_feeds(strip_non_ascii(without_links), line_feed)
    )


def cleaning_steps(
    edge_chars: str, line_feed: str
) -> dict[str, Callable[[Column], Column]]:
    """Return the named steps that, applied in order, are equivalent to ``clean_text``."""
    return {
        "urls": strip_urls,
        "short_links": strip_short_links,
        "edges": lambda text: strip_edge_chars(text, edge_chars),
        "emoticons": strip_emoticons,
        "non_ascii": strip_non_ascii,
        "line_feeds": lambda text: replace_line_feeds(text, line_feed),
        "punctuation": punctuation_to_space,
        "spaces": collapse_spaces,
        "trim": trim,
    }


def looks_like_repost(text: Column) -> Column:
    """Return whether the text contains ``rt @``, ignoring case. Also matches ``smart @name``."""
    return lower(text).contains(_REPOST_MARKER)


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenize the lowercased text into maximal runs of ASCII letters and digits, in order."""
    return regexp_extract_all(
        lower(text), lit(f"[{_WORD_CHARACTERS}]{{{min_length},}}"), 0
    )


def extract_non_keyword_words(
    text: Column, keywords: Sequence[str], min_length: int = 1
) -> Column:
    """Return the distinct words in the text that do not contain any keyword."""
    distinct_words = array_distinct(words(text, min_length))
    return F.filter(
        distinct_words, lambda word: ~reduce(or_, map(word.contains, keywords))
    )


def distinct_lowercase(names: Column) -> Column:
    """Lowercase and deduplicate an array, dropping null and empty elements."""
    return array_distinct(F.filter(transform(names, lower), lambda name: name != ""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size shuffle key."""
    return unhex(sha2(text, 256))
