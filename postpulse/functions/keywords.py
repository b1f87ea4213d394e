"""Substring keyword matching on lowercased text.

A post's keyword matches are encoded as a bitmask. The mask is 8 bytes versus hundreds for the
text, so jobs compute it at scan time and shuffle the mask instead of the text.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, when


def mentions_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any keyword, or null for null text."""
    lowered = lower(text)
    return reduce(or_, (lowered.contains(keyword) for keyword in keywords))


def keyword_mask(text: Column, keywords: Sequence[str]) -> Column:
    """Return a bitmask with bit ``i`` set if the text contains keyword ``i``; 0 for null text."""
    lowered = lower(text)
    bits = (
        when(lowered.contains(keyword), 1 << bit).otherwise(0).cast("long")
        for bit, keyword in enumerate(keywords)
    )
    return reduce(add, bits)


def keyword_flags(mask: Column, keywords: Sequence[str]) -> dict[str, Column]:
    """Decode the bitmask into one boolean column per keyword."""
    return {
        keyword: mask.bitwiseAND(1 << bit) != 0 for bit, keyword in enumerate(keywords)
    }


def sole_keyword(mask: Column, keywords: Sequence[str]) -> Column:
    """Return the matched keyword if exactly one bit is set, otherwise null."""
    return coalesce(
        *(when(mask == 1 << bit, keyword) for bit, keyword in enumerate(keywords))
    )
