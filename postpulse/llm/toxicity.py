"""Score toxicity with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts and lexicon entries are normalized the same way, so ``1d10t`` and its Cyrillic homoglyph
variant both match ``idiot``. The total match weight is divided by the text length, so an isolated
match does not flag a long document.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from postpulse.llm.documents import text_bytes, with_struct_fields
from postpulse.llm.folding import normalize_text

WILDCARD = "*"

# Smoothing term added to the word count so that one match does not dominate a short text's score.
PRIOR_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted ``terms``, and ``exceptions`` that suppress the matches they contain.

    Each entry is a word or phrase matched on word boundaries. A trailing ``*`` makes the last word
    a prefix match.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    exceptions: Collection[str] = ()

    def __post_init__(self) -> None:
        if not all(0 < weight < np.inf for weight in self.terms.values()):
            raise ValueError("weights must be positive and finite")
        if empty := [
            entry
            for entry in (*self.terms, *self.exceptions)
            if not normalize_text(entry)
        ]:
            raise ValueError(f"entries without a word: {empty}")


class LexiconMatch(NamedTuple):
    """A match in normalized, padded text, spanning from its leading space to its trailing space."""

    start: int
    end: int
    weight: float


def normalize_and_pad(text: bytes) -> str:
    """Decode and normalize UTF-8 text, padding it so that every word has a space on both sides."""
    return f" {normalize_text(text.decode(errors='replace'))} "


class LexiconMatcher:
    """Aho-Corasick lexicon matcher. Terms that normalize identically use their maximum weight."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.terms.items(), key=lambda term: term[1])
        for entry, weight in [
            *terms_by_weight,
            *((entry, None) for entry in lexicon.exceptions),
        ]:
            pattern = f" {normalize_text(entry)}" + (
                "" if entry.endswith(WILDCARD) else " "
            )
            self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def hits(self, text: str) -> list[LexiconMatch]:
        """Find terms in normalized, padded text, skipping any inside an exception or longer term."""
        if not len(self._automaton):
            return []
        candidates = [
            (
                last_idx + 1 - length,
                -text.index(" ", last_idx),
                weight is not None,
                -length,
                weight,
            )
            for last_idx, (length, weight) in self._automaton.iter(text)
        ]
        matches, max_end = [], 0
        for start, neg_end, is_term, _, weight in sorted(candidates):
            if -neg_end > max_end:
                max_end = -neg_end
                if is_term:
                    matches.append(LexiconMatch(start, max_end, weight))
        return matches


def compute_match_density(text: str, matches: list[LexiconMatch]) -> float:
    """Return the total match weight divided by the smoothed word count of the padded text."""
    return sum(match.weight for match in matches) / (text.count(" ") - 1 + PRIOR_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibration curve that maps a match density of ``midpoint`` to 0.5."""

    lexicon: Lexicon
    midpoint: float = 0.01
    steepness: float = 2.0

    def probability(self, densities: np.ndarray) -> np.ndarray:
        odds = (densities / self.midpoint) ** self.steepness
        return odds / (1 + odds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``hits`` (the match count) and ``predicted`` (1 if ``score >= threshold``).

    Null text, empty text and text without matches score 0. Each row is scored independently on its
    full text, so ids, duplicates and row order do not affect the result. No shuffle is required.
    """

    @arrow_udf("score double, hits long")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(model.lexicon)
        for texts in batches:
            densities = np.zeros(len(texts))
            counts = np.zeros(len(texts), np.int64)
            for i, raw_text in enumerate(texts):
                matches = matcher.hits(text := normalize_and_pad(raw_text.as_py()))
                densities[i], counts[i] = compute_match_density(text, matches), len(
                    matches
                )
            fields = [model.probability(densities), counts]
            yield pa.StructArray.from_arrays(fields, ["score", "hits"])

    scored_df = with_struct_fields(docs, score(text_bytes()), ["score", "hits"])
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
