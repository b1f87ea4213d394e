"""Document-level text statistics and quality rules, implemented with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postpulse.llm.documents import WORD_PATTERN, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Output column name -> regex character class to count.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.?!]",
}
COUNTS = [
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
]

# Ratio features available to quality rules, as (numerator, denominator) columns.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding recomputation per lambda call."""
    return transform(array(value), body)[0]


def _count_distinct(values: Column) -> Column:
    return size(array_distinct(values))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count words covered by repeated windows, sorting window hashes to make duplicates adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            prev_hash = get(sorted_windows, i - 1)["hash"]
            next_hash = get(sorted_windows, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    indexed = transform(windows, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    total = _let(_let(sort_array(indexed), find_repeated_starts), count_covered_words)
    return when(_count_distinct(windows) == size(windows), 0).otherwise(total)


def _word_counts(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0)))
        windows = transform(
            starts, lambda _, i: xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        )
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            _count_distinct(hashes).alias("n_distinct_words"),
            _let(windows, _count_words_in_repeated_windows).alias("n_repeat_words"),
        )

    return _let(transform(words, lambda word: xxhash64(word)), count_from_hashes)


def with_text_statistics(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Return the ``carry`` columns (default: all) plus ``COUNTS``, which are all 0 for null text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in ``REPEAT_WINDOW``-word windows that occur more than once in
    the text. Words and windows are compared by 64-bit hash. Runs in O(n log n) in the text length.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    char_counts = {
        name: regexp_count(text, lit(pattern))
        for name, pattern in CHARACTER_CLASSES.items()
    }

    def build_counts(word_counts: Column) -> Column:
        def with_line_counts(content_lines: Column) -> Column:
            counts = {name: word_counts[name] for name in COUNTS[:4]} | char_counts
            counts["n_lines"] = size(content_lines)
            counts["n_dup_lines"] = size(content_lines) - _count_distinct(content_lines)
            return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

        return _let(lines, with_line_counts)

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    stats_df = with_struct_fields(
        docs, _let(_let(words, _word_counts), build_counts), COUNTS
    )
    return stats_df if carry is None else stats_df.select(*carry, *COUNTS)


def feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def fails_base_rules() -> Column:
    """Flag documents that are too short or too repetitive, regardless of their labels."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive
