"""Group the spelling variants in a corpus under their more frequent canonical forms."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from postpulse.llm.trie_search import find_single_edit_pairs
from postpulse.operators.graphs import find_roots
from postpulse.sources.scratch import Scratch

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    Only A-Z are lower-cased. Null and empty texts yield no rows; input rows are not deduplicated.
    """
    pattern = f"(?<!{LETTER_PATTERN}){LETTER_PATTERN}{{{min_length},}}+"
    raw_word = explode_outer(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    word = translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    return (
        docs.select("doc_id", raw_word)
        .filter(col("run").isNotNull())
        .select("doc_id", word)
    )


def count_vocabulary(
    words: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` of each distinct ``word`` that meets both thresholds.

    Short words are excluded because they are within one edit of many unrelated words.
    """
    word_counts = words.filter(length("word") >= min_length).groupBy("word").count()
    return word_counts.filter(col("count") >= min_count).toDF("word", "n")


def group_variants(vocabulary: DataFrame, dominance: int = 10) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per distinct word.

    Words are neighbours if they differ by one code point insertion, deletion or substitution. A
    word's ``form`` is its most frequent neighbour (ties broken by code point order) if that is at
    least ``dominance`` times as frequent, and null otherwise. Its ``root`` is the last word in its
    chain of forms.

    ``vocabulary`` must have ``word`` and ``n``; other columns are ignored. Counts for duplicate
    words are summed. Null words and words without a positive count are dropped.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    with Scratch(vocabulary.sparkSession) as scratch:
        word_counts = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        words = scratch.store(word_counts.filter("word IS NOT NULL AND n > 0"))
        symmetric_pairs = array(
            struct("word", "n", "other", "other_n"),
            expr("struct(other AS word, other_n AS n, word AS other, n AS other_n)"),
        )
        neighbours = find_single_edit_pairs(words, scratch).select(
            inline(symmetric_pairs)
        )
        candidate = struct((-col("other_n")).alias("minus_n"), "other")
        best_candidate = F.min(when(col("other").isNotNull(), candidate))
        form = when(-best_candidate["minus_n"] >= dominance * col("n"), best_candidate)
        forms = (
            neighbours.unionByName(words, allowMissingColumns=True)
            .groupBy(col("word").alias("id"), "n")
            .agg(
                form["other"].alias("form"),
                count("other").alias("n_near"),
                (-form["minus_n"]).alias("form_n"),
            )
        )
        with_roots = find_roots(scratch.store(forms).withColumn("parent", col("form")))
    return with_roots.select(
        col("id").alias("word"), "form", "root", "n", "n_near", "form_n"
    )
