"""Find all word pairs at edit distance one by traversing a trie stored as an edge table.

A state is a ``word`` that has been consumed up to ``position`` and has reached ``node`` with 0 or
1 ``edits``. Each level joins the states to their nodes' edges and keeps the transitions that stay
within one edit. A state that reaches a leaf with one edit is a match.

- Each pair is searched in one direction only: by deletion from the longer word, or by substitution
  in the lexicographically smaller one.
- One edit leaves one half of a word intact (Mihov and Schulz, 2004). Each combination of length
  and intact half is therefore the root of a trie of the corresponding other halves, which avoids
  trying edits where the fan-out is highest.
- Paths are compressed: an edge label holds all characters up to the next branch, so long words add
  no levels. A node has at most one edge per character of the alphabet.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    inline,
    left,
    length,
    levenshtein,
    lit,
    shiftright,
    split,
    struct,
    substr,
    when,
    zip_with,
)

from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch

# ``side`` is 0 if the first half is intact and 1 if the second is. ``surplus`` is 1 when searching
# for a shorter word. ``node`` is the root's key followed by the edge labels on the path to it.
STATE_COLS = ("word", "n", "side", "surplus", "position", "node", "edits")


def _word_midpoint() -> Column:
    """Return the offset at which the second half of the target word starts."""
    return shiftright(length("word") - col("surplus"), 1)


def _remaining_editable_chars() -> Column:
    """Return the unconsumed characters of the half that may contain the edit."""
    end = when(col("side") == 0, length("word")).otherwise(
        _word_midpoint() + col("surplus")
    )
    return substr("word", col("position") + 1, end - col("position"))


def _build_initial_states(words: DataFrame) -> DataFrame:
    search_variants = (
        struct(lit(side).alias("side"), lit(surplus).alias("surplus"))
        for side in (0, 1)
        for surplus in (0, 1)
    )
    first_half_intact = col("side") == 0
    surplus = col("surplus")
    second_half = substr("word", _word_midpoint() + surplus + 1)
    intact_half = when(first_half_intact, left("word", _word_midpoint())).otherwise(
        second_half
    )
    trie_id = 2 * (length("word") - surplus) + col("side")
    return words.select("word", "n", inline(array(*search_variants))).withColumns(
        {
            "position": when(first_half_intact, _word_midpoint()).otherwise(0),
            "node": concat(trie_id.cast("string"), lit(" "), intact_half),
            "edits": lit(0),
        }
    )


def _common_prefix(a: Column, b: Column) -> Column:
    """Return the longest common prefix of two strings of equal length."""
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x == y)
    return when(a == b, a).otherwise(
        left(a, array_position(char_matches, False).cast("int") - 1)
    )


def build_trie_edges(states: DataFrame) -> DataFrame:
    """Build one level of the trie, returning each ``node`` with its ``edges``.

    A node's subtree holds the words that reached it with no edits in a same-length search. Each
    edge has a ``label``; an edge to a leaf also has that word as ``other``, with count ``other_n``.
    """
    subtree_words = states.filter("edits = 0 AND surplus = 0").withColumn(
        "rest", _remaining_editable_chars()
    )
    branches = subtree_words.groupBy("node", left("rest", lit(1))).agg(
        F.min(struct("rest", "word", "n")).alias("first"), F.max("rest").alias("last")
    )
    is_leaf = col("first.rest") == col("last")
    edge = struct(
        _common_prefix(col("first.rest"), col("last")).alias("label"),
        when(is_leaf, col("first.word")).alias("other"),
        when(is_leaf, col("first.n")).alias("other_n"),
    )
    return branches.groupBy("node").agg(collect_list(edge).alias("edges"))


def advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the states one level. Those that reach a leaf have the matched word in ``other``."""
    states_with_edges = lookup_join(states, edges, "node", "inner")
    transitions = states_with_edges.withColumn(
        "rest", _remaining_editable_chars()
    ).select(*STATE_COLS, "rest", inline("edges"))
    remaining = col("rest")
    label = col("label")
    surplus = col("surplus")
    is_leaf = col("other").isNotNull()
    is_unedited = col("edits") == 0

    # A match needs exactly one edit, so an unedited state must make it on the edge to a leaf.
    is_exact_match = remaining.startswith(label) & ~(is_leaf & is_unedited)
    consumed = left(remaining, length(label) + surplus)
    is_edit_match = (
        is_unedited
        & ((surplus == 1) | (consumed < label))
        & (levenshtein(consumed, label, 1) == 1)
    )
    next_state = {
        "position": col("position")
        + length(label)
        + when(is_exact_match, 0).otherwise(surplus),
        "node": when(~is_leaf, concat("node", label)),
        "edits": when(is_exact_match, col("edits")).otherwise(1),
    }
    return (
        transitions.filter(is_exact_match | is_edit_match)
        .withColumns(next_state)
        .select(*STATE_COLS, "other", "other_n")
    )


def find_single_edit_pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` once per pair at edit distance one.

    ``words`` must be a materialized table of distinct, non-null ``word`` with a count ``n``. Words
    shorter than two code points cannot be halved and never match. Every level is materialized in
    ``scratch``.
    """
    states = _build_initial_states(words.filter(length("word") > 1))
    levels = []
    while not levels or not states.isEmpty():
        with Scratch(words.sparkSession) as edge_scratch:
            levels.append(
                scratch.store(
                    advance_states(states, edge_scratch.store(build_trie_edges(states)))
                )
            )
        states = levels[-1].filter(col("other").isNull()).select(*STATE_COLS)

    matches = reduce(DataFrame.union, levels).filter(col("other").isNotNull())
    # A deletion between the halves leaves both intact, so the pair is found twice.
    is_duplicate = (col("side") == 1) & col("other").startswith(
        left("word", _word_midpoint())
    )
    return matches.filter(~is_duplicate).select("word", "n", "other", "other_n")
