"""Compute each suffix's longest previous factor (LPF) from a distributed suffix array.

An LCP interval is a range of the array in which adjacent suffixes share a prefix of at least a
given length, so it holds all occurrences of that prefix. Intervals nest. When one closes, the LPF
is known for every member but the earliest, which represents them all in the enclosing interval.

Each task closes the intervals within its chunk of the array. Intervals that cross chunk boundaries
leave at most two entries per distinct length, which are resolved in progressively larger chunks.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from postpulse.sources.scratch import Scratch

STRETCH_ENTRIES = 1_024
WIDENING = 256


@dataclass
class _IntervalMember:
    row: int
    place: tuple
    before: int


def close_intervals(stretch: pa.Table) -> pa.Table:
    """Set ``length`` for entries resolved in this chunk and update the LCPs between the rest."""
    stretch = stretch.sort_by("index")
    lcp_before = stretch["before"].to_pylist()
    lcp_after = stretch["after"].to_pylist()
    lengths, stack = [None] * len(stretch), []
    for row, position in enumerate(stretch["first"].to_pylist()):
        stack.append(_IntervalMember(row, tuple(position.values()), lcp_before[row]))
        while len(stack) > 1 and stack[-1].before >= lcp_after[row]:
            left, right = stack[-2:]
            if left.place < right.place:
                lengths[stack.pop().row] = right.before
            elif right.before >= left.before:
                lengths[stack.pop(-2).row], right.before = right.before, left.before
            else:
                break
    next_lcp = lcp_after[-1]
    for member in reversed(stack):
        lcp_before[member.row], lcp_after[member.row] = member.before, next_lcp
        if member.before == next_lcp == 0:
            lengths[member.row] = 0
        next_lcp = member.before
    results = {"before": lcp_before, "after": lcp_after, "length": lengths}
    columns = {name: stretch[name] for name in ("index", "first")}
    return pa.table(
        columns
        | {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def compute_longest_previous_factors(lcp_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``index`` and ``length``, each entry's maximum LCP with one whose ``first`` is lower.

    ``lcp_df`` holds each entry's suffix array ``index`` and its LCP with the entries ``before``
    and ``after`` it. Entries for which both are 0 may be omitted.
    """
    pending_df = lcp_df.select("index", "first", "before", "after")
    schema = pending_df.withColumn("length", lit(None).cast("long")).schema.toNullable()
    level_dfs, chunk_size = [], STRETCH_ENTRIES
    while not level_dfs or not pending_df.isEmpty():
        chunks = pending_df.groupBy(floor(col("index") / chunk_size))
        level_dfs.append(scratch.store(chunks.applyInArrow(close_intervals, schema)))
        pending_df = level_dfs[-1].filter(col("length").isNull())
        chunk_size = chunk_size * WIDENING
    return (
        reduce(DataFrame.union, level_dfs)
        .filter(col("length") > 0)
        .select("index", "length")
    )
