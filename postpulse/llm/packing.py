"""Pack document pieces into sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned from a length histogram whose size
depends on the capacity rather than the corpus. Spark then indexes the pieces in length order and
joins them to the plan to find each piece's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postpulse.llm.running import with_exclusive_prefix_sums
from postpulse.sources.scratch import store

SLOT_FIELDS = ["length", "first", "end", "per_bin", "first_sequence", "first_offset"]


def find_best_fit_subset(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Solves bounded subset sum with a bitset in which bit s is set if sum s is reachable. Long pieces
    are tried first to save short ones for later gaps, and the search stops at the first exact fit.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        remaining = min(available[length], capacity // length)
        batch_size = 1
        while remaining and not reachable >> capacity:
            count = min(batch_size, remaining)
            steps.append((length, count, reachable))
            reachable = (reachable | reachable << length * count) & capacity_mask
            remaining = remaining - count
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    subset = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            subset[length] += count
            total -= length * count
    return subset


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of bins that use it.

    A bin holds the longest remaining piece plus the subset that best fills the rest. The search
    would return the same pattern until its pieces run out, so those bins are allocated together.
    """
    available = +Counter(histogram)
    while available:
        longest = Counter([max(available)])
        pattern = longest + find_best_fit_subset(
            available - longest, capacity - max(longest)
        )
        n_bins = min(available[length] // count for length, count in pattern.items())
        available -= Counter(
            {length: count * n_bins for length, count in pattern.items()}
        )
        yield pattern, n_bins


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return the packing plan as piece index ranges, with fields in ``SLOT_FIELDS`` order."""
    next_index, total = {}, 0
    for length in sorted(histogram):
        next_index[length], total = total, total + histogram[length]
    slots, sequence_id = [], 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            start, next_index[length] = (
                next_index[length],
                next_index[length] + count * n_bins,
            )
            slots.append(
                (length, start, next_index[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += n_bins
    return slots


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets a unique position, and a sequence's pieces are contiguous
    from offset 0. Pieces of equal length are ordered by a hash of their ids to avoid packing
    adjacent documents together. Raises ``ValueError`` if any length is outside 1 to ``capacity``.
    """
    sort_hash = xxhash64("doc_id", "piece").alias("draw")
    payload = struct("*").dropFields("sequence_id", "offset").alias("piece")
    keyed_pieces = store(pieces.select(col("length").cast("long"), sort_hash, payload))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = _plan_slots(histogram, capacity)
    columns = {
        name: pa.array([s[i] for s in slots], "int64")
        for i, name in enumerate(SLOT_FIELDS)
    }
    plan = broadcast(pieces.sparkSession.createDataFrame(pa.table(columns)))

    indexed = with_exclusive_prefix_sums(
        keyed_pieces, ["length", "draw"], {"number": lit(1)}
    )
    index = col("number") - col("first")
    per_bin = col("per_bin")
    assigned = indexed.join(plan, "length").filter(
        (index >= 0) & (col("number") < col("end"))
    )
    return assigned.select(
        "piece.*",
        (col("first_sequence") + floor(index / per_bin)).alias("sequence_id"),
        (col("first_offset") + index % per_bin * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``token_ids`` and piece start ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        sorted_pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), sorted_pieces["offset"].alias("offsets")
    )
