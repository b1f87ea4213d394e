"""Build suffix and LCP arrays by induced sorting, keeping large arrays on the task's local disk.

This is SA-IS (Nong, Zhang and Chan, 2009) with LCP induction (Fischer, 2011), driven by priority
queues as in its external-memory variant (Bingmann, Fischer and Osipov, 2013). A suffix is L-type
if it is larger than the next one and S-type otherwise. An S-type suffix after an L-type one is an
LMS suffix, or seed. From the sorted LMS suffixes, a forward pass induces all L-type suffixes and a
backward pass all S-type suffixes. The LMS suffixes are sorted by naming (ranking) the LMS
substrings and recursively sorting the suffixes of the resulting reduced text.

Only one block of tuples is held in memory, and recursion stops once the reduced text fits in
memory. Per-symbol counters are also on disk, since deep in the recursion nearly every name is
distinct. LCP values are capped at a limit, since deduplication only checks whether they reach it.
"""

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from postpulse.llm.arrays import flag_run_starts, lengths_to_offsets

BLOCK = 1 << 16
NAMES_IN_MEMORY = 1 << 20
EMPTY = 0
UNKNOWN = 255


def create_spill_file() -> BinaryIO:
    """Create an anonymous file in Spark's spill directory, deleted on close or process exit."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def create_disk_array(size: int, dtype) -> np.ndarray:
    """Create a zero-filled array, memory-mapped to a spill file that lives as long as the array."""
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(size, 1)))[:size]


def iter_block_slices(size: int) -> Iterator[slice]:
    return (slice(start, min(start + BLOCK, size)) for start in range(0, size, BLOCK))


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int, known_lcp=0
):
    """Compute the LCP of pairs of distinct suffixes, comparing symbols from ``known_lcp`` on."""
    lcp = np.minimum(np.zeros(len(a), np.int64) + known_lcp, limit)
    active = np.flatnonzero(lcp < limit)
    while len(active):
        offsets = lcp[active]
        active = active[text[a[active] + offsets] == text[b[active] + offsets]]
        lcp[active] += 1
        active = active[lcp[active] < limit]
    return lcp


class SuffixQueue:
    """A disk-backed monotone priority queue of (suffix, LCP) tuples.

    Tuples are ordered by the suffix's first symbol and type, then by insertion order. The number
    of tuples per priority is known up front, so each priority has an append-only bucket in the
    file. A sequential read pops the tuples in order and leaves them in place as the result.
    Suffix positions are stored 1-based to distinguish them from empty slots.
    """

    def __init__(self, sizes: np.ndarray, suffixes: np.ndarray, prefixes: np.ndarray):
        self._heads, self.tails = (
            create_disk_array(len(sizes) + 1, np.int64) for _ in range(2)
        )
        for block in iter_block_slices(len(sizes)):
            heads = self._heads[block.start] + lengths_to_offsets(sizes[block])
            self._heads[block.start : block.stop + 1] = heads
        self.tails[:] = self._heads
        self.suffixes, self.prefixes = suffixes, prefixes
        self.front, self._reach = 0, 64

    def push(self, priorities: np.ndarray, suffixes: np.ndarray, lcp=None) -> None:
        """Append tuples to their buckets. The input must be sorted by priority."""
        starts = np.flatnonzero(flag_run_starts(priorities))
        counts = np.diff(starts, append=len(priorities))
        buckets = priorities[starts]
        slots = np.repeat(self.tails[buckets] - starts, counts) + np.arange(
            len(priorities)
        )
        self.tails[buckets] += counts
        self.suffixes[slots] = suffixes + 1
        if lcp is not None:
            self.prefixes[slots] = lcp

    def mark_seams(self, sizes: np.ndarray) -> None:
        """Set the LCP to ``UNKNOWN`` at the head of each bucket with a nonzero size."""
        for block in iter_block_slices(len(sizes)):
            self.prefixes[self._heads[block][sizes[block] > 0]] = UNKNOWN

    def pop(self) -> slice:
        """Pop up to one block of tuples that no later push can precede, and return their slice."""
        lookahead = self.suffixes[self.front : self.front + self._reach]
        count = int(np.argmax(lookahead == EMPTY)) or len(lookahead)
        self._reach = min(2 * count + 64, BLOCK)
        self.front += count
        return slice(self.front - count, self.front)


class _RangeMinStack:
    """A monotonic stack for range-minimum queries over the LCPs between two popped tuples."""

    def __init__(self, num_priorities: int):
        self._last_source = create_disk_array(num_priorities, np.int64)
        self._last_source.fill(-1)
        self._places = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.uint8)

    def between(
        self, popped: slice, lcp: np.ndarray, sources, priorities
    ) -> np.ndarray:
        """Return each source's LCP with the previous source of the same priority.

        ``sources`` must be sorted by priority.
        """
        is_bucket_start = flag_run_starts(priorities)
        source_lcp = np.full(len(sources), UNKNOWN, np.uint8)
        if len(sources):
            source_lcp[1:] = np.minimum.reduceat(np.append(lcp, lcp[:1]), sources + 1)[
                :-1
            ]
            buckets = priorities[is_bucket_start]
            first_sources = sources[is_bucket_start]
            prev_sources = self._last_source[buckets]
            stack_min = np.append(self._values, UNKNOWN)[
                np.searchsorted(self._places, prev_sources, "right")
            ]
            cross_block_min = np.minimum(
                stack_min, np.minimum.accumulate(lcp)[first_sources]
            )
            source_lcp[is_bucket_start] = np.where(
                prev_sources < 0, UNKNOWN, cross_block_min
            )
            self._last_source[buckets] = (
                sources[np.roll(is_bucket_start, -1)] + popped.start
            )
        running_min = np.minimum.accumulate(np.append(self._values, lcp)[::-1])
        min_indices = np.flatnonzero(flag_run_starts(running_min))[::-1]
        positions = np.append(self._places, np.arange(popped.start, popped.stop))
        self._places, self._values = (
            positions[::-1][min_indices],
            running_min[min_indices],
        )
        return source_lcp


class _RecursionLevel:
    """One SA-IS recursion level. ``classes`` holds ``2 * symbol``, plus 1 for S-type suffixes."""

    def __init__(self, text: np.ndarray, alphabet_size: int, limit: int):
        self.text = text
        self.limit = limit
        self.size = len(text)
        self.index = np.min_scalar_type(-self.size - 2)
        self.classes = create_disk_array(
            self.size, np.min_scalar_type(2 * alphabet_size)
        )
        self.sizes = create_disk_array(2 * alphabet_size, np.int64)
        next_is_s = True
        for block in reversed(list(iter_block_slices(self.size))):
            symbols = text[block].astype(np.int64)
            next_symbols = text[block.start + 1 : block.stop + 1]
            diffs = np.append(next_symbols, symbols[-1])[: len(symbols)] - symbols
            change_indices = np.where(diffs != 0, np.arange(len(diffs)), len(diffs))
            is_s = np.append(diffs > 0, next_is_s)[
                np.minimum.accumulate(change_indices[::-1])[::-1]
            ]
            self.classes[block], next_is_s = 2 * symbols + is_s, is_s[0]
            np.add.at(self.sizes, self.classes[block], 1)

        self.seed_sizes = create_disk_array(2 * alphabet_size, np.int64)
        lms_suffixes = create_disk_array(self.size // 2 + 1, self.index)
        count = 0
        for block in iter_block_slices(self.size):
            positions = np.arange(block.start, block.stop)
            positions = positions[self.are_seeds(positions)]
            np.add.at(self.seed_sizes, self.classes[positions], 1)
            lms_suffixes[count : count + len(positions)], count = (
                positions,
                count + len(positions),
            )
        self.seeds = lms_suffixes[:count]

    def are_seeds(self, suffixes: np.ndarray) -> np.ndarray:
        return (self.classes[suffixes] & 1) > (self.classes[suffixes - 1] & 1)

    def _scan(self, queue: SuffixQueue, backward: bool, with_lcp: bool) -> None:
        """Pop each suffix and push its predecessor if L-type (forward) or S-type (backward)."""
        min_stack = _RangeMinStack(len(self.sizes))
        max_class = len(self.sizes) - 1
        while queue.front < len(queue.suffixes):
            popped = queue.pop()
            predecessors = queue.suffixes[popped] - 2
            classes = self.classes[predecessors]
            sources = np.flatnonzero(((classes & 1) == backward) & (predecessors >= 0))
            priorities = max_class - classes[sources] if backward else classes[sources]
            order = np.argsort(priorities, kind="stable")
            sources = sources[order]
            priorities = priorities[order]
            induced_lcp = None
            if with_lcp:
                lcp = queue.prefixes[popped]
                # Only LCPs at bucket boundaries are not induced, so compute those directly.
                boundaries = np.flatnonzero(lcp == UNKNOWN) + popped.start
                a = queue.suffixes[boundaries] - 1
                b = queue.suffixes[boundaries - 1] - 1
                known_lcp = (boundaries == 0) * self.limit
                queue.prefixes[boundaries] = _common_prefix_lengths(
                    self.text, a, b, self.limit, known_lcp
                )
                induced_lcp = min_stack.between(popped, lcp, sources, priorities)
                induced_lcp = np.where(
                    induced_lcp == UNKNOWN,
                    UNKNOWN,
                    np.minimum(induced_lcp + 1, self.limit),
                )
            queue.push(priorities, predecessors[sources], induced_lcp)

    def induce(self, lms_suffixes: np.ndarray, lms_lcp: np.ndarray | None):
        """Induce the order of all suffixes, and their LCPs, from the order of the LMS suffixes."""
        with_lcp = lms_lcp is not None

        def create_queue(sizes: np.ndarray) -> SuffixQueue:
            total = int(sizes.sum())
            return SuffixQueue(
                sizes,
                create_disk_array(total, self.index),
                create_disk_array(total, np.uint8),
            )

        forward_sizes = create_disk_array(len(self.sizes), np.int64)
        forward_sizes[::2], forward_sizes[1::2] = self.sizes[::2], self.seed_sizes[1::2]
        forward_queue = create_queue(forward_sizes)
        for block in iter_block_slices(len(lms_suffixes)):
            classes = self.classes[lms_suffixes[block]]
            order = np.argsort(classes, kind="stable")
            forward_queue.push(
                classes[order],
                lms_suffixes[block][order],
                lms_lcp[block] if with_lcp else None,
            )
        forward_queue.mark_seams(self.seed_sizes)
        self._scan(forward_queue, False, with_lcp)

        backward_queue = create_queue(self.sizes[::-1])
        max_class = len(self.sizes) - 1
        for block in reversed(list(iter_block_slices(len(forward_queue.suffixes)))):
            suffixes = forward_queue.suffixes[block][::-1] - 1
            lcp = np.resize(
                forward_queue.prefixes[block.start + 1 : block.stop + 1], len(suffixes)
            )[::-1]
            classes = self.classes[suffixes]
            keep_mask = (classes & 1 == 0) | (suffixes == self.size - 1)
            backward_queue.push(
                max_class - classes[keep_mask], suffixes[keep_mask], lcp[keep_mask]
            )
        backward_queue.mark_seams(self.sizes[::-1])
        self._scan(backward_queue, True, with_lcp)

        for block in iter_block_slices(self.size):
            backward_queue.suffixes[block] -= 1
        backward_queue.prefixes[0] = 0
        return backward_queue.suffixes[::-1], backward_queue.prefixes[::-1]

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (the dense rank of each LMS substring) and its alphabet size."""
        presorted, _ = self.induce(self.seeds, None)
        lms_index_lookup = create_disk_array(self.size // 2 + 1, self.index)
        for block in iter_block_slices(len(self.seeds)):
            lms_index_lookup[self.seeds[block] // 2] = np.arange(
                block.start, block.stop
            )
        reduced_text = create_disk_array(len(self.seeds), self.index)
        num_names = 0
        prev_lms = np.zeros(0, self.index)
        for block in iter_block_slices(self.size):
            lms_suffixes = np.append(
                prev_lms, presorted[block][self.are_seeds(presorted[block])]
            )
            lms_indices = lms_index_lookup[lms_suffixes // 2]
            lengths = (
                self.seeds[np.minimum(lms_indices + 1, len(self.seeds) - 1)]
                - lms_suffixes
            )
            differs = flag_run_starts(lengths)
            active, offset = np.flatnonzero(~differs), 0
            while len(active):
                mismatch = (
                    self.text[lms_suffixes[active] + offset]
                    != self.text[lms_suffixes[active - 1] + offset]
                )
                differs[active[mismatch]] = True
                active = active[~mismatch & (lengths[active] > offset)]
                offset = offset + 1
            is_new_name = differs[len(prev_lms) :]
            reduced_text[lms_indices[len(prev_lms) :]] = (
                num_names - 1 + np.cumsum(is_new_name)
            )
            num_names = num_names + int(is_new_name.sum())
            prev_lms = lms_suffixes[-1:]
        return reduced_text, num_names


def _sort_in_memory(text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as ``sort_suffixes`` in memory, by prefix doubling on ties."""
    order = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    tied = np.arange(len(text))
    keys = text
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_group_start = flag_run_starts(keys[key_order])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] * len(text) + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order, np.append(
        _common_prefix_lengths(text, order[:-1], order[1:], limit), 0
    )


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's LCP with the next, capped at ``limit``.

    All symbols must be below ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if not 0 < limit < UNKNOWN:
        raise ValueError(f"limit must be from 1 to {UNKNOWN - 1}")
    if len(text) == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.uint8)

    level = _RecursionLevel(text, alphabet_size, limit)
    reduced_text, num_names = level.name_seeds()
    if len(reduced_text) <= NAMES_IN_MEMORY:
        order, reduced_lcp = _sort_in_memory(reduced_text, limit)
    elif num_names < len(reduced_text):
        order, reduced_lcp = sort_suffixes(reduced_text, num_names, limit)
    else:
        order = create_disk_array(len(reduced_text), level.index)
        reduced_lcp = create_disk_array(len(reduced_text), np.uint8)
        for block in iter_block_slices(len(reduced_text)):
            order[reduced_text[block]] = np.arange(block.start, block.stop)

    lms_suffixes = create_disk_array(len(order), level.index)
    lms_lcp = create_disk_array(len(order), np.uint8)
    for block in iter_block_slices(len(order)):
        lms_suffixes[block] = level.seeds[order[block]]
    for block in iter_block_slices(len(order) - 1):
        shifted_block = slice(block.start + 1, block.stop + 1)
        known_lcp = level.seeds[order[block] + reduced_lcp[block]] - lms_suffixes[block]
        lms_lcp[shifted_block] = _common_prefix_lengths(
            text, lms_suffixes[block], lms_suffixes[shifted_block], limit, known_lcp
        )
    return level.induce(lms_suffixes, lms_lcp)
