"""Out-of-core duplicate substring detection for one shard of passages, using a suffix array.

Each batch of passages is deduplicated and spilled to the task's local disk. The text used to build
the suffix array is also stored on disk. Only one batch, a fixed-size count table and the block of
suffixes being sorted are held in memory.
"""

from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from postpulse.llm.arrays import from_binary, mix64, lengths_to_offsets, to_binary
from postpulse.llm.chunks import decompress, unpack_messages, pack_messages
from postpulse.llm.induced_sorting import (
    iter_block_slices,
    create_disk_array,
    sort_suffixes,
    create_spill_file,
)

# Fields a chunk sends per passage. ``again``: it also occurs in a later document of the chunk.
# ``crowds`` is not used here and is passed through to the match record.
PASSAGE_DTYPES = {
    "routes": np.uint32,
    "crowds": np.uint32,
    "sizes": np.uint8,
    "ranks": np.int64,
    "again": bool,
}

# Fields returned to the chunk, including the rank of a document containing the passage and a
# bitmask of the substrings that also occur at an even lower rank.
MATCH_DTYPES = {
    "keys": np.uint64,
    "crowds": np.uint32,
    "ranks": np.int64,
    "masks": np.uint32,
}

# In a shard, 0 terminates the text and 1 terminates a passage. UTF-8 never uses the highest byte
# values, so all bytes can be shifted up without overflow.
SEPARATOR = 1
BYTE_SHIFT = 2

# Number of slots for counting passages by routing key. Collisions only cause extra sorting.
ROUTE_SLOTS = 1 << 25

# Small enough to fit in the CPU cache.
KEY_BATCH_SIZE = 1 << 13


def hash_passages(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in vectorized batches, eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(sizes.astype(np.uint64))
    for batch_start in range(0, len(hashes), KEY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + KEY_BATCH_SIZE)
        last_word_starts = starts[batch] + np.maximum(sizes[batch] - 8, 0)
        excess_bits = 8 * np.maximum(8 - sizes[batch], 0).astype(np.uint64)
        for offset in range(0, sizes[batch].max(), 8):
            word = (
                words[np.minimum(starts[batch] + offset, last_word_starts)]
                << excess_bits
            )
            hashes[batch] = np.where(
                offset < sizes[batch], mix64(hashes[batch] + word), hashes[batch]
            )
    return hashes


class _PassageBatch(NamedTuple):
    """Distinct passages, plus the chunk, passage index and duplicate flag of each occurrence."""

    data: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray
    crowds: np.ndarray
    chunks: np.ndarray
    passages: np.ndarray
    later: np.ndarray


def _deduplicate_passages(sent: pa.RecordBatch) -> _PassageBatch:
    _, chunks, routes, crowds, sizes, ranks, repeats_in_chunk = unpack_messages(
        sent, **PASSAGE_DTYPES
    )
    data, _ = from_binary(decompress(sent["data"]), np.uint8)
    encoded = to_binary(data, lengths_to_offsets(sizes)).dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    min_ranks = np.full(len(distinct), ranks.max())
    source_rows = np.zeros(len(distinct), np.int64)
    np.minimum.at(min_ranks, passage_ids, ranks)
    source_rows[passage_ids] = np.arange(len(passage_ids))
    data, offsets = from_binary(distinct, np.uint8)
    return _PassageBatch(
        data=data,
        sizes=sizes[source_rows],
        keys=hash_passages(data, offsets[:-1], np.diff(offsets)),
        ranks=min_ranks,
        slots=routes[source_rows] % ROUTE_SLOTS,
        crowds=crowds[source_rows],
        chunks=chunks,
        passages=passage_ids,
        later=repeats_in_chunk | (min_ranks[passage_ids] < ranks),
    )


def _read_spilled_batches(spill_file: BinaryIO) -> Iterator[_PassageBatch]:
    end = spill_file.seek(0, 2)
    spill_file.seek(0)
    while spill_file.tell() < end:
        yield _PassageBatch(*(np.load(spill_file) for _ in _PassageBatch._fields))


class ShardText:
    """Disk-backed concatenation of up to ``passages`` passages totaling at most ``size`` bytes."""

    def __init__(self, passages: int, size: int):
        self._text = create_disk_array(size + passages + 1, np.uint8)
        self._places = create_disk_array(passages + 1, np.int64)
        self._ranks = create_disk_array(passages, np.int64)
        self._count = 0

    def extend(self, data: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> None:
        start, self._count = self._count, self._count + len(sizes)
        offsets = lengths_to_offsets(sizes)
        text_offsets = self._places[start] + offsets + np.arange(len(offsets))
        self._text[text_offsets[0] : text_offsets[-1]] = np.insert(
            data + BYTE_SHIFT, offsets[1:], SEPARATOR
        )
        self._places[start : self._count + 1] = text_offsets
        self._ranks[start : self._count] = ranks

    def _copies(self, suffixes: np.ndarray, lcp: np.ndarray, length: int):
        """Yield (group IDs, passage IDs, offsets in passage) of repeated substrings, per block."""
        text_offsets = self._places[: self._count + 1]
        num_groups = 0
        for block in iter_block_slices(len(suffixes)):
            matches_next = lcp[block] >= length
            matches_prev = np.append(lcp[block.start - 1] >= length, matches_next[:-1])
            match_indices = np.flatnonzero(matches_next | matches_prev)
            is_group_start = ~matches_prev[match_indices]
            positions = suffixes[block][match_indices].astype(np.int64)
            group_ids = num_groups - 1 + is_group_start.cumsum()
            num_groups = num_groups + int(is_group_start.sum())
            passage_ids = np.searchsorted(text_offsets, positions, "right") - 1
            in_bounds = positions + length < text_offsets[passage_ids + 1]
            yield group_ids[in_bounds], passage_ids[in_bounds], (
                positions - text_offsets[passage_ids]
            )[in_bounds]

    def earlier_strings(self, length: int) -> np.ndarray:
        """Return a bitmask per passage of the substrings also found in a lower-ranked passage."""
        text = self._text[: self._places[self._count] + 1]
        suffixes, lcp = sort_suffixes(text, 256, length)
        # Invert the ranks so that 0 in the zero-initialized file means no occurrence seen yet.
        max_rank = np.uint64(np.iinfo(np.int64).max)
        inverted_min_ranks = create_disk_array(len(text) // 2, np.uint64)
        masks = create_disk_array(self._count, np.uint32)
        ranks = self._ranks.view(np.uint64)
        for group_ids, passage_ids, _ in self._copies(suffixes, lcp, length):
            np.maximum.at(inverted_min_ranks, group_ids, max_rank - ranks[passage_ids])
        for group_ids, passage_ids, offsets in self._copies(suffixes, lcp, length):
            is_duplicate = max_rank - ranks[passage_ids] < inverted_min_ranks[group_ids]
            np.bitwise_or.at(
                masks,
                passage_ids[is_duplicate],
                (1 << offsets[is_duplicate]).astype(np.uint32),
            )
        return masks


def find_shard_duplicates(
    sent: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a match for each passage occurrence with a duplicate ``length``-byte substring to drop.

    Matches follow ``MATCH_DTYPES``. Identical substrings share a routing key, so a passage with a
    unique routing key is excluded from the suffix sort.
    """
    route_counts = np.zeros(ROUTE_SLOTS, np.uint8)
    num_passages = 0
    total_bytes = 0
    with create_spill_file() as spill_file:
        for batch in map(_deduplicate_passages, sent):
            slots, counts = np.unique(batch.slots, return_counts=True)
            route_counts[slots] = np.minimum(route_counts[slots] + counts, 2)
            num_passages, total_bytes = num_passages + len(
                batch.sizes
            ), total_bytes + len(batch.data)
            for values in batch:
                np.save(spill_file, values)

        text = ShardText(num_passages, total_bytes)
        for batch in _read_spilled_batches(spill_file):
            is_candidate = route_counts[batch.slots] > 1
            data = batch.data[np.repeat(is_candidate, batch.sizes)]
            text.extend(data, batch.sizes[is_candidate], batch.ranks[is_candidate])
        remaining_masks = text.earlier_strings(length)

        for batch in _read_spilled_batches(spill_file):
            is_candidate, masks = route_counts[batch.slots] > 1, np.zeros(
                len(batch.sizes), np.uint32
            )
            masks[is_candidate], remaining_masks = np.split(
                remaining_masks, [is_candidate.sum()]
            )
            has_match = batch.later | (masks[batch.passages] != 0)
            fields = zip(MATCH_DTYPES, (batch.keys, batch.crowds, batch.ranks, masks))
            matches = {
                name: values[batch.passages[has_match]] for name, values in fields
            }
            yield from pack_messages(0, batch.chunks[has_match], **matches).to_batches()
