"""Deduplicate word-level substrings using difference-cover anchors.

A difference cover modulo v is a set of residues such that any two positions can be shifted into it
by the same k < v. If anchors of ``window - v + 1`` words are hashed only at those positions, two
identical windows always contain a matching anchor at the same offset, regardless of alignment.
Duplicate anchors are expanded to their surrounding windows, and only those candidates are
compared. Duplicates are grouped by hash rather than compared pairwise.
"""

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from postpulse.llm.arrays import (
    flag_run_starts,
    coverage_mask,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from postpulse.llm.chunks import (
    ChunkedCorpus,
    get_chunk_id,
    unpack_messages,
    find_first_occurrences,
    message_schema,
    pack_messages,
)

# Odd multipliers for two independent polynomial hashes.
KEY_BASE = np.uint64(0x9E3779B97F4A7C15)
CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def difference_cover(period: int) -> list[int]:
    """Greedily choose residues whose differences cover every residue, e.g. 0, 1, 3 modulo 7."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return cover


class HashedWords:
    """The 64-bit word hashes of a chunk's documents, flattened into one array."""

    def __init__(self, chunk: pa.Table):
        self.of_document = [text.split() for text in chunk["text"].to_pylist()]
        self.counts = np.array([len(words) for words in self.of_document], np.int64)
        all_words = chain.from_iterable(self.of_document)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, all_words), np.uint64)
        self.position = concat_ranges(np.zeros_like(self.counts), self.counts)
        self.remaining = np.repeat(self.counts, self.counts) - self.position
        self.rank = np.repeat(chunk["rank"].to_numpy(), self.counts)

    def hash_of(
        self, starts: np.ndarray, length: int, base: np.uint64 = KEY_BASE
    ) -> np.ndarray:
        acc = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            acc = acc * base + self.hashes[starts + offset]
        return mix64(acc)


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word is removed if it is part of ``window`` consecutive words that also occur in the original
    text of a document with a smaller id. Duplicates within a document, or across rows with the same
    id, are kept. Remaining words are joined with single spaces, null texts become empty strings,
    and other columns are dropped. Windows in different chunks are compared by a 96-bit hash.
    """
    period = (window + 1) // 2
    anchor_words = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))
    corpus = ChunkedCorpus(docs, chunk_bytes)
    buckets = corpus.buckets

    def compute_anchors(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        in_bounds = words.remaining >= anchor_words
        starts = np.flatnonzero(in_cover[words.position % period] & in_bounds)
        return starts, words.hash_of(starts, anchor_words)

    def emit_candidates(chunk: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit each distinct window that contains a shared anchor as a duplicate candidate."""
        words = HashedWords(chunk)
        starts, keys = compute_anchors(words)
        starts = starts[buckets.are_shared(keys, shared_anchors)]
        # Offset by period - 1 to avoid negative indices for windows around the first anchors.
        candidate_mask = coverage_mask(starts, period, len(words.rank) + period)
        starts = np.flatnonzero(
            candidate_mask[period - 1 : -1] & (words.remaining >= window)
        )
        keys = words.hash_of(starts, window)
        ranks = words.rank[starts]
        first_indices, is_repeated = find_first_occurrences(keys, ranks)
        return pack_messages(
            buckets.of(keys[first_indices]),
            get_chunk_id(chunk),
            keys=keys[first_indices],
            checks=words.hash_of(starts[first_indices], window, CHECK_BASE).astype(
                np.uint32
            ),
            ranks=ranks[first_indices],
            again=is_repeated,
        )

    def find_duplicates(candidates: pa.Table) -> pa.Table:
        """Send a window's minimum document rank to each chunk that has it in a later document."""
        bucket_ids, chunk_ids, keys, checksums, ranks, is_repeated = unpack_messages(
            candidates, keys=np.uint64, checks=np.uint32, ranks=np.int64, again=bool
        )
        order = np.lexsort((checksums, keys))
        is_run_start = flag_run_starts(keys[order], checksums[order])
        min_ranks = np.empty_like(ranks)
        min_ranks[order] = np.minimum.reduceat(
            ranks[order], np.flatnonzero(is_run_start)
        )[is_run_start.cumsum() - 1]
        is_dup = is_repeated | (min_ranks < ranks)
        return pack_messages(
            bucket_ids[is_dup],
            chunk_ids[is_dup],
            keys=keys[is_dup],
            ranks=min_ranks[is_dup],
        )

    def remove_duplicates(chunk: pa.Table, duplicates: pa.Table) -> pa.Table:
        words = HashedWords(chunk)
        _, _, keys, min_ranks = unpack_messages(
            duplicates, keys=np.uint64, ranks=np.int64
        )
        order = np.argsort(keys)
        starts = np.flatnonzero(words.remaining >= window)
        is_match, indices = find(keys[order], words.hash_of(starts, window))
        starts = starts[is_match]
        is_dup = min_ranks[order][indices[is_match]] < words.rank[starts]
        remove_mask = coverage_mask(starts[is_dup], window, len(words.rank))
        offsets = lengths_to_offsets(words.counts)
        keep_mask = (~remove_mask).tolist()
        texts = [
            b" ".join(compress(doc_words, keep_mask[start:end])).decode(
                errors="replace"
            )
            for doc_words, start, end in zip(words.of_document, offsets, offsets[1:])
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(remove_mask)[offsets]),
                "text": pa.array(texts, pa.string()),
            }
        )

    shared_anchors = corpus.shared_keys(
        lambda chunk: compute_anchors(HashedWords(chunk))[1]
    )
    candidates = corpus.with_answers(
        shared_anchors,
        emit_candidates,
        message_schema("keys", "checks", "ranks", "again"),
    )
    duplicates = candidates.groupBy("bucket").applyInArrow(
        find_duplicates, message_schema("keys", "ranks")
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return corpus.with_answers(duplicates, remove_duplicates, schema)
