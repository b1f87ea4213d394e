"""Exact substring deduplication using one suffix array per shard.

Identical fixed-length byte windows must land in the same shard. Each window is therefore
partitioned by its minimizer, the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
2003), and consecutive windows with the same minimizer are grouped into a passage. A passage with a
unique minimizer contains no duplicates and is not shuffled. Passages are deduplicated before and
after the shuffle to limit skew, and those that still share a minimizer go into a suffix array,
where adjacent suffixes with a common prefix of the full window length identify duplicates.

A common phrase in many different contexts would still overload one shard. Passages with such a hot
minimizer are split into individual windows, each partitioned by a hash of all its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.arrays import (
    flag_run_starts,
    coverage_mask,
    find,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from postpulse.llm.chunks import (
    HALF_BITS,
    ChunkedCorpus,
    get_chunk_id,
    compress,
    unpack_messages,
    find_first_occurrences,
    message_schema,
    pack_messages,
)
from postpulse.llm.induced_sorting import iter_block_slices
from postpulse.llm.suffix_shards import (
    PASSAGE_DTYPES,
    MATCH_DTYPES,
    find_shard_duplicates,
    hash_passages,
)

# Maximum windows per passage: each window takes one bit of a 32-bit mask.
PASSAGE_STRINGS = 32
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# A minimizer is likely to be flagged hot once its distinct passages fill this fraction of a chunk.
HOT_KEY_FRACTION = 1 / 16


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by repeatedly combining two overlapping halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left * HASH_BASE
    return (product ^ product >> np.uint64(29)) + right


@dataclass(frozen=True)
class Passages:
    """Runs of consecutive ``length``-byte windows in a chunk that share a minimizer and document."""

    length: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    strings: np.ndarray
    ranks: np.ndarray
    minimizers: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Table, length: int) -> "Passages":
        data, offsets = from_binary(chunk["text"], np.uint8)
        kgram_size = length // 2 + 1
        minimizers = np.zeros(len(data), np.uint64)
        padded = np.append(data, np.zeros(length, np.uint8))
        for block in iter_block_slices(len(data)):
            block_bytes = padded[block.start : block.stop + length - 1].astype(
                np.uint64
            )
            kgram_hashes = mix64(
                _reduce_sliding_windows(block_bytes, kgram_size, _hash_pair)
            )
            minimizers[block] = _reduce_sliding_windows(
                kgram_hashes, length - kgram_size + 1, np.minimum
            )

        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.append(flag_run_starts(minimizers), True)
        is_boundary[offsets] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        runs = np.flatnonzero(bounds[:-1] < start_limits[doc_idx])
        part_counts = -(-np.diff(bounds)[runs] // PASSAGE_STRINGS)
        part_idx = concat_ranges(np.zeros_like(part_counts), part_counts)
        runs = np.repeat(runs, part_counts)
        starts = bounds[runs] + part_idx * PASSAGE_STRINGS
        window_counts = np.minimum(bounds[runs + 1] - starts, PASSAGE_STRINGS)
        ranks = chunk["rank"].to_numpy()[doc_idx[runs]]
        # Minimum hashes skew low, so rehash them to distribute evenly across shards.
        return cls(
            length,
            data,
            offsets,
            starts,
            window_counts,
            ranks,
            mix64(minimizers[starts]),
        )

    def take(self, selection: np.ndarray) -> "Passages":
        passage_fields = ("starts", "strings", "ranks", "minimizers")
        return replace(
            self, **{name: getattr(self, name)[selection] for name in passage_fields}
        )

    def split(self, is_hot: np.ndarray) -> tuple["Passages", np.ndarray]:
        """Split hot passages into single windows; return all passages and a mask of the splits."""
        part_counts = np.where(is_hot, self.strings, 1)
        exploded = self.take(np.repeat(np.arange(len(part_counts)), part_counts))
        is_split = np.repeat(is_hot, part_counts)
        window_counts = np.where(is_split, 1, exploded.strings)
        return (
            replace(
                exploded,
                starts=concat_ranges(self.starts, part_counts),
                strings=window_counts,
            ),
            is_split,
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.strings + self.length - 1

    @property
    def crowds(self) -> np.ndarray:
        """A nonzero 32-bit fingerprint of each minimizer."""
        return self.minimizers.astype(np.uint32) | 1

    def keys(self) -> np.ndarray:
        return hash_passages(self.data, self.starts, self.sizes)


def _classify_minimizers(
    corpus: ChunkedCorpus, length: int, sample_interval: int
) -> DataFrame:
    """Return messages listing each chunk's shared and hot (``crowded``) minimizers.

    One in ``sample_interval`` distinct passages is sampled by hash, which flags its minimizer as
    hot. Duplicates therefore have no effect, each chunk emits one entry per minimizer, and a
    minimizer with ``20 * sample_interval`` distinct passages is missed with probability about 2e-9.
    """
    buckets = corpus.buckets
    schema = message_schema("keys", "crowded")

    def emit_minimizers(chunk: pa.Table) -> pa.Table:
        passages = Passages.of(chunk, length)
        short_keys = buckets.shorten(passages.minimizers)
        sampled_keys = np.sort(short_keys[passages.keys() % sample_interval == 0])
        short_keys = np.sort(short_keys)
        short_keys = short_keys[flag_run_starts(short_keys)]
        fields = {
            "keys": short_keys.astype(np.uint32),
            "crowded": find(sampled_keys, short_keys)[0],
        }
        return pack_messages(short_keys >> HALF_BITS, get_chunk_id(chunk), **fields)

    def classify_bucket(messages: pa.Table) -> pa.Table:
        bucket_ids, chunk_ids, keys, is_sampled = unpack_messages(
            messages, keys=np.uint32, crowded=bool
        )
        sorted_keys = np.sort(keys)
        is_hot = find(np.unique(keys[is_sampled]), keys)[0]
        should_emit = is_hot | find(sorted_keys[~flag_run_starts(sorted_keys)], keys)[0]
        return pack_messages(
            bucket_ids[should_emit],
            chunk_ids[should_emit],
            keys=keys[should_emit],
            crowded=is_hot[should_emit],
        )

    return (
        corpus.each_chunk(emit_minimizers, schema)
        .groupBy("bucket")
        .applyInArrow(classify_bucket, schema)
    )


def route_passages(corpus: ChunkedCorpus, length: int, chunk_bytes: int) -> DataFrame:
    """Return messages routing each chunk's distinct candidate passages to their shards."""
    buckets = corpus.buckets

    def emit_passages(chunk: pa.Table, minimizer_flags: pa.Table) -> pa.Table:
        passages = Passages.of(chunk, length)
        passages = passages.take(
            buckets.are_shared(passages.minimizers, minimizer_flags)
        )
        bucket_ids, _, low_bits, hot = unpack_messages(
            minimizer_flags, keys=np.uint32, crowded=bool
        )
        hot = np.sort((bucket_ids.astype(np.uint64) << HALF_BITS | low_bits)[hot])
        passages, is_split = passages.split(
            find(hot, buckets.shorten(passages.minimizers))[0]
        )

        keys = passages.keys()
        partition_keys = np.where(is_split, keys, passages.minimizers)
        first_idx, has_later_duplicate = find_first_occurrences(keys, passages.ranks)
        order = np.argsort(partition_keys[first_idx])
        selected = first_idx[order]
        has_later_duplicate = has_later_duplicate[order]
        passages = passages.take(selected)
        shards = buckets.of(partition_keys[selected])
        messages = pack_messages(
            shards,
            get_chunk_id(chunk),
            routes=partition_keys[selected].astype(np.uint32),
            crowds=passages.crowds * is_split[selected],
            sizes=passages.sizes.astype(np.uint8),
            ranks=passages.ranks,
            again=has_later_duplicate,
        )
        shard_offsets = lengths_to_offsets(passages.sizes)[
            np.append(np.flatnonzero(flag_run_starts(shards)), len(shards))
        ]
        data = passages.data[concat_ranges(passages.starts, passages.sizes)]
        return messages.append_column("data", compress(to_binary(data, shard_offsets)))

    minimizer_flags_df = _classify_minimizers(
        corpus, length, int(chunk_bytes * HOT_KEY_FRACTION) // length + 1
    )
    return corpus.with_answers(
        minimizer_flags_df, emit_passages, message_schema(*PASSAGE_DTYPES, "data")
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of UTF-8 text is removed if it lies in a ``length``-byte window that also occurs in an
    input document with a smaller id. ``spans`` are the maximal removed ranges, ``[start, end)``,
    and may split a multibyte character. Duplicates within a document or between rows with the same
    id are retained. Null text is treated as empty, and all other columns are dropped.
    """
    if not 2 <= length <= 200:
        raise ValueError("length must be from 2 to 200")

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_shard_duplicates(batches, length)

    def remove_duplicates(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        _, _, keys, hot_fingerprints, min_ranks, masks = unpack_messages(
            matches, **MATCH_DTYPES
        )
        all_passages = Passages.of(chunk, length)
        order = np.argsort(keys)
        # Fingerprints can collide, so passages that appear hot are also looked up unsplit.
        hot_passages = all_passages.take(
            find(np.unique(hot_fingerprints), all_passages.crowds)[0]
        )
        starts = []
        for passages in (all_passages, hot_passages.split(hot_passages.strings > 1)[0]):
            is_matched, match_idx = find(keys[order], passages.keys())
            match_idx = order[match_idx[is_matched]]
            passages = passages.take(is_matched)
            duplicate_masks = np.where(
                min_ranks[match_idx] < passages.ranks, 0xFFFFFFFF, masks[match_idx]
            )
            window_idx = concat_ranges(
                np.zeros_like(passages.strings), passages.strings
            )
            is_duplicate = (
                np.repeat(duplicate_masks, passages.strings) >> window_idx & 1 == 1
            )
            starts.append(
                (np.repeat(passages.starts, passages.strings) + window_idx)[
                    is_duplicate
                ]
            )
        is_removed = coverage_mask(
            np.concatenate(starts), length, len(all_passages.data)
        )
        return _remove_spans(
            chunk["doc_id"], all_passages.data, all_passages.offsets, is_removed
        )

    corpus = ChunkedCorpus(docs, chunk_bytes)
    shards = route_passages(corpus, length, chunk_bytes).groupBy("bucket")
    matches_df = shards.applyInArrow(find_duplicates, message_schema(*MATCH_DTYPES))
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return corpus.with_answers(matches_df, remove_duplicates, schema)


def _remove_spans(
    doc_ids: pa.ChunkedArray,
    data: np.ndarray,
    offsets: np.ndarray,
    is_removed: np.ndarray,
):
    is_boundary = np.append(flag_run_starts(is_removed), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary(
                data[~is_removed],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
