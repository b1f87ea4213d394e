"""Exact deduplication with a two-pass Bloom filter as a prefilter.

The build pass sets a few bits in one 64-bit word per digest and tracks which bits are set twice.
The probe pass checks each row against those bits. A row with any bit missing is unique and skips
the shuffle; only duplicate candidates are shuffled and grouped. False positives affect
performance, not correctness.

A small filter is broadcast for the probe pass. A large filter stays distributed: each segment
sends each block of rows only the words that may match in that block.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from postpulse.llm.arrays import flag_run_starts, from_binary, to_binary
from postpulse.llm.documents import WHITESPACE_PATTERN, rank, text_or_empty
from postpulse.operators.joins import lookup_join
from postpulse.session import clone_session
from postpulse.sources.scratch import Scratch, store, stored

RESULT_COLS = ["keep_id", "group_size", "kept", "text_sha256"]

ROWS_PER_WORD = 2
BITS_PER_ROW = 4
SEGMENT_WORDS = 1 << 14
CELL_DTYPE = np.dtype([("word", "<i8"), ("once", "<i8"), ("twice", "<i8")])

ROWS_PER_BUCKET = 1 << 19
MAX_BUCKETS = 100_000


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each whitespace run to a single space."""
    return sha2(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "), 256)


def _with_filter_cells(rows: DataFrame, key_col: str, num_words: int) -> DataFrame:
    """Add the key's filter ``word`` and ``bits`` (one per lane), and partition id as ``block``."""
    lane_width = 64 // BITS_PER_ROW
    positions = (
        lane_width * n + pmod(xxhash64(key_col, lit(n)), lane_width)
        for n in range(BITS_PER_ROW)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return rows.withColumns(
        {
            "word": pmod(xxhash64(key_col), lit(num_words)),
            "bits": reduce(lambda a, b: a.bitwiseOR(b), bits),
            "block": spark_partition_id(),
        }
    )


def _merge_cells(cells: np.ndarray) -> np.ndarray:
    """Merge to one cell per word, sorted by word. Bits shared by two cells are set in ``twice``."""
    cells = cells[np.argsort(cells["word"], kind="stable")]
    while not (is_start := flag_run_starts(cells["word"])).all():
        index = np.arange(len(cells))
        odd = np.flatnonzero((index - np.maximum.accumulate(index * is_start)) % 2)
        once, twice = cells["once"], cells["twice"]
        twice[odd - 1] |= twice[odd] | (once[odd - 1] & once[odd])
        once[odd - 1] |= once[odd]
        cells = np.delete(cells, odd)
    return cells


def _group_cells_by_segment(rows: DataFrame) -> GroupedData:
    """Build the ``cells`` for each ``block`` and group them by filter segment (the build pass).

    Cells are pre-aggregated within each block, so a hot key produces only one cell per block.
    """

    def build_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [np.column_stack(batch.columns) for batch in batches]
        blocks, words, bits = np.concatenate([np.zeros((0, 3), np.int64), *arrays]).T
        for block in np.unique(blocks):
            in_block = blocks == block
            cells = np.zeros(in_block.sum(), CELL_DTYPE)
            cells["word"], cells["once"] = words[in_block], bits[in_block]
            cells = _merge_cells(cells)
            segments = cells["word"] // SEGMENT_WORDS
            starts = np.flatnonzero(flag_run_starts(segments))
            packed = to_binary(cells, np.append(starts, len(cells)))
            columns = [segments[starts], np.full(len(starts), block, np.int32), packed]
            yield pa.record_batch(columns, ["segment", "block", "cells"])

    bits_df = rows.select("block", "word", "bits")
    return bits_df.mapInArrow(
        build_cells, "segment long, block int, cells binary"
    ).groupBy("segment")


def _probe_by_broadcast(rows: DataFrame, num_words: int) -> DataFrame:
    def merge_segment(segment: pa.Table) -> pa.Table:
        cells = _merge_cells(from_binary(segment["cells"], CELL_DTYPE)[0])
        return pa.table(
            {"cells": [cells[_has_enough_bits_set(cells["twice"])].tobytes()]}
        )

    merged = (
        _group_cells_by_segment(rows)
        .applyInArrow(merge_segment, "cells binary")
        .toArrow()
    )
    cells = from_binary(merged["cells"], CELL_DTYPE)[0]
    twice = np.zeros(num_words, np.int64)
    twice[cells["word"]] = cells["twice"]
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(twice)

    @arrow_udf("long")
    def look_up(word_indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value[word_indices.to_numpy()])

    try:
        return _store_flagged_rows(
            rows.withColumn("twice", look_up("word")), Scratch(rows.sparkSession)
        )
    finally:
        broadcast_filter.destroy()


def _has_enough_bits_set(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)) >= BITS_PER_ROW


@contextmanager
def _bucketed_by_block(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield a temporary bucketed table, so joins whose keys include ``block`` don't shuffle it.

    ``count`` is the approximate row count. Each task holds one block, so it writes a single file
    and the write needs no shuffle.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(max(count // ROWS_PER_BUCKET, num_partitions), MAX_BUCKETS)
    table = f"`{spark.catalog.currentDatabase()}`.digests_{uuid4().hex}"
    read_session = clone_session(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
    with Scratch(spark) as scratch:
        rows.write.bucketBy(num_buckets, "block").saveAsTable(
            table, "parquet", path=scratch.new_path()
        )
        try:
            yield read_session.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")


def _probe_by_join(rows: DataFrame) -> DataFrame:
    def probe_segment(segment: pa.Table) -> pa.Table:
        cells, offsets = from_binary(segment["cells"], CELL_DTYPE)
        blocks = np.repeat(segment["block"].to_numpy(), np.diff(offsets))
        merged = _merge_cells(cells)
        twice = merged["twice"][np.searchsorted(merged["word"], cells["word"])]
        hits = np.flatnonzero(_has_enough_bits_set(twice & cells["once"]))
        # Deduplicate on the (block, word) join key, since several tasks may read the same block.
        hits = hits[np.lexsort((cells["word"][hits], blocks[hits]))]
        hits = hits[flag_run_starts(blocks[hits], cells["word"][hits])]
        return pa.table(
            {"block": blocks[hits], "word": cells["word"][hits], "twice": twice[hits]}
        )

    hits_df = _group_cells_by_segment(rows).applyInArrow(
        probe_segment, "block int, word long, twice long"
    )
    return rows.join(hits_df, ["block", "word"], "left")


def _store_flagged_rows(probed_df: DataFrame, scratch: Scratch) -> DataFrame:
    is_candidate = col("twice").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    flagged_df = probed_df.withColumn("suspect", is_candidate)
    return scratch.store(flagged_df.drop("block", "word", "bits", "twice"))


def flag_duplicate_candidates(
    rows: DataFrame, key_col: str, count: int, filter_bytes: int
) -> DataFrame:
    """Run both passes over about ``count`` rows and flag possible duplicate keys as ``suspect``."""
    num_words = count // ROWS_PER_WORD + 1
    cells_df = _with_filter_cells(rows, key_col, num_words)
    if 8 * num_words <= filter_bytes:
        with stored(cells_df) as stored_df:
            return _probe_by_broadcast(stored_df, num_words)
    with _bucketed_by_block(cells_df, count) as stored_df:
        return _store_flagged_rows(
            _probe_by_join(stored_df), Scratch(rows.sparkSession)
        )


def mark_exact_copies(
    docs: DataFrame, carry: list[str] | None = None, filter_bytes: int = 32 << 20
) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` added.

    Texts are duplicates if they match after collapsing whitespace runs; null and empty texts are
    equal. Exactly one row per duplicate group is marked as kept: one with the smallest id, nulls
    last. ``carry`` lists the input columns to pass through (all by default); omitting the text
    avoids materializing it.

    The filter uses four bytes per row and is broadcast if it fits in ``filter_bytes``. Otherwise
    it is joined to a bucketed table that exists in the current database for the duration of the
    call. Neither the job count nor the false positive rate grows with corpus size.
    """
    payload = struct(*(carry or ["*"])).dropFields(*RESULT_COLS).alias("document")
    sort_key = struct(
        rank(), monotonically_increasing_id().alias("row"), "doc_id"
    ).alias("place")
    digests_df = docs.select(payload, sort_key, text_digest().alias("text_sha256"))
    flagged_df = flag_duplicate_candidates(
        digests_df, "text_sha256", docs.count(), filter_bytes
    )

    candidates_df = flagged_df.filter("suspect")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("place").alias("first"), F.count("*").alias("group_size")
    )
    unique_df = flagged_df.filter(~col("suspect")).withColumns(
        {"first": col("place"), "group_size": lit(1).cast("long")}
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, store(groups_df), "text_sha256", "inner")
    ).select(
        "document.*",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.row") == col("place.row")).alias("kept"),
        "text_sha256",
    )
