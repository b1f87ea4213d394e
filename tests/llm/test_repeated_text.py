"""Compare word-, byte- and line-level deduplication with brute-force references."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import induced_sorting, queries
from postpulse.llm.chunks import ChunkedCorpus
from postpulse.llm.line_dedup import delete_repeated_lines, compute_repeat_lengths
from postpulse.llm.substring_dedup import difference_cover, remove_repeated_windows
from postpulse.llm.suffix_dedup import remove_repeated_bytes, route_passages
from postpulse.llm.suffix_shards import ShardText, hash_passages
from postpulse.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    rank,
    make_overlapping_rows,
    with_conflicting_columns,
    split_words,
)


def reference_removed_positions(sequences: list[tuple], width: int) -> list[set[int]]:
    """For each (doc_id, sequence), return the positions in windows shared with a lower doc_id."""
    first_rank = {}
    for doc_id, items in sorted(sequences, key=lambda row: rank(row[0])):
        for start in range(len(items) - width + 1):
            first_rank.setdefault(items[start : start + width], rank(doc_id))
    return [
        {
            pos
            for start in range(len(items) - width + 1)
            if first_rank[items[start : start + width]] < rank(doc_id)
            for pos in range(start, start + width)
        }
        for doc_id, items in sequences
    ]


@pytest.mark.parametrize("period", range(1, 40))
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5


@pytest.mark.parametrize("window", [13, 4])
def test_word_window_dedup_matches_brute_force(spark, window):
    rows = make_overlapping_rows(150) + make_edge_case_rows()
    sequences = [(row[0], tuple(split_words(row[1]))) for row in rows]
    expected = Counter()
    for (doc_id, words), removed in zip(
        sequences, reference_removed_positions(sequences, window)
    ):
        retained = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[doc_id, len(words), len(removed), retained.decode()] += 1
    result_df = remove_repeated_windows(
        with_conflicting_columns(documents(spark, rows)), window, chunk_bytes=9_000
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def assert_byte_strings_match_brute_force(
    spark, rows: list[tuple], length: int
) -> None:
    sequences = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = Counter()
    for (doc_id, data), removed in zip(
        sequences, reference_removed_positions(sequences, length)
    ):
        runs = [
            list(run)
            for _, run in groupby(enumerate(sorted(removed)), lambda x: x[1] - x[0])
        ]
        spans = tuple((run[0][1], run[-1][1] + 1) for run in runs)
        retained = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected[doc_id, len(data), spans, retained] += 1
    result_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), length, chunk_bytes=9_000
    )
    assert expected == Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def make_rows_with_common_phrase(count: int) -> list[tuple]:
    phrase = "all rights to this page remain reserved"
    return [
        (n, f"{make_random_text(n, 12)} {phrase} {make_random_text(count + n, 12)}")
        for n in range(count)
    ]


@pytest.mark.parametrize("length", [50, 9])
def test_byte_dedup_matches_brute_force(spark, length):
    assert_byte_strings_match_brute_force(
        spark, make_overlapping_rows(150) + make_edge_case_rows(), length
    )


def test_byte_dedup_finds_duplicates_across_arrow_batches(spark, configured):
    rows = (
        make_overlapping_rows(300)
        + make_rows_with_common_phrase(1_000)
        + make_edge_case_rows()[:10]
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_byte_strings_match_brute_force(spark, rows, 50)


def test_common_phrase_does_not_skew_shards(spark):
    corpus = ChunkedCorpus(
        documents(spark, make_rows_with_common_phrase(20_000)), 30_000
    )
    routed_df = route_passages(corpus, 50, 30_000).selectExpr(
        "bucket", "length(sizes) AS passages"
    )
    passage_counts = [
        count for _, count in routed_df.groupBy("bucket").sum("passages").collect()
    ]
    assert sum(passage_counts) > 20_000 and corpus.buckets.count > 30
    assert max(passage_counts) < 2 * sum(passage_counts) / corpus.buckets.count


@given(st.text("ab\x00", max_size=24))
def test_passage_hashes_match_iff_passages_are_equal(text):
    spans = list(combinations(range(len(text) + 1), 2))
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    hashes = hash_passages(
        np.frombuffer(text.encode(), np.uint8), starts, ends - starts
    ).tolist()
    passages = [text[start:end] for start, end in spans]
    assert len(set(hashes)) == len(set(passages)) == len(set(zip(hashes, passages)))


RANKS = st.sampled_from([-(2**63), -1, 0, 1, 2**63 - 1])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=3, max_size=12), RANKS)))
def test_finds_duplicates_across_suffix_array_blocks(passages):
    shard_text = ShardText(len(passages), sum(len(passage) for passage, _ in passages))
    for passage, doc_rank in passages:
        shard_text.extend(
            np.frombuffer(passage.encode(), np.uint8), [len(passage)], [doc_rank]
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(induced_sorting, "BLOCK", 3)
        masks = shard_text.earlier_strings(3).tolist()
    for (passage, doc_rank), mask in zip(passages, masks, strict=True):
        earlier_text = " ".join(
            other for other, other_rank in passages if other_rank < doc_rank
        )
        assert mask == sum(
            1 << n
            for n in range(len(passage) - 2)
            if passage[n : n + 3] in earlier_text
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 6),
    st.sampled_from([2, 50]),
    st.sampled_from([3, 1_000]),
    st.sampled_from([0, 8, 1_000]),
)
def test_induced_sorting_matches_naive_sort(
    symbols, repeats, max_lcp, block_size, names_in_memory
):
    text = bytes([*symbols * repeats, 0])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(induced_sorting, "BLOCK", block_size)
        patch.setattr(induced_sorting, "NAMES_IN_MEMORY", names_in_memory)
        suffix_array, lcp = induced_sorting.sort_suffixes(
            np.frombuffer(text, np.uint8), 4, max_lcp
        )
    order = sorted(range(len(text)), key=lambda start: text[start:])
    uncapped_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert suffix_array.tolist() == order
    assert lcp.tolist() == [min(length, max_lcp) for length in uncapped_lcp] + [0]


def test_suffix_sort_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(induced_sorting, "BLOCK", 512)
    monkeypatch.setattr(induced_sorting, "NAMES_IN_MEMORY", 512)
    text = f"{make_random_text(1, 80_000)} {make_random_text(1, 20_000)}\0".encode()
    tracemalloc.start()
    try:
        suffix_array, lcp = induced_sorting.sort_suffixes(
            np.frombuffer(text, np.uint8), 256, 50
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text) / 2

    # Suffixes are sorted if and only if their (first symbol, rank of remaining suffix) pairs are.
    assert (np.sort(suffix_array) == np.arange(len(text))).all()
    ranks = np.append(np.argsort(suffix_array), 0)
    symbols = np.frombuffer(text, np.uint8).astype(np.int64)
    assert (
        np.diff(symbols[suffix_array] * len(text) + ranks[suffix_array + 1]) > 0
    ).all()
    prefixes = [text[start : start + 50] for start in suffix_array.tolist()]
    assert (lcp[:-1] == 50).tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]


def reference_dedupe_line_runs(
    texts: list[str], min_lines: int, min_chars: int, min_copies: int
) -> list[str]:
    """Deduplicate lines by checking every run of every length. `texts` must be in document order."""
    run_counts = Counter(
        tuple(lines[start:end])
        for lines in (
            [line for line in text.split("\n") if line.strip()] for text in texts
        )
        for start, end in combinations(range(len(lines) + 1), 2)
    )
    seen, cleaned = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank = [n for n, line in enumerate(lines) if line.strip()]
        duplicates = set()
        for start in range(len(nonblank)):
            for end in range(start + 1, len(nonblank) + 1):
                run = tuple(lines[n] for n in nonblank[start:end])
                is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (is_long or run_counts[run] >= min_copies):
                    duplicates.update(range(start, end))
                seen.add(run)
        blanks = {
            n
            for k in duplicates
            if k + 1 in duplicates
            for n in range(nonblank[k], nonblank[k + 1])
        }
        removed = blanks | {nonblank[k] for k in duplicates}
        cleaned.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
    return cleaned


# No common line reaches 10,000 occurrences, some reach 90, and all reach 5.
@pytest.mark.parametrize(
    "min_lines, min_copies", [(3, 10_000), (5, 10_000), (3, 90), (5, 5)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, min_lines, min_copies):
    monkeypatch.setattr("postpulse.llm.running.SLICE_ROWS", 20)
    rng = random.Random(min_lines)
    common_lines = [
        "a",
        "b",
        "c",
        "",
        " ",
        "twelve chars",
        "a line that is long by itself",
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, f"once {n} {k}"])
            for k in range(rng.randrange(1, 25))
        )
        for n in range(60)
    ]
    docs = documents(spark, list(enumerate(texts)))
    result_df = delete_repeated_lines(
        docs, min_lines, min_chars=20, min_copies=min_copies
    )
    expected = reference_dedupe_line_runs(texts, min_lines, 20, min_copies)
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_frequent_short_footer_is_kept_only_in_first_document(spark):
    # Synthetic pages in which the line after the footer repeats only a few times.
    pages = [
        [f"top {n}", "All rights reserved.", f"p. {n // 4}", f"end {n}"]
        for n in range(40)
    ]
    docs = documents(spark, [(n, "\n".join(lines)) for n, lines in enumerate(pages)])
    actual = delete_repeated_lines(docs).orderBy("doc_id").collect()
    expected = [pages[0], *([header, *rest] for header, _, *rest in pages[1:])]
    assert [row.text.split("\n") for row in actual] == expected


def test_line_dedup_handles_edge_case_rows(spark):
    rows = [
        (1, "x\ny\nz"),
        (1, "x\ny\nz"),
        (2, "own\nx\n\ny\nz\nx"),
        (3, None),
        (4, ""),
        (5, "same\n" * 5_000),
        (None, "x\ny\nz"),
    ]
    actual = delete_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_removed, *map(tuple, r.runs)) for r in actual
    ) == {
        (1, "x\ny\nz", 0): 2,
        (2, "own\nx", 4, (1, 4)): 1,
        (3, None, 0): 1,
        (4, "", 0): 1,
        (5, "same\n", 4_999, (1, 4_999)): 1,
        (None, "", 3, (0, 2)): 1,
    }
    assert {(row["rank"], row["odd.name"]) for row in actual} == {("theirs", "theirs")}


@pytest.mark.parametrize(
    "operator", [remove_repeated_windows, remove_repeated_bytes, delete_repeated_lines]
)
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_dedup_handles_empty_input_and_null_text(spark, operator, rows):
    assert len(operator(documents(spark, rows)).collect()) == len(rows)


def test_suffix_array_dedup_reuses_text_shuffle_across_passes(spark, data_dir):
    result_df = queries.suffix_array_dedup(spark, str(data_dir / "sf0.001"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2


def test_repeat_lengths_match_longest_earlier_run(spark, monkeypatch):
    monkeypatch.setattr("postpulse.llm.lcp_intervals.STRETCH_ENTRIES", 7)
    monkeypatch.setattr("postpulse.llm.lcp_intervals.WIDENING", 8)
    monkeypatch.setattr("postpulse.llm.running.SLICE_ROWS", 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(25)]
    texts += [texts[3], "a" * 21, texts[0][2:] + "b", "ab" * 9]
    rng.shuffle(texts)
    suffixes, expected = [""], {}
    for doc_id, text in enumerate(texts):
        for n in range(len(text)):
            expected[doc_id, n] = max(
                len(os.path.commonprefix([text[n:], s])) for s in suffixes
            )
            suffixes.append(text[n:])
    docs = documents(spark, list(enumerate(map("\n".join, texts))))
    actual = compute_repeat_lengths(docs, Scratch(spark)).collect()
    assert {(row.rank, row.position): row.length for row in actual} == expected
