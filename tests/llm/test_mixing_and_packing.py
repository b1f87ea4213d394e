"""Tests for source mixing, tokenization, sequence packing and the end-to-end pipeline."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

import corpus_pipeline
from postpulse.llm import mixing, packing, queries, tokenizing
from postpulse.llm.arrays import lengths_to_offsets
from postpulse.sources.scratch import store
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def test_apportion_matches_sequential_seat_allocation(spark):
    rng = random.Random(0)
    shards = [
        {
            f"k{n}": rng.choice([0.0, 40.0, rng.uniform(0, 900)])
            for n in range(rng.randrange(1, 9))
        }
        for _ in range(40)
    ]
    expected = {}
    for shard, votes in enumerate(shards):
        seats = dict.fromkeys(votes, 0)
        for _ in range(int(sum(votes.values()) / 16 + 0.5)):
            seats[
                min(votes, key=lambda key: (-votes[key] / (2 * seats[key] + 1), key))
            ] += 1
        expected |= {(shard, key): quota for key, quota in seats.items()}
    rows = [
        (shard, *party) for shard, votes in enumerate(shards) for party in votes.items()
    ]
    parties_df = spark.createDataFrame(rows, "shard long, key string, votes double")
    quotas = mixing.apportion(parties_df, 16).collect()
    assert {(shard, key): quota for shard, key, quota in quotas} == expected


def test_mix_plan_caps_redistributes_and_meets_targets(spark):
    # In code point order, Z, a, b and null get weights 5, 2, 1 and 5. Out of 20,000 words, Z is
    # capped at 600 and then null at 12,000, which leaves 7,400 for a and b.
    doc_counts = {"Z": 2, "a": 100, "b": 58, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [(n, make_random_text(n, 100), source) for n, source in enumerate(sources)],
    )
    weights_df = mixing.assign_cyclic_weights(docs, [5, 2, 1])
    assert dict(weights_df.collect()) == {"Z": 5, "a": 2, "b": 1, None: 5}
    plan_df = mixing.plan_mix(docs, weights_df, shard_docs=50)
    sampled_words = Counter()
    for row in plan_df.collect():
        sampled_words[
            sources[row.doc_id], row.source_size, round(row.target)
        ] += row.taken
        assert 0 <= row.taken <= 3 * row["size"]
    targets = {
        ("Z", 200, 600),
        ("a", 10_000, 4_933),
        ("b", 5_800, 2_467),
        (None, 4_000, 12_000),
    }
    assert set(sampled_words) == targets
    assert all(
        abs(words - target) <= 60 for (_, _, target), words in sampled_words.items()
    )
    repartitioned_plan_df = mixing.plan_mix(
        docs.repartition(7), weights_df, shard_docs=50
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(plan_df.collect())
    copy_counts = Counter(
        row.doc_id for row in mixing.mix_documents(docs, plan_df).collect()
    )
    assert copy_counts == +Counter(
        {row.doc_id: row.copies for row in plan_df.collect()}
    )


@pytest.mark.parametrize("words", [5, 100])
def test_mixing_respects_weights_with_many_small_sources(spark, words):
    # 3,000 equal-sized sources, a third each with weight 5, 2 and 1, share 9,000 documents.
    docs = documents(
        spark,
        [(n, make_random_text(n, words), f"s{n % 3_000:04d}") for n in range(9_000)],
    )
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    )
    counts_by_weight = Counter(doc_id % 3 for doc_id in copy_counts.elements())
    assert counts_by_weight == pytest.approx({0: 5_625, 1: 2_250, 2: 1_125}, rel=0.07)
    assert max(copy_counts.values()) == 2


def test_quotas_determine_sampled_words_and_copy_counts(spark, monkeypatch):
    docs = documents(
        spark, [(n, make_random_text(n, 160), "abc"[n % 3]) for n in range(30)]
    )
    quota = expr("CASE right(key, 1) WHEN 'a' THEN 200 WHEN 'b' THEN 35 ELSE 0 END")
    monkeypatch.setattr(
        mixing, "apportion", lambda df, *_: df.withColumn("quota", quota)
    )
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]))
    sampled_words_df = plan_df.groupBy(col("doc_id") % 3).sum("taken")
    assert dict(sampled_words_df.collect()) == {0: 200 * 16, 1: 35 * 16, 2: 0}
    copy_counts = Counter(
        row.source for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    )
    assert (
        copy_counts["a"] == 20 and 2 <= copy_counts["b"] <= 5 and copy_counts["c"] == 0
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None)], []])
def test_mixing_handles_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [5, 2, 1]))
    expected_sizes = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert (
        Counter((row.doc_id, row["size"]) for row in plan_df.collect())
        == expected_sizes
    )
    assert all(0 <= row.taken <= 3 * row["size"] for row in plan_df.collect())
    assert set(mixing.mix_documents(docs, plan_df).collect()) <= set(docs.collect())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizing.resolve_tokenizer_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.Encoder(tokenizer.to_str())


EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\t\xa0\x85\u2003ab1.é😀'",
    "'s",
    "<|endoftext|>",
    "\x1c",
    "ж",
]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    data = [text.encode() for text in texts]
    ids, offsets = encoder.encode(
        np.frombuffer(b"".join(data), np.uint8),
        lengths_to_offsets(list(map(len, data))),
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_STRETCHES", 10)
    for seed in range(5):
        text = make_random_text(seed, 200, 40)
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, lengths_to_offsets([len(data)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_best_fit_subset_matches_brute_force(available, capacity):
    choices = product(*(range(count + 1) for count in available.values()))
    sums = [
        sum(length * n for length, n in zip(available, counts)) for counts in choices
    ]
    subset = packing.find_best_fit_subset(available, capacity)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(available)


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    bins = packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)
    assert sorted((sorted(c.elements()), n) for c, n in bins) == [
        ([2, 3, 5], 1),
        ([3, 3, 4], 1),
    ]


def test_packed_sequences_contain_each_token_once_without_gaps(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr("postpulse.llm.running.SLICE_ROWS", 100)
    rows = make_edge_case_rows() + [
        (100 + n, make_random_text(n, n % 70)) for n in range(300)
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            token_ids = np.array(ids[start:end], "<u4").tobytes()
            expected[doc_id, piece, start, end - start, token_ids] += 1

    path = tokenizing.resolve_tokenizer_path(queries.TOKENIZER)
    pieces_df = tokenizing.tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), path, 64, 2
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert (
        Counter((*r[:4], bytes(r.token_ids)) for s in sequences.values() for r in s)
        == expected
    )
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= 64
    assert len(sequences) <= 1.01 * sum(key[3] * n for key, n in expected.items()) / 64
    expected_tokens = {
        seq_id: b"".join(row.token_ids for row in pieces)
        for seq_id, pieces in sequences.items()
    }
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.token_ids for row in assembled} == expected_tokens


def write_labels(spark, dataset, labels: list[tuple]) -> None:
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{dataset}/labels.parquet")


def run_stages(spark, docs, dataset) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, dataset))
        assert docs.dtypes == input_dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append(docs.collect())
    return results


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "a notice that stands at the foot of many documents"
    rows = [
        (n, f"{make_random_text(n, 300)}\n{footer}", "ab"[n % 2]) for n in range(40)
    ]
    rows += [
        (40 + n, make_random_text(n, 300).replace("w", "#$%"), "a") for n in range(20)
    ]
    rows += [
        (60, rows[0][1], "a"),
        (61, f"{make_random_text(1, 300)} w1\n{footer}", "a"),
    ]
    write_labels(spark, tmp_path, [(n, int(n < 40)) for n in range(60)])

    filtered, line_deduped, doc_deduped, mixed, packed = run_stages(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert {row.doc_id for row in filtered} == {*range(40), 60, 61}
    assert {row.doc_id for row in line_deduped} == {*range(40), 61}
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert {row.doc_id for row in doc_deduped} == set(range(40))
    assert Counter(row.source for row in mixed)["a"] == pytest.approx(
        40 * 5 / 7, abs=1.5
    )
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_every_stage_handles_edge_case_rows(spark, tmp_path, rows):
    write_labels(spark, tmp_path, [])
    docs = with_conflicting_columns(documents(spark, rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, str(tmp_path))
        assert result_df.dtypes == docs.dtypes, name
        result_rows = result_df.collect()
        assert bool(result_rows) == bool(rows)
        assert all(set(row[5:]) == {"theirs"} for row in result_rows), name
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert packed_df.filter("piece = 0").count() == len(rows)
