"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from postpulse.llm import exact_dedup, simhash
from postpulse.sources.scratch import Scratch, store
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    rank,
    make_overlapping_rows,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize("filter_bytes", [1 << 20, 400])
def test_exact_duplicates_match_brute_force(spark, filter_bytes):
    whitespace_rows = list(
        enumerate(["a  b", "a\n\tb", " a b", "a\xa0b", "A b"], start=5_001)
    )
    rows = make_overlapping_rows(200) + make_edge_case_rows() + whitespace_rows
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    expected = Counter(
        (doc_id, min(ids, key=rank), len(ids), position == 0, digest)
        for digest, ids in groups.items()
        for position, doc_id in enumerate(sorted(ids, key=rank))
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    marked_df = exact_dedup.mark_exact_copies(docs_df, filter_bytes=filter_bytes)
    actual = marked_df.select("doc_id", *exact_dedup.RESULT_COLS).collect()
    assert Counter(map(tuple, actual)) == expected
    assert sorted(marked_df.columns) == sorted(
        {*docs_df.columns, *exact_dedup.RESULT_COLS}
    )


def make_skewed_keys(spark, count: int):
    """Build a DataFrame where the first 1,000 rows share a key, as do row 1,000 and the last."""
    return spark.range(count).selectExpr(
        "id", f"if(id = {count - 1}, 1000, greatest(id, 999)) key"
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_filter_flags_all_duplicates_with_few_false_positives(
    spark, filter_bytes, no_broadcasts
):
    tables_before = spark.catalog.listTables()
    keys_df = make_skewed_keys(spark, 20_000)
    flagged_df = exact_dedup.flag_duplicate_candidates(
        keys_df, "key", 20_000, filter_bytes
    )
    assert flagged_df.count() == 20_000 and spark.catalog.listTables() == tables_before
    assert flagged_df.filter("suspect AND key <= 1000").count() == 1_002
    assert flagged_df.filter("suspect AND key > 1000").count() < 190


def test_large_filter_join_does_not_shuffle_bucketed_rows(spark, no_broadcasts):
    cells_df = exact_dedup._with_filter_cells(
        make_skewed_keys(spark, 2_000), "key", 1_000
    )
    with exact_dedup._bucketed_by_block(cells_df, 2_000) as bucketed_df:
        plan = (
            exact_dedup._probe_by_join(bucketed_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    plan_above_scan = plan[: plan.index("Bucketed: true")]
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_job_count_does_not_grow_with_row_count(spark, no_broadcasts):
    sc, job_counts = spark.sparkContext, []
    for count in (2_000, 200_000):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"filter of {count} rows")
        exact_dedup.flag_duplicate_candidates(
            make_skewed_keys(spark, count), "key", count, 400
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert 0 < job_counts[1] <= job_counts[0]


def test_handles_empty_input_without_broadcast_filter(spark):
    assert (
        exact_dedup.mark_exact_copies(documents(spark, []), filter_bytes=0).collect()
        == []
    )


def reference_simhash(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values: set[int], radius: int) -> set[frozenset]:
    components: list[frozenset] = []
    for value in values:
        adjacent = [
            c
            for c in components
            if any(((value ^ v) % 2**64).bit_count() <= radius for v in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            frozenset([value]).union(*adjacent)
        ]
    return set(components)


@pytest.mark.parametrize(
    "text", [None, " ", "One", "a B c", "É é a b", "x " * 9, make_random_text(1, 300)]
)
def test_fingerprints_match_reference(monkeypatch, text):
    monkeypatch.setattr(simhash, "SHINGLE_BLOCK", 7)
    assert simhash.simhash((text or "").encode(), 4) % 2**64 == reference_simhash(text)


def test_components_match_brute_force(spark):
    near_duplicates = [
        (
            100 + n,
            f"{make_random_text(n % 4, 400)} {make_random_text(n, n // 4)}".upper(),
        )
        for n in range(60)
    ]
    rows = near_duplicates + make_edge_case_rows()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    component_of = {
        value: component
        for component in reference_components(set(fingerprints), 4)
        for value in component
    }
    assert any(len(component) > 3 for component in component_of.values())

    def get_component_id(value):
        return min(
            (row[0] for row, v in zip(rows, fingerprints) if v in component_of[value]),
            key=rank,
        )

    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = simhash.simhash_components(docs_df).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (row[0], value, get_component_id(value))
        for row, value in zip(rows, fingerprints)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = Counter(
        get_component_id(min(component)) for component in set(component_of.values())
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_spanning_edges_preserve_components_in_dense_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(0)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(24), rng.randrange(9)))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "value long"
    )
    with Scratch(spark) as scratch:
        edges_df = simhash.find_spanning_edges(fingerprints_df, 4, 20, scratch)
        assert all((a ^ b).bit_count() <= 24 for a, b in edges_df.collect())
        components = defaultdict(set)
        for node, root in simhash.find_connected_components(edges_df).collect():
            components[root].add(node)
    assert set(map(frozenset, components.values())) == {
        c for c in reference_components(fingerprints, 4) if len(c) > 1
    }


@pytest.mark.parametrize("few_links", [60, 1_000])
def test_chains_form_components_regardless_of_single_task_edge_limit(
    spark, monkeypatch, few_links
):
    monkeypatch.setattr(simhash, "FEW_LINKS", few_links)
    chains = [range(-200, 100), range(500, 540), range(900, 902)]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = store(spark.createDataFrame(pairs, "a long, b long"))
    components = defaultdict(list)
    for node, root in sorted(simhash.find_connected_components(edges_df).collect()):
        components[root].append(node)
    assert sorted(components.values()) == [list(chain) for chain in chains]


@pytest.mark.parametrize("fingerprints", [10, 10**9, 10**11])
def test_similar_fingerprints_share_an_lsh_bucket_at_every_scale(fingerprints):
    masks = np.array(simhash.build_lsh_masks(4, fingerprints, 2_048)).view(np.uint64)
    assert fingerprints >> int(np.bitwise_count(masks).min()) <= 2 * 2_048
    rng = random.Random(0)
    for _ in range(500):
        differing_bits = np.uint64(sum(1 << bit for bit in rng.sample(range(64), 4)))
        assert (masks & differing_bits == 0).any()


@pytest.mark.parametrize(
    "operator", [exact_dedup.mark_exact_copies, simhash.drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
