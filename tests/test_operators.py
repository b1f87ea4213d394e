"""Test operators against brute-force results, using the code paths for large inputs."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, when

from postpulse.analytics.accounts import profile_history
from postpulse.analytics.watchlist import watchlist_demand
from postpulse.operators.curation import curate_posts
from postpulse.operators.feeds import find_consecutive_duplicates, find_duplicate_runs
from postpulse.operators.joins import fits_broadcast, has_hot_key, lookup_join
from postpulse.operators.ordering import compute_slice_id, with_previous
from postpulse.schemas import POST, SEARCH_RESULT, WATCH_TERM
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store
from tests.awkward import make_edge_case_tables
from tests.build import NOON, make_facts_df, make_df, post
from tests.compare import assert_rows, collect_rows

FETCH_SCHEMA = "arrival BIGINT, feed BIGINT, id BIGINT, fetched_at TIMESTAMP"
TOO_MANY_VALUES = tuple(map(str, range(99)))


@pytest.fixture(scope="module")
def fetches():
    """A high-volume feed with a long duplicate run and a low-volume feed, with skewed arrivals."""
    rng = Random(3)
    return [
        (n**5, rng.choice([0, 0, 0, 1]), 9 if 200 < n < 400 else rng.randrange(3), NOON)
        for n in range(600)
    ]


def compute_expected_runs(fetches):
    sorted_fetches = sorted(fetches, key=lambda row: (row[1], row[0]))
    return [list(run) for _, run in groupby(sorted_fetches, key=lambda row: row[1:3])]


def create_shuffled_df(spark, rows, schema):
    return make_df(spark, Random(0).sample(rows, len(rows)), schema)


@pytest.mark.parametrize("slice_rows", [2, 25, 10_000])
def test_duplicate_runs_are_independent_of_slice_size(spark, fetches, slice_rows):
    runs = compute_expected_runs(fetches)
    df = create_shuffled_df(spark, fetches, FETCH_SCHEMA)
    assert_rows(
        find_duplicate_runs(df, slice_rows),
        [(*run[0], run[-1][0], len(run)) for run in runs],
    )
    duplicates = [(feed, arrival) for run in runs for arrival, feed, *_ in run[1:]]
    assert_rows(find_consecutive_duplicates(df, slice_rows), duplicates)


@pytest.mark.parametrize("size", [0, 600])
def test_finds_consecutive_duplicates_with_overestimated_row_count(
    spark, fetches, size
):
    runs = compute_expected_runs(fetches[:size])
    df = create_shuffled_df(spark, fetches[:size], FETCH_SCHEMA)
    duplicates = [(feed, arrival) for run in runs for arrival, feed, *_ in run[1:]]
    assert_rows(
        find_consecutive_duplicates(df, slice_rows=25, total=10_000), duplicates
    )


@pytest.mark.parametrize("slice_rows", [25, 10_000])
def test_profile_history_is_independent_of_slice_size(spark, fetches, slice_rows):
    def make_observation(n: int, user_id: int, location_code: int) -> dict:
        user = {
            "id": user_id,
            "screen_name": "ana",
            "location": {0: None, 1: ""}.get(location_code, "Kota"),
        }
        fetched_at = NOON + timedelta(seconds=n // 3)
        return {
            "arrival": n,
            "fetched_at": fetched_at,
            "user": {**user, "followers_count": n % 4 or None},
        }

    rows = [
        make_observation(n, feed, location_code)
        for n, (_, feed, location_code, _) in enumerate(fetches)
    ]
    expected = []
    for user_id in (0, 1):
        user_rows = (row for row in rows if row["user"]["id"] == user_id)
        versions = [
            list(run)
            for _, run in groupby(user_rows, key=lambda row: row["user"]["location"])
        ]
        start_times = [run[0]["fetched_at"] for run in versions] + [None]
        for n, run in enumerate(versions):
            follower_counts = [
                None,
                *filter(None, (row["user"]["followers_count"] for row in run)),
            ]
            profile = user_id, n + 1, "ana", run[0]["user"]["location"]
            expected.append(
                (*profile, *start_times[n : n + 2], len(run), follower_counts[-1])
            )
    assert_rows(
        profile_history(create_shuffled_df(spark, rows, SEARCH_RESULT), slice_rows),
        expected,
    )


def test_with_previous_handles_skewed_composite_sort_key(spark):
    rows = [(n % 2, NOON + timedelta(microseconds=max(n, 300)), n) for n in range(400)]
    unordered_df = create_shuffled_df(spark, rows, "key INT, at TIMESTAMP, n INT")
    result_df = with_previous(unordered_df, "key", ["at", "n"], "n", slice_rows=20)
    assert_rows(
        result_df.select("n", "previous"),
        [(n, n - 2 if n > 1 else None) for n in range(400)],
    )


def test_slices_are_balanced_with_skewed_timestamps(spark):
    timestamp = timestamp_micros(greatest("id", lit(30_001)))
    df = spark.range(90_000).select(timestamp.alias("at"), "id")
    sizes_df = df.groupBy(compute_slice_id(df, ["at", "id"], slice_rows=1_000)).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 3_000
    recomputed_df = df.groupBy(
        compute_slice_id(df, ["at", "id"], slice_rows=1_000)
    ).count()
    assert sorted(recomputed_df.collect()) == sorted(sizes_df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_broadcast_disabled(
    spark, no_broadcasts, how
):
    join_key = when(col("id") % 3 == 0, 4).when(col("id") % 7 != 0, col("id"))
    df = spark.range(6_000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS value")
    hot_key_df = df.filter(has_hot_key(df, "key")).dropna()
    assert collect_rows(hot_key_df.select("key").distinct()) == [(4,)]
    assert collect_rows(lookup_join(df, lookup_df, "key", how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(store(spark.range(100)))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("pattern_chars", [1, 7, 10_000])
def test_watchlist_matching_is_exact_for_any_pattern_size(spark, pattern_chars):
    tables = make_edge_case_tables()
    texts = [tweet.lower() for *_, tweet, _ in tables["post_facts"] if tweet]
    term_rows = [*tables["watch_terms"], (99, "sukuk", "😀"), (98, "sukuk", "]^-")]
    normalized_terms = {
        (k, t.lower().strip(" ")) for _, k, t in term_rows if k and t and t.strip(" ")
    }
    keyword_counts = Counter(
        k for text in texts for k in {k for k, term in normalized_terms if term in text}
    )
    facts_df = make_facts_df(spark, tables["post_facts"])
    terms_df = make_df(spark, term_rows, WATCH_TERM)
    result_df = watchlist_demand(facts_df, terms_df, pattern_chars)
    assert_rows(
        result_df,
        [
            (k, t, sum(t in text for text in texts), keyword_counts[k])
            for k, t in normalized_terms
        ],
    )


def test_curation_keeps_original_posts_with_exact_language_match(spark):
    posts = [
        post(1, "saham naik!"),
        post(2, "RT@a saham"),
        post(3, "RT @a: saham"),
        post(4, "smart @a saham"),
        post(5, None),
        post(6, lang="id"),
        post(7, lang="IN"),
        post(8, lang=None),
        post(9, created_at="kemarin"),
    ]
    df = make_df(spark, posts, POST)
    curated_rows = collect_rows(curate_posts(df, DEFAULTS), "id", "tweet")
    assert curated_rows == [(1, "saham naik"), (2, "RT a saham")]
    assert collect_rows(curate_posts(df, Settings(languages=("id", "IN"))), "id") == [
        (6,),
        (7,),
    ]


@pytest.mark.parametrize(
    "keywords", [(), ("Saham",), ("a", "a"), ("",), TOO_MANY_VALUES]
)
def test_settings_reject_invalid_keywords(keywords):
    with pytest.raises(ValueError):
        Settings(keywords=keywords)
