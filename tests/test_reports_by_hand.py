"""Test reports on small inputs against manually computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import log

import pytest
from pyspark.sql.functions import lit

from postpulse.operators.landing import record_key
from postpulse.queries.listing import all_queries
from postpulse.sources.datasets import TABLE_SCHEMAS
from tests.build import (
    DAY,
    NOON,
    make_fact,
    make_search_result,
    make_lake_record,
    post,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_rows

MONDAY = date(2023, 2, 6)
NEXT_DAY = date(2023, 2, 8)
MIDNIGHT = datetime(2023, 2, 7, 17)


def later(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_raw_posts_table(*posts: dict) -> dict:
    return {
        "raw_posts": [
            make_search_result(arrival, payload)
            for arrival, payload in enumerate(posts)
        ]
    }


def facts(*rows: tuple) -> dict:
    return {"post_facts": list(rows)}


def make_user(user_id: int | None, **profile) -> dict:
    return {"id": user_id, "screen_name": f"user{user_id}", **profile}


def make_post_with_author(
    post_id: int, author: dict, text: str = "saham", **fields
) -> dict:
    return {**post(post_id, text, **fields), "user": author}


def make_document(
    doc_id: str, post_id: int | None, text: str = "beli saham ya"
) -> tuple:
    return (doc_id, *make_fact(post_id, text))


# Maps each query name to (input tables, expected rows).
CASES = {
    "thin_feed": (
        make_raw_posts_table(
            post(9, "a"),
            post(1, "b", at=later(seconds=5)),
            post(2, "c", at=later(seconds=5)),
            post(3, None, at=later(seconds=6)),
            post(4, created_at="never"),
        ),
        [
            (0, NOON, 2, 2, later(seconds=5), "c", 3),
            (0, later(seconds=6), 3, 3, later(seconds=6), None, 1),
        ],
    ),
    "stream_thin_feed": (
        {
            "raw_posts": [
                make_search_result(1, post(9, "a")),
                make_search_result(2, post(9, "b"), at=later(seconds=5)),
                make_search_result(3, post(1, "c"), at=later(seconds=5)),
                make_search_result(4, post(1, "d"), at=later(seconds=6)),
                make_search_result(5, post(2, "e"), feed=1),
            ]
        },
        [
            (0, NOON, 9, 2, "b", 3),
            (0, later(seconds=6), 1, 4, "d", 1),
            (1, NOON, 2, 5, "e", 1),
        ],
    ),
    "thinning_bias": (
        make_raw_posts_table(
            post(1, "saham sukuk"), post(2, "saham"), post(3, "halo"), post(2, "SAHAM")
        ),
        [(12, "saham", 2, 1, 0.5), (12, "sukuk", 1, 0, 0.0)],
    ),
    "collection_gaps": (
        {
            "raw_posts": [
                make_search_result(1, post(1)),
                make_search_result(2, post(1), at=later(hours=1)),
                make_search_result(3, post(1), at=later(hours=2, microseconds=1)),
                make_search_result(4, post(1), feed=1, at=later(hours=1.5)),
            ]
        },
        [(0, later(hours=1), later(hours=2, microseconds=1), 3600)],
    ),
    "rank_repeat_posters": (
        facts(
            *[
                make_fact(1, user=name)
                for name in ["a"] * 3 + [None] * 3 + ["A"] * 2 + ["b"]
            ]
        ),
        [("a", 3, 1), (None, 3, 1), ("A", 2, 3)],
    ),
    "tag_post_keywords": (
        facts(
            make_fact(1, "SAHAMnya saham sukuk"),
            make_fact(2, None),
            make_fact(3, "reksa dana"),
        ),
        [
            (keyword, 1, NOON, "ana", "SAHAMnya saham sukuk")
            for keyword in ("saham", "sukuk")
        ],
    ),
    "stream_most_active_users": (
        facts(
            *[
                make_fact(1, user=name)
                for name in [*"abcdefghij", None] * 2 + ["j", "once"]
            ],
            *[make_fact(1, at=None)] * 2,
        ),
        [(DAY, "j", 3, 1), *((DAY, name, 2, 2) for name in "abcdefghi")],
    ),
    "cleaning_keyword_loss": (
        make_raw_posts_table(
            post(1, "beli sukuk"),
            post(2, "reksa\ndana"),
            post(3, "saham"),
            post(4, "RT @a saham"),
        ),
        [("saham", 1, 1, 0, 0), ("reksadana", 0, 1, 0, 1), ("sukuk", 1, 0, 1, 0)],
    ),
    "cleaning_step_audit": (
        make_raw_posts_table(
            post(1, "[a,,b  😀é\nc httpx"), post(2, "bit.ly/x"), post(3, None)
        ),
        [
            (1, "urls", 1, 0, 25, 20),
            (2, "short_links", 1, 1, 20, 12),
            (3, "edges", 1, 0, 12, 11),
            (4, "emoticons", 1, 0, 11, 10),
            (5, "non_ascii", 1, 0, 10, 9),
            (6, "line_feeds", 1, 0, 9, 8),
            (7, "punctuation", 1, 0, 8, 7),
            (8, "spaces", 1, 0, 7, 6),
            (9, "trim", 1, 0, 6, 5),
        ],
    ),
    "repost_filter_audit": (
        make_raw_posts_table(
            post(1, "RT @a saham", retweeted_id=9),
            post(2, "RT@a saham", retweeted_id=9),
            post(3, "smart @a saham sukuk"),
            post(4, "saham", lang="en"),
        ),
        [("saham", 1, 1, 1, 1), ("reksadana", 0, 0, 0, 0), ("sukuk", 0, 0, 1, 0)],
    ),
    "redelivery_audit": (
        make_raw_posts_table(
            post(1, "saham"), post(1, "sukuk"), post(2, "saham"), post(2, "saham ya")
        ),
        [("saham", 2, 1, 1, 0), ("reksadana", 0, 0, 0, 0), ("sukuk", 0, 1, 0, 1)],
    ),
    "curation_funnel": (
        {
            "lake_records": [
                make_lake_record(1, post(1)),
                make_lake_record(2, "{", name="1"),
                make_lake_record(3, post(2, None, lang="en")),
                make_lake_record(4, post(3, "RT @a", lang="en")),
                make_lake_record(5, post(4, lang="IN", created_at=None)),
                make_lake_record(
                    6, post(5, created_at="Tue Feb 07 05:00:00 +0700 2023")
                ),
                make_lake_record(7, post(6)),
            ]
        },
        [(DAY, 7, 6, 1, 1, 1, 1, 1, 1)],
    ),
    "late_arrival_audit": (
        {
            "lake_records": [
                make_lake_record(1, post(1)),
                {**make_lake_record(2, post(1)), "landed_at": MIDNIGHT},
                {**make_lake_record(3, post(2)), "landed_at": MIDNIGHT},
                {
                    **make_lake_record(4, post(3)),
                    "landed_at": MIDNIGHT - timedelta(microseconds=1),
                },
                {**make_lake_record(5, post(4), NEXT_DAY), "landed_at": MIDNIGHT},
            ]
        },
        [(DAY, 3, 1, 1, MIDNIGHT, True), (NEXT_DAY, 1, 0, 0, MIDNIGHT, False)],
    ),
    "reconcile_lake_with_facts": (
        {
            "lake_records": [
                make_lake_record(n, post(n, lang="in" if n < 4 else "en"))
                for n in range(1, 6)
            ],
            "post_facts": [
                make_fact(2),
                make_fact(3),
                make_fact(3, at=None),
                make_fact(4),
                make_fact(None),
            ],
        },
        [(DAY, 3, 1, 1, 1, 1)],
    ),
    "reconcile_index_with_facts": (
        {
            "post_facts": [
                make_fact(1),
                make_fact(3),
                make_fact(4),
                make_fact(4),
                make_fact(5, None),
                make_fact(None),
            ],
            "search_docs": [
                make_document("a", 2),
                make_document("b", 3, "lain"),
                make_document("c", 4),
                make_document("d", 5, None),
            ],
        },
        [
            (1, 1, 0, "not_indexed"),
            (2, 0, 1, "not_in_facts"),
            (3, 1, 1, "content_differs"),
            (4, 2, 1, "copies_differ"),
        ],
    ),
    "store_volumes_by_day": (
        {
            "lake_records": [
                make_lake_record(1, post(1)),
                make_lake_record(2, post(1)),
            ],
            "post_facts": [
                make_fact(1),
                make_fact(1),
                make_fact(None),
                make_fact(2, at=None),
            ],
        },
        [
            ("lake", DAY, 2, 1, 0, 1),
            ("facts", DAY, 3, 1, 1, 1),
            ("index", DAY, 0, 0, 0, 0),
            ("lake", None, 0, 0, 0, 0),
            ("facts", None, 1, 1, 0, 0),
            ("index", None, 0, 0, 0, 0),
        ],
    ),
    "daily_people_and_share": (
        facts(
            make_fact(1, "saham sukuk"),
            make_fact(2, "saham"),
            make_fact(3, "saham", None),
            make_fact(4, "saham", at=MIDNIGHT),
            make_fact(5, "saham", "budi", MIDNIGHT),
        ),
        [
            (DAY, "saham", 3, 1, 1, 0.75),
            (DAY, "sukuk", 1, 1, 1, 0.25),
            (NEXT_DAY, "saham", 2, 2, 1, 1.0),
        ],
    ),
    "demand_trend": (
        facts(make_fact(1), make_fact(1), make_fact(2, at=later(days=7))),
        [
            (DAY, "saham", 2, 2, 2, None),
            *((DAY + timedelta(n), "saham", 0, 2, 2, None) for n in range(1, 7)),
            (DAY + timedelta(7), "saham", 1, 1, 3, 0.5),
            *(
                (DAY + timedelta(n), k, 0, 0, 0, None)
                for n in range(8)
                for k in ("reksadana", "sukuk")
            ),
        ],
    ),
    "demand_spikes": (
        facts(
            *[make_fact(1, "saham sukuk", None, later(days=-7))] * 14,
            *[make_fact(2, "saham sukuk", name) for name in "baba"],
            make_fact(3, "saham", None),
        ),
        [
            (DAY - timedelta(7), "saham", 14, 0.0, None, 0),
            (DAY - timedelta(7), "sukuk", 14, 0.0, None, 0),
            (DAY, "saham", 5, 2.0, "a", 2),
        ],
    ),
    "keyword_co_mentions": (
        facts(
            make_fact(1, "saham"),
            make_fact(2, "sukuk"),
            make_fact(3, None, "budi"),
            make_fact(4, "saham", None),
        ),
        [
            (False, False, False, 1, 1),
            (True, False, False, 2, 0),
            (False, False, True, 1, 0),
            (True, False, True, 0, 1),
            *(
                (saham, True, sukuk, 0, 0)
                for saham in (False, True)
                for sukuk in (False, True)
            ),
        ],
    ),
    "demand_without_promotions": (
        facts(
            make_fact(1, "Promo saham", "a"),
            make_fact(2, "promo SAHAM", "b"),
            make_fact(3, "promo saham", "c", None),
            *[make_fact(4, "saham lagi", name) for name in ("a", "a", "b", None)],
        ),
        [(DAY, "saham", 6, 2, 4)],
    ),
    "demand_by_language": (
        make_raw_posts_table(
            post(1),
            post(2),
            post(3, lang="IN"),
            post(4, lang=None),
            post(5, "rt @a saham"),
        ),
        [
            ("saham", "in", 2, 0.5, True),
            ("saham", "IN", 1, 0.25, False),
            ("saham", None, 1, 0.25, False),
        ],
    ),
    "demand_by_location": (
        make_raw_posts_table(
            make_post_with_author(1, make_user(1, location=" Bali")),
            make_post_with_author(2, make_user(1, location="bali"), lang="en"),
            make_post_with_author(3, make_user(2, location=" ")),
        ),
        [("saham", "bali", 2, 1, 1), ("saham", None, 1, 1, 1)],
    ),
    "demand_in_discussions": (
        make_raw_posts_table(
            post(1, "halo"),
            post(2, in_reply_to_status_id=1),
            post(3, in_reply_to_status_id=2),
            post(4, at=MIDNIGHT, in_reply_to_status_id=3),
            post(6, at=MIDNIGHT, in_reply_to_status_id=5),
        ),
        [(DAY, "saham", 2, 1, 1), (NEXT_DAY, "saham", 2, 2, 1)],
    ),
    "engagement_per_keyword": (
        make_raw_posts_table(
            make_post_with_author(
                1, make_user(1, followers_count=10), favorite_count=1, retweet_count=2
            ),
            make_post_with_author(
                2, make_user(1, followers_count=30), favorite_count=9
            ),
            make_post_with_author(3, make_user(2)),
            make_post_with_author(
                4, make_user(3, followers_count=99), favorite_count=50, retweeted_id=1
            ),
        ),
        [(DAY, "saham", 3, 10, 2, 1, 30)],
    ),
    "top_users_per_keyword": (
        facts(
            *[
                make_fact(1, user=name)
                for name in [None, *"abcdefghij"] * 2 + ["a", "b"]
            ]
        ),
        [
            (MONDAY, "saham", n, *((3, 1) if n in "ab" else (2, 3)))
            for n in "abcdefghij"
        ],
    ),
    "author_retention": (
        facts(
            make_fact(1),
            make_fact(2, user="budi"),
            make_fact(3, at=later(days=13)),
            make_fact(3, at=later(days=14)),
        ),
        [("saham", MONDAY, 0, 2, 2, 1.0), ("saham", MONDAY, 2, 1, 2, 0.5)],
    ),
    "instrument_switches": (
        facts(
            make_fact(1, "saham"),
            make_fact(1, "saham"),
            make_fact(2, "saham"),
            make_fact(3, "saham sukuk"),
            make_fact(4, "sukuk"),
            make_fact(5, "sukuk", "budi"),
        ),
        [("saham", "saham", 1, 1, 0.5), ("saham", "sukuk", 1, 1, 0.5)],
    ),
    "top_terms_per_keyword": (
        facts(
            make_fact(1, "saham naik naik ya"),
            make_fact(2, "sahamku cuan hari"),
            make_fact(3, "hari"),
            make_fact(4, ""),
        ),
        [("saham", "cuan", 1, 1, 1, 0.5), ("saham", "naik", 2, 1, 1, 0.5)],
    ),
    "top_hashtags_daily": (
        make_raw_posts_table(
            make_post_with_author(
                1, make_user(1), entities={"hashtags": [*"abcdefghijk", "K", "", None]}
            ),
            make_post_with_author(2, make_user(1), entities={"hashtags": ["k"]}),
        ),
        [
            (DAY, "k", 1, 2, 1),
            *((DAY, tag, n + 2, 1, 1) for n, tag in enumerate("abcdefghi")),
        ],
    ),
    "most_reposted_posts": (
        make_raw_posts_table(
            post(7, "asli"),
            *[make_post_with_author(10, make_user(1), retweeted_id=7)] * 2,
            make_post_with_author(11, make_user(1), retweeted_id=7),
            make_post_with_author(12, make_user(1), retweeted_id=5),
            make_post_with_author(13, make_user(2), retweeted_id=5),
        ),
        [(5, 1, 2, 2, False, None, None), (7, 2, 2, 1, True, "ana", "asli")],
    ),
    "search_watchlist_posts": (
        {
            "search_docs": [
                make_document("b", 1, "x y"),
                make_document("a", 2, "X z"),
                make_document("c", 3, "z z"),
            ],
            "watch_terms": [(1, "saham", "x x"), (2, "saham", "?")],
        },
        [(1, 1, "a", 2, log(1.6) / 2.2), (1, 2, "b", 1, log(1.6) / 2.2)],
    ),
    "scan_lake_day": (
        {
            "lake_records": [
                make_lake_record(
                    1, post(2**62 + 1, geo={"coordinates": [1, 2.5]}, Source="other")
                ),
                make_lake_record(
                    2,
                    post(
                        2, source="web", edit_history_ids=[], geo={"coordinates": [3]}
                    ),
                ),
                make_lake_record(3, "{}", name="3"),
                make_lake_record(4, "{", name="4"),
            ]
        },
        [
            (2**62 + 1, "ana", None, None, None, 1.0, 2.5, None),
            (2, "ana", "web", None, None, 3.0, None, 0),
            (None,) * 8,
        ],
    ),
    "infer_lake_schema": (
        {
            "lake_records": [
                make_lake_record(1, '{"a": {"b": 1e999}, "c": 1, "c": []}', name="1")
            ]
        },
        [
            (DAY, path, json_type, 1, 1)
            for path, json_type in [("a", "object"), ("a.b", "number"), ("c", "array")]
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases concurrently, since planning dominates the runtime of small queries."""
    queries = all_queries()
    datasets = {
        name: write_dataset(tmp_path_factory.mktemp(name), tables, TABLE_SCHEMAS)
        for name, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            n: pool.submit(lambda n=n: collect_rows(queries[n](spark, datasets[n])))
            for n in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])


def test_record_key_contains_date_partition_and_post_id(spark):
    key = spark.range(1).select(record_key(lit(DAY), lit("0042"))).first()[0]
    assert key == "investasi-2023-02-07/tweet-0042.json"
