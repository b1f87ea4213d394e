"""Tests for the marts, using nine posts with hand-computed expected results."""

from datetime import date, datetime

import pytest

from postpulse.analytics import audience, marts
from postpulse.plans.marts import refresh_marts
from postpulse.settings import Settings
from tests.build import make_fact, make_facts_df
from tests.compare import assert_rows, assert_same_rows, collect_rows

POSTS = [
    make_fact(1, "Saham naik", "ana", datetime(2022, 12, 28, 8)),
    make_fact(2, "saham dan reksadana", "ana", datetime(2022, 12, 28, 16, 59, 59)),
    make_fact(3, "SAHAM saham", "ana", datetime(2022, 12, 28, 17)),
    make_fact(4, "sahamnya turun", "budi", datetime(2022, 12, 29, 2, 30)),
    make_fact(5, "saham REKSADANA", "budi", datetime(2022, 12, 29, 17, 10)),
    make_fact(6, "reksadana", "citra", datetime(2022, 12, 31, 17)),
    make_fact(7, "reksa dana", "citra", datetime(2022, 12, 30, 5)),
    make_fact(8, "beli suku", "dewi", datetime(2022, 12, 30, 6)),
    make_fact(9, "", "budi", datetime(2022, 12, 30, 7)),
]

EXPECTED_MARTS = {
    "total_tweet": [(9,)],
    "total_tweet_per_keyword": [("saham", 5), ("reksadana", 3), ("sukuk", 0)],
    "total_tweet_daily_per_keyword": [
        (date(2022, 12, 29), "saham", 2),
        (date(2022, 12, 30), "saham", 1),
        (date(2022, 12, 30), "reksadana", 1),
        (date(2023, 1, 1), "reksadana", 1),
    ],
    "total_tweet_hourly_per_keyword": [
        (0, "saham", 2),
        (9, "saham", 1),
        (0, "reksadana", 2),
    ],
    "most_active_user": [("ana", 3, 1), ("budi", 3, 1), ("citra", 2, 3)],
}


def test_keywords_time_zone_and_excluded_dates_are_configurable(spark, stores):
    settings = Settings(
        keywords=("dana",), mart_zone="UTC", excluded_dates=(), top_users=1
    )
    refreshed_marts = refresh_marts(make_facts_df(spark, POSTS), stores.marts, settings)
    expected_daily = [(date(2022, 12, day), "dana", 1) for day in (28, 29, 30, 31)]
    assert_rows(refreshed_marts["total_tweet_daily_per_keyword"], expected_daily)
    assert_rows(refreshed_marts["most_active_user"], [("ana", 3, 1)])


def test_most_active_user_breaks_cutoff_ties_by_name_with_nulls_last(spark):
    names = [None, "😀", "\uff5a", *"abcdefgh"]
    top_users_df = marts.most_active_user(
        make_facts_df(spark, [make_fact(1, user=name) for name in names] * 2)
    )
    assert_rows(top_users_df, [(name, 2, 1) for name in names[1:]])


def test_post_with_two_keywords_counts_once_in_cube_total(spark):
    cube_df = marts.dashboard_cube(make_facts_df(spark, POSTS)).filter(
        "weekday IS NULL AND hour IS NULL"
    )
    expected = [("saham", 3, 2), ("reksadana", 2, 2), (None, 4, 3)]
    assert_same_rows(collect_rows(cube_df, "keyword", "posts", "people"), expected)


def test_gini_matches_pairwise_difference_formula(spark):
    counts = [1] * 150 + [2, 2, 5, 5, 5, 40]
    posts = [
        make_fact(1, user=f"u{n}")
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    (row,) = audience.author_concentration(make_facts_df(spark, posts)).collect()
    abs_diff_sum = sum(abs(a - b) for a in counts for b in counts)
    assert row.gini == pytest.approx(abs_diff_sum / (2 * len(counts) * sum(counts)))
    assert row.top_share == pytest.approx(45 / sum(counts))
