"""Compare estimates with exact results at sizes where sketches no longer retain every value."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from postpulse.analytics import collection, estimates
from postpulse.schemas import SEARCH_RESULT
from tests.build import (
    DAY,
    NOON,
    make_fact,
    make_facts_df,
    make_search_result,
    make_df,
    post,
    format_timestamp,
)
from tests.compare import assert_rows

TEXTS = ["saham", "saham", "saham sukuk", "reksadana", "halo"]


@pytest.fixture(scope="module")
def posts():
    """Generate 400,000 (day offset, user name, text) posts, a fifth from a few hundred accounts."""
    rng = np.random.default_rng(2)
    size = 400_000
    skewed_users = rng.zipf(1.3, size)
    uniform_users = rng.integers(0, 200_000, size)
    names = np.where(rng.random(size) < 0.2, skewed_users, uniform_users)
    days = rng.choice([0, 1, 2, 5, 8, 9], size)
    return list(zip(days.tolist(), map(str, names), rng.choice(TEXTS, size).tolist()))


@pytest.fixture(scope="module")
def facts(spark, posts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("estimates") / "facts")
    rows = [
        make_fact(1, text, name, NOON + timedelta(days=day))
        for day, name, text in posts
    ]
    make_facts_df(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def audiences(posts):
    names = defaultdict(list)
    for day, name, text in posts:
        for keyword in set(text.split()) - {"halo"}:
            names[DAY + timedelta(days=day), keyword].append(name)
    return names


def get_audience_in_window(audiences, keyword, start_date, num_days):
    dates = (start_date + timedelta(offset) for offset in range(num_days))
    return {name for day in dates for name in audiences.get((day, keyword), [])}


def test_approx_daily_and_weekly_distinct_users(facts, audiences):
    rows = estimates.people_from_sketches(estimates.daily_sketches(facts)).collect()
    assert {(row.date, row.keyword): row.posts for row in rows} == {
        key: len(names) for key, names in audiences.items()
    }
    for row in rows:
        weekly_users = get_audience_in_window(
            audiences, row.keyword, row.date - timedelta(6), 7
        )
        assert row.people == pytest.approx(
            len(set(audiences[row.date, row.keyword])), rel=0.05
        )
        assert row.people_7d == pytest.approx(len(weekly_users), rel=0.05)


def test_sketches_from_separate_loads_are_merged(spark):
    loads = (
        [make_fact(1, user=""), make_fact(2, user="ana")],
        [make_fact(3, user="ana"), make_fact(4, user=None)],
    )
    first_df, second_df = (
        estimates.daily_sketches(make_facts_df(spark, rows)) for rows in loads
    )
    assert_rows(
        estimates.people_from_sketches(first_df.union(second_df)),
        [(DAY, "saham", 3, 2, 2)],
    )


def test_approx_audience_overlap(facts, audiences):
    rows = estimates.approx_audience_overlap(facts).collect()
    assert len(rows) == 6
    for row in rows:
        a, b = (
            get_audience_in_window(audiences, k, row.week, 7)
            for k in (row.keyword_a, row.keyword_b)
        )
        assert row.keyword_a < row.keyword_b and row.both_people <= row.either_people
        assert row.either_people == pytest.approx(len(a | b), rel=0.05)
        assert row.both_people == pytest.approx(len(a & b), abs=0.05 * len(a | b))


def test_overlap_includes_keywords_with_no_mentions(spark):
    result_df = estimates.approx_audience_overlap(
        make_facts_df(spark, [make_fact(1)])
    ).drop("week")
    expected = [
        ("reksadana", "saham", 1, 0),
        ("reksadana", "sukuk", 0, 0),
        ("saham", "sukuk", 1, 0),
    ]
    assert_rows(result_df, expected)


def test_approx_heavy_posters(facts, audiences):
    rows = estimates.approx_heavy_posters(facts).collect()
    for keyword in ("saham", "reksadana", "sukuk"):
        counts = Counter(
            n for (_, k), names in audiences.items() if k == keyword for n in names
        )
        reported = {row.user_name: row for row in rows if row.keyword == keyword}
        total = counts.total()
        assert (
            {name for name, n in counts.items() if n >= 0.005 * total}
            <= set(reported)
            != set()
        )
        for name, row in reported.items():
            assert counts[name] >= 0.0025 * total and row.keyword_posts == total
            assert abs(row.posts - counts[name]) <= math.ceil(0.0025 * total)


def test_approx_fetch_delay_quantiles(spark):
    size = 200_000
    delay = col("id") * 7919 % size - 50
    search_results_df = spark.range(size).select(
        lit(0).alias("feed"),
        lit(format_timestamp(NOON)).alias("created_at"),
        timestamp_seconds(delay + 1_675_746_000).alias("fetched_at"),
    )
    (row,) = collection.approx_fetch_delay(search_results_df).collect()
    assert (row.fetches, row.max_delay) == (size, size - 51)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert estimate + 51 == pytest.approx(quantile * size, abs=0.005 * size)


def test_fetch_delay_rounds_down_and_skips_non_utc_timestamps(spark):
    early = make_search_result(1, post(1), at=NOON - timedelta(microseconds=1))
    non_utc = make_search_result(
        2, post(2, created_at=format_timestamp(NOON, "+0700")), feed=1
    )
    result_df = collection.approx_fetch_delay(
        make_df(spark, [early, non_utc], SEARCH_RESULT)
    )
    assert_rows(result_df, [(0, 1, -1, -1, -1, -1)])
