"""Tests for the models, using held-out accuracy and synthetic posts with known patterns."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from postpulse.models import automation, classify, forecast, segments, topics
from postpulse.queries import models as queries
from postpulse.schemas import POST_LABEL, SEARCH_RESULT
from postpulse.settings import DEFAULTS
from postpulse.sources.datasets import read_table
from postpulse.sources.scratch import Scratch, store
from tests.build import (
    NOON,
    make_fact,
    make_facts_df,
    make_search_result,
    make_df,
    post,
)
from tests.compare import assert_rows, collect_rows


def word(number: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:04d}")


@pytest.mark.parametrize(
    "query", [queries.classify_post_intent, queries.infer_missing_instrument]
)
def test_classifiers_beat_majority_class_baseline_on_held_out_posts(
    spark, data_dir, query
):
    rows = query(spark, str(data_dir / "sf0.01")).collect()
    ((majority, _),) = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)
    held_out = [row for row in rows if row.split == "test"]
    gain = np.mean(
        [(row.predicted == row.label) - (row.label == majority) for row in held_out]
    )
    assert gain >= 0.2 and len({row.id for row in rows}) == len(rows)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    dataset = str(data_dir / "sf0.01")
    facts_df, labels_df = (
        read_table(spark, dataset, name) for name in ("post_facts", "post_labels")
    )
    corrupted_df = labels_df.withColumn(
        "intent", expr("if(id % 5 = 0, 'spam', intent)")
    )
    expected_df, result_df = (
        classify.classify_post_intent(facts_df, df) for df in (labels_df, corrupted_df)
    )
    assert collect_rows(expected_df, "id", "predicted") == collect_rows(
        result_df, "id", "predicted"
    )


def test_posts_are_deduplicated_and_labelled_by_majority_vote(spark):
    rows = [
        make_fact(1, "a"),
        make_fact(1, "b"),
        make_fact(5),
        make_fact(6),
        make_fact(7, None),
        make_fact(None),
    ]
    facts_df = make_facts_df(spark, rows)
    votes = [(1, "sell"), (1, "buy"), (1, None), (1, None), (9, "absent")]
    votes += [(5, "sell"), (5, "sell"), (5, "ask")]
    assert_rows(
        classify.classify_post_intent(facts_df, make_df(spark, votes, POST_LABEL)),
        [
            (1, "train", "buy", "buy"),
            (5, "test", "sell", "buy"),
            (6, "unlabelled", None, "buy"),
        ],
    )
    untrained_df = classify.classify_post_intent(
        facts_df, make_df(spark, [(5, "sell")], POST_LABEL)
    )
    assert collect_rows(untrained_df, "predicted") == [(None,)] * 3


def test_demand_by_intent_prefers_manual_labels_and_keeps_all_rows(spark):
    texts = {"buy": "beli saham", "sell": "jual saham"}
    labels = [(n, "buy" if n % 2 else "sell") for n in range(1, 13)]
    rows = [make_fact(n, texts[label]) for n, label in labels]
    rows += [
        make_fact(20, texts["buy"]),
        make_fact(21, texts["buy"]),
        make_fact(21, texts["buy"]),
        make_fact(None),
    ]
    result_df = classify.demand_by_intent(
        make_facts_df(spark, rows), make_df(spark, [*labels, (20, "ask")], POST_LABEL)
    )
    assert_rows(
        result_df.select("intent", "total"),
        [("buy", 8), ("sell", 6), ("ask", 1), (None, 1)],
    )


def test_words_containing_keywords_do_not_leak_instrument_label(spark):
    texts = ["perSAHAMan bursa"] * 6 + ["sukuknya kupon"] * 6
    rows = [make_fact(5 * n + 1, text) for n, text in enumerate(texts)]
    rows += [
        make_fact(100, "perSAHAMan kupon"),
        make_fact(102, "bursa"),
        make_fact(103, "saham sukuk"),
    ]
    result_df = classify.infer_missing_instrument(make_facts_df(spark, rows)).filter(
        "id >= 100"
    )
    assert_rows(
        result_df, [(100, "test", "saham", "sukuk"), (102, "unlabelled", None, "saham")]
    )


def test_forecast_beats_mean_baseline_on_following_week(spark, data_dir):
    rows = queries.forecast_daily_demand(spark, str(data_dir / "sf0.1")).collect()
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    baseline_error = sum(abs(row.baseline - row.actual) for row in rows)
    assert len(rows) == 21 and forecast_error <= 0.85 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    monday = date(2023, 1, 2)
    totals = [10, 10, 10, 10, 10, 4, 0] * 4 + [99]
    totals[9] = 80
    start = datetime(2023, 1, 2, 5)
    rows = [
        make_fact(1, at=start + timedelta(day))
        for day, n in enumerate(totals)
        for _ in range(n)
    ]
    result_df = forecast.forecast_daily_demand(
        make_facts_df(spark, rows), monday, monday + timedelta(27)
    )
    saham = result_df.filter("keyword = 'saham'").orderBy("date").collect()
    assert [row.forecast for row in saham] == totals[:7]
    assert (saham[0].actual, saham[0].baseline) == (
        99,
        pytest.approx(np.mean(totals[:28])),
    )
    assert (
        collect_rows(result_df.filter("keyword = 'sukuk'"), "forecast") == [(0.0,)] * 7
    )


def test_segments_explain_most_of_the_variance(spark, data_dir):
    rows = queries.author_segments(spark, str(data_dir / "sf0.01")).collect()
    points = np.array([row[2:5] for row in rows])
    labels = np.array([row.segment for row in rows])

    def compute_sse(cluster):
        return ((cluster - cluster.mean(axis=0)) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert sum(
        compute_sse(points[labels == label]) for label in range(4)
    ) <= 0.45 * compute_sse(points)


@pytest.mark.parametrize("mixes", [2, 4])
def test_all_segments_are_used_given_enough_distinct_feature_vectors(spark, mixes):
    rows = [make_fact(1, user=f"u{n}") for n in range(200) for _ in range(2)] + [
        make_fact(1, user="once")
    ]
    for n in range(1, mixes):
        rows += [make_fact(1, user=f"near{n}")] * (300 + n) + [
            make_fact(1, "halo", f"near{n}")
        ]
    result_rows = segments.author_segments(make_facts_df(spark, rows)).collect()
    assert len(result_rows) == 199 + mixes
    assert len({(row.saham_share, row.segment) for row in result_rows}) == mixes
    assert {row.segment for row in result_rows} == set(range(mixes))


def test_synthetic_topics_are_recovered_and_counted_per_day(spark):
    rng = Random(4)
    topic_words = [[word(100 * topic + n) for n in range(8)] for topic in range(3)]
    filler = [word(1000 + n) for n in range(150)]
    rows, expected = [], Counter()
    for post_id in range(3000):
        day = post_id % 2
        topic = rng.choice([0, 1, 1, 2] if day else [0, 2])
        text = " ".join(
            ["saham", *rng.sample(topic_words[topic], 3), *rng.sample(filler, 6)]
        )
        rows.append(make_fact(post_id, text, at=NOON + timedelta(day)))
        expected[day, topic] += 1
    rows += [
        make_fact(0, "saham " + " ".join(filler[:5]), at=NOON + timedelta(2))
    ] * 900
    result_rows = topics.discussion_topics(
        make_facts_df(spark, rows), count=3
    ).collect()

    actual = {
        (row.date.day - 7, frozenset(row.words.split())): row.posts
        for row in result_rows
    }
    assert actual.pop((2, frozenset())) == 900
    assert actual == {
        (day, frozenset(topic_words[topic])): n for (day, topic), n in expected.items()
    }
    assert sum(row.share for row in result_rows) == pytest.approx(3)


def test_topic_of_rare_words_is_recovered(spark):
    rng = Random(5)
    common = [word(n) for n in range(400)]
    rare = [word(1000 + n) for n in range(6)]
    texts = [rng.sample(common, 10) for _ in range(3000)]
    texts += [rng.sample(rare, 3) + rng.sample(common, 2) for _ in range(50)]
    rows = [make_fact(n, " ".join(["saham", *text])) for n, text in enumerate(texts)]
    result_df = topics.fit_topics(make_facts_df(spark, rows), count=1)
    assert {row.word for row in result_df.collect()} == set(rare)


def test_words_at_opposite_ends_of_posts_share_a_topic(spark):
    rng = Random(6)
    filler = [word(n) for n in range(2000)]
    ends = [word(3000), word(3001)]
    texts = [rng.sample(filler, 30) for _ in range(300)]
    texts += [[ends[0], *rng.sample(filler, 28), ends[1]] for _ in range(40)]
    rows = [make_fact(n, " ".join(["saham", *text])) for n, text in enumerate(texts)]
    result_rows = topics.fit_topics(make_facts_df(spark, rows), count=1000).collect()
    topic_by_word = {row.word: row.topic for row in result_rows}
    assert (
        set(ends) <= set(topic_by_word)
        and topic_by_word[ends[0]] == topic_by_word[ends[1]]
    )


def test_topics_are_robust_to_filler_words_and_a_very_long_post(spark):
    rng = Random(7)
    topic_words = [{word(100 * topic + n) for n in range(8)} for topic in range(3)]
    filler = [word(1000 + n) for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    texts = [
        rng.sample(sorted(topic_words[n % 3]), 3)
        + rng.choices(filler, weights, k=2 + n % 40)
        for n in range(1500)
    ]
    texts.append(
        [*set().union(*topic_words), *filler, *(f"once{n}" for n in range(30_000))]
    )
    facts_df = make_facts_df(
        spark, [make_fact(0, " ".join(["saham", *text])) for text in texts]
    )
    topics_df = (
        topics.fit_topics(facts_df, count=3).groupBy("topic").agg(collect_list("word"))
    )
    assert sorted(sorted(words) for _, words in topics_df.collect()) == sorted(
        map(sorted, topic_words)
    )

    total_df = topics.count_cooccurrences(
        store(topics._tokenize_texts(facts_df, DEFAULTS))
    ).agg(F.sum("together"))
    assert total_df.first()[0] <= 2 * topics.RING_LINKS * sum(map(len, texts))


def test_fit_topics_does_not_materialize_all_word_pairs(spark, monkeypatch):
    rng = Random(8)
    filler = [word(n) for n in range(1500)]
    topic_words = [word(3000 + n) for n in range(4)]
    texts = [rng.sample(filler, 20) for _ in range(400)]
    texts += [topic_words + rng.sample(filler, 4) for _ in range(40)]
    facts_df = make_facts_df(
        spark, [make_fact(0, " ".join(["saham", *text])) for text in texts]
    )
    row_counts, original_store = [], Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    assert {row.word for row in topics.fit_topics(facts_df, count=1).collect()} == set(
        topic_words
    )
    assert max(row_counts) <= sum(map(len, texts))


def test_vocabulary_uses_match_cooccurrence_totals_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(topics, "WORDS_PER_TASK", 30)
    lengths = [*range(20), 64, 65, 150]
    rows = [
        make_fact(0, " ".join(["saham", *map(word, range(n, 2 * n))])) for n in lengths
    ]
    tokens_df = store(topics._tokenize_texts(make_facts_df(spark, rows), DEFAULTS))
    totals_df = (
        topics.count_cooccurrences(tokens_df).groupBy("id").agg(F.sum("together"))
    )
    assert dict(totals_df.collect()) == dict(
        topics._build_vocabulary(tokens_df).select("id", "uses").collect()
    )


def test_dataset_topics_separate_intents(spark, data_dir):
    result_df = topics.discussion_topics(
        read_table(spark, str(data_dir / "sf0.1"), "post_facts")
    )
    totals = result_df.groupBy("keyword", "words").sum("posts").collect()
    for keyword in DEFAULTS.keywords:
        post_counts = [n for topic_keyword, _, n in totals if topic_keyword == keyword]
        assert max(post_counts) < sum(post_counts) / 2
    intents = {"beli", "jual", "tanya", "laporan", "gratis"}
    matches = [
        intents & set(words.split())
        for keyword, words, _ in totals
        if keyword == "saham"
    ]
    assert sorted(map(len, filter(None, matches))) == [1] * 5


def test_classifier_supports_high_cardinality_labels(spark):
    examples = [(5 * (3 * n + k) + 1, n) for n in range(150) for k in range(3)]
    facts_df = make_facts_df(
        spark, [make_fact(post_id, f"soal {word(n)}") for post_id, n in examples]
    )
    labels_df = make_df(
        spark, [(post_id, f"label {n}") for post_id, n in examples], POST_LABEL
    )
    result_df = classify.classify_post_intent(facts_df, labels_df)
    assert result_df.filter("predicted = label").count() == len(examples)


def test_single_strong_signal_flags_account_as_automated(spark):
    rng = Random(3)
    posts = []
    for n in range(300):
        random_text = "saham " + " ".join(word(rng.randrange(5000)) for _ in range(6))
        daytime_ts = NOON + timedelta(days=rng.randrange(40), hours=rng.uniform(-4, 10))
        posts.append(post(3 * n, random_text, "clockwork", NOON + timedelta(minutes=n)))
        posts.append(post(3 * n + 1, "ayo beli saham", "one_text", daytime_ts))
        posts.append(post(3 * n + 2, f"{random_text} ya", "person", daytime_ts))
    posts_df = make_df(
        spark,
        [make_search_result(n, content) for n, content in enumerate(posts)],
        SEARCH_RESULT,
    )
    scored_df = automation.detect_automated_accounts(posts_df)
    assert_rows(
        scored_df.filter("automated").select("user_name"),
        [("clockwork",), ("one_text",)],
    )
    daily_df = automation.demand_without_automation(posts_df)
    assert_rows(daily_df.groupBy("keyword").sum(), [("saham", 900, 600, 300)])


def test_bot_detection_precision_and_recall_against_manual_labels(spark, data_dir):
    posts_df, checks_df = (
        spark.read.parquet(str(data_dir / "sf0.1" / f"{name}.parquet"))
        for name in ("timeline_posts", "account_checks")
    )
    users_df = posts_df.selectExpr(
        "user.id AS user_id", "user.screen_name AS user_name"
    ).distinct()
    labels_df = (
        checks_df.dropna()
        .withColumnRenamed("automated", "checked")
        .join(users_df, "user_id")
    )
    joined_df = automation.detect_automated_accounts(posts_df).join(
        labels_df, "user_name"
    )
    counts = Counter(collect_rows(joined_df, "automated", "checked"))
    assert counts[True, True] >= 0.9 * (counts[True, True] + counts[True, False])
    assert counts[True, True] >= 0.8 * (counts[True, True] + counts[False, True])


@pytest.fixture(scope="module")
def people_and_machines(spark):
    rng = Random(8)
    posts = []

    def add_post(user, created_at, text):
        posts.append(
            make_search_result(len(posts), post(len(posts), text, user, created_at))
        )

    def random_text():
        return "saham " + " ".join(word(rng.randrange(5000)) for _ in range(6))

    def random_daytime_ts():
        return NOON + timedelta(days=rng.randrange(20), hours=rng.uniform(-4, 10))

    for n in range(60):
        add_post(
            "ticker", NOON + timedelta(minutes=47 * n), f"saham di Rp{rng.random():.3f}"
        )
        add_post(
            "feed_reader",
            NOON + timedelta(hours=2 * n),
            f"{random_text()} https://t.example/{n}",
        )
        add_post("busy_person", random_daytime_ts(), random_text())
        add_post(
            "link_sharer", random_daytime_ts(), f"{random_text()} https://t.example/{n}"
        )
        add_post(
            f"ring{n % 3}",
            random_daytime_ts(),
            f"@u{n} ayo beli saham https://t.example/{n}",
        )
    for n in range(200):
        created_at = NOON + timedelta(seconds=rng.randrange(3600))
        add_post("flooder", created_at, f"{random_text()} https://t.example/{n}")
    add_post("newcomer", NOON, "ayo beli saham https://t.example/x")
    posts += [{**posts[2], "arrival": 1000 + n} for n in range(200)]
    return make_df(spark, posts, SEARCH_RESULT)


def test_only_bots_are_flagged_as_automated(people_and_machines):
    scored_rows = automation.detect_automated_accounts(people_and_machines).collect()
    expected_bots = {"ticker", "feed_reader", "flooder", "ring0", "ring1", "ring2"}
    assert {row.user_name for row in scored_rows if row.automated} == expected_bots
    assert len(scored_rows) == 9 and all(0 <= row.score <= 1 for row in scored_rows)


def test_automated_posts_are_excluded_from_demand(people_and_machines):
    daily_df = automation.demand_without_automation(people_and_machines)
    assert_rows(daily_df.groupBy("keyword").sum(), [("saham", 501, 380, 121)])
