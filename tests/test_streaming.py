"""Tests for the streaming jobs across multiple micro-batches and checkpoint restarts."""

import json
from datetime import timedelta

import pytest

from postpulse import schemas
from postpulse.plans.flows import run_topic_to_marts
from postpulse.queries.plain_sql import plain_sql
from postpulse.sources.datasets import TABLE_SCHEMAS
from postpulse.sources.table import open_table
from postpulse.sources.topic import FolderTopic
from postpulse.streaming import curation, marts, producer, sessions, sliding, thinning
from tests.awkward import make_edge_case_tables
from tests.build import (
    DAY,
    NOON,
    make_batch_stream,
    write_batches,
    make_fact,
    make_search_result,
    make_message,
    post,
    format_timestamp,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_rows, open_dataset, collect_rows

INPUT_TABLES = make_edge_case_tables(seed=11)
SQL_QUERIES = plain_sql()


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("streamed"), INPUT_TABLES, TABLE_SCHEMAS
    )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory that streams an input table in uneven batches, including an empty one.

    Rows are not sorted by arrival unless requested.
    """

    def make_stream(table_name, in_order=False):
        rows = (
            sorted(INPUT_TABLES[table_name], key=lambda row: row["arrival"])
            if in_order
            else INPUT_TABLES[table_name]
        )
        batches = [rows[:150], [], rows[150:160], rows[160:]]
        return make_batch_stream(
            spark, tmp_path / "source", batches, TABLE_SCHEMAS[table_name]
        )

    return make_stream


def query_expected_rows(dataset, query_name, columns):
    return (
        open_dataset(dataset)
        .sql(f"SELECT {columns} FROM ({SQL_QUERIES[query_name]})")
        .fetchall()
    )


def test_last_seen_id_per_feed_persists_across_batches_and_restarts(
    spark, checkpoint, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    source_dir = tmp_path / "source"
    first_batch = [
        make_search_result(1, post(0)),
        make_search_result(2, post(0)),
        make_search_result(3, post(2)),
    ]
    results_df = make_batch_stream(
        spark, source_dir, [first_batch], schemas.SEARCH_RESULT
    )
    producer.publish_search_feed(results_df, topic, checkpoint).awaitTermination()

    second_batch = [
        make_search_result(4, post(2), feed=1),
        make_search_result(5, post(9, "no keyword")),
    ]
    write_batches(
        source_dir,
        [
            second_batch,
            [make_search_result(6, post(2)), make_search_result(7, post(0))],
        ],
        schemas.SEARCH_RESULT,
    )
    producer.publish_search_feed(results_df, topic, checkpoint).awaitTermination()
    assert collect_rows(topic.read(), "arrival") == [(1,), (3,), (4,), (7,)]


def test_batch_published_before_failure_is_not_republished_on_restart(
    spark, checkpoint, tmp_path
):
    class FailOnceTopic(FolderTopic):
        failed = False

        def publish(self, messages, stamps):
            super().publish(messages, stamps)
            if not self.failed:
                self.failed = True
                raise ConnectionError

    topic = FailOnceTopic(spark, str(tmp_path / "topic"))
    results_df = make_batch_stream(
        spark,
        tmp_path / "source",
        [[make_search_result(1, post(1))]],
        schemas.SEARCH_RESULT,
    )
    with pytest.raises(Exception, match="ConnectionError"):
        producer.publish_search_feed(results_df, topic, checkpoint).awaitTermination()
    producer.publish_search_feed(results_df, topic, checkpoint).awaitTermination()
    assert topic.read().count() == 1


def test_jobs_handle_local_date_beyond_year_9999(spark, stores, checkpoint, tmp_path):
    far_future_post = post(1, created_at="Fri Dec 31 23:00:00 +0000 9999")
    messages_df = make_batch_stream(
        spark,
        tmp_path / "source",
        [[make_message(1, far_future_post)]],
        schemas.MESSAGE,
    )
    assert_rows(
        run_topic_to_marts(messages_df, stores, checkpoint)["total_tweet"], [(1,)]
    )


def test_late_arriving_older_version_does_not_restore_deleted_post(
    spark, stores, checkpoint, tmp_path
):
    batches = [
        [make_message(1, post(1))],
        [make_message(3, post(1, lang="en"))],
        [make_message(2, post(1))],
    ]
    messages_df = make_batch_stream(
        spark, tmp_path / "source", batches, schemas.MESSAGE
    )
    curation.curate_topic(messages_df, stores, checkpoint).awaitTermination()
    assert stores.facts.posts().count() == stores.index.documents().count() == 0


def test_deduplication_state_survives_compaction(spark, stores, tmp_path):
    demand_table = sliding.sliding_demand_table(spark, str(tmp_path / "gauge"))

    def run_streams(*versions):
        result_batches = [[make_search_result(*version)] for version in versions]
        message_batches = [[make_message(*version)] for version in versions]
        results_df = make_batch_stream(
            spark, tmp_path / "results", result_batches, schemas.SEARCH_RESULT
        )
        messages_df = make_batch_stream(
            spark, tmp_path / "topic", message_batches, schemas.MESSAGE
        )
        demand_query = sliding.follow_sliding_demand(
            results_df, demand_table, stores.quarantine, f"{tmp_path}/a"
        )
        demand_query.awaitTermination()
        curation.curate_topic(messages_df, stores, f"{tmp_path}/b").awaitTermination()

    run_streams((5, post(1, "saham baru")), (6, post(2)))
    for state_table in (
        open_table(spark, f"{tmp_path}/{name}") for name in ("a/seen", "b/decided")
    ):
        state_table.compact()
        assert len({folder.day for folder in state_table.folders()}) == len(
            state_table.folders()
        )
    run_streams((4, post(1, "saham lama")))
    assert collect_rows(demand_table.read(), "posts") == [(2,)] * 4
    assert_rows(stores.facts.posts(), [make_fact(1, "saham baru"), make_fact(2)])


def test_quarantines_rows_more_than_two_hours_late(spark, stores, checkpoint, tmp_path):
    cutoff = NOON + timedelta(hours=2)
    rows = [
        make_search_result(1, post(1), at=cutoff),
        make_search_result(2, post(2), at=cutoff + timedelta(microseconds=1)),
    ]
    results_df = make_batch_stream(
        spark, tmp_path / "source", [rows], schemas.SEARCH_RESULT
    )
    demand_table = sliding.sliding_demand_table(spark, str(tmp_path / "gauge"))
    sliding.follow_sliding_demand(
        results_df, demand_table, stores.quarantine, checkpoint
    ).awaitTermination()
    assert collect_rows(demand_table.read(), "posts") == [(1,)] * 4
    ((payload,),) = collect_rows(stores.quarantine.read(), "payload")
    assert (json.loads(payload)["id"], json.loads(payload)["created_at"]) == (
        2,
        format_timestamp(NOON),
    )


def test_batch_rewrites_only_affected_partitions(spark, checkpoint, tmp_path):
    batches = [
        [make_fact(1), make_fact(2, at=NOON + timedelta(days=1))],
        [make_fact(3)],
    ]
    facts_df = make_batch_stream(spark, tmp_path / "source", batches, schemas.FACT)
    mart = marts.daily_mart_table(spark, str(tmp_path / "mart"))
    marts.follow_daily_mart(facts_df, mart, checkpoint).awaitTermination()
    assert {folder.day: folder.since for folder in mart.folders()} == {
        str(DAY): 2,
        "2023-02-08": 1,
    }


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, checkpoint, tmp_path
):
    facts_df = make_batch_stream(
        spark, tmp_path / "source", [[make_fact(1)]], schemas.FACT
    )
    mart = marts.daily_mart_table(spark, str(tmp_path / "mart"))
    query = marts.follow_daily_mart(
        facts_df, mart, checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_batches(tmp_path / "source", [[make_fact(2)]], schemas.FACT)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(mart.read(), [(DAY, "saham", 2, NOON)])


def test_late_post_merges_two_sessions_across_midnight(spark, checkpoint, tmp_path):
    start, middle, end = (NOON + timedelta(hours=11, minutes=m) for m in (15, 45, 75))
    batches = [
        [make_fact(1, at=start), make_fact(2, "halo", at=end)],
        [make_fact(3, at=middle)],
    ]
    facts_df = make_batch_stream(spark, tmp_path / "source", batches, schemas.FACT)
    table = sessions.sessions_table(spark, str(tmp_path / "sessions"))
    sessions.follow_sessions(facts_df, table, checkpoint).awaitTermination()
    assert_rows(table.read().drop("date"), [("ana", start, end, 3, 2)])


def test_downsampling_publishes_each_closed_window_once(spark, checkpoint, tmp_path):
    def make_result_at(arrival, post_id, offset_seconds):
        return make_search_result(
            arrival, post(post_id), at=NOON + timedelta(seconds=offset_seconds)
        )

    batches = [
        [make_result_at(1, 5, 0), make_result_at(2, 3, 6)],
        [make_result_at(3, 4, 5), make_result_at(4, 6, 11)],
        [make_result_at(5, 7, 600)],
    ]
    results_df = make_batch_stream(
        spark, tmp_path / "source", batches, schemas.SEARCH_RESULT
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    thinning.thin_to_topic(
        results_df, topic, checkpoint, wait="1 minute"
    ).awaitTermination()
    assert collect_rows(topic.read(), "arrival") == [(1,), (4,)]


def test_late_post_merges_into_session_ending_days_later(spark, checkpoint, tmp_path):
    event_times = [NOON + timedelta(minutes=30 * n) for n in range(200)]
    batches = [
        [make_fact(n, at=event_time) for n, event_time in enumerate(event_times[1:])],
        [make_fact(0, at=event_times[0])],
    ]
    facts_df = make_batch_stream(spark, tmp_path / "source", batches, schemas.FACT)
    table = sessions.sessions_table(spark, str(tmp_path / "sessions"))
    sessions.follow_sessions(facts_df, table, checkpoint).awaitTermination()
    assert_rows(
        table.read().drop("date"), [("ana", event_times[0], event_times[-1], 200, 200)]
    )
