"""Test behavior that only appears on repeated loads, after a restart or over many batches."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from postpulse import schemas
from postpulse.plans import erasure, loading, maintenance
from postpulse.queries import sandbox
from postpulse.sources.table import Table, open_table
from postpulse.streaming import curation, marts, sessions, thinning
from tests.build import (
    DAY,
    NOON,
    make_batch_stream,
    make_fact,
    make_facts_df,
    make_search_result,
    make_df,
    make_lake_record,
    make_message,
    post,
)
from tests.compare import assert_rows, collect_rows

EARLIER_DAY = date(2023, 2, 6)
NUM_BATCHES = 20


def land(stores, *records):
    stores.lake.land(make_df(stores.lake.spark, records, schemas.LAKE_RECORD))


def get_local_path(table) -> Path:
    return Path(table.path.removeprefix("file:"))


def test_document_stays_indexed_while_post_has_fact_row(stores):
    def load_and_get_indexed_texts(*records):
        land(stores, *records)
        loading.load_days(stores)
        indexed_ids = collect_rows(stores.index.documents(), "id")
        assert set(collect_rows(stores.facts.posts(), "id")) == set(indexed_ids)
        return collect_rows(stores.index.documents(), "tweet")

    assert load_and_get_indexed_texts(
        make_lake_record(1, post(1, "satu"), EARLIER_DAY)
    ) == [("satu",)]
    assert load_and_get_indexed_texts(
        make_lake_record(2, post(1)), make_lake_record(3, None, name="1")
    ) == [("satu",)]
    assert load_and_get_indexed_texts(make_lake_record(4, post(1, "dua"))) == [("dua",)]
    assert load_and_get_indexed_texts(make_lake_record(5, None, name="1")) == [
        ("satu",)
    ]
    assert (
        load_and_get_indexed_texts(make_lake_record(6, None, EARLIER_DAY, name="1"))
        == []
    )


def test_initial_load_does_not_read_fact_files(spark, stores):
    stores.facts.write(make_facts_df(spark, [make_fact(9, at=NOON - timedelta(30))]))
    for file in get_local_path(stores.facts).rglob("*.parquet"):
        file.write_text("corrupted for the test")
    land(stores, make_lake_record(1, post(1)))
    assert loading.load_days(stores).loaded == [str(DAY)]


def test_staging_single_day_pushes_down_date_filter(spark, data_dir):
    with patch("postpulse.sources.lake.Lake.land") as mock_land:
        sandbox.create_populated_stores(
            spark, str(data_dir / "sf0.001"), "lake_records", lake_day=DAY
        )
    plan = mock_land.call_args.args[0]._jdf.queryExecution().sparkPlan()
    assert "EqualTo(local_date" in plan.collectLeaves().mkString()


def test_erasure_removes_copies_written_in_same_run(spark, stores, tmp_path):
    land(
        stores, make_lake_record(1, post(1, user="gone")), make_lake_record(2, post(2))
    )
    maintenance.compact_lake(stores.lake)
    loading.load_days(stores)
    assert erasure.erase_accounts(stores, ["gone"], f"{tmp_path}/ledger") == []
    texts = [
        file.read_text()
        for file in get_local_path(stores.lake).parent.rglob("part-*.json")
    ]
    assert len(texts) >= 2 and not any("gone" in text for text in texts)
    assert count_rows_on_disk(stores.facts) == 1
    assert_rows(stores.facts.posts(), [make_fact(2)])


def count_rows_on_disk(table: Table) -> int:
    return (
        table.spark.read.option("recursiveFileLookup", True).parquet(table.path).count()
    )


def test_same_day_batches_have_bounded_write_amplification(spark, stores, tmp_path):
    def make_stream(name, make_row, schema):
        """Build a stream with ten new rows per batch and one duplicate from the previous batch."""
        ids_by_batch = [
            [*range(10 * n, 10 * n + 10), max(10 * n - 1, 0)]
            for n in range(NUM_BATCHES)
        ]
        batches = [
            [make_row(11 * n + k, x) for k, x in enumerate(ids)]
            for n, ids in enumerate(ids_by_batch)
        ]
        return make_batch_stream(spark, tmp_path / name, batches, schema)

    facts_df = make_stream(
        "facts", lambda _, n: make_fact(n, user=f"u{n}"), schemas.FACT
    )
    results_df = make_stream(
        "results",
        lambda arrival, n: make_search_result(arrival, post(n), feed=n),
        schemas.SEARCH_RESULT,
    )
    messages_df = make_stream(
        "messages", lambda arrival, n: make_message(arrival, post(n)), schemas.MESSAGE
    )
    downsampled_table = thinning.downsampled_feed_table(spark, f"{tmp_path}/thinned")
    sessions_table = sessions.sessions_table(spark, f"{tmp_path}/bursts")
    leaderboard_table = marts.leaderboard_table(spark, f"{tmp_path}/board")
    for query in [
        thinning.thin_to_table(results_df, downsampled_table, f"{tmp_path}/a"),
        sessions.follow_sessions(facts_df, sessions_table, f"{tmp_path}/b"),
        marts.follow_leaderboard(facts_df, leaderboard_table, f"{tmp_path}/c"),
        curation.curate_topic(messages_df, stores, f"{tmp_path}/d"),
    ]:
        query.awaitTermination()
    assert (
        count_rows_on_disk(open_table(spark, f"{tmp_path}/c/counts"))
        <= 11 * NUM_BATCHES
    )
    repeat_posters = sorted(f"u{max(10 * n - 1, 0)}" for n in range(NUM_BATCHES))
    assert_rows(
        leaderboard_table.read(), [(DAY, name, 2, 1) for name in repeat_posters[:10]]
    )
    for path in (downsampled_table.path, sessions_table.path, stores.facts.path):
        table = open_table(spark, path)
        assert table.read().count() == 10 * NUM_BATCHES, path
        assert count_rows_on_disk(table) <= 2 * 11 * NUM_BATCHES, path


def test_incremental_batch_writes_only_affected_date_partitions(spark, tmp_path):
    month_rows = [make_fact(n, at=NOON + timedelta(n)) for n in range(30)]
    facts_df = make_batch_stream(
        spark,
        tmp_path / "source",
        [month_rows, [month_rows[0], month_rows[-1]]],
        schemas.FACT,
    )
    table = sessions.sessions_table(spark, str(tmp_path / "table"))
    sessions.follow_sessions(
        facts_df, table, str(tmp_path / "checkpoint")
    ).awaitTermination()
    updated_days = [folder.day for folder in table.folders() if folder.since == 2]
    assert updated_days == [str(DAY), "2023-03-08"]
