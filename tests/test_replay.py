"""Test replaying unordered historical data in batches."""

import json
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from postpulse.operators.ordering import values_at_ranks
from postpulse.schemas import POST, SEARCH_RESULT
from postpulse.settings import Settings
from postpulse.sources.datasets import TABLE_SCHEMAS, StoredFiles
from postpulse.sources.topic import FolderTopic
from postpulse.streaming import replay
from tests.awkward import make_edge_case_tables
from tests.build import (
    make_arrow_table,
    write_batches,
    make_search_result,
    post,
    write_dataset,
)
from tests.compare import assert_rows, collect_rows
from tests.damage import unreadable
from tests.test_plans import get_query_plan

# By batch, feed 0 fetches A A | A | B A and feed 1 fetches X | A X | A, where X has no keyword.
FETCH_HISTORY = [
    make_search_result(1, post(7)),
    make_search_result(2, post(7)),
    make_search_result(5, post(6, "emas"), feed=1),
    make_search_result(6, post(7)),
    make_search_result(90, post(7), feed=1),
    make_search_result(91, post(6, None), feed=1),
    make_search_result(92, post(8)),
    make_search_result(10**15, post(7), feed=1),
    make_search_result(10**18, post(7)),
]
EXPECTED_PROGRESS = [
    (1, 0, 2, 2, 1, 1, 7),
    (1, 1, 1, 5, 0, 0, None),
    (2, 0, 1, 6, 0, 1, 7),
    (2, 1, 2, 91, 1, 0, 7),
    (3, 0, 2, 10**18, 2, 0, 7),
    (3, 1, 1, 10**15, 0, 1, 7),
]


@pytest.fixture
def stored_history(spark, tmp_path):
    """Return a factory that splits rows randomly across three files, streamed one at a time."""

    def write_history(rows):
        shuffled_rows = Random(0).sample(rows, len(rows))
        write_batches(
            tmp_path / "history", [shuffled_rows[n::3] for n in range(3)], SEARCH_RESULT
        )
        return StoredFiles(
            spark, str(tmp_path / "history"), SEARCH_RESULT, batch_bytes=1
        )

    return write_history


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_replay_with_search_filter_and_fewer_rows_than_batches(
    stored_history, topic, tmp_path
):
    replay_args = stored_history(FETCH_HISTORY[:3]), topic, str(tmp_path / "checkpoint")
    progress_df = replay.replay_to_topic(*replay_args, 8, Settings(search="NOT saham"))
    assert collect_rows(progress_df, "batch", "published") == [(1, 0), (3, 0), (6, 1)]
    with pytest.raises(ValueError, match="3 rows in 8 batches"):
        replay.replay_to_topic(*replay_args, 4)
    stored_history(FETCH_HISTORY[3:])
    with pytest.raises(ValueError, match="3 rows in 8 batches"):
        replay.replay_to_topic(*replay_args, 8)


@pytest.mark.parametrize("slice_rows", [30, 10_000])
def test_values_at_ranks_are_exact(spark, slice_rows):
    df = spark.range(1_000).selectExpr("greatest(id * 7 % 1000, 300) * id AS n")
    sorted_values = sorted(max(n * 7 % 1_000, 300) * n for n in range(1_000))
    ranks = [0, 1, 1, 333, 500, 998, 999]
    assert values_at_ranks(df, "n", ranks, slice_rows) == [
        sorted_values[rank] for rank in ranks
    ]


def test_rows_arriving_mid_run_are_deferred_to_next_run(
    stored_history, topic, tmp_path
):
    replay_args = (stored_history([]), topic, str(tmp_path / "checkpoint"))
    assign_batches = replay._dealt

    def append_and_assign_batches(*args):
        stored_history(FETCH_HISTORY[3:])
        return assign_batches(*args)

    assert replay.replay_to_topic(*replay_args, growing=True).isEmpty()
    stored_history(FETCH_HISTORY[:3])
    with patch.object(replay, "_dealt", append_and_assign_batches):
        assert collect_rows(
            replay.replay_to_topic(*replay_args, growing=True), "fetched"
        ) == [(1,), (2,)]
    progress_df = replay.replay_to_topic(*replay_args, growing=True)
    assert collect_rows(progress_df.groupBy("batch").sum("fetched", "published")) == [
        (2, 3, 1),
        (3, 6, 3),
    ]


def test_batches_do_not_repeat_counting_or_keyword_matching(
    spark, stored_history, tmp_path
):
    history, plans = stored_history(FETCH_HISTORY), []

    def capture_plan(batch_df, stamps):
        plans.append(get_query_plan(batch_df))

    with patch.object(type(spark.range(0)), "count", side_effect=AssertionError):
        progress_df = replay.replay(
            history, capture_plan, str(tmp_path / "checkpoint"), 3
        )
    assert_rows(progress_df, EXPECTED_PROGRESS)
    assert len(plans) == 3 and not any("saham" in plan for plan in plans)
    staged_batch = pq.read_table(tmp_path / "checkpoint/batches/batch=2")
    assert sorted(staged_batch["arrival"].to_pylist()) == [6, 90]


def test_replay_handles_nulls_and_duplicate_rows(stored_history, topic, tmp_path):
    rows = [
        make_search_result(None, post(7), feed=1),
        make_search_result(1, post(7), feed=None),
        *[make_search_result(2, post(8))] * 2,
        make_search_result(3, post(7), feed=None),
        make_search_result(4, post(None)),
        make_search_result(5, post(None)),
        make_search_result(6, post(7, None), feed=1),
    ]
    progress_df = replay.replay_to_topic(
        stored_history(rows), topic, str(tmp_path / "checkpoint"), 2
    )
    first_batch = [
        (1, None, 1, 1, 1, 0, 7),
        (1, 0, 2, 2, 1, 1, 8),
        (1, 1, 1, None, 1, 0, None),
    ]
    second_batch = [
        (2, None, 1, 3, 0, 1, 7),
        (2, 0, 2, 5, 2, 0, None),
        (2, 1, 1, 6, 0, 0, None),
    ]
    assert_rows(progress_df, first_batch + second_batch)
    assert_rows(topic.read().select("arrival"), [(None,), (1,), (3,), (4,), (5,)])


@pytest.mark.parametrize("batches", [1, 2])
def test_lake_and_quarantine_read_only_their_own_staged_files(
    stored_history, stores, tmp_path, batches
):
    # The invalid IDs and timestamps are synthetic.
    rows = [
        make_search_result(1, post(1)),
        make_search_result(2, post(2, id_str=None)),
        make_search_result(3, post(2)),
        make_search_result(4, post(4, created_at="kemarin")),
        make_search_result(5, post(4, created_at="kemarin")),
        make_search_result(6, post(6, created_at=None)),
        make_search_result(7, post(7, None, id_str=None)),
    ]
    write_lake = stores.lake.land
    write_quarantine = stores.quarantine.set_aside
    checkpoint = tmp_path / "c"

    def with_unreadable_file(arrival, write):
        def wrapper(*args):
            staged_files = (checkpoint / "batches").rglob("part-*")
            with unreadable(
                f
                for f in staged_files
                if arrival in pq.read_table(f)["arrival"].to_pylist()
            ):
                write(*args)

        return wrapper

    with patch.object(stores.lake, "land", with_unreadable_file(2, write_lake)):
        with patch.object(
            stores.quarantine, "set_aside", with_unreadable_file(1, write_quarantine)
        ):
            history = stored_history(rows)
            replay.replay_to_lake(
                history, stores.lake, stores.quarantine, str(checkpoint), batches
            )
    rejected_rows = collect_rows(stores.quarantine.read(), "arrival", "reason")
    assert rejected_rows == [(2, "no_id"), (4, "bad_time"), (6, "bad_time")]
    landed_posts = [
        json.loads(payload)
        for (payload,) in collect_rows(stores.lake.read(), "payload")
    ]
    assert landed_posts == make_arrow_table([post(1)], POST).to_pylist()
