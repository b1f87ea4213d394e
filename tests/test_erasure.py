"""Tests for erasing accounts and their derived data. Some payloads are deliberately malformed."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from postpulse.plans.erasure import erase_accounts
from postpulse.plans.loading import load_days
from postpulse.plans.marts import update_marts
from postpulse.schemas import LAKE_RECORD, SEARCH_DOCUMENT
from postpulse.settings import Settings
from postpulse.sources.locator import PostLocator
from postpulse.sources.stores import Stores
from postpulse.sources.table import Table
from tests.build import (
    DAY,
    NOON,
    make_fact,
    make_facts_df,
    make_df,
    make_lake_record,
    post,
)
from tests.compare import assert_rows, collect_rows
from tests.damage import local
from tests.test_plans import get_query_plan

ERASED_ID = 1_608_000_000_000_000_777
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def has_a_trace(file: Path) -> bool:
    """Return whether the file contains the erased name or ID, ignoring the index tombstone."""
    if file.suffix == ".parquet":
        content = str(pq.read_table(file).to_pylist())
    else:
        tombstone = f'{{"doc_id":"{ERASED_ID}","revision":1,"present":false}}'
        content = file.read_text().replace(tombstone, "")
    return "vanisher" in content or str(ERASED_ID) in content


def test_erased_name_and_id_remain_only_in_reported_folders(spark, stores, tmp_path):
    records = [
        make_lake_record(1, post(ERASED_ID, user="vanisher")),
        make_lake_record(2, post(2, user="vanisher")),
        make_lake_record(3, post(3, user="vanisher", created_at="kemarin")),
        make_lake_record(4, post(4, user="vanisher")),
        make_lake_record(5, '{"user": {"screen_name": "vanisher"}, "full_te', name="4"),
        make_lake_record(6, post(6, created_at="kemarin")),
        make_lake_record(7, "{", name="7"),
        make_lake_record(8, post(8)),
        make_lake_record(9, post(9)),
    ]
    stores.lake.land(make_df(spark, records, LAKE_RECORD))
    load_days(stores)
    custom_settings = Settings(keywords=("beli",))
    update_marts(stores.facts, stores.marts, custom_settings)
    PostLocator(stores.facts).catch_up()

    root = local(stores.facts.path).parent
    reported = erase_accounts(
        Stores.under(spark, str(root)), ["Vanisher"], f"{tmp_path}/ledger"
    )
    to_delete = set(map(local, reported))
    residual_files = list(filter(has_a_trace, root.rglob("part-*")))
    path_parts = {part for file in residual_files for part in file.parts}
    assert {"quarantine", "_summaries", "_locations", "most_active_user"} <= path_parts
    assert [file for file in residual_files if to_delete.isdisjoint(file.parents)] == []

    assert collect_rows(stores.quarantine.read(), "arrival") == [(6,), (7,)]
    marts = update_marts(stores.facts, stores.marts, custom_settings)
    assert_rows(marts["most_active_user"], [("ana", 2, 1)])
    assert_rows(marts["total_tweet_per_keyword"], [("beli", 2)])


@pytest.mark.parametrize("limit", ["10m", "2k"])
def test_store_rewrite_uses_single_scan_without_sort_merge_join(
    spark, stores, tmp_path, configured, limit
):
    authors = [
        *((post_id, "gone") for post_id in range(3_000)),
        (7, "renamed"),
        (5_000, "ana"),
    ]
    records = [
        make_lake_record(n, post(post_id, user=user))
        for n, (post_id, user) in enumerate(authors)
    ]
    facts_df = make_facts_df(
        spark, [make_fact(post_id, user=user) for post_id, user in authors]
    )
    stores.lake.land(make_df(spark, records, LAKE_RECORD))
    stores.facts.write(facts_df)
    stores.index.update(facts_df.selectExpr("concat(user_name, id) AS doc_id", "*"))
    tables = stores.lake, stores.facts, stores.index
    folders = [folder for table in tables for folder in table.folders()]
    original_scan = Table._scan
    original_write = Table.write
    scan_counts = Counter()
    plans = {}

    def scan_spy(table, scanned_folders):
        scan_counts.update(scanned_folders)
        return original_scan(table, scanned_folders)

    def write_spy(table, df, *args):
        plans[table] = get_query_plan(df)
        original_write(table, df, *args)

    with patch.multiple(Table, _scan=scan_spy, write=write_spy):
        with configured({BROADCAST_THRESHOLD_KEY: limit}):
            assert erase_accounts(stores, ["gone"], f"{tmp_path}/ledger") == []
    for table in tables:
        # One scan reads the table; the other reads the erased IDs.
        assert (
            plans[table].count("FileScan") == 2 and "SortMergeJoin" not in plans[table]
        )
    assert [scan_counts[folder] for folder in folders] == [2, 2, 2]
    assert collect_rows(stores.lake.read(), "id_str") == [("5000",)]
    assert collect_rows(stores.facts.posts()) == [make_fact(5_000)]
    assert collect_rows(stores.index.documents()) == [("ana5000", *make_fact(5_000))]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_erasure_handles_nulls_duplicates_and_renames(
    spark, stores, tmp_path, configured, limit
):
    day = timedelta(days=1)
    records = [
        make_lake_record(1, post(1, user="Gone")),
        make_lake_record(2, "{", DAY + day, name="1"),
        make_lake_record(3, None, DAY + day, name="2"),
        make_lake_record(4, post(4, user="gone", id_str=None), None),
        make_lake_record(5, post(5, id_str=None), None),
        make_lake_record(6, post(3, user=None)),
    ]
    retained = [
        make_fact(2, None, None),
        make_fact(None),
        make_fact(None),
        make_fact(6, at=NOON - day),
    ]
    erased = [
        make_fact(1, user=None, at=NOON + day),
        make_fact(None, user="gone", at=None),
    ] * 2
    stores.lake.land(make_df(spark, records, LAKE_RECORD))
    stores.facts.write(make_facts_df(spark, retained + erased))
    stores.index.update(
        make_df(spark, [("a", *make_fact(6)), ("b", *make_fact(None))], SEARCH_DOCUMENT)
    )
    stores.index.update(
        make_df(spark, [("a", *make_fact(3, user="gone"))] * 2, SEARCH_DOCUMENT)
    )
    unaffected_folders = stores.facts.folders([str(DAY - day)])

    with configured({BROADCAST_THRESHOLD_KEY: limit}):
        assert erase_accounts(stores, ["gone"], f"{tmp_path}/ledger") == []
    assert collect_rows(stores.lake.read(), "arrival") == [(3,), (5,)]
    assert_rows(stores.facts.posts(), retained)
    assert stores.facts.folders([str(DAY - day)]) == unaffected_folders
    assert_rows(stores.index.documents(), [("b", *make_fact(None))])
    assert_rows(
        stores.index.read().filter("revision = 2"), [("a", *[None] * 5, 2, False)] * 2
    )


def test_rows_written_during_erasure_are_also_erased(
    spark, stores, tmp_path, no_broadcasts
):
    stores.lake.land(
        make_df(spark, [make_lake_record(1, post(1, user="gone"))], LAKE_RECORD)
    )
    late_df = make_facts_df(
        spark, [make_fact(1, user="renamed"), make_fact(2), make_fact(3, user="gone")]
    )
    with patch.object(
        stores.lake, "remove_own_leftovers", lambda: stores.facts.write(late_df)
    ):
        erase_accounts(stores, ["gone"], f"{tmp_path}/ledger")
    assert_rows(stores.facts.posts(), [make_fact(2)])
