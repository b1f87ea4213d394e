"""Tests for batch job writes, reruns and restarts. Some lake payloads are deliberately malformed."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from postpulse.plans import loading, maintenance
from postpulse.queries import loading as queries
from postpulse.schemas import FACT, LAKE_RECORD, SEARCH_DOCUMENT
from postpulse.sources.table import Table
from tests.build import NOON, make_fact, make_facts_df, make_df, make_lake_record, post
from tests.compare import assert_rows, collect_rows

AS_OF = datetime(2023, 2, 7, 18, tzinfo=UTC)
EVE = date(2023, 2, 6)
EVE_NOON = NOON - timedelta(days=1)

LAKE_WRITES = [
    make_lake_record(1, post(1, "draft")),
    make_lake_record(2, post(1, "beli saham!")),
    make_lake_record(3, post(2, "RT @ana: saham")),
    make_lake_record(4, post(3)),
    make_lake_record(5, '{"id": 3, "la', name="3"),
    make_lake_record(6, post(4, created_at="kemarin")),
    make_lake_record(7, post(5, "reksadana", at=EVE_NOON), EVE),
]
EXPECTED_FACTS = [make_fact(1, "beli saham")]
EXPECTED_QUARANTINE_ROWS = [("bad_time", 6), ("unreadable", 5)]
EXISTING_FACTS = [
    make_fact(1, "old"),
    make_fact(1, "old"),
    make_fact(9, at=EVE_NOON),
    make_fact(None, at=None),
]


@pytest.fixture
def landed(spark, stores):
    land(stores, *LAKE_WRITES)
    return stores


@pytest.fixture
def with_history(spark, landed):
    landed.facts.write(make_facts_df(spark, EXISTING_FACTS))
    return landed


def land(stores, *records):
    stores.lake.land(make_df(stores.lake.spark, records, LAKE_RECORD))


def read_quarantine_rows(stores):
    return collect_rows(stores.quarantine.read(), "reason", "arrival")


def test_loaded_partition_is_overwritten_only_when_source_changes(landed):
    assert loading.curate_previous_day(landed, AS_OF).loaded == ["2023-02-07"]
    assert loading.curate_previous_day(landed, AS_OF).up_to_date == ["2023-02-07"]
    land(landed, make_lake_record(8, post(1, lang="en")), make_lake_record(9, post(6)))
    assert loading.load_days(landed).loaded == ["2023-02-06", "2023-02-07"]
    assert collect_rows(landed.facts.posts(), "id") == [(5,), (6,)]
    assert collect_rows(landed.index.documents(), "id") == [(5,), (6,)]


def test_daily_load_reads_only_previous_day_partition(landed):
    (other_partition,) = landed.lake.folders([EVE.isoformat()])
    for file in Path(
        landed.lake.folder_path(other_partition).removeprefix("file:")
    ).glob("*.json"):
        file.write_text("not JSON")
    loading.curate_previous_day(landed, AS_OF)
    assert_rows(landed.facts.posts(), EXPECTED_FACTS)


def test_missing_partition_is_reported_and_nothing_is_written(landed, tmp_path, caplog):
    report = loading.curate_previous_day(landed, AS_OF + timedelta(days=9))
    assert report.missing == ["2023-02-16"] and "2023-02-16" in caplog.text
    assert [path.name for path in (tmp_path / "stores").iterdir()] == ["lake"]


def test_compaction_does_not_trigger_reload(landed):
    loading.load_days(landed)
    maintenance.compact_lake(landed.lake)
    assert loading.load_days(landed).loaded == []


def test_search_index_upsert_is_idempotent(spark, stores):
    indexed_rows = [("x", *make_fact(1)), ("1", *make_fact(2, "stale"))]
    indexed_rows += [("y", *make_fact(4)), ("z", *make_fact(None, "lost"))]
    stores.index.update(make_df(spark, indexed_rows, SEARCH_DOCUMENT))
    facts_df = make_facts_df(
        spark, [make_fact(1), make_fact(2), make_fact(3), make_fact(None)]
    )

    def upsert():
        return maintenance.upsert_search_index(
            facts_df, stores.index, stores.quarantine
        )

    assert_rows(
        upsert(), [(1, "unchanged"), (2, "updated"), (3, "inserted"), (4, "kept")]
    )
    change_count = stores.index.read().count()
    assert_rows(
        upsert(), [(1, "unchanged"), (2, "unchanged"), (3, "unchanged"), (4, "kept")]
    )
    assert stores.index.read().count() == change_count
    assert_rows(
        stores.index.documents(), [(str(n), *make_fact(n)) for n in (1, 2, 3, 4)]
    )
    assert stores.quarantine.read().count() == 2


def test_daily_query_creates_and_reads_catalog_table_with_fact_schema(spark, data_dir):
    def list_namespaces():
        return {namespace for (namespace,) in spark.sql("SHOW DATABASES").collect()}

    initial_namespaces = list_namespaces()
    dataset = str(data_dir / "sf0.001")
    assert queries.curate_previous_day(
        spark, dataset, AS_OF + timedelta(days=900)
    ).isEmpty()
    assert list_namespaces() == initial_namespaces

    result_df = queries.curate_previous_day(spark, dataset)
    (namespace,) = list_namespaces() - initial_namespaces
    table_df = spark.table(f"{namespace}.post_facts").select(result_df.columns)
    assert table_df.dtypes == make_df(spark, [], FACT).dtypes
    assert result_df.sameSemantics(table_df) and not result_df.isEmpty()
