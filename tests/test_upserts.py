"""Tests for upserting posts by ID without scanning or rewriting the whole fact table."""

from datetime import timedelta
from unittest.mock import patch
from postpulse.sources.locator import BUCKET_BITS, PostLocator
from postpulse.sources.scratch import store
from postpulse.streaming.curation import curate_topic
from tests.build import NOON, make_fact, make_facts_df, post
from tests.compare import assert_rows

DISTANT_BUCKET_ID = 5 << BUCKET_BITS


def find_partitions_with_id(facts, post_id: int):
    return facts.folders_holding(lambda df: df.filter(f"id = {post_id}"))


def test_locator_tracks_writes_from_other_jobs(spark, stores, no_broadcasts):
    facts = stores.facts
    locator = PostLocator(stores.facts)

    def upsert(*rows):
        updates_df = store(make_facts_df(spark, rows))
        facts.upsert(updates_df, updates_df.select("id"), locator=locator)

    upsert(make_fact(1))
    facts.write(
        make_facts_df(
            spark,
            [
                make_fact(-2),
                make_fact(-2, at=None),
                make_fact(None),
                make_fact(DISTANT_BUCKET_ID),
            ],
        )
    )
    facts.compact()
    moved_fact = make_fact(1, at=NOON + timedelta(days=3))
    upsert(moved_fact, make_fact(-2, "baru"))
    assert_rows(
        facts.posts(),
        [
            moved_fact,
            make_fact(-2, "baru"),
            make_fact(None),
            make_fact(DISTANT_BUCKET_ID),
        ],
    )
    upsert(make_fact(1, "kembali"))
    assert_rows(
        facts.posts(),
        [
            make_fact(1, "kembali"),
            make_fact(-2, "baru"),
            make_fact(None),
            make_fact(DISTANT_BUCKET_ID),
        ],
    )


def test_first_rewrite_splits_multi_file_folder(spark, stores, configured):
    with configured({"spark.sql.files.maxRecordsPerFile": "10"}):
        stores.facts.write(
            make_facts_df(spark, [make_fact(post_id) for post_id in range(30)])
        )
    updates_df = store(make_facts_df(spark, [make_fact(15, "baru")]))
    stores.facts.upsert(updates_df, updates_df.select("id"))
    row_counts = sorted(
        stores.facts.read([folder]).count() for folder in stores.facts.folders()
    )
    assert row_counts == [1, 9, 10, 10]


def upsert_facts(facts, *rows, locator: PostLocator | None = None) -> None:
    updates_df = store(make_facts_df(facts.spark, rows))
    facts.upsert(updates_df, updates_df.select("id"), locator=locator)


def test_locator_finds_post_upserted_during_rebuild(stores):
    facts = stores.facts
    locator = PostLocator(stores.facts)
    upsert_facts(facts, make_fact(1), locator=locator)
    index_folders = locator._enter

    def index_with_concurrent_upsert(folders, name):
        index_folders(folders, name)
        upsert_facts(facts, make_fact(2))

    with patch.object(locator, "_enter", index_with_concurrent_upsert):
        locator.rebuild()
    upsert_facts(facts, make_fact(1, "baru"), make_fact(2, "baru"))
    assert_rows(facts.posts(), [make_fact(1, "baru"), make_fact(2, "baru")])
