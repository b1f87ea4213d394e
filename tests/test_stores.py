from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, when

from postpulse.plans.maintenance import compact_lake
from postpulse.schemas import LAKE_RECORD, SEARCH_DOCUMENT
from postpulse.sources.files import Directory
from postpulse.sources.scratch import Scratch, shared_folder
from postpulse.sources.search_index import ElasticsearchIndex
from postpulse.sources.table import Table, open_table
from postpulse.sources.topic import FolderTopic, KafkaTopic
from postpulse.sources.warehouse import FactTable, Marts
from tests.build import DAY, make_fact, make_facts_df, make_df, make_lake_record, post
from tests.compare import assert_rows, collect_rows

SCHEMA = "n INT, day DATE"
OTHER_DAY = date(2023, 2, 8)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, day_column="day")


def add(table, *rows, **options):
    table.write(make_df(table.spark, rows, SCHEMA), **options)


def test_new_table_is_empty_and_creates_no_files(table, tmp_path):
    assert table.read().dtypes == [("n", "int"), ("day", "date")]
    assert table.read().count() == 0 and table.unused_paths() == []
    assert list(tmp_path.iterdir()) == []


def test_append_skips_already_committed_batch_ids(table):
    for batch_ids in (
        None,
        None,
        {"job": 0},
        {"job": 0},
        {"job": 1},
        {"job": 0},
        {"other": 0},
    ):
        add(table, (1, DAY), stamps=batch_ids)
    assert table.read().count() == table.last_commit().number == 5


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(table):
    add(table, (1, DAY), (2, OTHER_DAY), (3, None))
    snapshot_df = table.read()
    add(table, (4, DAY), replacing=table.folders([DAY.isoformat()]))
    assert_rows(table.read(), [(4, DAY), (2, OTHER_DAY), (3, None)])
    assert_rows(snapshot_df, [(1, DAY), (2, OTHER_DAY), (3, None)])
    assert [f"/day={DAY}/" in path for path in table.unused_paths()] == [True]


def test_first_commit_wins_for_concurrent_writes_with_same_batch_id(spark, table):
    original_write_folders = Table._write_folders

    def write_after_concurrent_commit(self, df):
        with patch.object(Table, "_write_folders", original_write_folders):
            add(table, (1, DAY), stamps={"job": 0})
        return original_write_folders(self, df)

    with patch.object(Table, "_write_folders", write_after_concurrent_commit):
        add(table, (2, DAY), stamps={"job": 0})
    assert_rows(table.read(), [(1, DAY)])


def test_failed_filesystem_rename_raises(spark, tmp_path):
    directory = Directory(spark, str(tmp_path))
    assert directory.create_text("a", "first") and not directory.create_text(
        "a", "second"
    )
    assert directory.read_text("a") == "first"
    directory._fs = SimpleNamespace(exists=lambda _: False, rename=lambda *_: False)
    with pytest.raises(OSError, match="could not rename"):
        directory.rename_new("a", "b")


def test_table_can_be_opened_by_path_and_compacted(spark, table):
    add(table, (1, DAY), (2, OTHER_DAY))
    add(table, (3, DAY))
    other_day_folders = table.folders([OTHER_DAY.isoformat()])
    open_table(spark, table.path).compact()
    assert (
        len(table.folders()) == 2
        and table.folders([OTHER_DAY.isoformat()]) == other_day_folders
    )
    assert_rows(table.read(), [(1, DAY), (2, OTHER_DAY), (3, DAY)])


def test_catalog_stays_in_sync_with_fact_table(spark, tmp_path):
    facts = FactTable(spark, str(tmp_path / "it's here"), "Asia/Jakarta", "followed")
    facts.register()
    assert (
        spark.table("followed.post_facts").dtypes[:5] == make_facts_df(spark, []).dtypes
    )
    facts.write(make_facts_df(spark, [make_fact(1), make_fact(2, at=None)]))
    facts.write(make_facts_df(spark, [make_fact(3)]))
    assert collect_rows(spark.table("followed.post_facts"), "id") == [(1,), (2,), (3,)]
    facts.compact()
    assert spark.sql("SHOW PARTITIONS followed.post_facts").count() == 2
    facts.replace(make_facts_df(spark, [make_fact(4)]))
    assert collect_rows(spark.table("followed.post_facts"), "id") == [(4,)]


def test_mart_replace_allows_schema_changes_but_rejects_managed_tables(spark, tmp_path):
    marts = Marts(spark, str(tmp_path), "changing")
    marts.replace("numbers", spark.range(3))
    marts.replace("numbers", spark.range(2).selectExpr("id + 1 AS `a.b c`"))
    assert collect_rows(spark.table("changing.numbers"), "`a.b c`") == [(1,), (2,)]
    spark.range(5).write.saveAsTable("changing.theirs")
    with pytest.raises(ValueError, match="data of its own"):
        Marts(spark, str(tmp_path / "elsewhere"), "changing").replace(
            "theirs", spark.range(1)
        )
    assert spark.table("changing.theirs").count() == 5


def test_lake_round_trips_payloads_exactly(spark, stores):
    payloads = [None, "", " {\n}\r", '{"a": "\\u00e9 é \u2028 😀"}', "\x00"]
    records = [
        make_lake_record(n, payload, name=str(n)) for n, payload in enumerate(payloads)
    ]
    stores.lake.land(make_df(spark, records, LAKE_RECORD))
    expected = [(record["landed_at"], record["payload"]) for record in records]
    assert_rows(stores.lake.records().select("landed_at", "payload"), expected)


def test_lake_reads_single_partition_with_inferred_or_explicit_schema(spark, stores):
    multiline_json = '{"id": 2,\n "geo": {"lat": 1.5}}'
    records = [
        make_lake_record(1, post(1)),
        make_lake_record(2, multiline_json, name="2"),
        make_lake_record(3, "{", name="3"),
    ]
    stores.lake.land(
        make_df(spark, [*records, make_lake_record(4, post(4), OTHER_DAY)], LAKE_RECORD)
    )
    assert_rows(stores.lake.posts(DAY).select("id", "geo.lat"), [(1, None), (2, 1.5)])
    explicit_schema_df = stores.lake.posts(DAY, "id BIGINT")
    assert_rows(explicit_schema_df, [(1,), (2,)])
    assert all(f"local_date={DAY}" in path for path in explicit_schema_df.inputFiles())


def test_index_keeps_latest_document_version(spark, stores):
    def make_documents_df(*rows):
        return make_df(spark, rows, SEARCH_DOCUMENT)

    index = stores.index
    index.update(
        make_documents_df(
            ("a", *make_fact(1, "z")), ("b", *make_fact(2)), ("c", *make_fact(3))
        )
    )
    index.update(
        make_documents_df(("a", *make_fact(1, "a")), ("c", *make_fact(3))),
        make_documents_df(("b",), ("c",)),
    )
    for _ in range(2):
        assert_rows(
            index.documents(), [("a", *make_fact(1, "a")), ("c", *make_fact(3))]
        )
        index.compact()
    assert index.read().count() == 2


def test_folder_topic_publish_is_idempotent_per_batch(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert topic.read().count() == 0
    batch_df = make_df(
        spark, [(1, 0, "é")], "arrival BIGINT, feed BIGINT, payload STRING"
    )
    for batch_id in (0, 0, 1):
        topic.publish(batch_df, {"job": batch_id})
    assert collect_rows(topic.read(), "payload") == [("é".encode(),)] * 2


def test_connectors_receive_expected_columns_and_options(spark):
    """The Kafka and Elasticsearch connectors are not installed, so only writer calls are checked."""
    calls = []
    original_options = DataFrameWriter.options

    def capture_options(writer, **options):
        calls.append((writer._df.dtypes, options))
        return original_options(writer, **options)

    documents_df = make_df(spark, [("a", *make_fact(1))], SEARCH_DOCUMENT)
    messages_df = make_df(
        spark, [(1, 0, "{}")], "arrival BIGINT, feed BIGINT, payload STRING"
    )
    with patch.object(DataFrameWriter, "options", capture_options), patch.object(
        DataFrameWriter, "save"
    ):
        KafkaTopic(spark, "broker.example:9092", "posts").publish(messages_df, {})
        ElasticsearchIndex(spark, "posts", {}).update(
            documents_df, removed=documents_df
        )
    (
        (kafka_columns, kafka_options),
        (_, delete_options),
        (index_columns, index_options),
    ) = calls
    assert [name for name, _ in kafka_columns] == [
        "value",
        "headers",
    ] and kafka_options["topic"] == "posts"
    assert (
        delete_options["es.write.operation"],
        index_options["es.write.operation"],
    ) == ("delete", "index")
    assert (
        index_options["es.mapping.id"] == "doc_id"
        and index_columns == documents_df.dtypes
    )


def test_arrival_order_is_preserved_across_kafka_partitions(spark):
    sent_df = make_df(
        spark,
        [(7, 3, "old"), (8, 3, "new")],
        "arrival BIGINT, feed BIGINT, payload STRING",
    )
    is_old = col("value") == b"old"
    kafka_metadata = {
        "partition": is_old.cast("int"),
        "offset": when(is_old, 900).otherwise(2).cast("long"),
    }
    records_df = KafkaTopic.as_records(sent_df).withColumns(
        {**kafka_metadata, "timestamp": timestamp_millis(lit(5))}
    )
    received_df = KafkaTopic.as_messages(records_df).select(
        "arrival", "feed", "payload"
    )
    assert_rows(received_df, [(7, 3, b"old"), (8, 3, b"new")])

    kafka_timestamp = timestamp_millis(when(is_old, 5).otherwise(6))
    headerless_df = records_df.withColumns(
        {"headers": F.slice("headers", 1, 0), "timestamp": kafka_timestamp}
    )
    assert (
        KafkaTopic.as_messages(headerless_df).orderBy("arrival").tail(1)[0].payload
        == b"new"
    )


def test_lake_is_readable_as_date_partitioned_json_without_double_counting(
    spark, stores
):
    for batch_id in range(3):
        records = [
            make_lake_record(2 * batch_id, post(1)),
            make_lake_record(2 * batch_id + 1, post(batch_id), OTHER_DAY),
        ]
        stores.lake.land(make_df(spark, records, LAKE_RECORD))
    root = Path(stores.lake.path.removeprefix("file:"))
    partition_dirs = sorted(
        path.name for path in root.iterdir() if not path.name.startswith("_")
    )
    assert partition_dirs == [f"local_date={DAY}", f"local_date={OTHER_DAY}"]
    assert spark.read.json(stores.lake.path).count() == 6
    compact_lake(stores.lake)
    assert (
        spark.read.json(stores.lake.path).count() == stores.lake.records().count() == 4
    )


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with patch("postpulse.sources.scratch.shared_folder", return_value=str(tmp_path)):
        with Scratch(spark) as scratch:
            (scratch_file,) = scratch.store(
                spark.range(1, numPartitions=1)
            ).inputFiles()
    assert str(tmp_path) in scratch_file
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "theirs")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    def make_fake_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:/shared"}))
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session({}))
