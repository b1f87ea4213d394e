"""Queries that load the raw lake into the fact table, search index and marts."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from postpulse.functions.times import local_date, previous_local_day
from postpulse.operators import curation
from postpulse.operators.payloads import field_or_null
from postpulse.plans import appending, erasure, flows, loading, maintenance, repairing
from postpulse.plans.marts import refresh_marts
from postpulse.queries.sandbox import (
    create_populated_stores,
    create_namespace,
    new_path,
    create_stores,
)
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import DEFAULTS
from postpulse.sources.datasets import read_table, stream_table
from postpulse.sources.warehouse import FACT_TABLE_NAME

# Default run time for the daily jobs: 01:00 on 8 February in Jakarta.
RUN_TIME = datetime(2023, 2, 7, 18, tzinfo=UTC)

# Default accounts for the erasure job to remove.
ERASED_ACCOUNTS = ("rawebo_h0", "zoseje_h1")

_DAILY_MART = "total_tweet_daily_per_keyword"


def _previous_day(as_of: datetime) -> date:
    return previous_local_day(as_of, DEFAULTS.lake_zone)


def curate_previous_day(
    spark: SparkSession, dataset: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Load the previous day's lake partition into an empty fact table and index.

    Returns the fact table, read through the catalog. If the day is missing from the lake, no
    catalog table is created, so the fact table is read directly.
    """
    day = _previous_day(as_of)
    stores = create_populated_stores(
        spark, dataset, "lake_records", lake_day=day, in_catalog=True
    )
    if not loading.curate_previous_day(stores, as_of).loaded:
        return stores.facts.posts()
    return spark.table(f"{stores.facts.namespace}.{FACT_TABLE_NAME}").select(
        *FACT_COLUMNS
    )


def daily_run_lake_to_marts(
    spark: SparkSession, dataset: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Load the previous day into the fact table, rebuild the marts and return the daily mart."""
    stores = create_populated_stores(
        spark, dataset, "lake_records", "post_facts", lake_day=_previous_day(as_of)
    )
    _, marts = flows.run_daily_pipeline(stores, as_of)
    return marts[_DAILY_MART]


def topic_to_daily_demand(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the full pipeline (topic, lake, fact table, marts) and return the daily mart."""
    messages = stream_table(spark, dataset, "topic_messages")
    return flows.run_topic_to_marts(messages, create_stores(spark), new_path(spark))[
        _DAILY_MART
    ]


def backfill_all_days(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the fact table from the whole lake and return it with each row's lake record key."""
    stores = create_populated_stores(spark, dataset, "lake_records")
    loading.backfill(stores)
    lake_date = col("lake_date").alias("local_date")
    return stores.facts.read().select(lake_date, "id_str", *FACT_COLUMNS)


def reload_day(
    spark: SparkSession, dataset: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the previous day's facts from the lake and return the full fact table."""
    stores = create_populated_stores(
        spark, dataset, "lake_records", "post_facts", lake_day=_previous_day(as_of)
    )
    loading.reload_day(stores, _previous_day(as_of))
    return stores.facts.posts()


def merge_late_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the lake's posts into the fact table by id and return the full table."""
    stores = create_populated_stores(spark, dataset, "lake_records", "post_facts")
    loading.merge_late_posts(stores)
    return stores.facts.posts()


def curate_search_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Curate the search results into fact rows, one per retained fetch, without using a store."""
    return curation.curate_posts(read_table(spark, dataset, "raw_posts"), DEFAULTS)


def compact_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Compact the lake and return the rows in the compacted files."""
    lake = create_populated_stores(spark, dataset, "lake_records").lake
    maintenance.compact_lake(lake)
    return lake.read().select(
        "local_date", "id_str", "arrival", "landed_at", "payload", "writes"
    )


def dedupe_fact_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate the fact table to one row per post and return it."""
    facts = create_populated_stores(spark, dataset, "post_facts").facts
    maintenance.dedupe_facts(facts)
    return facts.read().select(*FACT_COLUMNS, "copies")


def upsert_search_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the facts into the search index and return each document with the action applied."""
    stores = create_populated_stores(spark, dataset, "search_docs")
    facts = read_table(spark, dataset, "post_facts")
    actions = maintenance.upsert_search_index(facts, stores.index, stores.quarantine)
    return (
        stores.index.documents()
        .join(actions, "id", "left")
        .select(*FACT_COLUMNS, "action")
    )


def scan_lake_day(
    spark: SparkSession, dataset: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Read undeclared fields from the previous day's lake partition using schema inference."""
    day = _previous_day(as_of)
    posts = create_populated_stores(
        spark, dataset, "lake_records", lake_day=day
    ).lake.posts(day)
    coordinates = field_or_null(posts, "geo.coordinates", "array<double>")
    return posts.select(
        field_or_null(posts, "id", "long").alias("id"),
        field_or_null(posts, "user.screen_name", "string").alias("user_name"),
        field_or_null(posts, "source", "string").alias("source"),
        field_or_null(posts, "metadata.result_type", "string").alias("result_type"),
        field_or_null(posts, "possibly_sensitive", "boolean").alias(
            "possibly_sensitive"
        ),
        get(coordinates, 0).alias("latitude"),
        get(coordinates, 1).alias("longitude"),
        array_size(field_or_null(posts, "edit_history_ids", "array<string>")).alias(
            "versions"
        ),
    )


def load_existing_warehouse(spark: SparkSession, dataset: str) -> DataFrame:
    """Append every lake day to a plain catalog table of historical facts and return the table."""
    stores = create_populated_stores(spark, dataset, "lake_records", in_catalog=True)
    namespace = stores.marts.namespace
    path = new_path(spark)
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :home",
        {"name": namespace, "home": path},
    )
    read_table(spark, dataset, "post_facts").write.saveAsTable(
        table := f"{namespace}.history"
    )
    appending.append_days(stores.lake, table, new_path(spark), stores.quarantine)
    refresh_marts(spark.table(table), stores.marts)
    return spark.table(table)


def repair_stale_warehouse_days(
    spark: SparkSession, dataset: str, last_load: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite a catalog table's partitions for days with late records and return the table."""
    stores = create_populated_stores(spark, dataset, "lake_records")
    table = f"{create_namespace(spark)}.history"
    day = local_date(col("created_at"), DEFAULTS.lake_zone)
    facts = read_table(spark, dataset, "post_facts").withColumn("local_date", day)
    facts.hint("rebalance", "local_date").write.saveAsTable(
        table, partitionBy="local_date"
    )
    repairing.repair_stale_days(stores.lake, last_load, table, stores.quarantine)
    return spark.table(table).select("local_date", *FACT_COLUMNS)


def erase_accounts(
    spark: SparkSession, dataset: str, names: Collection[str] = ERASED_ACCOUNTS
) -> DataFrame:
    """Erase accounts from the lake, fact table and index, and return the remaining records."""
    stores = create_populated_stores(
        spark, dataset, "lake_records", "post_facts", "search_docs"
    )
    if unpurged_paths := erasure.erase_accounts(stores, names, new_path(spark)):
        raise OSError(
            f"the erasure is incomplete; copies may remain in {unpurged_paths}"
        )
    lake = erasure.with_lake_authors(stores.lake.records())
    facts, index = map(
        erasure.with_fact_authors, (stores.facts.posts(), stores.index.documents())
    )
    null_arrival = "CAST(NULL AS BIGINT)"
    null_doc_id = "CAST(NULL AS STRING) AS doc_id"
    return (
        lake.selectExpr(
            "'lake' AS store",
            "post",
            "author",
            "payload AS content",
            "arrival",
            null_doc_id,
        )
        .union(
            facts.selectExpr(
                "'facts'", "post", "author", "tweet", null_arrival, null_doc_id
            )
        )
        .union(
            index.selectExpr(
                "'index'", "post", "author", "tweet", null_arrival, "doc_id"
            )
        )
    )
