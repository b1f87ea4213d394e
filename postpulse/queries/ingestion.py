"""Queries that ingest search results into the topic and the raw lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.analytics import collection
from postpulse.operators.feeds import find_duplicate_runs
from postpulse.operators.landing import (
    record_key,
    select_rejected_messages,
    route_messages,
)
from postpulse.operators.mentions import route_searches
from postpulse.operators.payloads import decode_json
from postpulse.queries.sandbox import new_path, create_stores
from postpulse.schemas import POST_CORE
from postpulse.settings import DEFAULTS
from postpulse.sources.datasets import read_table, stream_table, table_files
from postpulse.sources.topic import FolderTopic
from postpulse.streaming import landing, replay

# Default search expressions for routing results.
SEARCHES = {
    "watched": "sukuk OR reksadana OR saham",
    "funds": 'reksadana OR "Reksa Dana"',
    "buying": '(beli OR borong) saham NOT "rt @"',
    "income": "sukuk AND kupon OR saham dividen NOT (promo OR gratis)",
    "other": "NOT (sukuk OR reksadana OR saham)",
}

_USER_NAME = "post.user.screen_name AS user_name"


def publish_search_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the search results to a topic and return the decoded messages."""
    topic = FolderTopic(spark, new_path(spark))
    replay.replay_to_topic(
        table_files(spark, dataset, "raw_posts"), topic, new_path(spark)
    )
    return decode_json(topic.read(), strict=True).selectExpr(
        "arrival",
        "feed",
        "post.id",
        "post.created_at",
        _USER_NAME,
        "post.full_text",
        "post.lang",
        "CAST(payload AS STRING) AS message",
    )


def replay_feed_history(
    spark: SparkSession, dataset: str, batches: int = 8
) -> DataFrame:
    """Replay the search results to a topic in batches and return each feed's progress."""
    history = table_files(spark, dataset, "raw_posts")
    topic = FolderTopic(spark, new_path(spark))
    return replay.replay_to_topic(history, topic, new_path(spark), batches)


def route_by_search_expression(
    spark: SparkSession, dataset: str, searches: Mapping[str, str] = SEARCHES
) -> DataFrame:
    """Return one row per search result and named search expression that its text matches."""
    routed = route_searches(read_table(spark, dataset, "raw_posts"), searches)
    return routed.select("search", "arrival", "feed", "id", "full_text")


def land_topic_to_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the topic into a lake and return the lake's records."""
    stores = create_stores(spark)
    messages = stream_table(spark, dataset, "topic_messages")
    landing.land_topic(
        messages, stores.lake, stores.quarantine, new_path(spark)
    ).awaitTermination()
    key = record_key(col("local_date"), col("id_str")).alias("record_key")
    return stores.lake.records().select(
        "local_date", "id_str", key, "arrival", "payload"
    )


def ingest_feed_to_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the search results directly into a lake and return the decoded records."""
    stores = create_stores(spark)
    source_files = table_files(spark, dataset, "raw_posts")
    replay.replay_to_lake(source_files, stores.lake, stores.quarantine, new_path(spark))
    return decode_json(
        stores.lake.records(), f"{POST_CORE}, favorite_count BIGINT"
    ).selectExpr(
        "local_date",
        "id_str",
        "arrival",
        _USER_NAME,
        "post.full_text",
        "post.lang",
        "post.favorite_count",
    )


def decode_topic_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each topic message's status and decoded fields, quarantining invalid messages."""
    routed = route_messages(
        read_table(spark, dataset, "topic_messages"), DEFAULTS.lake_zone
    )
    create_stores(spark).quarantine.set_aside(
        "decode", select_rejected_messages(routed)
    )
    return routed.selectExpr(
        "arrival",
        "status",
        "post.id",
        "post.id_str",
        "post.created_at",
        _USER_NAME,
        "post.full_text",
        "post.lang",
    )


def drop_consecutive_repeats(spark: SparkSession, dataset: str) -> DataFrame:
    """Collapse consecutive fetches of the same post within each feed into a single run."""
    return find_duplicate_runs(read_table(spark, dataset, "raw_posts"))


def thin_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Downsample each feed to its latest post per six-second window of posting time."""
    return collection.thin_feed(read_table(spark, dataset, "raw_posts"))


def thinning_bias(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the hourly share of each keyword's posts that one rate-limited poller would see."""
    return collection.thinning_bias(read_table(spark, dataset, "raw_posts"))


def collection_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Find outages longer than an hour in each feed."""
    return collection.collection_gaps(read_table(spark, dataset, "raw_posts"))


def approx_fetch_delay(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate quantiles of the latency between posting and fetching, per feed."""
    return collection.approx_fetch_delay(read_table(spark, dataset, "raw_posts"))
