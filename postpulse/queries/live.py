"""Streaming jobs that run until all available data in a dataset table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.queries.sandbox import new_path, create_stores
from postpulse.sources.datasets import stream_table
from postpulse.streaming import curation, marts, sessions, sliding, thinning


def stream_curate_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Curate the stream of topic messages and return the fact table."""
    stores = create_stores(spark)
    messages = stream_table(spark, dataset, "topic_messages")
    curation.curate_topic(messages, stores, new_path(spark)).awaitTermination()
    return stores.facts.posts()


def stream_thin_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Downsample each feed to its latest post per six-second window of fetch time."""
    sink = thinning.downsampled_feed_table(spark, new_path(spark))
    raw_posts = stream_table(spark, dataset, "raw_posts")
    thinning.thin_to_table(raw_posts, sink, new_path(spark)).awaitTermination()
    return sink.read().drop("date")


def stream_daily_mart(spark: SparkSession, dataset: str) -> DataFrame:
    """Update post counts per local day and keyword as fact rows arrive."""
    mart = marts.daily_mart_table(spark, new_path(spark))
    facts = stream_table(spark, dataset, "post_facts")
    marts.follow_daily_mart(facts, mart, new_path(spark)).awaitTermination()
    return mart.read()


def stream_most_active_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Update the ten most active accounts per local day as fact rows arrive."""
    leaderboard = marts.leaderboard_table(spark, new_path(spark))
    facts = stream_table(spark, dataset, "post_facts")
    marts.follow_leaderboard(facts, leaderboard, new_path(spark)).awaitTermination()
    return leaderboard.read()


def stream_sliding_demand(spark: SparkSession, dataset: str) -> DataFrame:
    """Count distinct original posts per keyword in one-hour windows sliding every 15 minutes."""
    sink = sliding.sliding_demand_table(spark, new_path(spark))
    raw_posts = stream_table(spark, dataset, "raw_posts")
    quarantine = create_stores(spark).quarantine
    sliding.follow_sliding_demand(
        raw_posts, sink, quarantine, new_path(spark)
    ).awaitTermination()
    return sink.read().drop("date")


def stream_author_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Sessionize each account's posts as fact rows arrive."""
    sink = sessions.sessions_table(spark, new_path(spark))
    facts = stream_table(spark, dataset, "post_facts")
    sessions.follow_sessions(facts, sink, new_path(spark)).awaitTermination()
    return sink.read().drop("date")
