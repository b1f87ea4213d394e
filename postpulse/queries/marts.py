"""Dashboard table queries. Marts are written to storage, then read back and returned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import accounts, marts
from postpulse.operators.mentions import union_labelled
from postpulse.plans.marts import refresh_marts, refresh_pattern_marts
from postpulse.queries.sandbox import create_stores
from postpulse.sources.datasets import read_table

# Default spelling patterns per instrument. Cleaning truncates a trailing "sukuk" to "suku".
PATTERNS = (
    ("saham", r"\bsaham(nya)?\b"),
    ("reksadana", r"reksa\s?dana"),
    ("sukuk", r"sukuk|\bsuku$"),
    ("sukuk", r"\bzs[0-9]{3}\b"),
)


def _write_mart(name: str, rows: DataFrame) -> DataFrame:
    return create_stores(rows.sparkSession, in_catalog=True).marts.replace(name, rows)


def refresh_all_marts(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the five marts and return their union."""
    destination = create_stores(spark, in_catalog=True).marts
    return marts.stack_marts(
        refresh_marts(read_table(spark, dataset, "post_facts"), destination)
    )


def keyword_pattern_marts(
    spark: SparkSession, dataset: str, patterns: Sequence[tuple[str, str]] = PATTERNS
) -> DataFrame:
    """Build the three keyword marts from regular expressions and return their union."""
    destination = create_stores(spark, in_catalog=True).marts
    mart_dfs = refresh_pattern_marts(
        read_table(spark, dataset, "post_facts"), patterns, destination
    )
    combined = union_labelled(
        dict(zip(["overall", "daily", "hourly"], mart_dfs.values())), "mart"
    )
    return combined.select("mart", "keyword", "date", "hour", "total")


def account_profile_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the account table with each account's name and location history."""
    raw_posts = read_table(spark, dataset, "raw_posts")
    return _write_mart(accounts.TABLE_NAME, accounts.profile_history(raw_posts))


def total_tweet(spark: SparkSession, dataset: str) -> DataFrame:
    """Count all posts in the fact table."""
    return _write_mart(
        "total_tweet", marts.total_tweet(read_table(spark, dataset, "post_facts"))
    )


def total_tweet_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts per keyword."""
    mentions = marts.timed_mentions(read_table(spark, dataset, "post_facts"))
    return _write_mart("total_tweet_per_keyword", marts.per_keyword(mentions))


def total_tweet_daily_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts per local day and keyword."""
    mentions = marts.timed_mentions(read_table(spark, dataset, "post_facts"))
    return _write_mart(
        "total_tweet_daily_per_keyword", marts.daily_per_keyword(mentions)
    )


def total_tweet_hourly_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts per local hour of day and keyword."""
    mentions = marts.timed_mentions(read_table(spark, dataset, "post_facts"))
    return _write_mart(
        "total_tweet_hourly_per_keyword", marts.hourly_per_keyword(mentions)
    )


def most_active_user(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten accounts by post count."""
    facts = read_table(spark, dataset, "post_facts")
    return _write_mart("most_active_user", marts.most_active_user(facts))


def dashboard_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts and distinct authors by keyword, weekday and hour, with all subtotals."""
    facts = read_table(spark, dataset, "post_facts")
    return _write_mart("dashboard_cube", marts.dashboard_cube(facts))


def rank_repeat_posters(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank the accounts that have more than one post."""
    return marts.rank_repeat_posters(read_table(spark, dataset, "post_facts"))


def tag_post_keywords(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per post and mentioned keyword."""
    return marts.tag_post_keywords(read_table(spark, dataset, "post_facts"))
