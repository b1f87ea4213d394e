"""Marts that are updated incrementally from the fact table instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.joins import null_safe_join
from postpulse.operators.mentions import dated_mentions, with_date
from postpulse.operators.ranking import (
    leaderboard,
    posts_per_user,
    filter_repeat_posters,
)
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.scratch import stored
from postpulse.sources.table import Table
from postpulse.streaming.batches import (
    collect_distinct_days,
    start_foreach_batch,
    merge_day_partitions,
)

_ACCOUNT_DAY_KEY = ["date", "user_name"]
_USER_COUNTS_SCHEMA = "date DATE, user_name STRING, total_tweet BIGINT"


def daily_mart_table(spark: SparkSession, path: str) -> Table:
    schema = "date DATE, keyword STRING, total BIGINT, last_created_at TIMESTAMP"
    return Table(spark, path, schema, day_column="date")


def leaderboard_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"{_USER_COUNTS_SCHEMA}, rank BIGINT", day_column="date")


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "keyword").agg(
        F.sum("total").alias("total"), F.max("last_created_at").alias("last_created_at")
    )


def follow_daily_mart(
    facts: DataFrame,
    mart: Table,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert post counts per local date and keyword, rewriting only the affected partitions."""
    mentions_df = dated_mentions(facts, settings).select(
        "date",
        "keyword",
        lit(1).alias("total"),
        col("created_at").alias("last_created_at"),
    )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        merge_day_partitions(mart, _aggregate_daily(batch_df), _aggregate_daily, stamps)

    return start_foreach_batch(mentions_df, checkpoint, process_batch, every)


def follow_leaderboard(
    facts: DataFrame,
    board: Table,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a leaderboard of the most active accounts per local date.

    Late data can move any account onto the leaderboard, so each batch's per-account counts are
    appended to a log. Counts only increase, so totals are recomputed only for accounts in the
    batch, which are then ranked together with the current leaders.
    """
    log = Table(facts.sparkSession, f"{checkpoint}/counts", _USER_COUNTS_SCHEMA, "date")
    posts = (
        with_date(facts, settings)
        .filter(col("date").isNotNull())
        .select(*_ACCOUNT_DAY_KEY)
    )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        with stored(posts_per_user(batch_df, ["date"])) as counts_df:
            log.write(counts_df, stamps=stamps)
            days = collect_distinct_days(counts_df, "date")
            log_df = null_safe_join(
                log.read(log.folders(days)), counts_df, _ACCOUNT_DAY_KEY, "left_semi"
            )
            totals_df = log_df.groupBy(*_ACCOUNT_DAY_KEY).agg(
                F.sum("total_tweet").alias("total_tweet")
            )
            folders = board.folders(days)
            unchanged_df = null_safe_join(
                board.read(folders).drop("rank"),
                counts_df,
                _ACCOUNT_DAY_KEY,
                "left_anti",
            )
            candidates_df = filter_repeat_posters(
                totals_df.unionByName(unchanged_df), settings.min_posts
            )
            board.write(
                leaderboard(candidates_df, settings.top_users, ["date"]),
                folders,
                stamps,
            )

    return start_foreach_batch(posts, checkpoint, process_batch, every)
