"""Incrementally sessionize each account's posts, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import local_date, add_seconds
from postpulse.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
    find_adjacent_sessions,
)
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.table import Table
from postpulse.streaming.batches import start_foreach_batch, merge_rows_by_key

_SESSION_KEY = ["user_name", "session_start"]


def sessions_table(spark: SparkSession, path: str) -> Table:
    """Return the table of merged sessions, partitioned by local end date."""
    schema = (
        "user_name STRING, session_start TIMESTAMP, session_end TIMESTAMP, posts BIGINT, "
        "keyword_posts BIGINT, date DATE"
    )
    return Table(spark, path, schema, day_column="date")


def follow_sessions(
    facts: DataFrame,
    sessions: Table,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain one row per account and session, including open sessions.

    A late post may merge two sessions. Each batch is merged only with stored sessions within
    ``gap_seconds`` of its posts, and date partitions before that range are not read.
    """

    def merge_with_date(partial_sessions_df: DataFrame) -> DataFrame:
        end_date = local_date(col("session_end"), settings.mart_zone)
        return merge_sessions(partial_sessions_df, gap_seconds).withColumn(
            "date", end_date
        )

    def read_adjacent_sessions(new_sessions_df: DataFrame) -> DataFrame:
        lower_bound = add_seconds(F.min("session_start"), -gap_seconds)
        first_day = new_sessions_df.agg(
            local_date(lower_bound, settings.mart_zone).cast("string")
        ).first()[0]
        candidate_folders = [
            folder
            for folder in sessions.folders()
            if first_day and folder.day >= first_day
        ]
        return find_adjacent_sessions(
            sessions.read_apart(candidate_folders), new_sessions_df, gap_seconds
        )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        new_sessions_df = merge_with_date(
            build_partial_sessions(batch_df, settings, gap_seconds)
        )
        merge_rows_by_key(
            sessions,
            _SESSION_KEY,
            new_sessions_df,
            read_adjacent_sessions,
            merge_with_date,
            stamps,
        )

    posts_df = facts.select("user_name", "created_at", "tweet")
    return start_foreach_batch(posts_df, checkpoint, process_batch, every)
