"""Sessionisation of each account's posts by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    sequence,
    unix_seconds,
)

from postpulse.functions.keywords import mentions_any
from postpulse.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    window_start,
)
from postpulse.settings import Settings

SESSION_GAP_SECONDS = 30 * 60


def build_partial_sessions(
    facts: DataFrame, settings: Settings, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate each account's posts into tumbling windows of ``gap_seconds``.

    Posts in the same window always belong to the same session. This leaves even the busiest
    account with one row per window, 48 a day by default, which fits in a single partition.
    """
    time_bucket = window_start(col("created_at"), gap_seconds).alias("slot")
    return (
        facts.dropna(subset=["user_name", "created_at"])
        .groupBy("user_name", time_bucket)
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            count("*").alias("posts"),
            count_if(mentions_any(col("tweet"), settings.keywords)).alias(
                "keyword_posts"
            ),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge an account's partial or full sessions that overlap or are within ``gap_seconds``."""
    user_window = Window.partitionBy("user_name").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(previous_end, col("session_start"))
    return (
        sessions.withColumn("starts", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", count_if("starts").over(user_window))
        .groupBy("user_name", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("posts").alias("posts"),
            F.sum("keyword_posts").alias("keyword_posts"),
        )
        .drop("session")
    )


def find_adjacent_sessions(
    sessions: DataFrame, others: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions within ``gap_seconds`` of a session in ``others`` for the same account.

    The join key is account and day. Sessions per key are bounded by the number of gaps that fit
    in a day, which limits skew.
    """

    def explode_days(start_col: str, end_col: str) -> Column:
        bounds = (
            floor(unix_seconds(name) / SECONDS_PER_DAY) for name in (start_col, end_col)
        )
        return explode(sequence(*bounds))

    padded_ranges = others.select(
        col("user_name").alias("account"),
        add_seconds(col("session_start"), -gap_seconds).alias("earliest"),
        add_seconds(col("session_end"), gap_seconds).alias("latest"),
    ).withColumn("day_reached", explode_days("earliest", "latest"))
    join_condition = expr(
        "user_name = account AND day = day_reached "
        "AND session_start <= latest AND session_end >= earliest"
    )
    sessions_by_day = sessions.withColumn(
        "day", explode_days("session_start", "session_end")
    )
    return (
        sessions_by_day.join(padded_ranges, join_condition, "left_semi")
        .drop("day")
        .distinct()
    )
