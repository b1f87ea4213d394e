"""Data marts for the dashboard. Fact rows are not deduplicated: a row stored twice counts twice."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    when,
)

from postpulse.functions.keywords import keyword_flags
from postpulse.functions.times import local_hour
from postpulse.operators.mentions import (
    dated_facts,
    exclude_dates,
    sum_per_keyword,
    tag_keywords,
    tag_patterns,
    union_labelled,
    with_date,
    with_keyword_mask,
)
from postpulse.operators.ranking import (
    leaderboard,
    posts_per_user,
    rank_by_count,
    filter_repeat_posters,
)
from postpulse.settings import DEFAULTS, Settings


def total_tweet(facts: DataFrame) -> DataFrame:
    """Count all fact rows, whether or not they mention a keyword."""
    return facts.agg(count("*").alias("total_tweet"))


def with_local_time_columns(
    mentions: DataFrame, settings: Settings, carry: Sequence[str] = ()
) -> DataFrame:
    """Project tagged fact rows to local ``date`` and ``hour``, ``keyword`` and a ``total`` of 1."""
    hour = local_hour(col("created_at"), settings.mart_zone).alias("hour")
    total = lit(1).alias("total")
    return with_date(mentions, settings).select("date", hour, "keyword", total, *carry)


def timed_mentions(
    facts: DataFrame, settings: Settings = DEFAULTS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fact and keyword, with local ``date`` and ``hour`` and a ``total`` of 1.

    The three keyword marts sum ``total``, so they accept these rows or partial aggregates of them.
    """
    if not settings.patterns:
        return with_local_time_columns(
            tag_keywords(facts, settings.keywords), settings, carry
        )
    literals = [
        (k, re.escape(k)) for k in settings.keywords if k not in dict(settings.patterns)
    ]
    return with_local_time_columns(
        tag_patterns(facts, [*literals, *settings.patterns]), settings, carry
    )


def per_keyword(mentions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count posts per keyword over the full history, including keywords with no posts."""
    return sum_per_keyword(mentions, settings.keywords, "total")


def daily_per_keyword(mentions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count posts per local date and keyword, skipping excluded dates."""
    by_date = exclude_dates(mentions, settings).groupBy("date", "keyword")
    return by_date.agg(F.sum("total").alias("total"))


def hourly_per_keyword(mentions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count posts per local hour of day and keyword, skipping excluded dates."""
    by_hour = exclude_dates(mentions, settings).groupBy("hour", "keyword")
    return by_hour.agg(F.sum("total").alias("total"))


def most_active_user(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most active repeat posters with their post counts and ranks."""
    repeat_posters = filter_repeat_posters(posts_per_user(facts), settings.min_posts)
    return leaderboard(repeat_posters, settings.top_users)


def rank_repeat_posters(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank all repeat posters by post count."""
    return rank_by_count(
        filter_repeat_posters(posts_per_user(facts), settings.min_posts), "total_tweet"
    )


def tag_post_keywords(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the detail rows for the per-keyword mart, one per post and mentioned keyword."""
    tagged = tag_keywords(facts, settings.keywords)
    return tagged.select("keyword", "id", "created_at", "user_name", "tweet")


def dashboard_cube(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count posts and users by keyword, weekday and hour, with all subtotals; null means "all".

    A post with two keywords must count once where keyword is null, but a plain cube would count it
    twice. So "any keyword" is added as a separate keyword, and only weekday and hour are cubed.
    """
    flags = keyword_flags(col("mask"), settings.keywords)
    labels = [when(flag, keyword) for keyword, flag in flags.items()]
    weekday = (F.weekday("date") + 1).alias("weekday")
    hour = local_hour(col("created_at"), settings.mart_zone).cast("int").alias("hour")
    mentions = (
        with_keyword_mask(dated_facts(facts, settings), settings.keywords)
        .select(
            posexplode(array(lit(None).cast("string"), *labels)).alias(
                "slot", "keyword"
            ),
            "mask",
            weekday,
            hour,
            "user_name",
        )
        .filter(
            when(col("slot") == 0, col("mask") != 0).otherwise(isnotnull("keyword"))
        )
    )
    grouping_sets = [
        ["keyword", *dims] for dims in (["weekday", "hour"], ["weekday"], ["hour"], [])
    ]
    return mentions.groupingSets(grouping_sets, "keyword", "weekday", "hour").agg(
        count("*").alias("posts"), count_distinct("user_name").alias("people")
    )


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five marts, with the mart name in ``mart`` and every count in ``total``."""
    renamed = {
        name: df.withColumnRenamed("total_tweet", "total") for name, df in marts.items()
    }
    combined = union_labelled(renamed, "mart")
    return combined.select(
        "mart", "keyword", "date", "hour", "user_name", "total", "rank"
    )
