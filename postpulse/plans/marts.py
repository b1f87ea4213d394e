"""Full and incremental refreshes of the dashboard marts."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from postpulse.analytics import marts
from postpulse.concurrency import run_concurrently
from postpulse.operators.mentions import sum_per_keyword, tag_patterns
from postpulse.operators.ranking import leaderboard, filter_repeat_posters
from postpulse.plans.summaries import FactSummary
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import stored
from postpulse.sources.warehouse import FactTable, MartStore


def _replace_marts(
    destination: MartStore, mart_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = (
        partial(destination.replace, name, df) for name, df in mart_dfs.items()
    )
    return dict(zip(mart_dfs, run_concurrently(destination.spark, *write_tasks)))


def _aggregate_hourly(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("date", "hour", "keyword").agg(
        F.sum("total").alias("total")
    )


def _build_keyword_marts(
    hourly_counts: DataFrame, keywords: Sequence[str], settings: Settings
) -> dict[str, DataFrame]:
    return {
        "total_tweet_per_keyword": sum_per_keyword(hourly_counts, keywords, "total"),
        "total_tweet_daily_per_keyword": marts.daily_per_keyword(
            hourly_counts, settings
        ),
        "total_tweet_hourly_per_keyword": marts.hourly_per_keyword(
            hourly_counts, settings
        ),
    }


def refresh_marts(
    facts: DataFrame, destination: MartStore, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Rebuild all five marts from the full fact history and return the stored tables.

    Post text is scanned once to produce counts per local hour and keyword, shared by three marts.
    """
    with stored(
        _aggregate_hourly(marts.timed_mentions(facts, settings))
    ) as hourly_counts:
        mart_dfs = {
            "total_tweet": marts.total_tweet(facts),
            **_build_keyword_marts(hourly_counts, settings.keywords, settings),
            "most_active_user": marts.most_active_user(facts, settings),
        }
        return _replace_marts(destination, mart_dfs)


def update_marts(
    facts: FactTable, destination: MartStore, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Like ``refresh_marts``, but read only fact partitions written or emptied since the last run.

    The marts are overwritten even if no partition has changed, which completes an interrupted run.
    """
    summary = FactSummary(facts, settings)
    summary.update()
    counts = summary.posts_per_user()
    eligible_users = filter_repeat_posters(counts, settings.min_posts)
    mart_dfs = {
        "total_tweet": counts.agg(
            coalesce(F.sum("total_tweet"), lit(0)).alias("total_tweet")
        ),
        **_build_keyword_marts(summary.mentions(), settings.keywords, settings),
        "most_active_user": leaderboard(eligible_users, settings.top_users),
    }
    return _replace_marts(destination, mart_dfs)


def refresh_pattern_marts(
    facts: DataFrame,
    patterns: Sequence[tuple[str, str]],
    destination: MartStore,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Rebuild the three keyword marts by counting matches of ``(label, regex)`` pairs.

    A row counts once per matching label. An invalid regex raises ``ValueError``
    before any row is read.
    """
    labels = list(dict(patterns))
    mentions = marts.with_local_time_columns(tag_patterns(facts, patterns), settings)
    with stored(_aggregate_hourly(mentions)) as hourly_counts:
        return _replace_marts(
            destination, _build_keyword_marts(hourly_counts, labels, settings)
        )
