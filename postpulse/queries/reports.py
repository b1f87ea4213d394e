"""Demand, audience, content and network reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import audience, content, demand, estimates, network, watchlist
from postpulse.queries.sandbox import create_stores
from postpulse.sources.datasets import read_table

# The first day preceded by seven days of complete data.
FIRST_COMPARABLE_DAY = date(2023, 1, 5)


def daily_people_and_share(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the distinct author count and share of voice per day and keyword."""
    return demand.daily_people_and_share(read_table(spark, dataset, "post_facts"))


def demand_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Count daily posts per keyword, with a rolling 7-day window, running total and weekly change."""
    return demand.demand_trend(read_table(spark, dataset, "post_facts"))


def demand_spikes(
    spark: SparkSession, dataset: str, since: date = FIRST_COMPARABLE_DAY
) -> DataFrame:
    """Find days when a keyword's post volume more than doubles, with the most active account."""
    return demand.demand_spikes(read_table(spark, dataset, "post_facts"), since)


def keyword_co_mentions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts and distinct authors per keyword combination."""
    return demand.keyword_co_mentions(read_table(spark, dataset, "post_facts"))


def demand_without_promotions(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare daily demand with and without texts duplicated across several accounts."""
    return demand.demand_without_promotions(read_table(spark, dataset, "post_facts"))


def demand_by_language(spark: SparkSession, dataset: str) -> DataFrame:
    """Count original posts per keyword and language code."""
    return demand.demand_by_language(read_table(spark, dataset, "raw_posts"))


def demand_by_location(spark: SparkSession, dataset: str) -> DataFrame:
    """Count original posts and distinct authors per keyword and profile location."""
    return demand.demand_by_location(read_table(spark, dataset, "raw_posts"))


def engagement_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate likes, reposts and followers per day and keyword."""
    return demand.engagement_per_keyword(read_table(spark, dataset, "raw_posts"))


def top_users_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten most active accounts per week and keyword."""
    return audience.top_users_per_keyword(read_table(spark, dataset, "post_facts"))


def author_concentration(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure how concentrated each keyword's posts are among its authors."""
    return audience.author_concentration(read_table(spark, dataset, "post_facts"))


def author_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute weekly cohort retention per keyword."""
    return audience.author_retention(read_table(spark, dataset, "post_facts"))


def instrument_switches(spark: SparkSession, dataset: str) -> DataFrame:
    """Report transitions from one keyword to another across accounts' successive posts."""
    return audience.instrument_switches(read_table(spark, dataset, "post_facts"))


def top_terms_per_keyword(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the twenty most over-represented words in each keyword's posts."""
    return content.top_terms_per_keyword(read_table(spark, dataset, "post_facts"))


def top_hashtags_daily(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten hashtags per day."""
    return content.top_hashtags_daily(read_table(spark, dataset, "raw_posts"))


def most_reposted_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 100 posts by repost count."""
    return content.most_reposted_posts(read_table(spark, dataset, "raw_posts"))


def watchlist_demand(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts per watchlist term."""
    return watchlist.watchlist_demand(
        read_table(spark, dataset, "post_facts"),
        read_table(spark, dataset, "watch_terms"),
    )


def search_watchlist_posts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten most relevant documents for each watchlist term."""
    return watchlist.search_watchlist(
        read_table(spark, dataset, "search_docs"),
        read_table(spark, dataset, "watch_terms"),
    )


def approx_daily_people(spark: SparkSession, dataset: str) -> DataFrame:
    """Store a sketch per day and keyword, then estimate daily and weekly distinct authors."""
    sketches = estimates.daily_sketches(read_table(spark, dataset, "post_facts"))
    return estimates.people_from_sketches(
        create_stores(spark).marts.replace("daily_people", sketches)
    )


def approx_audience_overlap(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the weekly audience overlap for each pair of keywords."""
    return estimates.approx_audience_overlap(read_table(spark, dataset, "post_facts"))


def approx_heavy_posters(spark: SparkSession, dataset: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.5% of a keyword's posts."""
    return estimates.approx_heavy_posters(read_table(spark, dataset, "post_facts"))


def reply_threads(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each post with the root and size of its reply thread."""
    return network.reply_threads(read_table(spark, dataset, "raw_posts"))


def demand_in_discussions(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure daily demand by both thread count and post count."""
    return network.demand_in_discussions(read_table(spark, dataset, "raw_posts"))


def mention_influence(spark: SparkSession, dataset: str) -> DataFrame:
    """Score accounts by their influence in the mention graph."""
    return network.mention_influence(read_table(spark, dataset, "raw_posts"))


def discussion_circles(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect communities of accounts that mention each other."""
    return network.discussion_circles(read_table(spark, dataset, "raw_posts"))
