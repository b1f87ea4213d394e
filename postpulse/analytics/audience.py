"""Audience reports: top authors, concentration, retention and keyword transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from postpulse.functions.keywords import sole_keyword
from postpulse.functions.times import week_start
from postpulse.operators.mentions import (
    dated_mentions,
    tag_keywords,
    with_date,
    with_keyword_mask,
)
from postpulse.operators.ordering import with_previous
from postpulse.operators.ranking import (
    leaderboard,
    posts_per_user,
    filter_repeat_posters,
)
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store


def top_users_per_keyword(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most active accounts for each week and keyword."""
    group_cols = ["week", "keyword"]
    mentions = dated_mentions(facts, settings).withColumn(
        "week", week_start(col("date"))
    )
    repeat_posters = filter_repeat_posters(
        posts_per_user(mentions, group_cols), settings.min_posts
    )
    return leaderboard(repeat_posters, settings.top_users, group_cols)


def author_concentration(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each keyword's Gini index and the share of its posts from the top 1% of authors.

    Both are derived from a histogram of posts per author. n posts yield fewer than sqrt(2n)
    distinct counts, so the window stays small and no pairwise join of authors is needed.
    """
    mentions = tag_keywords(facts.dropna(subset=["user_name"]), settings.keywords)
    histogram = (
        posts_per_user(mentions, ["keyword"])
        .groupBy("keyword", "total_tweet")
        .agg(count("*").alias("tied"))
    )
    post_count = col("total_tweet")
    frequency = col("tied")
    keyword_window = Window.partitionBy("keyword")
    cumulative = histogram.withColumns(
        {
            "everyone": F.sum(frequency).over(keyword_window),
            "above": F.sum(frequency).over(keyword_window.orderBy(post_count.desc()))
            - frequency,
        }
    )
    total_users = col("everyone")
    users_above = col("above")
    top_user_count = greatest(
        least(ceil(total_users / 100) - users_above, frequency), lit(0)
    )
    users_below = total_users - users_above - frequency
    # Sum of pairwise differences: add a count once per user below it, subtract once per user above.
    pairwise_diff_sum = F.sum(
        (post_count * frequency).cast("double") * (users_below - users_above)
    )
    num_users = F.sum(frequency)
    num_posts = F.sum(post_count * frequency)
    return cumulative.groupBy("keyword").agg(
        num_users.alias("people"),
        num_posts.alias("posts"),
        F.sum(when(post_count == 1, frequency).otherwise(0)).alias("one_time_people"),
        (F.sum(post_count * top_user_count) / num_posts).alias("top_share"),
        (pairwise_diff_sum / num_users / num_posts).alias("gini"),
    )


def author_retention(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute weekly cohort retention, grouping authors by their first mention of a keyword."""
    valid_facts = with_date(facts.dropna(subset=["created_at", "user_name"]), settings)
    active_weeks = (
        tag_keywords(valid_facts, settings.keywords)
        .select("keyword", "user_name", week_start(col("date")).alias("week"))
        .distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("keyword", "user_name"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("people").over(Window.partitionBy("keyword", "cohort_week"))
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("keyword", "cohort_week", weeks_later)
        .agg(count("*").alias("people"))
        .withColumn("cohort_people", cohort_size)
        .withColumn("retention", col("people") / col("cohort_people"))
    )


def instrument_switches(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count keyword transitions between each account's consecutive single-keyword posts."""
    posts = store(
        with_keyword_mask(
            facts.dropna(subset=["id", "created_at", "user_name"]), settings.keywords
        )
        .select("user_name", "created_at", "id", "mask")
        .distinct()
        .select(
            "user_name",
            "created_at",
            "id",
            sole_keyword(col("mask"), settings.keywords).alias("keyword"),
        )
        .dropna(subset=["keyword"])
    )
    transitions = with_previous(
        posts, "user_name", ["created_at", "id", "keyword"], "keyword"
    )
    outgoing_total = F.sum("steps").over(Window.partitionBy("from_keyword"))
    return (
        transitions.dropna(subset=["previous"])
        .groupBy(
            col("previous").alias("from_keyword"), col("keyword").alias("to_keyword")
        )
        .agg(count("*").alias("steps"), count_distinct("user_name").alias("people"))
        .withColumn("share", col("steps") / outgoing_total)
    )
