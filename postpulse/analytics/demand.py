"""Demand reports: mention volume per instrument, with trends and breakdowns.

Window functions here run over daily aggregates, so their partitions grow with the number of days
rather than the number of posts.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    grouping,
    inline,
    lag,
    lead,
    lit,
    lower,
    nullif,
    sequence,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from postpulse.functions.keywords import keyword_flags, keyword_mask
from postpulse.functions.text import digest, looks_like_repost
from postpulse.functions.times import local_date, parse_post_time
from postpulse.operators.latest import latest_posts
from postpulse.operators.mentions import (
    dated_facts,
    dated_mentions,
    exclude_dates,
    explode_keyword_mask,
    filter_by_keywords,
    with_date,
    with_keyword_mask,
)
from postpulse.settings import DEFAULTS, Settings

WEEK_DAYS = 7


def daily_people_and_share(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute posts, users, first-time users and share of daily mentions per date and keyword."""
    has_user_name = col("user_name").isNotNull()
    first_day = F.min("date").over(Window.partitionBy("keyword", "user_name"))
    return (
        dated_mentions(facts, settings)
        .groupBy("date", "keyword", "user_name")
        .count()
        .withColumn("is_new", col("date") == first_day)
        .groupBy("date", "keyword")
        .agg(
            F.sum("count").alias("posts"),
            count_if(has_user_name).alias("people"),
            count_if(has_user_name & col("is_new")).alias("new_people"),
        )
        .withColumn(
            "share", col("posts") / F.sum("posts").over(Window.partitionBy("date"))
        )
    )


def demand_trend(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build gap-filled daily keyword counts with a 7-day sum, running total and weekly ratio."""
    flags = keyword_flags(col("mask"), settings.keywords)
    counts = (
        struct(lit(keyword).alias("keyword"), count_if(flag).alias("total"))
        for keyword, flag in flags.items()
    )
    active_days = (
        with_keyword_mask(dated_facts(facts, settings), settings.keywords)
        .groupBy(col("date").alias("active"))
        .agg(array(*counts).alias("counts"))
        .select("active", inline("counts"))
    )
    next_active = lead("active").over(Window.partitionBy("keyword").orderBy("active"))
    all_days = (
        active_days.withColumn("until", coalesce(date_sub(next_active, 1), "active"))
        .withColumn("date", explode(sequence("active", "until")))
        .withColumn(
            "total", when(col("date") == col("active"), col("total")).otherwise(0)
        )
    )
    date_window = Window.partitionBy("keyword").orderBy("date")
    rolling_totals = all_days.select(
        "date",
        "keyword",
        "total",
        F.sum("total")
        .over(date_window.rowsBetween(1 - WEEK_DAYS, 0))
        .alias("total_7d"),
        F.sum("total").over(date_window).alias("running_total"),
    )
    previous_week_total = lag("total_7d", WEEK_DAYS).over(date_window)
    return rolling_totals.withColumn(
        "week_change", try_divide("total_7d", previous_week_total)
    )


def demand_spikes(
    facts: DataFrame,
    since: date,
    settings: Settings = DEFAULTS,
    factor: float = 2,
    min_total: int = 3,
) -> DataFrame:
    """Find days on or after ``since`` whose count exceeds ``factor`` times the prior 7-day mean.

    ``since`` should be preceded by a full week of history. Each spike includes its most active
    account.
    """
    top_user_key = struct((-col("count")).alias("negated"), "user_name")
    daily_totals = (
        dated_mentions(facts, settings)
        .groupBy("date", "keyword", "user_name")
        .count()
        .groupBy("date", "keyword")
        .agg(
            F.sum("count").alias("total"),
            F.min(when(col("user_name").isNotNull(), top_user_key)).alias("top"),
        )
    )
    date_window = Window.partitionBy("keyword").orderBy(unix_date("date"))
    week_total = coalesce(
        F.sum("total").over(date_window.rangeBetween(-WEEK_DAYS, -1)), lit(0)
    )
    total = col("total")
    return (
        daily_totals.withColumn("week_total", week_total)
        .filter((col("date") >= since) & (total >= min_total))
        .filter(total * WEEK_DAYS > factor * col("week_total"))
        .select(
            "date",
            "keyword",
            "total",
            (col("week_total") / WEEK_DAYS).alias("baseline"),
            col("top.user_name").alias("top_user"),
            coalesce(-col("top.negated"), lit(0)).alias("top_user_posts"),
        )
    )


def keyword_co_mentions(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For every keyword combination, count the posts and users that mention exactly that set."""
    zero = lit(0).cast("long")
    post_entry = struct("mask", col("count").alias("posts"), zero.alias("people"))
    user_entry = struct(
        bit_or("mask").alias("mask"),
        zero.alias("posts"),
        col("user_name").isNotNull().cast("long").alias("people"),
    )
    # collect_list is bounded: one entry per combination an account uses, regardless of post count.
    partial_counts = (
        with_keyword_mask(facts, settings.keywords)
        .groupBy("user_name", "mask")
        .count()
        .groupBy("user_name")
        .agg(array_append(collect_list(post_entry), user_entry).alias("tallies"))
        .select(inline("tallies"))
    )
    all_masks = facts.sparkSession.range(1 << len(settings.keywords))
    totals = (
        partial_counts.union(all_masks.select("id", zero, zero))
        .groupBy("mask")
        .agg(F.sum("posts").alias("posts"), F.sum("people").alias("people"))
    )
    flags = keyword_flags(col("mask"), settings.keywords)
    return totals.select(
        *(flag.alias(name) for name, flag in flags.items()), "posts", "people"
    )


def demand_without_promotions(
    facts: DataFrame, settings: Settings = DEFAULTS, min_accounts: int = 3
) -> DataFrame:
    """Count daily posts per keyword, split into promoted and organic.

    A text is promoted if at least ``min_accounts`` accounts posted it. One aggregation yields each
    text's accounts and dates, and a second reduces them to one row per text. There is no join, so
    even a text shared by a third of all posts does not cause skew.
    """
    posts = with_keyword_mask(
        filter_by_keywords(facts, settings.keywords, "tweet"), settings.keywords
    )
    hashed = with_date(posts, settings).withColumn("text", digest(lower("tweet")))
    grouping_sets = [["text", "mask", "user_name"], ["text", "mask", "date"]]
    text_counts = hashed.groupingSets(
        grouping_sets, "text", "mask", "user_name", "date"
    ).count()
    daily_entry = when(col("date").isNotNull(), struct("date", "count"))
    daily_text_counts = (
        text_counts.groupBy("text", "mask")
        .agg(
            (count("user_name") >= min_accounts).alias("is_promotion"),
            collect_list(daily_entry).alias("days"),
        )
        .select("mask", "is_promotion", inline("days"))
    )
    promoted_count = when(col("is_promotion"), col("count")).otherwise(0)
    return (
        explode_keyword_mask(
            exclude_dates(daily_text_counts, settings), settings.keywords
        )
        .groupBy("date", "keyword")
        .agg(F.sum("count").alias("total"), F.sum(promoted_count).alias("promoted"))
        .withColumn("organic", col("total") - col("promoted"))
    )


def demand_by_language(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count original posts per keyword and language code, flagging the codes curation keeps."""
    text = col("full_text")
    mask_if_original = when(
        ~looks_like_repost(text), keyword_mask(text, settings.keywords)
    )
    posts = latest_posts(results, lang=col("lang"), mask=mask_if_original)
    by_language = explode_keyword_mask(posts, settings.keywords).groupBy(
        "keyword", "lang"
    )
    return by_language.agg(count("*").alias("posts")).withColumns(
        {
            "share": col("posts") / F.sum("posts").over(Window.partitionBy("keyword")),
            "kept": coalesce(col("lang").isin(*settings.languages), lit(False)),
        }
    )


def demand_by_location(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count original posts and distinct authors per keyword and profile location, which may be null.

    Curation uses language as a proxy for country because location data is unreliable. This report
    shows how well the two agree: ``kept`` counts the posts that pass the language filter.
    """
    text = col("full_text")
    posts = latest_posts(
        results,
        mask=when(~looks_like_repost(text), keyword_mask(text, settings.keywords)),
        location=nullif(lower(trim("user.location")), lit("")),
        author=col("user.id"),
        kept=col("lang").isin(*settings.languages),
    )
    by_location = explode_keyword_mask(posts, settings.keywords).groupBy(
        "keyword", "location"
    )
    return by_location.agg(
        count("*").alias("posts"),
        count_distinct("author").alias("people"),
        count_if("kept").alias("kept"),
    )


def engagement_per_keyword(
    results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate original posts and their likes, reposts and author followers per date and keyword.

    The median is exact, and is computed from a histogram of like counts, not from individual posts.
    """
    posts = latest_posts(
        results,
        date=local_date(parse_post_time(col("created_at")), settings.mart_zone),
        mask=keyword_mask(col("full_text"), settings.keywords),
        original=col("retweeted_id").isNull(),
        author=col("user.id"),
        followers=col("user.followers_count"),
        likes=col("favorite_count"),
        reposts=col("retweet_count"),
    ).filter(col("original") & col("date").isNotNull())

    group_cols = ["date", "keyword"]
    is_likes_group = grouping("author") == 1
    histogram = (
        explode_keyword_mask(posts, settings.keywords)
        .groupingSets(
            [[*group_cols, "likes"], [*group_cols, "author"]],
            *group_cols,
            "likes",
            "author"
        )
        .agg(
            when(is_likes_group, count("*")).alias("posts"),
            when(is_likes_group, F.sum("reposts")).alias("reposts"),
            F.max("followers").alias("followers"),
        )
        .groupBy(*group_cols, "likes")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("reposts").alias("reposts"),
            F.sum(when(col("author").isNotNull(), col("followers"))).alias("followers"),
        )
    )
    non_null_count = F.sum(when(col("likes").isNotNull(), col("posts")))
    window = Window.partitionBy(*group_cols)
    reaches_median = 2 * non_null_count.over(
        window.orderBy("likes")
    ) >= non_null_count.over(window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy(*group_cols)
        .agg(
            F.sum("posts").alias("posts"),
            coalesce(F.sum(col("likes") * col("posts")), lit(0)).alias("likes"),
            coalesce(F.sum("reposts"), lit(0)).alias("reposts"),
            F.min(when(col("past_half"), col("likes"))).alias("median_likes"),
            coalesce(F.sum("followers"), lit(0)).alias("followers"),
        )
    )
