"""Content reports: overrepresented terms, top hashtags and the most reposted posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from postpulse.functions.keywords import keyword_flags, mentions_any
from postpulse.functions.text import distinct_lowercase, words
from postpulse.functions.times import local_date, parse_post_time
from postpulse.operators.latest import latest_posts
from postpulse.operators.mentions import with_keyword_mask
from postpulse.operators.ranking import top_per_group
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store


def top_terms_per_keyword(
    facts: DataFrame, settings: Settings = DEFAULTS, size: int = 20
) -> DataFrame:
    """Return each keyword's top terms by post count in excess of what the overall rate predicts."""
    posts = with_keyword_mask(facts.dropna(subset=["tweet"]), settings.keywords)
    flags = keyword_flags(col("mask"), settings.keywords)
    total_rows, *keyword_counts = posts.agg(
        count("*"), *map(count_if, flags.values())
    ).first()

    per_keyword = (
        struct(
            lit(keyword).alias("keyword"),
            count_if(flag).alias("posts"),
            lit(row_count).cast("long").alias("keyword_rows"),
        )
        for (keyword, flag), row_count in zip(flags.items(), keyword_counts)
    )
    counts = (
        posts.select(
            "mask", explode(array_distinct(words(col("tweet"), 3))).alias("word")
        )
        .groupBy("word")
        .agg(count("*").alias("all_posts"), array(*per_keyword).alias("per_keyword"))
        .select("word", "all_posts", inline("per_keyword"))
    )
    # Scaling the excess by the total row count makes it an integer, so ties compare exactly.
    observed, overall = (
        col(name).cast("decimal(19,0)") for name in ("posts", "all_posts")
    )
    scaled_excess = observed * total_rows - overall * col("keyword_rows")
    overrepresented = counts.withColumn("scaled", scaled_excess).filter(
        (col("scaled") > 0) & ~mentions_any(col("word"), settings.keywords)
    )
    top_terms = top_per_group(
        overrepresented, ["keyword"], [desc("scaled"), asc("word")], size
    )
    excess = try_divide(col("scaled").cast("double"), lit(total_rows)).alias("excess")
    return top_terms.select("keyword", "word", "position", "posts", "all_posts", excess)


def top_hashtags_daily(
    results: DataFrame, settings: Settings = DEFAULTS, size: int = 10
) -> DataFrame:
    """Return the top hashtags by post count per local date, including reposts and all languages."""
    posts = latest_posts(
        results,
        date=local_date(parse_post_time(col("created_at")), settings.mart_zone),
        author=col("user.id"),
        tags=col("entities.hashtags"),
    )
    counts = (
        posts.dropna(subset=["date"])
        .withColumn("hashtag", explode(distinct_lowercase(col("tags"))))
        .groupBy("date", "hashtag")
        .agg(count("*").alias("posts"), count_distinct("author").alias("people"))
    )
    top_hashtags = top_per_group(
        counts, ["date"], [desc("posts"), asc("hashtag")], size
    )
    return top_hashtags.select("date", "hashtag", "position", "posts", "people")


def most_reposted_posts(results: DataFrame, size: int = 100) -> DataFrame:
    """Return the most reposted posts, with author and text if the original was also collected.

    Text is looked up by broadcast join for the top ``size`` posts only, to avoid shuffling it.
    """
    order_cols = [desc("reposts"), asc("id")]
    top_posts = store(
        latest_posts(results, original=col("retweeted_id"), author=col("user.id"))
        .dropna(subset=["original"])
        .groupBy(col("original").alias("id"))
        .agg(count("*").alias("reposts"), count_distinct("author").alias("reposters"))
        .orderBy(*order_cols)
        .limit(size)
        .withColumn("position", row_number().over(Window.orderBy(*order_cols)))
    )
    originals = latest_posts(
        results.join(broadcast(top_posts), "id", "left_semi"),
        found=lit(True),
        user_name=col("user.screen_name"),
        full_text=col("full_text"),
    )
    is_collected = col("found").isNotNull().alias("collected")
    return top_posts.join(broadcast(originals), "id", "left").select(
        "id", "position", "reposts", "reposters", is_collected, "user_name", "full_text"
    )
