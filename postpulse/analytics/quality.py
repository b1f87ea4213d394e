"""Data quality audits of how decoding, filtering and cleaning affect posts and demand metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postpulse.functions.keywords import keyword_flags, keyword_mask
from postpulse.functions.text import clean_text, cleaning_steps, looks_like_repost
from postpulse.functions.times import (
    parse_time_ignoring_offset,
    local_date,
    local_hour,
    parse_post_time,
)
from postpulse.operators.curation import CURATION_STATUSES, classify_records
from postpulse.operators.latest import latest_posts
from postpulse.operators.mentions import explode_keyword_mask, sum_per_keyword
from postpulse.settings import DEFAULTS, Settings


def compare_cleanings(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each text cleaned as configured, and without stripping edges or joining lines."""
    text = col("full_text")
    return results.select(
        "arrival",
        clean_text(text, settings.edge_chars, settings.line_feed).alias("tweet"),
        clean_text(text, edge_chars="", line_feed=" ").alias("tweet_corrected"),
    )


def parse_post_times(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse timestamps as the jobs do. Landing accepts any offset; curation only ``+0000``."""
    raw_time = col("created_at")
    wall_time = col("clock")
    utc_time = col("created_utc")
    parsed = results.withColumns(
        {
            "clock": parse_time_ignoring_offset(raw_time),
            "created_utc": parse_post_time(raw_time),
        }
    )
    status = (
        when(wall_time.isNull(), "bad")
        .when(utc_time.isNull(), "other_offset")
        .otherwise("ok")
    )
    return parsed.select(
        "arrival",
        status.alias("status"),
        "created_utc",
        local_date(wall_time, settings.lake_zone).alias("lake_date"),
        local_date(utc_time, settings.mart_zone).alias("mart_date"),
        local_hour(utc_time, settings.mart_zone).alias("mart_hour"),
    )


def _count_mention_changes(
    posts: DataFrame, settings: Settings, before_total_col: str, after_total_col: str
) -> DataFrame:
    """Count posts per keyword in the ``before`` and ``after`` masks, with losses and gains."""
    before = keyword_flags(col("before"), settings.keywords)
    after = keyword_flags(col("after"), settings.keywords)
    keyword_counts = (
        struct(
            lit(keyword).alias("keyword"),
            count_if(before[keyword]).alias(before_total_col),
            count_if(after[keyword]).alias(after_total_col),
            count_if(before[keyword] & ~after[keyword]).alias("lost"),
            count_if(after[keyword] & ~before[keyword]).alias("gained"),
        )
        for keyword in settings.keywords
    )
    return posts.agg(array(*keyword_counts).alias("per_keyword")).select(
        inline("per_keyword")
    )


def cleaning_keyword_loss(
    results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the mentions per keyword that cleaning removes from or adds to eligible posts."""
    text = col("full_text")
    is_eligible = col("lang").isin(*settings.languages) & ~looks_like_repost(text)
    texts = results.withColumn("raw", when(is_eligible, text)).withColumn(
        "clean", clean_text(col("raw"), settings.edge_chars, settings.line_feed)
    )
    posts = latest_posts(
        texts,
        before=keyword_mask(col("raw"), settings.keywords),
        after=keyword_mask(col("clean"), settings.keywords),
    )
    return _count_mention_changes(posts, settings, "raw_total", "clean_total")


def repost_filter_audit(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the text-based repost heuristic with the source's repost field, per keyword."""
    posts = latest_posts(
        results,
        mask=keyword_mask(col("full_text"), settings.keywords),
        flagged=looks_like_repost(col("full_text")),
        repost=col("retweeted_id").isNotNull(),
    )
    is_flagged = col("flagged")
    is_repost = col("repost")
    outcomes = {
        "reposts_dropped": is_repost & is_flagged,
        "reposts_kept": is_repost & ~is_flagged,
        "originals_dropped": ~is_repost & is_flagged,
        "originals_kept": ~is_repost & ~is_flagged,
    }
    indicators = posts.withColumns(
        {name: condition.cast("int") for name, condition in outcomes.items()}
    )
    return sum_per_keyword(
        explode_keyword_mask(indicators, settings.keywords),
        settings.keywords,
        *outcomes,
    )


def redelivery_audit(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare keyword counts between the first and last fetch of each post.

    A fetch counts if it is a non-repost in a configured language whose raw text has the keyword.
    """
    text = col("full_text")
    is_eligible = col("lang").isin(*settings.languages) & ~looks_like_repost(text)
    mask = when(is_eligible, keyword_mask(text, settings.keywords)).otherwise(0)
    fetches = results.select("id", "arrival", mask.alias("mask"))
    posts = fetches.groupBy("id").agg(
        min_by("mask", "arrival").alias("before"),
        max_by("mask", "arrival").alias("after"),
    )
    return _count_mention_changes(posts, settings, "first_total", "last_total")


def curation_funnel(lake_writes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count curated records, and dropped records by reason, for each lake day."""
    status_counts = (
        count_if(col("verdict") == status).alias(status) for status in CURATION_STATUSES
    )
    by_day = classify_records(lake_writes, settings).groupBy("local_date")
    return by_day.agg(
        F.sum("writes").alias("writes"), count("*").alias("records"), *status_counts
    )


def cleaning_step_audit(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count changed texts, emptied texts and input/output characters for each cleaning step.

    The texts are scanned once, and only one row of partial aggregates per task is shuffled.
    """
    steps = cleaning_steps(settings.edge_chars, settings.line_feed)
    texts = results.select(col("full_text").alias("text_0")).dropna()
    step_metrics = []
    for position, (name, step) in enumerate(steps.items(), start=1):
        before = col(f"text_{position - 1}")
        after = col(f"text_{position}")
        texts = texts.withColumn(f"text_{position}", step(before))
        step_metrics.append(
            struct(
                lit(position).alias("position"),
                lit(name).alias("step"),
                count_if(before != after).alias("changed"),
                count_if((before != "") & (after == "")).alias("emptied"),
                coalesce(F.sum(length(before)), lit(0)).alias("chars_in"),
                coalesce(F.sum(length(after)), lit(0)).alias("chars_out"),
            )
        )
    return texts.agg(array(*step_metrics).alias("steps")).select(inline("steps"))
