"""Ingestion coverage reports: poller rate limiting, outages and fetch latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    percentile_approx,
    struct,
)

from postpulse.functions.keywords import keyword_flags, keyword_mask
from postpulse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    local_hour,
    micros_between,
    parse_post_time,
    seconds_between,
    window_start,
)
from postpulse.operators.feeds import (
    TUMBLING_WINDOW_SECONDS,
    latest_per_window,
    with_tumbling_window,
)
from postpulse.operators.latest import latest_posts
from postpulse.settings import DEFAULTS, Settings

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the feed's fetch count.
QUANTILE_ACCURACY = 2_000


def thin_feed(
    results: DataFrame, window_seconds: int = TUMBLING_WINDOW_SECONDS
) -> DataFrame:
    """Return the latest post and the candidate count per feed and tumbling event-time window."""
    parsed = results.withColumn("created_at", parse_post_time(col("created_at")))
    windowed = with_tumbling_window(
        parsed.dropna(subset=["created_at"]), "created_at", window_seconds
    ).select(
        "feed", "window_start", "id", "arrival", "created_at", "full_text", "candidates"
    )
    return latest_per_window(windowed, ["created_at", "id", "arrival"])


def thinning_bias(
    results: DataFrame,
    settings: Settings = DEFAULTS,
    window_seconds: int = TUMBLING_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the share of posts a rate-limited poller would sample, by hour of day and keyword."""
    if SECONDS_PER_HOUR % window_seconds:
        raise ValueError(f"ticks of {window_seconds} seconds would straddle hours")
    posts = latest_posts(
        results,
        posted=parse_post_time(col("created_at")),
        mask=keyword_mask(col("full_text"), settings.keywords),
    ).filter(col("posted").isNotNull() & (col("mask") != 0))

    mention_flags = keyword_flags(col("mask"), settings.keywords)
    sampled_flags = keyword_flags(
        max_by("mask", struct("posted", "id")), settings.keywords
    )
    per_keyword = (
        struct(
            lit(keyword).alias("keyword"),
            count_if(mention_flags[keyword]).alias("posts"),
            sampled_flags[keyword].alias("seen"),
        )
        for keyword in settings.keywords
    )
    return (
        posts.groupBy(window_start(col("posted"), window_seconds).alias("tick"))
        .agg(array(*per_keyword).alias("per_keyword"))
        .withColumn("hour", local_hour(col("tick"), settings.mart_zone))
        .select("hour", inline("per_keyword"))
        .filter(col("posts") > 0)
        .groupBy("hour", "keyword")
        .agg(F.sum("posts").alias("posts"), count_if("seen").alias("seen"))
        .withColumn("seen_share", col("seen") / col("posts"))
    )


def collection_gaps(
    results: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a feed's consecutive fetches.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last fetch
    are compared, and a feed's window partition holds one row per bucket regardless of volume.
    """
    buckets = results.groupBy(
        "feed", window_start(col("fetched_at"), threshold_seconds)
    ).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("last_fetch"))
    start, end = col("gap_start"), col("gap_end")
    previous_fetch = lag("last_fetch").over(Window.partitionBy("feed").orderBy(end))
    return (
        buckets.withColumn("gap_start", previous_fetch)
        .filter(micros_between(start, end) > threshold_seconds * MICROS_PER_SECOND)
        .select("feed", start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def approx_fetch_delay(results: DataFrame) -> DataFrame:
    """Estimate per-feed quantiles of post-to-fetch latency in seconds, using mergeable sketches."""
    delay = seconds_between(parse_post_time(col("created_at")), col("fetched_at"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("delay", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        results.withColumn("delay", delay)
        .groupBy("feed")
        .agg(
            count("delay").alias("fetches"),
            F.max("delay").alias("max_delay"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .filter(col("fetches") > 0)
    )
