"""Score accounts for automated posting and separate their posts from the demand metrics.

The score is rule-based, using signals that can each be checked manually. A signal contributes
nothing within the normal human range and saturates at values that only bots reach. Signals are
combined with a noisy-OR, so one saturated signal flags an account that has enough posts.
"""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    nullif,
    regexp_replace,
    replace,
    sequence,
    stddev,
    transform,
    try_divide,
    when,
)

from postpulse.functions.keywords import keyword_mask
from postpulse.functions.text import digest
from postpulse.functions.times import (
    SECONDS_PER_DAY,
    local_hour,
    parse_post_time,
    seconds_between,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.latest import latest_posts
from postpulse.operators.mentions import dated_facts, explode_keyword_mask
from postpulse.operators.ordering import with_previous
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store

# Per signal: (upper bound of the human range, value at which the signal saturates).
SIGNAL_RANGES = {
    "regularity": (0.5, 0.85),
    "on_beat": (0.2, 0.5),
    "pace": (0.5, 1.0),
    "bursts": (0.2, 0.5),
    "relaying": (0.15, 0.4),
    "repetition": (0.35, 0.7),
    "copying": (0.35, 0.7),
}
AUTOMATION_THRESHOLD = 0.5

# Signals get half weight at this post count and approach full weight with more posts.
HALF_CONFIDENCE_POSTS = 4

# A higher daily rate, sustained over an account's whole active period, is implausible for a human.
HIGH_VOLUME_POSTS_PER_DAY = 144

QUIET_HOURS = 6
MIN_COPYING_ACCOUNTS = 3

# A reply within this time of the account's previous post is part of a burst.
BURST_SECONDS = 120

# Approximate relative tolerance within which posting intervals are treated as equal.
INTERVAL_TOLERANCE = 0.08

_TIMING_SIGNALS = ["regularity", "on_beat", "bursts", "sleepless", "pace"]

# Tokens that bots vary between posts: links, mentions, hashtags and numbers.
_VARIABLE_TOKEN_PATTERN = (
    r"(?=[hb@#0123456789])(?:https?://\S*|bit\.ly/\S*|[@#]\w*|\d[\d.,]*)"
)


def _prepare_posts(results: DataFrame, settings: Settings) -> DataFrame:
    """Extract each post's author, time, keywords and template (text without variable tokens)."""
    text = col("full_text")
    normalized_text = replace(
        regexp_replace(F.lower(text), _VARIABLE_TOKEN_PATTERN, ""), lit(" ")
    )
    template = nullif(normalized_text, lit(""))
    is_original = col("retweeted_id").isNull()
    return store(
        latest_posts(
            results,
            user_name=col("user.screen_name"),
            created_at=parse_post_time(col("created_at")),
            mask=when(is_original, keyword_mask(text, settings.keywords)),
            template=when(is_original, digest(template)),
            has_link=text.contains("://") | text.contains("bit.ly/"),
            answers=col("in_reply_to_status_id").isNotNull(),
        )
    )


def _compute_timing_features(posts: DataFrame, settings: Settings) -> DataFrame:
    """Compute interval regularity, reply bursts, quiet-hour activity and post rate per account."""
    timestamped = posts.dropna(subset=["created_at"]).select(
        "user_name", "created_at", "id", "answers"
    )
    intervals = with_previous(
        timestamped, "user_name", ["created_at", "id"], "created_at"
    ).withColumns(
        {
            "pause": seconds_between(col("previous"), col("created_at")),
            "hour": local_hour(col("created_at"), settings.mart_zone),
        }
    )
    intervals = store(intervals)
    bucket = F.round(log("pause") / INTERVAL_TOLERANCE)
    bucket_counts = (
        intervals.filter(col("pause") > BURST_SECONDS / 4)
        .groupBy("user_name", bucket)
        .count()
    )
    top_bucket_repeats = bucket_counts.groupBy("user_name").agg(
        (F.max("count") - 1).alias("beats")
    )
    account_stats = intervals.groupBy("user_name").agg(
        count_if(col("answers") & (col("pause") <= BURST_SECONDS)).alias(
            "quick_answers"
        ),
        try_divide(stddev("pause"), avg("pause")).alias("unevenness"),
        count("*").alias("timed"),
        greatest(F.sum("pause") / SECONDS_PER_DAY, lit(1)).alias("days"),
        array(*(count_if(col("hour") == hour) for hour in range(24))).alias("by_hour"),
    )
    wrapped_hourly_counts = concat("by_hour", "by_hour")
    window_totals = transform(
        sequence(lit(1), lit(24)),
        lambda hour: aggregate(
            F.slice(wrapped_hourly_counts, hour, QUIET_HOURS),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        ),
    )
    return account_stats.join(top_bucket_repeats, "user_name", "left").select(
        "user_name",
        (col("beats") / col("timed")).alias("on_beat"),
        (col("quick_answers") / col("timed")).alias("bursts"),
        greatest(1 - col("unevenness"), lit(0.0)).alias("regularity"),
        (array_min(window_totals) / col("timed") * (24 / QUIET_HOURS)).alias(
            "sleepless"
        ),
        least(col("timed") / col("days") / HIGH_VOLUME_POSTS_PER_DAY, lit(1)).alias(
            "pace"
        ),
    )


def _compute_content_features(posts: DataFrame) -> DataFrame:
    """Compute the shares of an account's posts that repeat its text, copy others or have a link."""
    template_counts = store(
        posts.groupBy("user_name", "template").agg(
            count("*").alias("posts"), count_if("has_link").alias("links")
        )
    )
    shared_templates = store(
        template_counts.dropna(subset=["template"])
        .groupBy("template")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") >= MIN_COPYING_ACCOUNTS)
    )
    post_count = col("posts")
    repeat_count = when(col("template").isNotNull(), post_count - 1).otherwise(0)
    copy_count = when(col("accounts").isNotNull(), post_count).otherwise(0)
    return (
        lookup_join(template_counts, shared_templates, "template")
        .groupBy("user_name")
        .agg(
            F.sum(post_count).alias("posts"),
            (F.sum(repeat_count) / F.sum(post_count)).alias("repetition"),
            (F.sum(copy_count) / F.sum(post_count)).alias("copying"),
            (F.sum("links") / F.sum(post_count)).alias("linking"),
        )
    )


def _score_accounts(posts: DataFrame, settings: Settings) -> DataFrame:
    authored_posts = posts.dropna(subset=["user_name"])
    signals = _compute_content_features(authored_posts).join(
        _compute_timing_features(authored_posts, settings), "user_name", "left"
    )
    confidence = col("posts") / (col("posts") + HALF_CONFIDENCE_POSTS)
    strengths = (
        greatest(least((col(signal) - lower) / (upper - lower), lit(1)), lit(0))
        for signal, (lower, upper) in SIGNAL_RANGES.items()
    )
    return (
        signals.fillna(0.0, _TIMING_SIGNALS)
        .withColumn("relaying", col("linking") * col("sleepless"))
        .withColumn(
            "score",
            confidence * (1 - reduce(mul, (1 - strength for strength in strengths))),
        )
        .withColumn("automated", col("score") >= AUTOMATION_THRESHOLD)
    )


def detect_automated_accounts(
    results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's automation signals, combined ``score`` and ``automated`` flag."""
    return _score_accounts(_prepare_posts(results, settings), settings)


def demand_without_automation(
    results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count original posts per day and keyword, split by whether the account looks automated."""
    posts = _prepare_posts(results, settings)
    automated_accounts = store(
        _score_accounts(posts, settings)
        .filter("automated")
        .select("user_name", "automated")
    )
    posts_with_flag = lookup_join(
        dated_facts(posts, settings), automated_accounts, "user_name"
    )
    return (
        explode_keyword_mask(posts_with_flag, settings.keywords)
        .groupBy("date", "keyword")
        .agg(count("*").alias("total"), count("automated").alias("automated"))
        .withColumn("human", col("total") - col("automated"))
    )
