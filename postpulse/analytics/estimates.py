"""Approximate audience metrics from fixed-size sketches, for data too large to count exactly.

User names are hashed first because the sketches ignore empty strings.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from postpulse.functions.keywords import keyword_flags
from postpulse.functions.times import week_start
from postpulse.operators.mentions import (
    dated_mentions,
    tag_keywords,
    with_date,
    with_keyword_mask,
)
from postpulse.settings import DEFAULTS, Settings

# 2^14 buckets give a standard error of 0.8%, so a 5% error is about six standard errors.
SKETCH_BITS = 14

# This many counters keeps the error in each user's count below 0.05% of all posts.
TRACKED_NAMES = 10_000

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def daily_sketches(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the post count and a HyperLogLog ``sketch`` of authors per date and keyword."""
    mentions = dated_mentions(facts.dropna(subset=["user_name"]), settings)
    return mentions.groupBy("date", "keyword").agg(
        count("*").alias("posts"),
        hll_sketch_agg(xxhash64("user_name"), SKETCH_BITS).alias("sketch"),
    )


def people_from_sketches(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per day and over the trailing ``days`` days, from sketches alone.

    A day may have several sketches, such as one per load.
    """
    is_same_day = col("ahead") == 0

    def estimate_distinct_users(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("ahead", explode(lit(list(range(days)))))
        .groupBy(date_add("date", "ahead").alias("date"), "keyword")
        .agg(
            F.sum(when(is_same_day, col("posts"))).alias("posts"),
            estimate_distinct_users(when(is_same_day, col("sketch"))).alias("people"),
            estimate_distinct_users(col("sketch")).alias(f"people_{days}d"),
        )
        .dropna(subset=["posts"])
    )


def approx_audience_overlap(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the audience union and intersection sizes per week and keyword pair."""
    if len(settings.keywords) < 2:
        raise ValueError("an overlap needs two keywords")
    valid_facts = with_date(facts.dropna(subset=["created_at", "user_name"]), settings)
    sketches = {
        keyword: theta_sketch_agg(when(flag, xxhash64("user_name")), SKETCH_BITS)
        for keyword, flag in keyword_flags(col("mask"), settings.keywords).items()
    }
    pairs = []
    for a, b in combinations(sorted(settings.keywords), 2):
        union_size = theta_sketch_estimate(
            theta_union(sketches[a], sketches[b], SKETCH_BITS)
        )
        intersection_size = theta_sketch_estimate(
            theta_intersection(sketches[a], sketches[b])
        )
        pairs.append(
            struct(
                lit(a).alias("keyword_a"),
                lit(b).alias("keyword_b"),
                union_size.alias("either_people"),
                least(intersection_size, union_size).alias("both_people"),
            )
        )
    return (
        with_keyword_mask(valid_facts, settings.keywords)
        .groupBy(week_start(col("date")).alias("week"))
        .agg(array(*pairs).alias("pairs"), bit_or("mask").alias("mask"))
        .filter(col("mask") != 0)
        .select("week", inline("pairs"))
    )


def approx_heavy_posters(
    facts: DataFrame, settings: Settings = DEFAULTS, share: float = 0.005
) -> DataFrame:
    """Find each keyword's heavy hitters with a frequent-items sketch instead of exact counts.

    Includes every account with at least ``share`` of the posts, and none with less than half that.
    """
    if share < 20 / TRACKED_NAMES:
        raise ValueError(
            f"a share of {share} is too small for the sketch; count exactly instead"
        )
    sketch = call_function(
        "approx_top_k_accumulate", col("user_name"), lit(TRACKED_NAMES)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(TRACKED_NAMES))
    top_k = call_function("approx_top_k_estimate", merged, lit(round(2 / share)))
    return (
        tag_keywords(facts.dropna(subset=["user_name"]), settings.keywords)
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("keyword", "group")
        .agg(sketch.alias("sketch"), count("*").alias("posts"))
        .groupBy("keyword")
        .agg(top_k.alias("heaviest"), F.sum("posts").alias("keyword_posts"))
        .select(
            "keyword", inline("heaviest").alias("user_name", "posts"), "keyword_posts"
        )
        .filter(col("posts") >= 0.75 * share * col("keyword_posts"))
    )
