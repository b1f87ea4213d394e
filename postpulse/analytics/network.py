"""Graph reports on reply threads and the user mention network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    when,
)

from postpulse.functions.keywords import keyword_mask
from postpulse.functions.text import distinct_lowercase
from postpulse.functions.times import parse_post_time
from postpulse.operators.graphs import (
    symmetrize_edges,
    connected_components,
    find_roots,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.latest import latest_posts
from postpulse.operators.mentions import dated_facts, explode_keyword_mask
from postpulse.operators.pagerank import page_rank
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store


def _with_thread_roots(results: DataFrame, **fields: Column) -> DataFrame:
    """Return each post's ``id`` and ``fields`` with its thread ``root`` and ``depth``."""
    reply_to_id = col("in_reply_to_status_id")
    parent = when(reply_to_id < col("id"), reply_to_id)
    return find_roots(store(latest_posts(results, parent=parent, **fields)))


def reply_threads(results: DataFrame) -> DataFrame:
    """Return each post with its thread root, its depth and the thread's size.

    A reply to a missing post, to itself or to a later post is the root of its own thread.
    """
    posts = _with_thread_roots(results, author=col("user.id"))
    # Most posts are single-post threads. Filtering them out keeps the lookup table small.
    threads = store(
        posts.groupBy("root")
        .agg(count("*").alias("posts"), count_distinct("author").alias("people"))
        .filter(col("posts") > 1)
    )
    return lookup_join(posts, threads, "root").select(
        "id",
        col("root").alias("root_id"),
        "depth",
        coalesce("posts", lit(1)).alias("thread_posts"),
        coalesce("people", col("author").isNotNull().cast("long")).alias(
            "thread_people"
        ),
    )


def demand_in_discussions(
    results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count original posts and their distinct threads per date and keyword.

    A long thread counts as many posts but one discussion. ``new_discussions`` counts the threads
    that mention the keyword for the first time on that date.
    """
    mask = keyword_mask(col("full_text"), settings.keywords)
    posts = _with_thread_roots(
        results,
        created_at=parse_post_time(col("created_at")),
        mask=when(col("retweeted_id").isNull(), mask),
    )
    first_day = F.min("date").over(Window.partitionBy("keyword", "root"))
    return (
        explode_keyword_mask(dated_facts(posts, settings), settings.keywords)
        .groupBy("date", "keyword", "root")
        .count()
        .withColumn("is_new", col("date") == first_day)
        .groupBy("date", "keyword")
        .agg(
            F.sum("count").alias("posts"),
            count("*").alias("discussions"),
            count_if("is_new").alias("new_discussions"),
        )
    )


def _extract_mention_edges(results: DataFrame) -> DataFrame:
    """Return an edge per post from author ``a`` to each other mentioned user ``b``, lowercased."""
    posts = latest_posts(
        results, a=lower("user.screen_name"), mentioned=col("entities.user_mentions")
    )
    mentions = posts.select(
        "a", explode(distinct_lowercase(col("mentioned"))).alias("b")
    )
    return mentions.filter((col("a") != "") & (col("a") != col("b")))


def mention_influence(results: DataFrame) -> DataFrame:
    """Compute each account's PageRank (within 1%), in-degree and out-degree in the mention graph."""
    return page_rank(store(_extract_mention_edges(results).distinct())).select(
        col("node").alias("account"),
        col("in_links").alias("mentioned_by"),
        col("out_links").alias("mentions"),
        "score",
    )


def discussion_circles(results: DataFrame) -> DataFrame:
    """Find connected components of mutual mentions, each labelled by its minimum account name."""
    is_forward = col("a") < col("b")
    mutual_edges = store(
        _extract_mention_edges(results)
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            is_forward.alias("way"),
        )
        .groupBy("a", "b")
        .agg((F.min("way") != F.max("way")).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )
    components = connected_components(mutual_edges)
    component_stats = store(
        components.groupBy("leader").agg(
            F.min("node").alias("circle"), count("*").alias("circle_size")
        )
    )
    degrees = (
        symmetrize_edges(mutual_edges).groupBy("node").agg(count("*").alias("partners"))
    )
    return (
        lookup_join(components, component_stats, "leader", "inner")
        .join(degrees, "node")
        .select(col("node").alias("account"), "partners", "circle", "circle_size")
    )
