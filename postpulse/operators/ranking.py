"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with the row number in ``position``.

    Spark applies the limit in every task before the shuffle as well as after it.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def posts_per_user(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``total_tweet`` per group and ``user_name``, treating null as one user."""
    return df.groupBy(*group_cols, "user_name").agg(count("*").alias("total_tweet"))


def filter_repeat_posters(counts: DataFrame, min_posts: int) -> DataFrame:
    """Return the accounts with at least ``min_posts`` posts."""
    return counts.filter(col("total_tweet") >= min_posts)


def leaderboard(
    counts: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` accounts by post count per group; ties share a ``rank``.

    Ties at the cutoff are broken by ascending name, nulls last. Ranking after the limit gives the
    same ranks as ranking before it, because every row with a higher count is retained too.
    """
    order_by = [desc("total_tweet"), asc_nulls_last("user_name")]
    if group_cols:
        top_users = top_per_group(counts, group_cols, order_by, limit).drop("position")
    else:
        top_users = counts.orderBy(*order_by).limit(limit)
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("total_tweet"))
    return top_users.withColumn("rank", F.rank().over(rank_window).cast("long"))


def rank_by_count(counts: DataFrame, count_col: str) -> DataFrame:
    """Add a ``rank`` column: one plus the number of rows with a greater ``count_col``.

    The window and the broadcast hold one row per distinct count. Counts that sum to n have
    fewer than sqrt(2n) distinct values: 1.5 million for a trillion posts.
    """
    histogram = counts.groupBy(count_col).agg(count("*").alias("tied"))
    preceding_rows = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("tied").over(preceding_rows), lit(0)) + 1
    ranks = histogram.select(count_col, rank.alias("rank"))
    return counts.join(broadcast(ranks), count_col).select(*counts.columns, "rank")
