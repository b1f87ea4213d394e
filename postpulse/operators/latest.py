"""Deduplicate records that were delivered more than once.

These functions use aggregations instead of windows to handle skew. With map-side partial
aggregation, even a key with a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

# Sort order for resolving a post's conflicting fact rows or documents; the greatest is kept.
FACT_PRECEDENCE = ("created_at", "tweet", "user_name", "language")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``arrival``, with totals for the ``summed`` columns.

    Columns that the caller never reads are pruned before the shuffle.
    """
    agg_exprs = (
        (F.sum(column) if column in summed else max_by(column, "arrival")).alias(column)
        for column in df.columns
        if column not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def latest_posts(results: DataFrame, **fields: Column) -> DataFrame:
    """Return one row per post ``id`` with ``fields`` from its latest fetch.

    The fields are projected at the scan to avoid shuffling the whole post.
    """
    projected = results.select(
        "id", "arrival", *(field.alias(name) for name, field in fields.items())
    )
    return latest_per_key(projected, ["id"]).drop("arrival")


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, with totals for the ``summed`` columns.

    Nulls sort lowest. The remaining columns break ties, so the result is deterministic.
    """
    tiebreakers = [
        column for column in df.columns if column not in (*keys, *order_by, *summed)
    ]
    sums = (F.sum(column).alias(column) for column in summed)
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_winner"), *sums
    )
    return aggregated.select(*keys, "_winner.*", *summed).select(*df.columns)
