"""Join helpers that broadcast small tables and otherwise handle skew from hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from postpulse.sources.scratch import cached

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001

# Target partition size, in stored bytes, for a table that is joined repeatedly.
BYTES_PER_PARTITION = 512 * 1024


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate is close for stored tables and errs on the large side for computed ones.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Build a predicate for keys that a top-k sketch estimates at ``HOT_KEY_FRACTION`` or more."""
    max_hot_keys = round(1 / HOT_KEY_FRACTION)
    key_hash = xxhash64(key)
    top_k = call_function(
        "approx_top_k", key_hash, lit(max_hot_keys), lit(4 * max_hot_keys)
    )
    key_counts, total = rows.agg(top_k, F.count("*")).first()
    return key_hash.isin(
        *(item for item, count in key_counts if count >= HOT_KEY_FRACTION * total)
    )


def build_key_range_filter(rows: DataFrame, key: str, num_ranges: int = 32) -> Column:
    """Build a range filter covering all integer keys of ``rows``, for Parquet predicate pushdown.

    Several ranges are used so that a single outlier key doesn't make the filter unselective.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, ((max_key - min_key) // num_ranges).bit_length())
    bounds = (
        rows.dropna(subset=[key]).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(or_, (col(key).between(lower, upper) for _, lower, upper in bounds))


def null_safe_join(
    rows: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left_semi`` or ``left_anti`` join using null-safe equality."""
    right_keys = right.select(*(col(name).alias(f"_their_{name}") for name in key))
    return rows.join(
        right_keys, [col(name).eqNullSafe(col(f"_their_{name}")) for name in key], how
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key.

    A small lookup is broadcast. Otherwise, rows with a hot or null key use a broadcast join against
    their few lookup rows, and only the rest are shuffled. Both sides are then scanned more than
    once, so they should be stored tables or cheap views of them. Pass known ``hot`` keys to skip
    hot key detection.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    if fits_broadcast(rows):
        return rows.join(lookup, key, how)
    is_hot = has_hot_key(rows, key) if hot is None else col(key).isin(*hot)
    is_hot_or_null = col(key).isNull() | is_hot
    broadcast_joined = rows.filter(is_hot_or_null).join(
        broadcast(lookup.filter(is_hot)), key, how
    )
    return broadcast_joined.unionByName(
        rows.filter(~is_hot_or_null).join(lookup, key, how)
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, hot: Sequence
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins the same stored rows to successive lookup tables.

    The rows are repartitioned, sorted and cached once, so each join shuffles only its lookup.
    Cached blocks lost with an executor are recomputed from the stored rows.

    Unlike ``lookup_join``, only the ``hot`` keys are broadcast, even for a small lookup. Broadcasts
    pass through the driver, which would otherwise collect a whole table for every join.
    """
    is_hot = col(key).isin(*hot)
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark would reshuffle a single partition for each join.
    num_partitions = min(
        max_partitions, 2 + _estimated_bytes(rows) // BYTES_PER_PARTITION
    )
    partitioned = (
        rows.filter(~is_hot).repartition(num_partitions, key).sortWithinPartitions(key)
    )

    def join(lookup: DataFrame) -> DataFrame:
        broadcast_joined = rows.filter(is_hot).join(
            broadcast(lookup.filter(is_hot)), key
        )
        return broadcast_joined.unionByName(partitioned.join(lookup.hint("merge"), key))

    with cached(partitioned):
        # Spark uses a cached table's partitioning only after the cache is materialised.
        partitioned.count()
        yield join
