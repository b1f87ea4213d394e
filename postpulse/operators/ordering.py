"""Order-dependent operations on tables with skewed keys.

``lag`` over a window partitioned by key sends all rows of a key to one task. Here the rows are
first range partitioned by key and sort order into slices of similar size, so a hot key spans many
slices. Windows run per key and slice, and only the first and last rows of each go through a second,
small window per key.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    concat_ws,
    from_json,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from postpulse.functions.times import JSON_TIMESTAMP_OPTIONS

SLICE_ROWS = 50_000
MAX_SLICES = 20_000

# Rows sampled per slice boundary. Oversampling balances the slice sizes.
SAMPLES_PER_SLICE = 20


def search_sorted(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(bounds, index + step) <= value
        return when(can_advance, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(max(num_bounds, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def compute_slice_id(
    df: DataFrame,
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    total: int | None = None,
) -> Column | None:
    """Return a slice id for consecutive ranges of ``order_by``, or None if one slice is enough.

    Boundaries are sampled from the data, so slices are balanced regardless of the distribution.
    They are embedded in the plan as a literal, so a retried task computes the same slices. They
    affect only how the work is partitioned, never the result.

    Pass the row count, or a bound on it, as ``total`` to skip the initial count.
    """
    total = df.count() if total is None else total
    num_slices = min(total // slice_rows, MAX_SLICES)
    if num_slices < 2:
        return None
    sort_key = struct(*order_by)
    sample = df.sample(
        fraction=min(num_slices * SAMPLES_PER_SLICE / total, 1.0), seed=1
    )
    quantiles = F.filter(
        sort_array(collect_list(sort_key)), lambda _, i: i % SAMPLES_PER_SLICE == 0
    )
    num_bounds, bounds_json = sample.agg(
        array_size(quantiles), to_json(quantiles, JSON_TIMESTAMP_OPTIONS)
    ).first()
    bounds = from_json(lit(bounds_json), ArrayType(df.select(*order_by).schema))
    return search_sorted(sort_key, bounds, num_bounds)


def with_slice(
    df: DataFrame,
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    total: int | None = None,
) -> DataFrame:
    """Add ``slice``, the id from ``compute_slice_id``, or 0 if one slice is enough."""
    slice_id = compute_slice_id(df, order_by, slice_rows, total)
    return df.withColumn("slice", lit(0) if slice_id is None else slice_id)


def values_at_ranks(
    df: DataFrame,
    column: str,
    ranks: Sequence[int],
    slice_rows: int = SLICE_ROWS,
    total: int | None = None,
) -> list:
    """Return the exact values of ``column`` at the given zero-based ranks in ascending order.

    Rows are counted per slice, and only slices that contain a requested rank are sorted.
    """
    if not ranks:
        return []
    sliced = with_slice(
        df.select(col(column).alias("value")), ["value"], slice_rows, total
    )
    slice_ids, sizes = zip(*sorted(sliced.groupBy("slice").count().collect()))
    offsets = [0, *accumulate(sizes)]
    slice_indices = [bisect_right(offsets, rank) - 1 for rank in ranks]
    rank_keys = [
        f"{slice_ids[i]} {rank - offsets[i] + 1}"
        for i, rank in zip(slice_indices, ranks)
    ]
    rank_in_slice = row_number().over(Window.partitionBy("slice").orderBy("value"))
    ranked = sliced.filter(
        col("slice").isin(*{slice_ids[i] for i in slice_indices})
    ).select(concat_ws(" ", "slice", rank_in_slice).alias("place"), "value")
    values_by_key = dict(ranked.filter(col("place").isin(*rank_keys)).collect())
    return [values_by_key[key] for key in rank_keys]


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    column: str,
    slice_rows: int = SLICE_ROWS,
    total: int | None = None,
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` partitioned by ``key`` and sorted by ``order_by``.

    It is null for a key's first row. ``order_by`` must be unique within a key.
    """
    key_window = Window.partitionBy(key).orderBy(*order_by)
    slice_id = compute_slice_id(df, [key, *order_by], slice_rows, total)
    if slice_id is None:
        return df.withColumn("previous", lag(column).over(key_window))

    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    lagged = df.withColumn("_slice", slice_id).withColumns(
        {
            "previous": lag(column).over(slice_window),
            "_first": row_number().over(slice_window) == 1,
            "_last": lead(lit(False), default=True).over(slice_window),
        }
    )
    is_first = col("_first")
    is_last = col("_last")
    boundary_rows = lagged.filter(is_first | is_last).withColumn(
        "previous", lag(column).over(key_window)
    )
    return (
        lagged.filter(~is_first)
        .unionByName(boundary_rows.filter(is_first))
        .drop("_slice", "_first", "_last")
    )
