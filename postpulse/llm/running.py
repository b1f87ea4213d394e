"""Compute global running totals without shuffling the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from postpulse.operators.ordering import compute_slice_id

SLICE_ROWS = 2_000


def with_exclusive_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``exprs`` with its sum over all preceding rows.

    Rows are range-partitioned into at most ``ordering.MAX_SLICES`` evenly sized slices. Each slice
    is summed independently and offset by the totals of the preceding slices. Only these offsets
    are broadcast. ``df`` is read more than once and should be materialized. Ties are ordered
    arbitrarily.
    """

    def sum_preceding(value: Column, window: Window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    slice_id = compute_slice_id(df, order_cols, SLICE_ROWS)
    if slice_id is None:
        global_window = Window.orderBy(*order_cols)
        return df.withColumns(
            {name: sum_preceding(value, global_window) for name, value in exprs.items()}
        )

    sliced = df.withColumn("_slice", slice_id)
    slice_totals = sliced.groupBy("_slice").agg(
        *(F.sum(v).alias(name) for name, v in exprs.items())
    )
    offsets = struct(
        *(sum_preceding(col(n), Window.orderBy("_slice")).alias(n) for n in exprs)
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order_cols)
    return (
        sliced.withColumns(
            {name: sum_preceding(value, slice_window) for name, value in exprs.items()}
        )
        .join(
            broadcast(slice_totals.select("_slice", offsets.alias("_shift"))), "_slice"
        )
        .withColumns({name: col(name) + col("_shift")[name] for name in exprs})
        .drop("_slice", "_shift")
    )
