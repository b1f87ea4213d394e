"""Poller rules: drop consecutive duplicates and emit one post per tumbling window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, min_by

from postpulse.functions.times import window_start
from postpulse.operators.latest import greatest_per_key
from postpulse.operators.ordering import SLICE_ROWS, compute_slice_id, with_previous

TUMBLING_WINDOW_SECONDS = 6


def find_consecutive_duplicates(
    results: DataFrame, slice_rows: int = SLICE_ROWS, total: int | None = None
) -> DataFrame:
    """Return ``feed`` and ``arrival`` of each row that repeats the previous ``id`` in its feed.

    Removing these rows turns A A B A into A B A. Only three numeric columns are shuffled. Pass the
    row count, or a bound on it, as ``total`` to skip the initial count.
    """
    ids = results.select("feed", "arrival", "id")
    lagged = with_previous(ids, "feed", ["arrival"], "id", slice_rows, total)
    return lagged.filter(col("id") == col("previous")).select("feed", "arrival")


def _merge_runs(
    runs: DataFrame, keys: Sequence[str], continues_run: Column
) -> DataFrame:
    """Merge each run into the previous one where ``continues_run`` holds; number them in ``run``."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("starts", ~continues_run)
        .withColumn("run", count_if("starts").over(running_window))
        .groupBy(*keys, "run", "id")
        .agg(
            F.min("arrival").alias("arrival"),
            min_by("fetched_at", "arrival").alias("fetched_at"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("fetches").alias("fetches"),
        )
    )


def find_duplicate_runs(results: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return one row per run of consecutive fetches of the same post within a feed.

    Runs are computed per feed and slice. Only a slice's first and last runs can cross a slice
    boundary, so only those are compared across the whole feed.
    """
    columns = ["arrival", "feed", "id", "fetched_at", "last_arrival", "fetches"]
    fetches = results.withColumns({"last_arrival": col("arrival"), "fetches": lit(1)})
    feed_window = Window.partitionBy("feed").orderBy("arrival")
    slice_window = Window.partitionBy("feed", "slice").orderBy("arrival")

    def is_same_post(window: WindowSpec) -> Column:
        return coalesce(col("id") == lag("id").over(window), lit(False))

    slice_id = compute_slice_id(results, ["feed", "arrival"], slice_rows)
    if slice_id is None:
        return _merge_runs(fetches, ["feed"], is_same_post(feed_window)).select(columns)

    sliced = fetches.withColumn("slice", slice_id)
    runs = _merge_runs(
        sliced, ["feed", "slice"], is_same_post(slice_window)
    ).withColumn("at_edge", (col("run") == 1) | lead("run").over(slice_window).isNull())
    is_new_slice = ~col("slice").eqNullSafe(lag("slice").over(feed_window))
    boundary_runs = _merge_runs(
        runs.filter("at_edge"), ["feed"], is_same_post(feed_window) & is_new_slice
    )
    return (
        runs.filter(~col("at_edge"))
        .select(columns)
        .unionByName(boundary_runs.select(columns))
    )


def with_tumbling_window(
    df: DataFrame, time_col: str, seconds: int = TUMBLING_WINDOW_SECONDS
) -> DataFrame:
    """Add the tumbling ``window_start`` of ``time_col`` and initialise ``candidates`` to 1."""
    start = window_start(col(time_col), seconds)
    return df.withColumns({"window_start": start, "candidates": lit(1).cast("long")})


def latest_per_window(windowed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the greatest row by ``order_by`` and the candidate count per feed and window.

    The output is valid input, so partial results can be combined.
    """
    return greatest_per_key(
        windowed, ["feed", "window_start"], order_by, summed=["candidates"]
    )
