"""Helpers for processing micro-batches with exactly-once writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.joins import null_safe_join
from postpulse.sources.commits import Stamps
from postpulse.sources.scratch import Scratch, stored
from postpulse.sources.table import Table


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Stamps], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its idempotency stamps.

    After a restart, Spark replays the last batch with the same rows and batch id. The query id is
    stored in the checkpoint, so a stream with a new checkpoint is not mistaken for a replay.
    """
    sc = stream_df.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, {sc.getLocalProperty("sql.streaming.queryId"): batch_id}
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{checkpoint}/progress").start()


def collect_distinct_days(df: DataFrame, column: str) -> set[str]:
    """Collect a column's distinct dates. The driver receives at most one value per calendar day."""
    return {day for (day,) in df.select(df[column].cast("string")).distinct().collect()}


def merge_day_partitions(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    stamps: Stamps,
) -> None:
    """Merge a batch's aggregates into the matching date partitions, overwriting each of them."""
    last_commit = table.last_commit()
    if last_commit.covers(stamps):
        return
    if not last_commit.folders:
        table.write(updates_df, stamps=stamps)
        return
    with stored(updates_df) as staged_df:
        folders = table.folders(collect_distinct_days(staged_df, table.day_column))
        table.write(
            merge_fn(table.read(folders).unionByName(staged_df)), folders, stamps
        )


def merge_rows_by_key(
    table: Table,
    key_cols: Sequence[str],
    updates_df: DataFrame,
    find_affected_rows: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
    stamps: Stamps,
) -> None:
    """Merge a batch's aggregates with only the affected rows, identified by ``key_cols``.

    ``find_affected_rows`` must read them with ``read_apart``. Only their folders are rewritten,
    each separately, so cost scales with batch size as long as the input arrives roughly in order.
    """
    last_commit = table.last_commit()
    if last_commit.covers(stamps):
        return
    if not last_commit.folders:
        table.write(updates_df, stamps=stamps)
        return
    with Scratch(table.spark) as scratch:
        staged_df = scratch.store(updates_df)
        affected_df = scratch.store(find_affected_rows(staged_df))
        folders = table.folders_of(affected_df, last_commit.folders)
        unchanged_df = null_safe_join(
            table.read_apart(folders), affected_df, key_cols, "left_anti"
        )
        merged_df = merge_fn(
            staged_df.unionByName(affected_df.select(*staged_df.columns))
        )
        table.write(
            unchanged_df.unionByName(merged_df, allowMissingColumns=True),
            folders,
            stamps,
        )
