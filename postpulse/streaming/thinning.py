"""Downsample live feeds to the latest post in each tumbling window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import local_date
from postpulse.operators.feeds import (
    TUMBLING_WINDOW_SECONDS,
    latest_per_window,
    with_tumbling_window,
)
from postpulse.operators.joins import null_safe_join
from postpulse.operators.mentions import is_wanted
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.scratch import stored
from postpulse.sources.table import Table
from postpulse.sources.topic import Topic
from postpulse.streaming.batches import (
    collect_distinct_days,
    start_foreach_batch,
    merge_rows_by_key,
)
from postpulse.streaming.producer import with_json_payload

_WINDOW_KEY = ["feed", "window_start"]


def downsampled_feed_table(spark: SparkSession, path: str) -> Table:
    schema = (
        "feed BIGINT, window_start TIMESTAMP, id BIGINT, arrival BIGINT, full_text STRING, "
        "candidates BIGINT, date DATE"
    )
    return Table(spark, path, schema, day_column="date")


def thin_to_table(
    results: DataFrame,
    thinned: Table,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    tick_seconds: int = TUMBLING_WINDOW_SECONDS,
) -> StreamingQuery:
    """Upsert the post with the highest id per feed and tumbling window of fetch time.

    A window's result is visible immediately and is updated as more rows arrive, however late.
    """
    window_date = local_date(col("window_start"), settings.lake_zone)
    windowed_df = with_tumbling_window(results, "fetched_at", tick_seconds).withColumn(
        "date", window_date
    )

    def select_latest(df: DataFrame) -> DataFrame:
        return latest_per_window(df, ["id", "arrival"])

    def read_existing_windows(updates_df: DataFrame) -> DataFrame:
        existing_df = thinned.read_apart(
            thinned.folders(collect_distinct_days(updates_df, "date"))
        )
        return null_safe_join(existing_df, updates_df, _WINDOW_KEY, "left_semi")

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        merge_rows_by_key(
            thinned,
            _WINDOW_KEY,
            select_latest(batch_df),
            read_existing_windows,
            select_latest,
            stamps,
        )

    return start_foreach_batch(
        windowed_df.select(*thinned.schema.names), checkpoint, process_batch, every
    )


def thin_to_topic(
    results: DataFrame,
    topic: Topic,
    checkpoint: str,
    wait: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    tick_seconds: int = TUMBLING_WINDOW_SECONDS,
) -> StreamingQuery:
    """Publish the latest matching post per feed and tumbling window, like a rate-limited poller.

    Messages are immutable, so a window is emitted once the watermark (delayed by ``wait``) passes
    it, and later rows are dropped. Use ``thin_to_table`` when every row must be considered.
    """
    latest_df = (
        with_json_payload(results.filter(is_wanted(settings)))
        .withWatermark("fetched_at", wait)
        .groupBy("feed", window("fetched_at", f"{tick_seconds} seconds"))
        .agg(F.max(struct("id", "arrival", "payload")).alias("newest"))
        .select("feed", "newest.arrival", "newest.payload")
    )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        # Spark commits state only if the batch is read, and a retried publish would skip the read.
        with stored(batch_df) as materialized_df:
            topic.publish(materialized_df, stamps)

    return start_foreach_batch(latest_df, checkpoint, process_batch, every)
