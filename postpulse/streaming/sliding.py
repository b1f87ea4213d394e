"""Streaming demand: distinct posts per keyword in one-hour windows sliding every 15 minutes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    local_date,
    micros_between,
    parse_post_time,
    window_start,
)
from postpulse.operators.curation import drop_reposts, keep_languages
from postpulse.operators.mentions import explode_keyword_mask, with_keyword_mask
from postpulse.operators.payloads import encode_json
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import cached
from postpulse.sources.table import Table
from postpulse.streaming.batches import (
    collect_distinct_days,
    start_foreach_batch,
    merge_day_partitions,
)

WINDOW_SECONDS = SECONDS_PER_HOUR
SLIDE_SECONDS = 15 * 60
MAX_DELAY_SECONDS = 2 * SECONDS_PER_HOUR

_DEDUP_KEY = ["window_start", "keyword", "id"]


def sliding_demand_table(spark: SparkSession, path: str) -> Table:
    schema = "window_start TIMESTAMP, keyword STRING, posts BIGINT, date DATE"
    return Table(spark, path, schema, day_column="date")


def _select_original_posts(results: DataFrame, settings: Settings) -> DataFrame:
    """Select original posts with their ``slide`` in epoch seconds and a ``payload`` if too late."""
    originals_df = keep_languages(
        drop_reposts(results, "full_text"), settings.languages, "lang"
    )
    posted_at = col("posted")
    is_late = (
        micros_between(posted_at, col("fetched_at"))
        > MAX_DELAY_SECONDS * MICROS_PER_SECOND
    )
    return (
        with_keyword_mask(originals_df, settings.keywords, "full_text")
        .withColumn("posted", parse_post_time(col("created_at")))
        .filter(posted_at.isNotNull())
        .select(
            "feed",
            "arrival",
            "id",
            "mask",
            unix_seconds(window_start(posted_at, SLIDE_SECONDS)).alias("slide"),
            when(is_late, encode_json(results.columns)).alias("payload"),
        )
    )


def _explode_windows(events_df: DataFrame, settings: Settings) -> DataFrame:
    """Explode each event into one row per matched keyword and window containing its slide."""
    offsets = range(0, WINDOW_SECONDS, SLIDE_SECONDS)
    window_starts = array(
        *(timestamp_seconds(col("slide") - offset) for offset in offsets)
    )
    mentions_df = explode_keyword_mask(events_df, settings.keywords)
    return mentions_df.withColumn("window_start", explode(window_starts)).select(
        *_DEDUP_KEY
    )


def _day_of(epoch_seconds: Column, zone: str) -> Column:
    return local_date(timestamp_seconds(epoch_seconds), zone)


def _read_overlapping_events(
    state_table: Table, events_df: DataFrame, zone: str
) -> DataFrame:
    """Read stored events that may share a window with new ones, pruning other date partitions."""
    slide = col("slide")
    bounds = array(slide - WINDOW_SECONDS, slide + WINDOW_SECONDS)
    bounds_df = events_df.select(explode(bounds).alias("second"))
    days = collect_distinct_days(
        bounds_df.select(_day_of(col("second"), zone).alias("date")), "date"
    )
    lower_bound, upper_bound = bounds_df.agg(F.min("second"), F.max("second")).first()
    return state_table.read(state_table.folders(days)).filter(
        slide.between(lower_bound, upper_bound)
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "keyword", "date").agg(
        F.sum("posts").alias("posts")
    )


def follow_sliding_demand(
    results: DataFrame,
    gauge: Table,
    too_late: Quarantine,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Count distinct original posts per keyword in sliding windows over their posting time.

    A row fetched more than two hours after it was posted is quarantined in ``too_late``. Lateness
    depends only on the row, not on stream progress, so a replay produces the same counts.
    """
    zone = settings.lake_zone
    schema = "slide BIGINT, id BIGINT, mask BIGINT, date DATE"
    state_table = Table(
        results.sparkSession, f"{checkpoint}/seen", schema, "date", sorted_by=["slide"]
    )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        if state_table.has(stamps):
            return
        is_late = col("payload").isNotNull()
        with cached(batch_df):
            late_df = batch_df.filter(is_late).withColumn("reason", lit("too_late"))
            too_late.set_aside("sliding_demand", late_df, stamps)

            events_df = batch_df.filter(~is_late & (col("mask") != 0)).select(
                "slide", "id", "mask"
            )
            uncounted_df = _explode_windows(events_df, settings).distinct()
            if state_table.folders():
                counted_df = _explode_windows(
                    _read_overlapping_events(state_table, events_df, zone), settings
                ).distinct()
                uncounted_df = uncounted_df.join(counted_df, _DEDUP_KEY, "left_anti")
            new_posts_df = uncounted_df.withColumns(
                {"posts": lit(1), "date": local_date(col("window_start"), zone)}
            )
            merge_day_partitions(
                gauge, _sum_window_counts(new_posts_df), _sum_window_counts, stamps
            )
            state_table.write(
                events_df.withColumn("date", _day_of(col("slide"), zone)), (), stamps
            )

    return start_foreach_batch(
        _select_original_posts(results, settings), checkpoint, process_batch, every
    )
