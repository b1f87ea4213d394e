"""Ingest complete posts into the raw lake, from the topic or directly from the search feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.landing import (
    select_rejected_messages,
    route_messages,
    route_posts,
)
from postpulse.operators.mentions import is_wanted
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import cached
from postpulse.streaming.batches import start_foreach_batch
from postpulse.streaming.producer import LANDING_STATUS, deliver_deduplicated

_ROUTED_COLUMNS = ("arrival", "feed", "local_date", "id_str", "status", "payload")


def _land_batch(
    routed_df: DataFrame, lake: Lake, quarantine: Quarantine, stamps: Stamps
) -> None:
    quarantine.set_aside("land", select_rejected_messages(routed_df), stamps)
    valid_df = routed_df.filter(col("status") == "ok")
    lake.land(valid_df.withColumn("landed_at", current_timestamp()), stamps)


def land_topic(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Write valid messages unchanged, partitioned by local posting date; quarantine the rest."""

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        with cached(batch_df):
            _land_batch(batch_df, lake, quarantine, stamps)

    routed_df = route_messages(messages, settings.lake_zone).select(*_ROUTED_COLUMNS)
    return start_foreach_batch(routed_df, checkpoint, process_batch, every)


def with_landing_status(results: DataFrame) -> DataFrame:
    """Add each search result's landing status, which does not depend on the time zone."""
    routed_df = route_posts(
        results.select(struct("*").alias("post")), col("post"), "UTC"
    )
    return routed_df.select("post.*", col("status").alias(LANDING_STATUS))


def land_results(
    lake: Lake,
    quarantine: Quarantine,
    settings: Settings,
    results: DataFrame,
    stamps: Stamps,
) -> None:
    """Write one batch of encoded search results; quarantine those missing an id or a timestamp.

    If the input is partitioned by landing status, the lake and quarantine read only their own rows.
    """
    routed_df = route_posts(results, struct("id_str", "created_at"), settings.lake_zone)
    if LANDING_STATUS in results.columns:
        routed_df = routed_df.withColumn("status", col(LANDING_STATUS))
    _land_batch(routed_df.select(*_ROUTED_COLUMNS), lake, quarantine, stamps)


def ingest_feed(
    results: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Run the producer and consumer as a single job, without an intermediate topic."""
    sink = partial(land_results, lake, quarantine, settings)
    return deliver_deduplicated(
        results.filter(is_wanted(settings)), sink, checkpoint, every
    )
