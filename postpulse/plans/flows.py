"""Scheduler entry points that chain the jobs into pipelines."""

from datetime import datetime

from pyspark.sql import DataFrame

from postpulse.plans.loading import LoadReport, curate_previous_day, load_days
from postpulse.plans.marts import refresh_marts, update_marts
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.stores import Stores
from postpulse.streaming.landing import land_topic


def run_daily_pipeline(
    stores: Stores, as_of: datetime, settings: Settings = DEFAULTS
) -> tuple[LoadReport, dict[str, DataFrame]]:
    """Load and index the previous day, then update the marts if the load succeeded."""
    report = curate_previous_day(stores, as_of, settings)
    return report, update_marts(stores.facts, stores.marts, settings)


def run_topic_to_marts(
    messages: DataFrame, stores: Stores, checkpoint: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Ingest the topic's new messages, load every changed lake partition and rebuild the marts.

    Each stage tracks its progress, so the pipeline can be rerun after a failure or on a schedule.
    """
    land_topic(
        messages, stores.lake, stores.quarantine, checkpoint, settings
    ).awaitTermination()
    load_days(stores, settings=settings)
    return refresh_marts(stores.facts.posts(), stores.marts, settings)
