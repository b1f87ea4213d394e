"""Curate posts directly from the topic, without waiting for the daily load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.curation import (
    select_curated_rows,
    select_invalid_rows,
    classify_payloads,
)
from postpulse.operators.latest import latest_per_key
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.locator import PostLocator
from postpulse.sources.scratch import cached, stored
from postpulse.sources.stores import Stores
from postpulse.sources.table import Table
from postpulse.streaming.batches import start_foreach_batch


def _select_latest_versions(df: DataFrame, state_table: Table) -> DataFrame:
    """Return each post's latest version in the batch, unless a newer one was already processed.

    Only stored arrivals after the batch's earliest can supersede its rows, so as long as the topic
    delivers in order, Parquet statistics let the scan skip the entire history.
    """
    versions_df = df.filter(col("id").isNotNull()).select(
        "arrival", "verdict", *FACT_COLUMNS
    )
    if state_table.folders():
        min_arrival = df.agg(F.min("arrival")).first()[0]
        processed_df = state_table.read().filter(col("arrival") > min_arrival)
        versions_df = versions_df.unionByName(processed_df, allowMissingColumns=True)
    return latest_per_key(versions_df, ["id"]).filter(col("verdict").isNotNull())


def curate_topic(
    messages: DataFrame,
    stores: Stores,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one fact row and one search document per post, based on its latest message.

    A post whose latest version does not qualify is deleted from both, even if an earlier one did.
    Each batch reads and rewrites only the fact files containing posts that it updates.
    """
    spark = messages.sparkSession
    schema = "id BIGINT, arrival BIGINT, decided_on DATE"
    state_table = Table(
        spark, f"{checkpoint}/decided", schema, "decided_on", sorted_by=["arrival"]
    )
    locator = PostLocator(stores.facts)

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        if state_table.has(stamps):
            return
        with cached(batch_df), stored(
            _select_latest_versions(batch_df, state_table)
        ) as posts:
            stores.quarantine.set_aside(
                "curate_topic", select_invalid_rows(batch_df), stamps
            )
            documents_df = posts.withColumn("doc_id", col("id").cast("string"))
            deletes_df = documents_df.filter(col("verdict") != "curated")
            stores.index.update(
                select_curated_rows(documents_df, "doc_id"), deletes_df, stamps
            )
            stores.facts.upsert(
                select_curated_rows(posts), posts.select("id"), stamps, locator
            )
            state_table.write(
                posts.withColumn("decided_on", current_date()), stamps=stamps
            )

    return start_foreach_batch(
        classify_payloads(messages, settings), checkpoint, process_batch, every
    )
