"""Publish live search results that mention a keyword, dropping consecutive duplicates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.feeds import find_consecutive_duplicates
from postpulse.operators.latest import latest_per_key
from postpulse.operators.mentions import is_wanted
from postpulse.operators.payloads import encode_json
from postpulse.schemas import FETCH_COLUMNS
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.scratch import stored
from postpulse.sources.table import Table
from postpulse.sources.topic import Topic
from postpulse.streaming.batches import start_foreach_batch

# Precomputed column indicating whether a result can be landed. It is not part of the post.
LANDING_STATUS = "landing_status"

_LAST_SENT_SCHEMA = "feed BIGINT, arrival BIGINT, id BIGINT"


def with_json_payload(results: DataFrame) -> DataFrame:
    """Add a JSON ``payload`` column containing all post columns, excluding fetch metadata."""
    excluded_columns = (*FETCH_COLUMNS, LANDING_STATUS)
    post_columns = [
        column for column in results.columns if column not in excluded_columns
    ]
    return results.withColumn("payload", encode_json(post_columns))


def deliver_deduplicated(
    matches_df: DataFrame,
    sink: Callable[[DataFrame, Stamps], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Drop consecutive duplicate ids per feed, then pass each JSON-encoded batch to ``sink``.

    A feed must arrive in order across batches; order within a batch doesn't matter. Its last id is
    kept in a small state table and compared with the next batch. Unlike a stateful operator keyed
    by feed, this lets a high-volume feed spread across many tasks. Duplicates are detected from
    the ids alone and removed with an anti join, so posts are not shuffled as long as the
    duplicates can be broadcast. Only the remaining posts are encoded, and batches are never cached.
    """
    last_sent = Table(
        matches_df.sparkSession, f"{checkpoint}/last_sent", _LAST_SENT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, stamps: Stamps) -> None:
        if last_sent.has(stamps):
            return
        with stored(
            batch_df.select("feed", "arrival", "id").unionByName(last_sent.read())
        ) as ids:
            with stored(find_consecutive_duplicates(ids)) as duplicates_df:
                sink(
                    with_json_payload(
                        batch_df.join(duplicates_df, ["feed", "arrival"], "left_anti")
                    ),
                    stamps,
                )
            last_sent.replace(latest_per_key(ids, ["feed"]), stamps)

    return start_foreach_batch(matches_df, checkpoint, process_batch, every)


def publish_search_feed(
    results: DataFrame,
    topic: Topic,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each matching search result as a JSON message, skipping consecutive duplicates."""
    matches_df = results.filter(is_wanted(settings))
    return deliver_deduplicated(matches_df, topic.publish, checkpoint, every)
