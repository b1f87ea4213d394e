"""Replay a stored search history from unordered files in ordered batches.

Removing consecutive duplicates requires each feed to be in arrival order across batches, which
the files do not guarantee. A replay therefore has three stages, each saved in the checkpoint:

1. Compute the arrival boundaries that split the history into batches of equal size.
2. Stream the history, in any order, into a staging copy with two partitions per batch: matching
   and non-matching rows. Each text is matched once, and delivery reads only the files it needs.
3. Record each feed's progress after every delivered batch.

An interruption loses only the current batch, and no batch reads another's rows. A growing history
is replayed in segments: each run plans and stages the arrivals after the last segment, and the
feeds resume from their stored progress.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, when

from postpulse.operators.feeds import find_consecutive_duplicates
from postpulse.operators.latest import latest_per_key
from postpulse.operators.mentions import is_wanted
from postpulse.operators.ordering import search_sorted, values_at_ranks
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.datasets import StoredFiles
from postpulse.sources.files import Directory
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import stored
from postpulse.sources.table import Table
from postpulse.sources.topic import Topic
from postpulse.streaming.landing import land_results, with_landing_status
from postpulse.streaming.producer import LANDING_STATUS, with_json_payload

Deliver = Callable[[DataFrame, Stamps], None]

# Target rows per batch when the caller does not specify a batch count.
BATCH_ROWS = 200_000_000

_PROGRESS_SCHEMA = (
    "batch INT, feed BIGINT, fetched BIGINT, last_arrival BIGINT, published BIGINT, "
    "skipped BIGINT, last_id BIGINT"
)


@dataclass(frozen=True)
class _ReplaySegment:
    """A plan to replay ``rows`` rows with arrivals in ``(after, last]`` in ``batches`` batches.

    ``cuts`` holds the first arrival of every batch except the first. Batch numbers continue from
    the ``earlier`` batches of previous segments, and all share the commit stamp key ``name``.
    ``keywords`` and ``search`` are the settings at planning time, used to partition the rows.
    With ``by_status``, rows are also partitioned by landing status.
    """

    name: str
    rows: int
    batches: int
    cuts: list[int]
    earlier: int = 0
    after: int | None = None
    last: int | None = 2**63 - 1
    keywords: list[str] | None = None
    search: str | None = None
    by_status: bool = False

    def filled_batches(self) -> list[int]:
        """Return the non-empty batch numbers: all of them, unless batches outnumber rows."""
        if self.rows >= self.batches:
            return [self.earlier + 1 + index for index in range(self.batches)]
        return [
            self.earlier + 1 + self.batches * row // self.rows
            for row in range(self.rows)
        ]

    def reaches(self) -> Column:
        """Return a predicate for rows in this segment or an earlier one."""
        return isnull("arrival") | (col("arrival") <= self.last)

    def wants(self) -> Column:
        """Return the planned match predicate. All rows match if ``keywords`` is None."""
        if self.keywords is None:
            return lit(True)
        return is_wanted(Settings(keywords=tuple(self.keywords), search=self.search))


def _segment_folder(batch_offset: int) -> str:
    """Return the checkpoint subfolder of the segment that follows ``batch_offset`` batches."""
    return f"after-{batch_offset}/" if batch_offset else ""


def _filter_after_arrival(rows: DataFrame, after: int | None) -> DataFrame:
    return rows if after is None else rows.filter(col("arrival") > after)


def _load_segments(checkpoint: Directory) -> list[_ReplaySegment]:
    segments, batch_offset = [], 0
    while checkpoint.exists(plan_path := f"{_segment_folder(batch_offset)}plan.json"):
        segments.append(_ReplaySegment(**json.loads(checkpoint.read_text(plan_path))))
        batch_offset += segments[-1].batches
    return segments


def _store_next_segment(
    history: DataFrame,
    checkpoint: Directory,
    before: _ReplaySegment,
    batches: int | None,
    settings: Settings,
) -> None:
    """Plan and save the next segment. Row i of n goes to its batch ``1 + batches * i // n``."""
    new_df = _filter_after_arrival(history, before.last)
    batch_offset = before.earlier + before.batches
    row_count, last_arrival = new_df.agg(count("*"), F.max("arrival")).first()
    num_batches = batches or row_count // BATCH_ROWS + 1
    start_ranks = (
        -(-index * row_count // num_batches) for index in range(1, num_batches)
    )
    boundaries = values_at_ranks(
        new_df,
        "arrival",
        [rank for rank in start_ranks if rank < row_count],
        total=row_count,
    )
    partition_settings = list(settings.keywords), settings.search, before.by_status
    segment = _ReplaySegment(
        before.name,
        row_count,
        num_batches,
        boundaries,
        batch_offset,
        before.last,
        last_arrival,
        *partition_settings,
    )
    checkpoint.create_text(
        f"{_segment_folder(batch_offset)}plan.json", json.dumps(asdict(segment))
    )


def _plan_segments(
    history: DataFrame,
    checkpoint: Directory,
    batches: int | None,
    settings: Settings,
    growing: bool,
    by_status: bool,
) -> list[_ReplaySegment]:
    """Return the stored segments, plus a new one for any rows that arrived after them."""
    if not (segments := _load_segments(checkpoint)):
        initial_segment = _ReplaySegment(
            uuid4().hex, 0, 0, [], last=None, by_status=by_status
        )
        _store_next_segment(history, checkpoint, initial_segment, batches, settings)
        return _load_segments(checkpoint)

    latest = segments[-1]
    planned_rows = sum(segment.rows for segment in segments)
    total_rows, covered_rows = history.agg(
        count("*"), count_if(latest.reaches())
    ).first()
    unchanged = total_rows == planned_rows and batches in (None, latest.batches)
    if covered_rows != planned_rows or not (growing or unchanged):
        raise ValueError(
            f"{checkpoint.path} belongs to a replay of {planned_rows} rows in "
            f"{latest.earlier + latest.batches} batches up to arrival {latest.last}; "
            f"the history has {covered_rows} rows up to there and {total_rows - covered_rows} beyond"
        )
    if total_rows > planned_rows:
        _store_next_segment(history, checkpoint, latest, batches, settings)
    return _load_segments(checkpoint)


def _dealt(history: StoredFiles, leg: _ReplaySegment, checkpoint: str) -> DataFrame:
    """Stage and return the segment's rows, partitioned by ``batch`` (negated for non-matches)."""
    batch_index = search_sorted(
        col("arrival"), lit(leg.cuts).cast("array<long>"), len(leg.cuts)
    )
    segment_df = _filter_after_arrival(history.stream(), leg.after).filter(
        leg.reaches()
    )
    sign = when(leg.wants(), 1).otherwise(-1)
    batched_df = segment_df.withColumn("batch", sign * (leg.earlier + 1 + batch_index))
    partition_cols = ["batch"]
    if leg.by_status:
        status = when(col("batch") > 0, col(LANDING_STATUS)).otherwise("unwanted")
        batched_df = with_landing_status(batched_df).withColumn(LANDING_STATUS, status)
        partition_cols.append(LANDING_STATUS)
    # Rebalance so that each task does not write a small file to every batch partition.
    rebalanced_df = (
        batched_df.hint("rebalance", *partition_cols) if leg.cuts else batched_df
    )
    writer = rebalanced_df.writeStream.partitionBy(*partition_cols).trigger(
        availableNow=True
    )
    folder = f"{checkpoint}/{_segment_folder(leg.earlier)}"
    staging_path = f"{folder}batches"
    staging_checkpoint = f"{folder}dealing"
    writer.start(
        staging_path, "parquet", checkpointLocation=staging_checkpoint
    ).awaitTermination()
    return history.spark.read.schema(batched_df.schema).parquet(staging_path)


def _compute_progress(
    batch_df: DataFrame,
    is_match: Column,
    duplicates_df: DataFrame,
    last_ids_df: DataFrame,
) -> DataFrame:
    """Compute per-feed batch counts. ``last_ids_df`` has the feeds' last ids from prior batches."""
    fetched_df = batch_df.select(
        "feed", "arrival", "id", is_match.alias("wanted"), lit(1).alias("new")
    )
    combined_df = fetched_df.unionByName(
        last_ids_df, allowMissingColumns=True
    ).unionByName(
        duplicates_df.select("feed", lit(1).alias("repeat")), allowMissingColumns=True
    )
    is_last_id_candidate = col("wanted") | col("new").isNull()
    counts_df = combined_df.groupBy("feed").agg(
        count("new").alias("fetched"),
        F.max("arrival").alias("last_arrival"),
        (count_if("wanted") - count("repeat")).alias("published"),
        count("repeat").alias("skipped"),
        max_by("id", when(is_last_id_candidate, col("arrival"))).alias("last_id"),
    )
    return counts_df.filter(col("fetched") > 0)


def progress_table(spark: SparkSession, checkpoint: str) -> Table:
    """Return the progress table, with one row for each feed present in each delivered batch."""
    return Table(spark, f"{checkpoint}/delivered", _PROGRESS_SCHEMA)


def _replay_segment(
    history: StoredFiles,
    leg: _ReplaySegment,
    deliver: Deliver,
    checkpoint: str,
    settings: Settings,
) -> None:
    progress = progress_table(history.spark, checkpoint)
    last_commit = progress.last_commit()
    pending = [
        batch_id
        for batch_id in leg.filled_batches()
        if not last_commit.covers({leg.name: batch_id})
    ]
    if not pending:
        return

    staged_df = _dealt(history, leg, checkpoint)
    # Texts must be matched again if the replay resumes with different keywords or search settings.
    settings_unchanged = (leg.keywords, leg.search) == (
        list(settings.keywords),
        settings.search,
    )
    is_match = col("batch") > 0 if settings_unchanged else is_wanted(settings)
    for batch_id in pending:
        batch_df = staged_df.filter(F.abs("batch") == batch_id)
        stamps = {leg.name: batch_id}
        matched_df = batch_df.filter(is_match).drop("batch")
        last_ids_df = progress.read().selectExpr(
            "feed", "last_arrival AS arrival", "last_id AS id"
        )
        ids_df = matched_df.select(*last_ids_df.columns).union(
            latest_per_key(last_ids_df, ["feed"])
        )
        with stored(
            find_consecutive_duplicates(ids_df, total=leg.rows // leg.batches + 1)
        ) as duplicates_df:
            deliver(
                matched_df.join(duplicates_df, ["feed", "arrival"], "left_anti"), stamps
            )
            counts_df = _compute_progress(
                batch_df, is_match, duplicates_df, last_ids_df
            )
            progress.write(counts_df.withColumn("batch", lit(batch_id)), stamps=stamps)


def replay(
    history: StoredFiles,
    deliver: Deliver,
    checkpoint: str,
    batches: int | None = None,
    settings: Settings = DEFAULTS,
    growing: bool = False,
    by_status: bool = False,
) -> DataFrame:
    """Pass each batch's matching results to ``deliver`` in order, without consecutive duplicates.

    Returns the progress table's rows. Arrivals must be unique. A batch redelivered after an
    interruption has the same rows and stamps. A replay started with ``by_status`` adds each
    result's landing status as a partition column, so filters on it prune files.

    A history that has changed since the checkpoint was created is rejected, unless ``growing`` is
    set and only later arrivals were appended. These are replayed in ``batches`` additional batches,
    with the same output as if they had been present from the start. A new row within the planned
    arrival range is always rejected, since its feed may already have advanced past it.
    """
    if batches is not None and batches < 1:
        raise ValueError("a replay needs at least one batch")
    checkpoint_dir = Directory(history.spark, checkpoint)
    for segment in _plan_segments(
        history.read(), checkpoint_dir, batches, settings, growing, by_status
    ):
        _replay_segment(history, segment, deliver, checkpoint, settings)
    return progress_table(history.spark, checkpoint).read()


def replay_to_topic(
    history: StoredFiles,
    topic: Topic,
    checkpoint: str,
    batches: int | None = None,
    settings: Settings = DEFAULTS,
    growing: bool = False,
) -> DataFrame:
    """Replay to a topic, publishing full posts as JSON in arrival order within each feed."""

    def publish(results: DataFrame, stamps: Stamps) -> None:
        topic.publish(with_json_payload(results.orderBy("feed", "arrival")), stamps)

    return replay(history, publish, checkpoint, batches, settings, growing)


def replay_to_lake(
    history: StoredFiles,
    lake: Lake,
    quarantine: Quarantine,
    checkpoint: str,
    batches: int | None = None,
    settings: Settings = DEFAULTS,
    growing: bool = False,
) -> DataFrame:
    """Replay directly into the raw lake. Results missing an id or a timestamp are quarantined."""

    def write_to_lake(results: DataFrame, stamps: Stamps) -> None:
        land_results(lake, quarantine, settings, with_json_payload(results), stamps)

    return replay(
        history, write_to_lake, checkpoint, batches, settings, growing, by_status=True
    )
