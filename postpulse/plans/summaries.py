"""Incrementally maintained fact table aggregates that let marts avoid a full history scan.

Two tables are stored alongside the fact table. ``days`` holds the counts per day, stamped with the
fact commit they were computed from; a day is recomputed when its folders differ between that
commit and the latest one. ``totals`` holds their sum and is updated with the deltas from those
days. An update therefore reads the changed days and one row per account, regardless of history
length.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postpulse.analytics.marts import timed_mentions
from postpulse.settings import Settings
from postpulse.sources.commits import Commit
from postpulse.sources.files import Directory
from postpulse.sources.table import Table
from postpulse.sources.warehouse import FactTable

# Each row holds a keyword's hourly mention count or, when keyword is null, a user's post count.
_KEY_COLUMNS = ["date", "hour", "keyword", "user_name"]
_COUNTS_SCHEMA = (
    "date DATE, hour BIGINT, keyword STRING, user_name STRING, total BIGINT"
)


def _sum_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS, *extra_keys).agg(F.sum("total").alias("total"))


def _daily_and_total_tables(facts: Table, settings_hash: str) -> tuple[Table, Table]:
    path = f"{facts.path}/_summaries/{settings_hash}"
    daily = Table(
        facts.spark, f"{path}/days", f"{_COUNTS_SCHEMA}, local_date DATE", "local_date"
    )
    return daily, Table(facts.spark, f"{path}/totals", _COUNTS_SCHEMA)


def summary_tables(facts: Table) -> list[Table]:
    """Return a fact table's summary tables across all configurations."""
    root = Directory(facts.spark, facts.path)
    settings_hashes = (
        sorted(root.names_in("_summaries")) if root.exists("_summaries") else []
    )
    return [
        table
        for settings_hash in settings_hashes
        for table in _daily_and_total_tables(facts, settings_hash)
    ]


class FactSummary:
    """Fact table counts, stored separately per combination of keywords, patterns and time zone."""

    def __init__(self, facts: FactTable, settings: Settings):
        settings_key = repr((settings.keywords, settings.patterns, settings.mart_zone))
        self._facts, self._settings = facts, settings
        self._days, self._totals = _daily_and_total_tables(
            facts, sha256(settings_key.encode()).hexdigest()[:16]
        )

    def _count_changed_days(self) -> set[str | None]:
        latest = self._facts.last_commit()
        processed = self._facts.commit(self._days.last_commit().stamps.get("facts", 0))
        changed_days = {
            folder.day for folder in set(latest.folders) ^ set(processed.folders)
        }
        if changed_days:
            rows = self._facts.read(
                [folder for folder in latest.folders if folder.day in changed_days]
            )
            posts = rows.select("local_date", "user_name", lit(1).alias("total"))
            mentions = timed_mentions(rows, self._settings, carry=["local_date"])
            counts = _sum_counts(
                mentions.unionByName(posts, allowMissingColumns=True), "local_date"
            )
            self._days.write(
                counts, self._days.folders(changed_days), {"facts": latest.number}
            )
        return changed_days

    def _move_totals(self, previous: Commit) -> None:
        """Apply deltas since ``previous``, or recompute if an interrupted run left totals stale."""
        latest = self._days.last_commit()
        applied_version = self._totals.last_commit().stamps.get("days", 0)
        if applied_version == latest.number:
            return
        if applied_version == previous.number:
            removed = self._days.read(set(previous.folders) - set(latest.folders))
            added = self._days.read(set(latest.folders) - set(previous.folders))
            deltas = added.union(removed.withColumn("total", -col("total"))).drop(
                "local_date"
            )
            counts = deltas.union(self._totals.read())
        else:
            counts = self._days.read(latest.folders)
        self._totals.replace(
            _sum_counts(counts).filter(col("total") > 0), {"days": latest.number}
        )

    def update(self) -> set[str | None]:
        """Sync with the fact table and return the days that were added, changed or emptied."""
        previous = self._days.last_commit()
        changed_days = self._count_changed_days()
        self._move_totals(previous)
        return changed_days

    def mentions(self) -> DataFrame:
        """Return the mention count (``total``) per local ``date``, ``hour`` and ``keyword``."""
        return self._totals.read().filter(col("keyword").isNotNull()).drop("user_name")

    def posts_per_user(self) -> DataFrame:
        """Return the post count (``total_tweet``) per ``user_name``."""
        posts = self._totals.read().filter(col("keyword").isNull())
        return posts.select("user_name", col("total").alias("total_tweet"))
