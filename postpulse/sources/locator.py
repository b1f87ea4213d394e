"""A secondary index for finding the folders that hold post ids without scanning the fact table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from postpulse.operators.joins import build_key_range_filter
from postpulse.sources.commits import Commit, CommitLog, Folder
from postpulse.sources.files import Directory
from postpulse.sources.table import WRITE_COLUMN, Table

# Ids that differ only in these low bits share a bucket, giving at most 65,536 buckets. Each spans
# about 19 hours of Snowflake-style ids, which store a millisecond timestamp from bit 22 up.
BUCKET_BITS = 48


def _bucket() -> Column:
    return shiftright("id", BUCKET_BITS).alias("bucket")


def _version_name(version: int) -> str:
    return f"ids-{version}" if version else "ids"


def _get_version(commit: Commit) -> int:
    return commit.stamps.get("edition", 0)


class PostLocator:
    """A Parquet index from ``id`` to folder, bucketed and sorted by id, stored with a fact table.

    The index is append-only. Lookups ignore inactive folders, so stale entries and duplicates from
    interrupted runs affect performance but not correctness. ``rebuild`` removes them.
    """

    def __init__(self, facts: Table):
        self._facts = facts
        self._root = Directory(facts.spark, f"{facts.path}/_locations")
        self._entered = CommitLog(self._root)

    def in_use(self) -> bool:
        """Return whether any job has initialized the index."""
        return self._entered.last().number > 0

    def _enter(self, folders: Collection[Folder], version_name: str) -> None:
        facts_df = self._facts.read_apart(folders).filter(col("id").isNotNull())
        index_df = facts_df.select(
            "id", WRITE_COLUMN, self._facts.day_column, _bucket()
        ).distinct()
        sorted_df = index_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "id"
        )
        sorted_df.write.parquet(
            f"{self._root.path}/{version_name}", "append", partitionBy="bucket"
        )

    def catch_up(self) -> tuple[str, list[Folder]]:
        """Index the folders written by any job since the last update.

        Returns the name of the up-to-date index version and the active folders it covers.
        """
        last_commit = self._entered.last()
        active_folders = self._facts.folders()
        version_name = _version_name(_get_version(last_commit))
        if new_folders := set(active_folders) - set(last_commit.folders):
            self._enter(new_folders, version_name)
            self._entered.follow(last_commit, active_folders, None)
        return version_name, active_folders

    def rebuild(self) -> None:
        """Replace an initialized index with a compacted version containing only active ids.

        Streams can keep running during a rebuild. The next micro-batch adds any missing entries.
        """
        if not self.in_use():
            return
        version = _get_version(self._entered.last()) + 1
        active_folders = self._facts.folders()
        # Skip versions left by interrupted rebuilds, which may contain ids that no longer exist.
        while self._root.exists(_version_name(version)):
            version += 1
        self._enter(active_folders, _version_name(version))
        while not self._entered.follow(
            self._entered.last(), active_folders, {"edition": version}
        ):
            continue

    def is_overgrown(self) -> bool:
        """Return whether at least half the entries are stale, based on Parquet footer row counts.

        At this threshold, a rebuild costs no more than writing the stale entries did.
        """
        if not self.in_use():
            return False
        name, active_folders = self.catch_up()
        index_df = self._facts.spark.read.schema("id BIGINT").parquet(
            f"{self._root.path}/{name}"
        )
        return index_df.count() >= 2 * max(self._facts.read(active_folders).count(), 1)

    def unused_paths(self) -> list[str]:
        """Return the paths of all index versions except the current one."""
        names = self._root.names_in("") if self._root.exists("") else []
        unused = set(names) - {
            self._entered.name,
            _version_name(_get_version(self._entered.last())),
        }
        return [f"{self._root.path}/{name}" for name in sorted(unused)]

    def _entries(self, version_name: str, ids_df: DataFrame) -> DataFrame | None:
        """Return a version's entries for materialized ``ids_df``, or None if no bucket matches."""
        if not self._root.exists(version_name):
            return None
        requested = {
            f"bucket={n}" for (n,) in ids_df.select(_bucket()).distinct().collect()
        }
        if not (buckets := requested.intersection(self._root.names_in(version_name))):
            return None
        schema = f"id BIGINT, {WRITE_COLUMN} STRING, {self._facts.day_column} DATE"
        paths = (f"{self._root.path}/{version_name}/{bucket}" for bucket in buckets)
        index_df = self._facts.spark.read.schema(schema).parquet(*paths)
        return index_df.filter(build_key_range_filter(ids_df, "id")).join(
            ids_df, "id", "left_semi"
        )

    def lists_any(self, ids_df: DataFrame) -> bool:
        """Return whether any id in materialized ``ids_df`` is indexed, including stale entries."""
        entries_df = self._entries(
            _version_name(_get_version(self._entered.last())), ids_df
        )
        return entries_df is not None and not entries_df.isEmpty()

    def folders_with(self, ids_df: DataFrame) -> list[Folder]:
        """Return the active folders containing any id in materialized ``ids_df``.

        Only the matching index buckets are scanned.
        """
        version_name, active_folders = self.catch_up()
        entries_df = self._entries(version_name, ids_df)
        return (
            []
            if entries_df is None
            else self._facts.folders_of(entries_df, active_folders)
        )
