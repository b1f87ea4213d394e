"""Parquet or JSON tables with atomic, crash-safe writes.

Spark's overwrite mode deletes data before writing, and its append mode duplicates rows on retry.
Every write here goes to a new folder instead and becomes visible only once a commit file lists it::

    local_date=2023-02-07/write_id=1f0c/part-00000.parquet
    _commits/00000012.json

The latest commit lists the active folders. Writes never modify or delete files, so an interrupted
write leaves the table unchanged and concurrent readers are unaffected.
"""

import copy
import dataclasses
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import closing
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64
from pyspark.sql.types import DataType, StringType, StructField, StructType

from postpulse.functions.times import JSON_TIMESTAMP_OPTIONS
from postpulse.sources.commits import (
    Commit,
    CommitLog,
    ConflictError,
    Folder,
    Stamps,
    day_versions,
)
from postpulse.sources.files import Directory, TemporaryDirectory

WRITE_COLUMN = "write_id"
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

# Plain Spark readers skip folders whose names begin with an underscore.
STAGING = "_staging"
RETIRED = "_retired"

_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}
_WRITE_OPTIONS = {"parquet": {}, "json": JSON_TIMESTAMP_OPTIONS}


class Table:
    """A file-based table, optionally partitioned by a date column and sorted within partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        day_column: str | None = None,
        file_format: str = "parquet",
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_column = day_column
        self.file_format = file_format
        self._sorted_by = sorted_by
        self._root = Directory(spark, path)
        self.path = self._root.path
        layout = {
            "schema": self.schema.jsonValue(),
            "day_column": day_column,
            "file_format": file_format,
            "sorted_by": list(sorted_by),
        }
        self._log = CommitLog(self._root, layout=layout)

    def last_commit(self) -> Commit:
        """Return the latest commit, which describes the table's current state."""
        return self._log.last()

    def commit(self, number: int) -> Commit:
        """Return the table's state as of the given commit number."""
        return self._log.read(number)

    def has(self, stamps: Stamps) -> bool:
        """Return whether a write with these idempotency stamps has been committed."""
        return self.last_commit().covers(stamps)

    def folders(self, days: Collection[str | None] | None = None) -> list[Folder]:
        """Return the active folders, optionally filtered to the given ISO dates."""
        return [f for f in self.last_commit().folders if days is None or f.day in days]

    def _folder_name(self, folder: Folder) -> str:
        prefix = (
            f"{self.day_column}={folder.day or NULL_DAY}/" if self.day_column else ""
        )
        return f"{prefix}{WRITE_COLUMN}={folder.write_id}"

    def folder_path(self, folder: Folder) -> str:
        return f"{self.path}/{self._folder_name(folder)}"

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        casts = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) `{c.name}`"
            for c in self.schema
        )
        return rows.selectExpr(*casts)

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        schema = StructType([*self.schema, StructField(WRITE_COLUMN, StringType())])
        paths = [self.folder_path(folder) for folder in folders]
        if not paths:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.format(self.file_format).schema(schema)
        return reader.options(
            basePath=self.path, **_READ_OPTIONS[self.file_format]
        ).load(paths)

    def read(self, folders: Iterable[Folder] | None = None) -> DataFrame:
        """Read the given folders, or the current snapshot of the whole table."""
        return self._typed(self._scan(self.folders() if folders is None else folders))

    def read_apart(self, folders: Iterable[Folder]) -> DataFrame:
        """Read rows with their ``write_id``, which keeps folders separate when written back."""
        return self._scan(folders)

    def folders_of(self, rows: DataFrame, candidates: Sequence[Folder]) -> list[Folder]:
        """Return the candidate folders that the given ``read_apart`` rows were read from."""
        day = col(self.day_column) if self.day_column else lit(None)
        folder_keys_df = rows.select(WRITE_COLUMN, day.cast("string")).distinct()
        folder_keys = {tuple(row) for row in folder_keys_df.collect()}
        return [
            folder
            for folder in candidates
            if (folder.write_id, folder.day) in folder_keys
        ]

    def folders_holding(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        known_matches: Iterable[Folder] = (),
    ) -> list[Folder]:
        """Return the folders containing at least one row that passes ``filter_fn``.

        Folders in ``known_matches`` are included without being scanned.
        """
        folders = self.folders()
        matches = set(known_matches)
        if to_scan := [folder for folder in folders if folder not in matches]:
            matches.update(self.folders_of(filter_fn(self._scan(to_scan)), to_scan))
        return [folder for folder in folders if folder in matches]

    def write(
        self,
        rows: DataFrame,
        replacing: Sequence[Folder] = (),
        stamps: Stamps | None = None,
    ) -> None:
        """Atomically append rows and logically delete the folders in ``replacing``."""
        if not self.has(stamps):
            self._commit(self._write_folders(rows), replacing, stamps)

    def _commit(
        self, new: list[Folder], removed: Sequence[Folder], stamps: Stamps | None
    ) -> None:
        self._log.swap(new, removed, stamps)
        for folder in new:
            self._root.note_made(self._folder_name(folder))

    def replace(self, rows: DataFrame, stamps: Stamps | None = None) -> None:
        """Overwrite the whole table with the given rows."""
        self.write(rows, self.folders(), stamps)

    def retire(self, folders: Sequence[Folder]) -> None:
        """Remove folders from the table without deleting their files."""
        self._log.swap([], folders, None)

    def _write_folders(self, rows: DataFrame) -> list[Folder]:
        """Write uncommitted folders, staging partitioned data before moving it into place."""
        write_id = f"w{uuid4().hex}"
        if not self.day_column:
            folder = Folder(write_id, None)
            self._writer(self._typed(rows)).save(self.folder_path(folder))
            return [folder]

        day = self.day_column
        source = (
            col(WRITE_COLUMN)
            if WRITE_COLUMN in rows.columns
            else lit(None).cast("string")
        )
        casts = (col(f"`{field.name}`").cast(field.dataType) for field in self.schema)
        partition_value = coalesce(col(day).cast("date").cast("string"), lit(NULL_DAY))
        key = concat_ws("_", F.hex(xxhash64(source)), partition_value)
        # Rebalance to coalesce small date partitions into few files and split large ones by task.
        keyed_df = (
            rows.select(*casts, key.alias("_place"))
            .drop(day)
            .hint("rebalance", "_place")
        )
        sorted_df = keyed_df.sortWithinPartitions("_place", *self._sorted_by)
        folders = []
        with closing(
            TemporaryDirectory(self.spark, f"{self.path}/{STAGING}")
        ) as temp_dir:
            staging_path = f"{temp_dir.path.removeprefix(self.path).lstrip('/')}/rows"
            self._writer(sorted_df).save(
                f"{self.path}/{staging_path}", partitionBy="_place"
            )
            for name in sorted(
                name for name in self._root.names_in(staging_path) if "=" in name
            ):
                suffix, date = name.partition("=")[2].split("_", 1)
                folders.append(
                    Folder(write_id + suffix, None if date == NULL_DAY else date)
                )
                self._root.move(
                    f"{staging_path}/{name}", self._folder_name(folders[-1])
                )
        return folders

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )

    def draft(self, base: Commit) -> Self:
        """Return a draft to replace the table as of ``base``, invisible to the table's readers.

        The draft starts empty and can be populated over several runs before it is promoted.
        """
        draft = copy.copy(self)
        draft._root = Directory(self.spark, self.path)
        draft._log = dataclasses.replace(self._log, name=f"_drafts/{base.number}")
        return draft

    def adopt_draft(self, base: Commit) -> None:
        """Promote the draft to replace the table, provided ``base`` is still the latest commit."""
        draft_commit = self.draft(base).last_commit()
        folders = [folder._replace(since=None) for folder in draft_commit.folders]
        if not self._log.follow(base, folders, draft_commit.stamps):
            raise ConflictError(
                f"{self.path} was written to while its replacement was built"
            )

    def repack(
        self, rows: DataFrame, folders: Sequence[Folder], stamps: Stamps | None = None
    ) -> None:
        """Replace folders with logically equivalent rows, preserving partition versions."""
        versions = day_versions(folders)
        new_folders = [
            f._replace(since=versions[f.day]) for f in self._write_folders(rows)
        ]
        self._commit(new_folders, folders, stamps)

    def compact(self) -> None:
        """Compact each date partition that spans multiple folders into a single folder."""
        folders = self.folders()
        folder_counts = Counter(folder.day for folder in folders)
        if fragmented := [
            folder for folder in folders if folder_counts[folder.day] > 1
        ]:
            self.repack(self.read(fragmented), fragmented)

    def _folders_under(self, parent: str) -> list[str]:
        if not self._root.exists(parent):
            return []
        names = [parent + name for name in self._root.names_in(parent) if "=" in name]
        if self.day_column:
            return [
                f"{day}/{write}" for day in names for write in self._root.names_in(day)
            ]
        return names

    def _unused_names(self) -> list[str]:
        names = self._folders_under("") + self._folders_under(f"{RETIRED}/")
        if self._root.exists(STAGING):
            names += [f"{STAGING}/{write}" for write in self._root.names_in(STAGING)]
        return sorted(set(names) - set(map(self._folder_name, self.folders())))

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded or uncommitted folders, for a retention policy to expire.

        This includes folders of writes and rebuilds that are still in progress.
        """
        return [f"{self.path}/{name}" for name in self._unused_names()]

    def remove_own_leftovers(self) -> None:
        """Delete the superseded folders that were written by this instance."""
        for name in self._unused_names():
            self._root.remove_if_made(name)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using the schema and layout recorded in its latest commit."""
    layout = CommitLog(Directory(spark, path)).last().layout
    if not layout:
        raise FileNotFoundError(f"no table has been written to {path}")
    layout_args = layout["day_column"], layout["file_format"], layout["sorted_by"]
    return Table(spark, path, StructType.fromJson(layout["schema"]), *layout_args)
