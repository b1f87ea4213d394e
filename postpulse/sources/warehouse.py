"""The fact table and the marts built from it."""

from collections.abc import Collection, Sequence
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from postpulse.functions.times import local_date
from postpulse.operators.joins import lookup_join, build_key_range_filter
from postpulse.operators.ordering import with_slice
from postpulse.schemas import FACT, FACT_COLUMNS
from postpulse.sources.catalog import (
    register_partitioned_table,
    register_unpartitioned_table,
)
from postpulse.sources.commits import Commit, Folder, Stamps
from postpulse.sources.locator import PostLocator
from postpulse.sources.table import WRITE_COLUMN, Table

FACT_TABLE_NAME = "post_facts"

# Target number of rows per file in an upsert. Each file gets its own folder.
FILE_ROWS = 250_000

_ORIGIN = "lake_date DATE, id_str STRING, copies BIGINT, lake_file STRING"


def from_lake_days(days: Collection[str]) -> Column:
    """Return a predicate for fact rows loaded from these days of the library-managed lake."""
    return isnotnull("lake_date") & col("lake_date").isin(*days) & isnull("lake_file")


class FactTable(Table):
    """Curated posts in Parquet, partitioned by local date of ``created_at`` and sorted by ``id``.

    In addition to the five fact columns, each row records its lineage: ``lake_date`` and ``id_str``
    identify its lake record, if any, ``lake_file`` is its source file in a plain JSON lake, and
    ``copies`` counts the rows that were merged into it. If ``namespace`` is set, the table is also
    registered in the Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str, zone: str, namespace: str | None = None
    ):
        schema = f"{FACT}, {_ORIGIN}, local_date DATE"
        super().__init__(spark, path, schema, day_column="local_date", sorted_by=["id"])
        self.zone = zone
        self.namespace = namespace

    def posts(self) -> DataFrame:
        """Read the five fact columns across all partitions."""
        return self.read().select(*FACT_COLUMNS)

    def register(self) -> None:
        """Create the namespace and catalog table if missing, and sync them with this table."""
        if self.namespace:
            register_partitioned_table(self, self.namespace, FACT_TABLE_NAME)

    def draft(self, base: Commit) -> Self:
        draft = super().draft(base)
        draft.namespace = None
        return draft

    def adopt_draft(self, base: Commit) -> None:
        super().adopt_draft(base)
        self.register()

    def compact(self) -> None:
        super().compact()
        self.register()
        if (locator := PostLocator(self)).is_overgrown():
            locator.rebuild()

    def unused_paths(self) -> list[str]:
        return super().unused_paths() + PostLocator(self).unused_paths()

    def _complete(self, rows: DataFrame) -> DataFrame:
        defaults = {
            "lake_date": lit(None).cast("date"),
            "id_str": lit(None).cast("string"),
            "copies": lit(1).cast("long"),
            "lake_file": lit(None).cast("string"),
        }
        missing = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        day = local_date(col("created_at"), self.zone)
        extra = [WRITE_COLUMN] * (WRITE_COLUMN in rows.columns)
        return rows.withColumns({**missing, "local_date": day}).select(
            *self.schema.names, *extra
        )

    def write(
        self,
        rows: DataFrame,
        replacing: Sequence[Folder] = (),
        stamps: Stamps | None = None,
    ) -> None:
        """Append rows that have at least the five fact columns. Key uniqueness is not enforced."""
        super().write(self._complete(rows), replacing, stamps)
        self.register()

    def loaded_from(self, lake_days: Collection[str]) -> list[Folder]:
        """Return folders with rows from these lake days, skipping the scan if none was loaded.

        Loads and ``expect_rows_from`` record a stamp ending in the day, or in ``*`` for any day.
        """
        loaded_days = {stamp.rpartition("/")[2] for stamp in self.last_commit().stamps}
        if loaded_days.isdisjoint([*lake_days, "*"]):
            return []
        return self.folders_holding(lambda df: df.filter(from_lake_days(lake_days)))

    def expect_rows_from(self, lake_day: str) -> None:
        """Record that a job other than ``load`` will write rows from a lake day (``*`` for any)."""
        self._log.swap([], [], {f"repair/{lake_day}": 0})

    def rewrite(
        self,
        folders: Sequence[Folder],
        is_stale: Column,
        rows: DataFrame,
        stamps: Stamps,
    ) -> None:
        """Atomically delete rows matching ``is_stale`` from these folders and insert ``rows``."""
        retained_df = self.read(folders).filter(~is_stale)
        self.write(retained_df.unionByName(self._complete(rows)), folders, stamps)

    def load(self, rows: DataFrame, lake_days: Collection[str], stamps: Stamps) -> None:
        """Load rows curated from ``lake_days``, replacing any previously loaded from those days."""
        self.rewrite(
            self.loaded_from(lake_days), from_lake_days(lake_days), rows, stamps
        )

    def upsert(
        self,
        rows: DataFrame,
        ids: DataFrame,
        stamps: Stamps | None = None,
        locator: PostLocator | None = None,
    ) -> None:
        """Delete rows matching ``ids`` (must be materialized and distinct) and insert ``rows``.

        Only folders containing one of the ids are rewritten. Each of their files, and each range of
        new ids, is written to its own folder, so the next update to a post rewrites only one file.

        Jobs that upsert repeatedly should pass a ``locator``; from then on, upserts open only the
        fact files they affect. Until then the id column is scanned, skipping row groups outside
        the id ranges.
        """
        if not locator and (existing_locator := PostLocator(self)).in_use():
            locator = existing_locator

        def filter_by_ids(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.filter(build_key_range_filter(ids, "id")), ids, "id", "left_semi"
            )

        folders = (
            locator.folders_with(ids)
            if locator
            else self.folders_holding(filter_by_ids)
        )
        sliced_df = with_slice(rows, ["id"], FILE_ROWS)
        new_df = self._complete(
            sliced_df.withColumn(WRITE_COLUMN, col("slice").cast("string"))
        )
        if folders:
            old_df = self.read_apart(folders).withColumn(
                WRITE_COLUMN, col("_metadata.file_path")
            )
            new_df = new_df.unionByName(lookup_join(old_df, ids, "id", "left_anti"))
        self.write(new_df, folders, stamps)
        if locator:
            locator.catch_up()


class MartStore(Protocol):
    spark: SparkSession

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a mart with the given rows and return the stored result."""


class Marts:
    """Small result tables under one path, registered in the catalog if ``namespace`` is set."""

    def __init__(self, spark: SparkSession, path: str, namespace: str | None = None):
        self.spark = spark
        self.path = path
        self.namespace = namespace
        self.written: dict[str, Table] = {}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically create or replace a mart and return the stored result."""
        if name not in self.written or self.written[name].schema != rows.schema:
            self.written[name] = Table(self.spark, f"{self.path}/{name}", rows.schema)
        table = self.written[name]
        table.replace(rows)
        if self.namespace:
            register_unpartitioned_table(table, self.namespace, name)
        return table.read()
