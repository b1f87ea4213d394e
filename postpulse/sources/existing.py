"""Overwrite regular catalog tables that are created externally and queried by name.

All overwrites use ``INSERT OVERWRITE`` through the catalog's writer, preserving the table's name,
schema, format, options and location. Unlike this library's stores, these tables keep no history.
On plain files, an interrupted overwrite leaves its target empty until the job is rerun.
"""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.session import SESSION_OPTIONS, with_session_options
from postpulse.sources.catalog import quote_identifier
from postpulse.sources.scratch import stored

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class ExistingTable:
    """A catalog table. Input columns match by name, ignoring case; missing columns become null."""

    def __init__(self, spark: SparkSession, name: str):
        metadata = spark.catalog.getTable(name)
        if metadata.isTemporary or metadata.tableType == "VIEW":
            raise ValueError(f"{name} is a view, not a table")
        self.spark = spark
        self.name = quote_identifier(
            metadata.catalog, *metadata.namespace, metadata.name
        )

    def read(self) -> DataFrame:
        """Refresh the session's cached file listing and read the table."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partition_columns(self) -> list[str]:
        return [
            c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition
        ]

    def _own_mode(self) -> str | None:
        """Return the table-level partition overwrite mode, which overrides the session config."""
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        options = " ".join(
            row.data_type for row in description if "Properties" in row.col_name
        )
        match = re.search(r"partitionoverwritemode=(\w+)", options.lower())
        return match[1] if match else None

    def _fitted(self, rows: DataFrame, mode: str) -> DataFrame:
        """Align rows to the table schema, in a cloned session with the given overwrite ``mode``."""
        schema = self.spark.table(self.name).schema
        input_columns = {
            name.lower(): col(quote_identifier(name)) for name in rows.columns
        }
        if extra_columns := input_columns.keys() - {
            name.lower() for name in schema.names
        }:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(extra_columns))}"
            )
        columns = (
            input_columns.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        return with_session_options(
            rows, {**SESSION_OPTIONS, _OVERWRITE_MODE: mode}
        ).select(*columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table, materializing ``rows`` before the old data is deleted."""
        if self._own_mode() == "dynamic" and self.partition_columns():
            raise ValueError(
                f"the options of {self.name} allow no overwrite of all partitions"
            )
        with stored(self._fitted(rows, "static")) as staged_df:
            staged_df.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def day_column(self) -> str:
        """Return the table's single date partition column."""
        columns = self.partition_columns()
        dtypes = dict(self.spark.table(self.name).dtypes)
        if len(columns) != 1 or dtypes[columns[0]] != "date":
            raise ValueError(
                f"{self.name} must be partitioned by one date column, not {columns}"
            )
        return columns[0]

    def replace_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days``, truncating any that have no input rows.

        Rows for other days are ignored and other partitions are untouched. Partitions with input
        rows are overwritten in a single job, which swaps them in on commit.
        """
        day_col = quote_identifier(self.day_column())
        with stored(
            rows.filter(col(day_col).isin(*days)).hint("rebalance", col(day_col))
        ) as staged_df:
            days_with_data = {
                day for (day,) in staged_df.select(day_col).distinct().collect()
            }
            partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            existing_days = {
                partition.rpartition("=")[2] for (partition,) in partitions
            }
            static_days = {
                d for d in set(days) - days_with_data if d.isoformat() in existing_days
            }
            if self._own_mode() == "static":
                static_days |= days_with_data
            elif days_with_data:
                self._fitted(staged_df, "dynamic").write.insertInto(
                    self.name, overwrite=True
                )

            source_df = self._fitted(staged_df, "static")
            for day in sorted(static_days):
                source_df.sparkSession.sql(
                    f"INSERT OVERWRITE {self.name} PARTITION ({day_col} = DATE '{day}') "
                    f"SELECT * EXCEPT ({day_col}) FROM {{source}} WHERE {day_col} = DATE '{day}'",
                    source=source_df,
                )
        self.spark.catalog.refreshTable(self.name)


class ExistingMarts:
    """Marts stored as regular tables in a namespace, for callers that opt in to overwriting."""

    def __init__(self, spark: SparkSession, namespace: str):
        if not spark.catalog.databaseExists(namespace):
            raise ValueError(f"there is no namespace {namespace}")
        self.spark = spark
        self.namespace = namespace

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a mart, or create it if missing, and read it back from the catalog."""
        full_name = f"{self.namespace}.{quote_identifier(name)}"
        if self.spark.catalog.tableExists(full_name):
            ExistingTable(self.spark, full_name).replace(rows)
        else:
            rows.write.saveAsTable(full_name)
        return self.spark.table(full_name)
