"""Read an externally written lake: PREFIX-YYYY-MM-DD directories of posts in JSON Lines format."""

import re
from collections.abc import Collection, Iterable
from datetime import date
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    right,
    split,
)

from postpulse.operators.landing import RECORD_PREFIX
from postpulse.session import clone_session
from postpulse.sources.files import Directory

# Estimated cost of opening a file. Spark's default would limit a task to 32 single-post files.
OPEN_COST_BYTES = 256 * 1024


def _is_iso_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


class JsonLake:
    """A read-only lake. Files hold one or more posts and may be nested within a date directory.

    ``key`` identifies the lake by its path and prefix.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = RECORD_PREFIX):
        self.spark = spark
        self._root = Directory(spark, path)
        self._prefix = f"{prefix}-"
        self.key = sha256(f"{self._root.path}/{prefix}".encode()).hexdigest()[:16]

    def days(self) -> list[str]:
        """Return the sorted ISO dates for which a directory exists."""
        names = self._root.names_in("") if self._root.exists("") else []
        suffixes = (
            name.removeprefix(self._prefix)
            for name in names
            if name.startswith(self._prefix)
        )
        return sorted(filter(_is_iso_date, suffixes))

    def _open(self, paths: Iterable[str], file_format: str) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        options = {
            "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
        }
        reader = clone_session(self.spark, options).read.format(file_format)
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return reader.options(recursiveFileLookup=True, lineSep="\n").load(
            escaped_paths
        )

    def _day_of(self, file_path: Column) -> Column:
        depth = len(re.split("/+", self._root.path.rstrip("/")))
        return (
            right(split(file_path, "/+")[depth], lit(10))
            .cast("date")
            .alias("local_date")
        )

    def files(self, days: Collection[str]) -> DataFrame:
        """List ``file``, ``size``, ``modified`` and ``local_date`` without reading file content."""
        file_path = col("_metadata.file_path")
        day_paths = (f"{self._root.path}/{self._prefix}{day}" for day in days)
        return self._open(day_paths, "binaryFile").select(
            file_path.alias("file"),
            col("length").alias("size"),
            col("modificationTime").alias("modified"),
            self._day_of(file_path),
        )

    def lines(self, files: Collection[str]) -> DataFrame:
        """Read each line of ``files`` as ``payload``, with the metadata that ``placed`` requires.

        Files are loaded by explicit path, so the cost is independent of other files in their
        directories. Spark raises ``PATH_NOT_FOUND`` if any file is missing.
        """
        return self._open(map(unquote, files), "text").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("payload"),
        )

    def placed(self, lines_df: DataFrame) -> DataFrame:
        """Add the directory's ``local_date`` and a 1-based ``line`` number to materialized lines.

        Large files are split into blocks. Each block is numbered independently, then offset by the
        line count of the preceding blocks.
        """
        blocks_df = lines_df.groupBy("file", "block").agg(
            F.max("serial").alias("last"), count("*").alias("lines")
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file").orderBy("block")
        )
        offset = (cumulative_lines - col("last")).alias("shift")
        offsets_df = blocks_df.select(
            "file", "block", offset, self._day_of(col("file"))
        )
        joined_df = lines_df.join(offsets_df, ["file", "block"])
        return joined_df.withColumn("line", expr("serial + shift")).drop(
            "block", "serial", "shift"
        )
