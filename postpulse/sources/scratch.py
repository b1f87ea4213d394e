"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.files import TemporaryDirectory


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch:
    """Storage for a run's intermediate tables, in a new folder in the shared scratch directory.

    Cleaned up on exit when used as a context manager, otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryDirectory(spark, shared_folder(spark))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.close()

    def new_path(self) -> str:
        return f"{self._folder.path}/{next(self._numbers)}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows and read them back to truncate lineage and give Spark size statistics."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated reads until the application ends."""
    return Scratch(rows.sparkSession).store(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame, such as a micro-batch, for repeated reads. Lost blocks are recomputed.

    Prefer ``stored`` for shuffle output unless its partitioning must be preserved: Spark caches one
    block per shuffle partition, however few rows there are.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
