"""Read datasets: directories with one Parquet file or subdirectory per table (NAME.parquet)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas

TABLE_SCHEMAS = {
    "raw_posts": schemas.SEARCH_RESULT,
    "topic_messages": schemas.MESSAGE,
    "lake_records": schemas.LAKE_RECORD,
    "post_facts": schemas.FACT,
    "search_docs": schemas.SEARCH_DOCUMENT,
    "post_labels": schemas.POST_LABEL,
    "watch_terms": schemas.WATCH_TERM,
}

BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a dataset table, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{dataset}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream the files in a directory or matching a glob, oldest first.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


@dataclass(frozen=True)
class StoredFiles:
    """A static set of files that can be read as a batch or as a stream."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    batch_bytes: int = BATCH_BYTES

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.file_format).schema(self.schema).load(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream the files in size-limited micro-batches, with no ordering guarantee."""
        options = {"maxBytesPerTrigger": self.batch_bytes}
        return stream_files(
            self.spark, self.path, self.schema, self.file_format, **options
        )


def table_files(spark: SparkSession, dataset: str, name: str) -> StoredFiles:
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return StoredFiles(spark, f"{dataset}/{{{name}.parquet}}", TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Stream a dataset table in size-limited micro-batches, with no ordering guarantee."""
    return table_files(spark, dataset, name).stream()
