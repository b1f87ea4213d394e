"""The message topic between producer and consumers, backed by Kafka or by files."""

from collections.abc import Mapping
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    struct,
    unix_millis,
)

from postpulse.schemas import MESSAGE
from postpulse.sources.commits import Stamps
from postpulse.sources.datasets import stream_files
from postpulse.sources.files import Directory

OFFSETS_PER_MILLI = 1 << 20


class Topic(Protocol):
    def subscribe(self) -> DataFrame:
        """Return a stream of ``arrival``, ``feed``, ``received_at`` and binary ``payload``."""

    def publish(self, messages: DataFrame, stamps: Stamps) -> None:
        """Publish one batch of ``arrival``, ``feed`` and ``payload`` as unkeyed messages."""


class FolderTopic:
    """A topic backed by Parquet files, with one folder per published batch.

    Each batch is published by an atomic rename, so subscribers never see a partial batch. A batch
    that is replayed after a restart is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._root = Directory(spark, path)
        self._options = options or {}

    def subscribe(self) -> DataFrame:
        return stream_files(
            self.spark, f"{self._root.path}/batch-*", MESSAGE, **self._options
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        names = self._root.names_in("") if self._root.exists("") else []
        batch_paths = [
            f"{self._root.path}/{name}" for name in names if name.startswith("batch-")
        ]
        return self.spark.read.schema(MESSAGE).parquet(*batch_paths)

    def publish(self, messages: DataFrame, stamps: Stamps) -> None:
        name = "batch-" + "-".join(
            f"{writer}-{number:08d}" for writer, number in stamps.items()
        )
        if self._root.exists(name):
            return
        staging_name = f"pending-{uuid4().hex}"
        received_at = current_timestamp().alias("received_at")
        payload = col("payload").cast("binary")
        output_df = messages.select("arrival", "feed", received_at, payload)
        output_df.write.parquet(f"{self._root.path}/{staging_name}")
        self._root.rename_new(staging_name, name)


class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, which must be on the classpath.

    Offsets don't order messages across partitions, so each message carries its ``arrival`` and
    ``feed`` in headers. Messages from other producers are ordered by timestamp and then offset,
    and use their partition as the feed. A new subscriber starts at the latest offset unless
    overridden in ``options``. Delivery is at-least-once: a batch may be resent after a restart.
    The lake and the fact table tolerate this because a redelivery overwrites the earlier record.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to this library's message schema."""

        def get_header(name: str) -> Column:
            matches = F.filter("headers", lambda header: header["key"] == name)
            return get(matches, 0)["value"].cast("string").try_cast("long")

        offset_tiebreaker = col("offset") % OFFSETS_PER_MILLI
        fallback_arrival = (
            unix_millis("timestamp") * OFFSETS_PER_MILLI + offset_tiebreaker
        )
        return records.select(
            coalesce(get_header("arrival"), fallback_arrival).alias("arrival"),
            coalesce(get_header("feed"), col("partition").cast("long")).alias("feed"),
            col("timestamp").alias("received_at"),
            col("value").alias("payload"),
        )

    def subscribe(self) -> DataFrame:
        required_options = {"subscribe": self.name, "includeHeaders": "true"}
        options = {"startingOffsets": "latest", **self.options, **required_options}
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the ``value`` and ``headers`` columns the Kafka sink expects."""
        headers = (
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in ("arrival", "feed")
        )
        value = col("payload").cast("binary").alias("value")
        return messages.select(value, array(*headers).alias("headers"))

    def publish(self, messages: DataFrame, stamps: Stamps) -> None:
        records = self.as_records(messages.sortWithinPartitions("feed", "arrival"))
        records.write.format("kafka").options(**self.options, topic=self.name).save()
