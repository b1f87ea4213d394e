"""Search indexes keyed by ``doc_id``, backed by Elasticsearch or a directory of JSON files."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.operators.latest import FACT_PRECEDENCE, greatest_per_key
from postpulse.schemas import FACT_COLUMNS, SEARCH_DOCUMENT
from postpulse.sources.commits import Stamps
from postpulse.sources.table import Table

DOCUMENT_COLUMNS = ("doc_id", *FACT_COLUMNS)


class SearchIndex(Protocol):
    def documents(self) -> DataFrame:
        """Return the current documents, with ``doc_id`` and the five fact columns."""

    def update(
        self,
        documents: DataFrame,
        removed: DataFrame | None = None,
        stamps: Stamps | None = None,
    ) -> None:
        """Delete the ``doc_id`` values in ``removed``, then upsert ``documents``.

        The index is created if missing. Updates are idempotent.
        """


class FolderIndex(Table):
    """A JSON Lines changelog in which the latest change per ``doc_id`` is the current state.

    The cost of an update scales with its own size, not the size of the index.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SEARCH_DOCUMENT}, revision BIGINT, present BOOLEAN"
        super().__init__(spark, path, schema, file_format="json")

    @staticmethod
    def _present(changes_df: DataFrame) -> DataFrame:
        order_by = ["revision", "present", *FACT_PRECEDENCE]
        return greatest_per_key(changes_df, ["doc_id"], order_by).filter("present")

    def documents(self) -> DataFrame:
        return self._present(self.read()).select(*DOCUMENT_COLUMNS)

    def update(
        self,
        documents: DataFrame,
        removed: DataFrame | None = None,
        stamps: Stamps | None = None,
    ) -> None:
        changes_df = documents.select(*DOCUMENT_COLUMNS, lit(True).alias("present"))
        if removed is not None:
            tombstones_df = removed.select("doc_id", lit(False).alias("present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        revision = lit(self.last_commit().number + 1)
        self.write(changes_df.withColumn("revision", revision), stamps=stamps)

    def compact(self) -> None:
        """Compact the changelog, keeping only the current documents."""
        folders = self.folders()
        if len(folders) > 1:
            self.repack(self._present(self.read(folders)), folders)


class ElasticsearchIndex:
    """An index accessed via the elasticsearch-hadoop connector, which must be on Spark's classpath.

    ``options``, such as ``es.nodes``, are passed to the connector. Writes are keyed by ``doc_id``,
    so they are idempotent without stamps.
    """

    FORMAT = "org.elasticsearch.spark.sql"

    def __init__(self, spark: SparkSession, resource: str, options: Mapping[str, str]):
        self.spark = spark
        self.options = {
            "es.resource": resource,
            "es.index.auto.create": "true",
            **options,
        }

    def documents(self) -> DataFrame:
        reader = self.spark.read.format(self.FORMAT).options(**self.options)
        df = reader.option("es.read.metadata", "true").load()
        return df.select(col("_metadata")["_id"].alias("doc_id"), *FACT_COLUMNS)

    def _send(self, df: DataFrame, operation: str) -> None:
        write_options = {"es.mapping.id": "doc_id", "es.write.operation": operation}
        df.write.format(self.FORMAT).options(**self.options, **write_options).mode(
            "append"
        ).save()

    def update(
        self,
        documents: DataFrame,
        removed: DataFrame | None = None,
        stamps: Stamps | None = None,
    ) -> None:
        if removed is not None:
            self._send(removed.select("doc_id"), "delete")
        self._send(documents.select(*DOCUMENT_COLUMNS), "index")
