"""The raw data lake: complete JSON posts, partitioned by local posting date."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, translate

from postpulse.operators.curation import get_latest_writes
from postpulse.operators.payloads import decode_json
from postpulse.schemas import LAKE_RECORD
from postpulse.session import clone_session
from postpulse.sources.commits import Folder, Stamps
from postpulse.sources.scratch import Scratch
from postpulse.sources.table import RETIRED, Table


class Lake(Table):
    """A JSON Lines table with many lines per file, each holding one version of a record.

    Records are keyed by ``local_date`` and ``id_str``. Landing is append-only; redeliveries are
    deduplicated on read or during compaction, keeping the latest write.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LAKE_RECORD}, writes BIGINT"
        super().__init__(
            spark, path, schema, day_column="local_date", file_format="json"
        )

    def land(self, records_df: DataFrame, stamps: Stamps | None = None) -> None:
        """Append records, creating date partitions as needed."""
        self.write(records_df.withColumn("writes", lit(1)), stamps=stamps)

    def write(
        self,
        rows: DataFrame,
        replacing: Sequence[Folder] = (),
        stamps: Stamps | None = None,
    ) -> None:
        super().write(rows, replacing, stamps)
        if replacing:
            self.hide_superseded()

    def hide_superseded(self) -> None:
        """Move superseded folders out of their date partitions.

        This keeps plain JSON readers from seeing a write twice. A job reading a moved folder fails
        and picks up the new folders when rerun. No files are deleted.
        """
        for folder in self._log.retired():
            if self._root.exists(name := self._folder_name(folder)):
                self._root.move(name, f"{RETIRED}/{name}")

    def records(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the latest version of each record, scanning only the partitions for ``days``."""
        return get_latest_writes(self.read(self.folders(days)))

    def posts(self, day: date, schema: str | None = None) -> DataFrame:
        """Return one day's parseable posts as nested rows, for ad hoc analysis.

        If ``schema`` is omitted it is inferred, which requires a copy of the day's data and a
        second pass. Field names are then case-sensitive, as in JSON.
        """
        parsed_df = decode_json(self.records([day.isoformat()]), schema or "")
        parsed_df = parsed_df.filter(col("post").isNotNull())
        if schema:
            return parsed_df.select("post.*")
        path = Scratch(self.spark).new_path()
        parsed_df.select(translate("payload", "\r\n", "  ")).write.text(path)
        return clone_session(self.spark, {"spark.sql.caseSensitive": "true"}).read.json(
            path
        )
