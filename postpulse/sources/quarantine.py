"""Dead-letter storage that lets jobs skip invalid input without failing or losing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, lit

from postpulse.sources.commits import Stamps
from postpulse.sources.table import Table


class Quarantine(Table):
    """Rejected rows with their raw payload, job and reason, partitioned by rejection date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "job STRING, reason STRING, feed BIGINT, arrival BIGINT, payload BINARY, "
            "lake_file STRING, rejected_on DATE"
        )
        super().__init__(spark, path, schema, day_column="rejected_on")

    def set_aside(self, job: str, df: DataFrame, stamps: Stamps | None = None) -> None:
        """Append rejected rows with ``reason``, ``feed``, ``arrival`` and ``payload`` columns.

        Rows from a plain JSON lake also have ``lake_file``, with the line number as ``arrival``.
        Stamps are namespaced by job, so multiple jobs can share a quarantine table.
        """
        if "lake_file" not in df.columns:
            df = df.withColumn("lake_file", lit(None))
        job_stamps = {f"{job}/{name}": value for name, value in (stamps or {}).items()}
        rejected_df = df.withColumns({"job": lit(job), "rejected_on": current_date()})
        self.write(rejected_df, stamps=job_stamps)
