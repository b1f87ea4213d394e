"""Helpers for creating the CLI's SparkSession and cloning a caller-provided session."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# These don't affect results. They enable pruning on stored timestamps and display them in UTC.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def open_session(name: str = "postpulse") -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master, memory, catalog and connectors."""
    return SparkSession.builder.appName(name).config(map=SESSION_OPTIONS).getOrCreate()


def clone_session(spark: SparkSession, options: dict[str, str]) -> SparkSession:
    """Clone a session with ``options`` as config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    base_conf = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for key, value in (base_conf | options).items():
        new_session.conf.set(key, value)
    return new_session


def with_session_options(df: DataFrame, options: dict[str, str]) -> DataFrame:
    """Rebind a DataFrame to a cloned session so that it is evaluated with ``options``."""
    view_name = f"rebound_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        global_temp_db = df.sparkSession.conf.get("spark.sql.globalTempDatabase")
        return clone_session(df.sparkSession, options).table(
            f"{global_temp_db}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)
