"""Temporary stores for a single run, kept for the lifetime of the Spark application."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.concurrency import run_concurrently
from postpulse.sources.datasets import read_table
from postpulse.sources.scratch import Scratch
from postpulse.sources.stores import Stores


def new_path(spark: SparkSession) -> str:
    """Return an unused path in the shared scratch directory."""
    return Scratch(spark).new_path()


def create_namespace(spark: SparkSession) -> str:
    """Create an empty catalog namespace in the shared scratch directory and return its name."""
    params = {"name": f"postpulse_{uuid4().hex}", "home": new_path(spark)}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :home", params)
    return params["name"]


def create_stores(spark: SparkSession, in_catalog: bool = False) -> Stores:
    """Create empty stores, with a dedicated catalog namespace if ``in_catalog`` is set."""
    return Stores.under(
        spark, new_path(spark), f"postpulse_{uuid4().hex}" if in_catalog else None
    )


def create_populated_stores(
    spark: SparkSession,
    dataset: str,
    *tables: str,
    lake_day: date | None = None,
    in_catalog: bool = False,
) -> Stores:
    """Create new stores and load each named dataset table into its corresponding store.

    If ``lake_day`` is given, lake records are filtered to that date when the dataset is scanned.
    """

    def read_source(name: str) -> DataFrame:
        df = read_table(spark, dataset, name)
        filter_by_day = lake_day and name == "lake_records"
        return df.filter(col("local_date") == lake_day) if filter_by_day else df

    stores = create_stores(spark, in_catalog)
    writers = {
        "lake_records": stores.lake.land,
        "post_facts": stores.facts.write,
        "search_docs": stores.index.update,
    }
    run_concurrently(
        spark, *(partial(writers[name], read_source(name)) for name in tables)
    )
    return stores
