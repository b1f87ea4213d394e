"""Data quality and reconciliation checks for the pipeline, from feed to search index."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import quality, reconciliation, schema_drift
from postpulse.sources.datasets import read_table


def clean_post_text(spark: SparkSession, dataset: str) -> DataFrame:
    """Clean each raw text with both the daily job's rules and the corrected rules."""
    return quality.compare_cleanings(read_table(spark, dataset, "raw_posts"))


def parse_post_times(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each time string into a timestamp, lake date and mart hour."""
    return quality.parse_post_times(read_table(spark, dataset, "raw_posts"))


def cleaning_keyword_loss(spark: SparkSession, dataset: str) -> DataFrame:
    """Report keyword mentions removed or introduced by text cleaning."""
    return quality.cleaning_keyword_loss(read_table(spark, dataset, "raw_posts"))


def repost_filter_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare text-based repost detection with the source's repost field."""
    return quality.repost_filter_audit(read_table(spark, dataset, "raw_posts"))


def redelivery_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report mentions lost or gained when a post's last fetch overwrites its first."""
    return quality.redelivery_audit(read_table(spark, dataset, "raw_posts"))


def curation_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Count retained records, and dropped records by reason, for each lake day."""
    return quality.curation_funnel(read_table(spark, dataset, "lake_records"))


def infer_lake_schema(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer the JSON fields and their types for each lake day."""
    return schema_drift.infer_lake_schema(read_table(spark, dataset, "lake_records"))


def late_arrival_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report lake partitions that received writes after their day closed."""
    return reconciliation.late_arrival_audit(read_table(spark, dataset, "lake_records"))


def reconcile_lake_with_facts(spark: SparkSession, dataset: str) -> DataFrame:
    """Report expected posts that are missing or duplicated in the fact table, per lake day."""
    return reconciliation.reconcile_lake_with_facts(
        read_table(spark, dataset, "lake_records"),
        read_table(spark, dataset, "post_facts"),
    )


def reconcile_index_with_facts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return posts that differ between the fact table and the search index."""
    return reconciliation.reconcile_index_with_facts(
        read_table(spark, dataset, "post_facts"),
        read_table(spark, dataset, "search_docs"),
    )


def store_volumes_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Return daily volumes for the lake, fact table and search index."""
    return reconciliation.store_volumes_by_day(
        read_table(spark, dataset, "lake_records"),
        read_table(spark, dataset, "post_facts"),
        read_table(spark, dataset, "search_docs"),
    )


def cleaning_step_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report what each of the nine cleaning steps removes from the raw text."""
    return quality.cleaning_step_audit(read_table(spark, dataset, "raw_posts"))
