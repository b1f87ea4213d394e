"""Reconcile the lake, fact table and search index, and find days that need a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from postpulse.functions.times import local_date
from postpulse.operators.curation import classify_records
from postpulse.operators.mentions import union_labelled
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import DEFAULTS, Settings


def late_arrival_audit(
    lake_writes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the records per lake day that landed or were overwritten after the day ended."""
    is_late = local_date(col("landed_at"), settings.lake_zone) > col("local_date")
    records = lake_writes.groupBy("local_date", "id_str").agg(
        bool_and(is_late).alias("only_late"),
        bool_or(is_late).alias("some_late"),
        F.max("landed_at").alias("landed_at"),
    )
    return records.groupBy("local_date").agg(
        count("*").alias("records"),
        count_if("only_late").alias("missed"),
        count_if(col("some_late") & ~col("only_late")).alias("overwritten_late"),
        F.max("landed_at").alias("last_landed_at"),
        bool_or("some_late").alias("needs_backfill"),
    )


def reconcile_lake_with_facts(
    lake_writes: DataFrame, facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report, per lake day, whether each curated record is in the fact table exactly once.

    Both sides are pre-aggregated by id to avoid skew on the join key.
    """
    is_curated = col("verdict") == "curated"
    lake_counts = (
        classify_records(lake_writes, settings)
        .groupBy("id", "local_date")
        .agg(count_if(is_curated).alias("due"), count_if(~is_curated).alias("not_due"))
    )
    fact_counts = facts.groupBy("id").agg(count("*").alias("copies"))
    copies = coalesce("copies", lit(0))
    metrics = {
        "missing": (copies == 0, "due"),
        "loaded_once": (copies == 1, "due"),
        "loaded_repeatedly": (copies > 1, "due"),
        "loaded_not_due": (copies > 0, "not_due"),
    }
    agg_exprs = (
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in metrics.items()
    )
    by_day = lake_counts.join(fact_counts, "id", "left").groupBy("local_date")
    return by_day.agg(F.sum("due").alias("due"), *agg_exprs)


def reconcile_index_with_facts(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return post ids whose fact rows and search documents differ, with the mismatch type."""
    sides = {
        "facts": facts.select(*FACT_COLUMNS),
        "index": documents.select(*FACT_COLUMNS),
    }
    row_counts = (
        union_labelled(sides, "side")
        .dropna(subset=["id"])
        .groupBy(*FACT_COLUMNS)
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    fact_count = F.sum("facts")
    index_count = F.sum("index")
    mismatch_type = (
        when(index_count == 0, "not_indexed")
        .when(fact_count == 0, "not_in_facts")
        .when(bool_or(least("facts", "index") == 0), "content_differs")
        .when(bool_or(col("facts") != col("index")), "copies_differ")
    )
    return (
        row_counts.groupBy("id")
        .agg(
            fact_count.alias("fact_rows"),
            index_count.alias("index_rows"),
            mismatch_type.alias("problem"),
        )
        .dropna(subset=["problem"])
    )


def store_volumes_by_day(
    lake_writes: DataFrame,
    facts: DataFrame,
    documents: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count rows, distinct posts and duplicates per store and day, including zero counts."""
    created_date = local_date(col("created_at"), settings.lake_zone)
    stores = {
        "lake": (lake_writes, col("local_date"), "id_str"),
        "facts": (facts, created_date, "id"),
        "index": (documents, created_date, "id"),
    }
    volumes = {
        name: df.groupBy(date_col.alias("date")).agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("posts"),
            count_if(col(key).isNull()).alias("without_id"),
        )
        for name, (df, date_col, key) in stores.items()
    }
    is_source_store = col("store") == col("origin")
    measures = ("row_count", "posts", "without_id")
    return (
        union_labelled(volumes, "origin")
        .withColumn("store", explode(lit(list(stores))))
        .groupBy("store", "date")
        .agg(
            *(
                F.sum(when(is_source_store, col(name)).otherwise(0)).alias(name)
                for name in measures
            )
        )
        .withColumn("surplus", col("row_count") - col("posts") - col("without_id"))
    )
