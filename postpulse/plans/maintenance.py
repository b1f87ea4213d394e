"""Store maintenance: compaction, deduplication and index reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from postpulse.operators.curation import get_latest_writes
from postpulse.operators.latest import FACT_PRECEDENCE, greatest_per_key
from postpulse.operators.payloads import encode_json
from postpulse.schemas import FACT_COLUMNS
from postpulse.sources.commits import day_versions
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import store
from postpulse.sources.search_index import SearchIndex
from postpulse.sources.warehouse import FactTable


def compact_lake(lake: Lake) -> list[str]:
    """Compact each changed day into one folder of large files, keeping each record's latest write.

    Safe to run during ingestion, as only the folders that were read are retired. Returns the
    compacted days.
    """
    commit = lake.last_commit()
    changed_days = {
        day: version
        for day, version in day_versions(commit.folders).items()
        if not commit.covers({f"compacted/{day}": version})
    }
    if changed_days:
        folders = [folder for folder in commit.folders if folder.day in changed_days]
        stamps = {f"compacted/{day}": version for day, version in changed_days.items()}
        lake.repack(get_latest_writes(lake.read(folders)), folders, stamps)
    lake.hide_superseded()
    return sorted(changed_days)


def dedupe_facts(facts: FactTable) -> None:
    """Deduplicate the fact table to one row per post, tracking duplicate counts in ``copies``.

    Rows with a null id are merged only if they are exact duplicates.
    """
    folders = facts.folders()
    fallback_key = when(col("id").isNull(), struct(*FACT_PRECEDENCE))
    keyed = facts.read(folders).drop("local_date").withColumn("content", fallback_key)
    facts.write(
        greatest_per_key(keyed, ["id", "content"], FACT_PRECEDENCE, ["copies"]), folders
    )


def plan_index_upsert(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the target index document and the required ``action`` for each post id.

    Fact rows take precedence over indexed documents. ``in_place`` is true if the index already
    contains only this document for the post, keyed by the post id.
    """
    is_fact = col("is_fact")
    content = struct(*FACT_PRECEDENCE)
    combined = facts.select(*FACT_COLUMNS, lit(True).alias("is_fact")).unionByName(
        documents.withColumn("is_fact", lit(False)), allowMissingColumns=True
    )
    posts = (
        combined.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(when(is_fact, content)).alias("fact"),
            F.max(when(~is_fact, content)).alias("indexed"),
            count_if(~is_fact).alias("documents"),
            count_if(col("doc_id") == col("id").cast("string")).alias("keyed"),
        )
    )
    fact = col("fact")
    indexed = col("indexed")
    has_single_doc = col("documents") == 1
    action = (
        when(indexed.isNull(), "inserted")
        .when(fact.isNull(), "kept")
        .when(has_single_doc & (fact == indexed), "unchanged")
        .otherwise("updated")
    )
    is_up_to_date = (
        has_single_doc & (col("keyed") == 1) & action.isin("kept", "unchanged")
    )
    target_doc = coalesce(fact, indexed)
    fields = (target_doc[column].alias(column) for column in FACT_COLUMNS[1:])
    return posts.select(
        "id", *fields, action.alias("action"), is_up_to_date.alias("in_place")
    )


def _quarantine_null_ids(df: DataFrame, quarantine: Quarantine) -> None:
    """Quarantine distinct rows with a null id, skipping those quarantined by earlier runs."""
    null_id_rows = df.filter(col("id").isNull()).distinct()
    rejected = null_id_rows.select(
        lit("no_id").alias("reason"),
        lit(None).alias("feed"),
        lit(None).alias("arrival"),
        encode_json(FACT_COLUMNS).cast("binary").alias("payload"),
    )
    already_quarantined = quarantine.read().filter(col("job") == "index")
    quarantine.set_aside(
        "index", rejected.join(already_quarantined, "payload", "left_anti")
    )


def upsert_search_index(
    facts: DataFrame, index: SearchIndex, quarantine: Quarantine
) -> DataFrame:
    """Upsert the fact rows into the index, leaving one document per post, keyed by post id.

    Up-to-date documents are not resent. Rows with a null id are quarantined.
    Returns each post's ``id`` with the ``action`` taken.
    """
    documents = store(index.documents())
    plan = store(plan_index_upsert(facts, documents))
    combined = facts.select(*FACT_COLUMNS).unionByName(documents.select(*FACT_COLUMNS))
    _quarantine_null_ids(combined, quarantine)

    post_key = col("id").cast("string")
    upserts = plan.filter(~col("in_place")).withColumn("doc_id", post_key)
    index.update(upserts, removed=documents.filter(~col("doc_id").eqNullSafe(post_key)))
    return plan.select("id", "action")
