"""Jobs that load posts from the raw lake into the fact table and the search index."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postpulse.functions.times import local_date, previous_local_day
from postpulse.operators.curation import (
    select_curated_rows,
    select_invalid_rows,
    classify_payloads,
    classify_records,
)
from postpulse.operators.latest import latest_per_key
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Folder, Stamps, day_versions
from postpulse.sources.scratch import Scratch, stored
from postpulse.sources.stores import Stores
from postpulse.sources.warehouse import from_lake_days

log = logging.getLogger(__name__)

DAYS_PER_STEP = 31


@dataclass(frozen=True)
class LoadReport:
    """The requested days, grouped by load outcome."""

    loaded: list[str]
    up_to_date: list[str]
    missing: list[str]


def build_day_stamps(folders: Iterable[Folder]) -> Stamps:
    """Return stamps recording which version of each daily lake partition a load has read."""
    return {f"lake/{day}": version for day, version in day_versions(folders).items()}


def _filter_folders_by_day(
    folders: Sequence[Folder], days: Collection[str]
) -> list[Folder]:
    return [folder for folder in folders if folder.day in days]


def _to_fact_rows(classified: DataFrame) -> DataFrame:
    return select_curated_rows(
        classified, col("local_date").alias("lake_date"), "id_str"
    )


def _index_records(
    classified: DataFrame, stores: Stores, rerun_days: Sequence[str], stamps: Stamps
) -> None:
    """Index the curated records and remove stale documents from ``rerun_days``.

    ``rerun_days`` were fully or partially loaded before. A post that is no longer in one of those
    days is removed from the index, unless it has a fact row from another day.
    """
    documents = select_curated_rows(classified, col("id_str").alias("doc_id"))
    if not rerun_days:
        stores.index.update(documents, stamps=stamps)
        return
    loaded = stores.facts.read(stores.facts.loaded_from(rerun_days))
    previous_facts = loaded.filter(from_lake_days(rerun_days))
    overwritten = classified.filter(
        col("local_date").isin(*rerun_days) & (col("writes") > 1)
    )
    doc_ids = (
        previous_facts.select("id_str")
        .union(overwritten.select("id_str"))
        .toDF("doc_id")
    )
    with stored(doc_ids.join(documents, "doc_id", "left_anti").distinct()) as stale_ids:
        if not stale_ids.isEmpty():
            days = classified.select(col("local_date").alias("lake_date")).distinct()
            other_facts = stores.facts.read().join(days, "lake_date", "left_anti")
            doc_id = coalesce("id_str", col("id").cast("string")).alias("doc_id")
            fallback_docs = other_facts.select(*FACT_COLUMNS, doc_id)
            documents = documents.unionByName(
                fallback_docs.join(stale_ids, "doc_id", "left_semi")
            )
        stores.index.update(documents, stale_ids, stamps)


def find_missing_days(
    requested: Collection[str] | None, available: Collection[str]
) -> list[str]:
    """Log and return the requested days that are missing from the lake."""
    missing = sorted(set(requested or ()) - set(available))
    if missing:
        log.warning("the lake has no folder for %s", ", ".join(missing))
    return missing


def load_days(
    stores: Stores, days: Collection[str] | None = None, settings: Settings = DEFAULTS
) -> LoadReport:
    """Load curated lake rows for ``days`` (default: all) into the search index and fact table.

    Days unchanged since their last load are skipped. A day with late-arriving records replaces the
    rows from its previous load. The fact table is written last and its commit marks the day as
    complete, so the next run finishes an interrupted one without creating duplicates.
    """
    folders = stores.lake.folders(days)
    versions = day_versions(folders)
    commit = stores.facts.last_commit()
    pending = sorted(
        day for day, v in versions.items() if not commit.covers({f"lake/{day}": v})
    )
    if pending:
        pending_folders = _filter_folders_by_day(folders, pending)
        stamps = build_day_stamps(pending_folders)
        stamp_keys = {*commit.stamps, *stores.quarantine.last_commit().stamps}
        rerun_days = [
            day for day in pending if any(key.endswith(f"/{day}") for key in stamp_keys)
        ]
        with stored(
            classify_records(stores.lake.read(pending_folders), settings)
        ) as classified:
            stores.quarantine.set_aside(
                "curate", select_invalid_rows(classified), stamps
            )
            _index_records(classified, stores, rerun_days, stamps)
            stores.facts.load(_to_fact_rows(classified), pending, stamps)
    elif versions:
        stores.facts.register()
    return LoadReport(
        pending, sorted(set(versions) - set(pending)), find_missing_days(days, versions)
    )


def curate_previous_day(
    stores: Stores, as_of: datetime, settings: Settings = DEFAULTS
) -> LoadReport:
    """Run the daily load for the lake partition of the local day before ``as_of``."""
    yesterday = previous_local_day(as_of, settings.lake_zone)
    return load_days(stores, [yesterday.isoformat()], settings)


def backfill(
    stores: Stores, settings: Settings = DEFAULTS, days_per_step: int = DAYS_PER_STEP
) -> None:
    """Rebuild the fact table from the entire lake.

    Days are loaded in batches into a staging table, which replaces the old table once complete.
    After an interruption, the next run resumes the staging table and loads the unfinished days,
    plus any that have received new records since.
    """
    base_commit = stores.facts.last_commit()
    staging_table = stores.facts.draft(base_commit)
    staging_commit = staging_table.last_commit()
    folders = stores.lake.folders()
    pending = sorted(
        day
        for day, v in day_versions(folders).items()
        if not staging_commit.covers({f"lake/{day}": v})
    )

    for start in range(0, len(pending), days_per_step):
        days = pending[start : start + days_per_step]
        batch_folders = _filter_folders_by_day(folders, days)
        stamps = build_day_stamps(batch_folders)
        with stored(
            classify_records(stores.lake.read(batch_folders), settings)
        ) as classified:
            stores.quarantine.set_aside(
                "backfill", select_invalid_rows(classified), stamps
            )
            staging_table.load(_to_fact_rows(classified), days, stamps)
    stores.facts.adopt_draft(base_commit)


def reload_day(stores: Stores, day: date, settings: Settings = DEFAULTS) -> None:
    """Overwrite all fact rows created on ``day`` from its lake partition, even if that is empty.

    Files for other days are not read or written.
    """
    days = [day.isoformat()]
    folders = stores.lake.folders(days)
    created_on_day = local_date(col("created_at"), stores.facts.zone) == lit(day)
    with stored(classify_records(stores.lake.read(folders), settings)) as classified:
        stores.quarantine.set_aside(
            "reload", select_invalid_rows(classified), build_day_stamps(folders)
        )
        stores.facts.expect_rows_from(day.isoformat())
        stores.facts.write(
            _to_fact_rows(classified).filter(created_on_day), stores.facts.folders(days)
        )


def merge_late_posts(stores: Stores, settings: Settings = DEFAULTS) -> None:
    """Upsert the lake's posts into the fact table by post id, across all days.

    Only the latest parseable write of each post is considered. If it passes curation, it replaces
    every row with that id; otherwise the existing rows are unchanged.
    """
    commit = stores.lake.last_commit()
    with Scratch(stores.lake.spark) as scratch:
        classified = scratch.store(
            classify_payloads(stores.lake.read(commit.folders), settings)
        )
        stores.quarantine.set_aside(
            "merge", select_invalid_rows(classified), {"lake": commit.number}
        )
        latest = latest_per_key(classified.filter(col("id").isNotNull()), ["id"])
        posts = scratch.store(_to_fact_rows(latest))
        stores.facts.expect_rows_from("*")
        stores.facts.upsert(posts, posts.select("id"))
