"""Incremental, file-level loading of plain JSON lakes into the fact table and search index.

Modification times cannot serve as a watermark, because a moved or restored file keeps its old
timestamp. Instead, each lake has a manifest stored alongside the fact table, and a run loads the
files that appear in the lake's listing but not in the manifest.

New files are recorded in the manifest and assigned to numbered steps before any are read. Each
step number is committed to the fact table together with its rows. An interrupted run therefore
leaves only whole steps pending, and the next run retries them with the same files, regardless of
what has arrived since. A file that is missing when its step runs is removed from the manifest, so
it is loaded if it reappears.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, md5

from postpulse.operators.curation import (
    select_curated_rows,
    select_invalid_rows,
    classify_payloads,
)
from postpulse.operators.latest import greatest_per_key
from postpulse.operators.ordering import with_slice
from postpulse.plans.loading import LoadReport, find_missing_days
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import Stamps
from postpulse.sources.datasets import BATCH_BYTES
from postpulse.sources.json_lake import JsonLake
from postpulse.sources.scratch import Scratch, stored
from postpulse.sources.stores import Stores
from postpulse.sources.table import Table
from postpulse.sources.warehouse import FactTable

FILES_PER_STEP = 20_000

# File listings are held in driver memory, so a long history is listed in chunks.
DAYS_PER_LISTING = 62

_FILE_VERSION_COLUMNS = ["file", "size", "modified"]
_MANIFEST_SCHEMA = "file STRING, size BIGINT, modified TIMESTAMP, step BIGINT, rewritten BOOLEAN, local_date DATE"


def manifest_table(lake: JsonLake, facts: FactTable) -> Table:
    """Return the lake's manifest: every discovered file version and the ``step`` that loads it."""
    path = f"{facts.path}/_manifests/{lake.key}"
    return Table(lake.spark, path, _MANIFEST_SCHEMA, "local_date", sorted_by=["step"])


def find_changed_files(
    lake: JsonLake, manifest: Table, days: Sequence[str]
) -> DataFrame:
    """Return files in ``days`` that are new or ``rewritten`` (size or mtime has changed)."""
    tracked_files = greatest_per_key(
        manifest.read(manifest.folders(days)), ["file"], ["step"]
    )
    changed_files = lake.files(days).join(
        tracked_files, _FILE_VERSION_COLUMNS, "left_anti"
    )
    rewrite_flags = tracked_files.select("file", lit(True).alias("rewritten"))
    return changed_files.join(rewrite_flags, "file", "left").fillna(False, "rewritten")


def _last_committed_step(table: Table, stamp_key: str) -> int:
    return table.last_commit().stamps.get(stamp_key, 0)


def _plan_steps(
    lake: JsonLake, manifest: Table, days: Sequence[str], files_per_step: int
) -> None:
    """Record new and changed files in the manifest, grouping adjacent files into the same step."""
    day_chunks = [
        days[i : i + DAYS_PER_LISTING] for i in range(0, len(days), DAYS_PER_LISTING)
    ]
    with Scratch(lake.spark) as scratch:
        listings = (
            scratch.store(find_changed_files(lake, manifest, chunk))
            for chunk in day_chunks
        )
        changed_files = reduce(DataFrame.union, listings)
        file_count, total_bytes = changed_files.agg(count("*"), F.sum("size")).first()
        if not file_count:
            return
        step_size = max(
            min(files_per_step, file_count * BATCH_BYTES // max(total_bytes, 1)), 1
        )
        step = col("slice") + _last_committed_step(manifest, "step") + 1
        entries = with_slice(changed_files, ["file"], step_size).withColumn(
            "step", step
        )
        manifest.write(entries, stamps={"step": entries.agg(F.max("step")).first()[0]})


def _load_files(
    lake: JsonLake,
    step_files: DataFrame,
    stores: Stores,
    stamps: Stamps,
    settings: Settings,
) -> set[str]:
    """Load one step's files, replacing rows from their earlier versions, and return their days."""
    entries = step_files.select(
        "file", "rewritten", col("local_date").cast("string")
    ).collect()
    days = {entry.local_date for entry in entries}
    if not days:
        return days
    lines = lake.lines([entry.file for entry in entries])

    rewritten_files = [entry.file for entry in entries if entry.rewritten]
    # The date predicate lets Parquet statistics skip the rest of the history.
    is_rewritten = col("lake_date").isin(*days) & col("lake_file").isin(
        *rewritten_files
    )
    affected_folders = (
        stores.facts.folders_holding(lambda df: df.filter(is_rewritten))
        if rewritten_files
        else []
    )
    existing_rows = stores.facts.read(affected_folders)
    is_stale = coalesce(is_rewritten, lit(False))

    with stored(classify_payloads(lines, settings)) as classified:
        with_lineage = lake.placed(classified).withColumnsRenamed(
            {"file": "lake_file", "local_date": "lake_date"}
        )
        invalid_rows = select_invalid_rows(with_lineage).withColumns(
            {"feed": lit(None), "arrival": col("line")}
        )
        row_id = concat_ws("-", md5("lake_file"), "line").alias("id_str")
        curated_rows = select_curated_rows(
            with_lineage, "lake_date", "lake_file", row_id
        )
        stale_ids = existing_rows.filter(is_stale).select(col("id_str").alias("doc_id"))

        stores.quarantine.set_aside("curate", invalid_rows, stamps)
        stores.index.update(
            curated_rows.withColumnRenamed("id_str", "doc_id"), stale_ids, stamps
        )
        stores.facts.rewrite(affected_folders, is_stale, curated_rows, stamps)
    return days


def _prune_missing_files(lake: JsonLake, manifest: Table, step: int) -> None:
    """Remove the step's manifest entries for files that no longer exist in the lake."""
    in_step = col("step") == step
    folders = manifest.folders_holding(lambda df: df.filter(in_step))
    entries = manifest.read(folders)
    retained = entries.filter(~in_step)
    if days := {folder.day for folder in folders}.intersection(lake.days()):
        retained = retained.unionByName(
            entries.filter(in_step).join(lake.files(days), "file", "left_semi")
        )
    manifest.write(retained, folders)


def _load_step(
    lake: JsonLake,
    manifest: Table,
    step: int,
    stores: Stores,
    stamps: Stamps,
    settings: Settings,
) -> set[str]:
    """Load one step, relisting its folders and retrying only if a file is missing."""

    def load() -> set[str]:
        entries = manifest.read().filter(col("step") == step)
        return _load_files(lake, entries, stores, stamps, settings)

    try:
        return load()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    _prune_missing_files(lake, manifest, step)
    return load()


def load_json_lake(
    lake: JsonLake,
    stores: Stores,
    days: Collection[str] | None = None,
    settings: Settings = DEFAULTS,
    files_per_step: int = FILES_PER_STEP,
) -> LoadReport:
    """Curate the files that have not been loaded yet for the given days (all days by default).

    Each line that passes curation becomes one fact row and one search document, keyed by file and
    line number. Multiple lakes can feed the same fact table. A loaded file is reread only if its
    size or modification time changes, in which case its new rows replace the old ones. Deleting a
    file does not delete its rows.
    """
    available_days = [day for day in lake.days() if days is None or day in days]
    manifest = manifest_table(lake, stores.facts)
    stamp_key = f"files/{lake.key}"
    if available_days:
        _plan_steps(lake, manifest, available_days, files_per_step)

    loaded_days: set[str] = set()
    for step in range(
        _last_committed_step(stores.facts, stamp_key) + 1,
        _last_committed_step(manifest, "step") + 1,
    ):
        loaded_days |= _load_step(
            lake, manifest, step, stores, {stamp_key: step}, settings
        )
    if available_days and not loaded_days:
        stores.facts.register()
    return LoadReport(
        sorted(loaded_days),
        sorted(set(available_days) - loaded_days),
        find_missing_days(days, available_days),
    )
