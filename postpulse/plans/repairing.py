"""Backfill late-arriving lake records into an externally managed, date-partitioned table."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postpulse.functions.times import local_date
from postpulse.operators.curation import (
    select_curated_rows,
    select_invalid_rows,
    classify_records,
)
from postpulse.plans.loading import DAYS_PER_STEP, build_day_stamps
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.existing import ExistingTable
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import stored

# Maximum tolerated lag of the file system's clock behind the landing job's clock.
CLOCK_SKEW = timedelta(days=1)


def find_stale_days(lake: Lake, last_load: datetime) -> list[str]:
    """Return the days with records that landed after ``last_load``, skipping older files."""
    if last_load.tzinfo is None:
        raise ValueError(f"the time of the last load needs a time zone: {last_load}")

    def filter_new_records(records: DataFrame) -> DataFrame:
        recent = records.filter(
            col("_metadata.file_modification_time") > last_load - CLOCK_SKEW
        )
        return recent.filter(col("landed_at") > last_load)

    return sorted(
        {
            folder.day
            for folder in lake.folders_holding(filter_new_records)
            if folder.day
        }
    )


def _repair_days(
    lake: Lake,
    days: list[str],
    table: ExistingTable,
    quarantine: Quarantine,
    settings: Settings,
) -> None:
    folders = lake.folders(days)
    job = f"repair/{table.name}"
    quarantine_commit = quarantine.last_commit()
    stamps = build_day_stamps(folders)
    pending_days = [
        day
        for day in days
        if not quarantine_commit.covers({f"{job}/lake/{day}": stamps[f"lake/{day}"]})
    ]
    matches_partition = local_date(col("created_at"), settings.lake_zone) == col(
        "local_date"
    )
    with stored(classify_records(lake.read(folders), settings)) as classified:
        invalid_rows = select_invalid_rows(classified).filter(
            col("local_date").isin(*pending_days)
        )
        quarantine.set_aside(job, invalid_rows, stamps)
        curated_rows = select_curated_rows(
            classified.filter(matches_partition),
            col("local_date").alias(table.day_column()),
        )
        table.replace_days(curated_rows, [date.fromisoformat(day) for day in days])


def repair_stale_days(
    lake: Lake,
    last_load: datetime,
    table_name: str,
    quarantine: Quarantine,
    settings: Settings = DEFAULTS,
    days_per_step: int = DAYS_PER_STEP,
) -> list[str]:
    """Overwrite the table's partitions for days with new lake records since ``last_load``.

    Each stale partition is rebuilt by curating the latest version of each of its records,
    regardless of when it landed, so it may end up empty. Posts stored under a day other than their
    creation date are excluded. Other partitions are untouched. Staleness depends only on the lake,
    so reruns are idempotent, including after an interruption. Returns the repaired days.
    """
    target = ExistingTable(lake.spark, table_name)
    target.day_column()
    days = find_stale_days(lake, last_load)
    for start in range(0, len(days), days_per_step):
        _repair_days(
            lake, days[start : start + days_per_step], target, quarantine, settings
        )
    return days
