"""Idempotent appends of daily lake partitions to an externally owned catalog table.

Such a table cannot hold this library's commit log, and an interrupted append may have written
all, some or none of its rows. Each load therefore records the expected final count of every new
row in a write-ahead ledger, then appends only the missing rows. Recovery simply repeats that last
step.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import DataType

from postpulse.operators.curation import (
    select_curated_rows,
    select_invalid_rows,
    classify_records,
)
from postpulse.operators.joins import build_key_range_filter
from postpulse.schemas import FACT, FACT_COLUMNS
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.commits import day_versions
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.scratch import stored
from postpulse.sources.table import Table


def _with_existing_count(df: DataFrame, table: str) -> DataFrame:
    """Add ``present``, the number of times each distinct fact row already occurs in ``table``."""
    df.sparkSession.catalog.refreshTable(table)
    target = df.sparkSession.table(table).to(DataType.fromDDL(FACT))
    pruned = target.filter(col("id").isNull() | build_key_range_filter(df, "id"))
    counts = pruned.groupBy(struct(*FACT_COLUMNS).alias("row")).agg(
        count("*").alias("present")
    )
    keyed = df.withColumn("row", struct(*FACT_COLUMNS))
    return keyed.join(counts, "row", "left").fillna(0, "present").drop("row")


def _append_missing(ledger: Table, table: str) -> None:
    if not (folders := ledger.folders()):
        return
    missing_count = greatest(col("wanted") - col("present"), lit(0)).cast("int")
    missing_rows = _with_existing_count(ledger.read(folders), table).withColumn(
        "copy", explode(array_repeat(lit(0), missing_count))
    )
    target_columns = (
        (col(name) if name.lower() in FACT_COLUMNS else lit(None)).cast(data_type)
        for name, data_type in ledger.spark.table(table).dtypes
    )
    with stored(missing_rows.select(*FACT_COLUMNS)) as staged:
        staged.select(*target_columns).write.insertInto(table)
    ledger.retire(folders)


def append_days(
    lake: Lake,
    table: str,
    ledger_path: str,
    quarantine: Quarantine,
    days: Collection[str] | None = None,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Append curated lake rows for ``days`` (default: all) to ``table`` and return the new days.

    Each day is appended exactly once, with its contents at that time. The table keeps its schema,
    format and location; any columns other than the five fact columns are null in the new rows.
    """
    ledger = Table(lake.spark, ledger_path, f"{FACT}, wanted BIGINT")
    _append_missing(ledger, table)
    folders = [f for f in lake.folders(days) if not ledger.has({f"lake/{f.day}": 0})]
    stamps = {f"lake/{day}": 0 for day in day_versions(folders)}
    if folders:
        with stored(classify_records(lake.read(folders), settings)) as classified:
            quarantine.set_aside(
                f"append/{table}", select_invalid_rows(classified), stamps
            )
            counts = _with_existing_count(
                select_curated_rows(classified).groupBy(*FACT_COLUMNS).count(), table
            )
            ledger.write(
                counts.withColumn("wanted", col("present") + col("count")),
                stamps=stamps,
            )
        _append_missing(ledger, table)
    return sorted(day_versions(folders))
