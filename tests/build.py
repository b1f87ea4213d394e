"""Builders for small test inputs. All accounts and posts in the tests are synthetic."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from postpulse import schemas
from postpulse.sources.datasets import stream_files

# Noon on 7 February in Jakarta. Naive datetimes are UTC throughout the tests.
NOON = datetime(2023, 2, 7, 5)
DAY = date(2023, 2, 7)
BASE_ID = 1_608_000_000_000_000_000


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_facts_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, schemas.FACT)


def format_timestamp(timestamp: datetime, offset: str = "+0000") -> str:
    return timestamp.strftime(f"%a %b %d %H:%M:%S {offset} %Y")


def post(
    number: int, text="beli saham ya", user="ana", at: datetime = NOON, **fields
) -> dict:
    return {
        "id": number,
        "id_str": str(number),
        "created_at": format_timestamp(at),
        "user": {"screen_name": user},
        "full_text": text,
        "lang": "in",
        **fields,
    }


def make_search_result(
    arrival: int, content: dict, feed: int = 0, at: datetime = NOON
) -> dict:
    return {"arrival": arrival, "feed": feed, "fetched_at": at, **content}


def make_message(arrival: int, content: dict | bytes | None) -> dict:
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    return {"arrival": arrival, "feed": 0, "received_at": NOON, "payload": payload}


def make_lake_record(
    arrival: int, content: dict | str | None, day: date = DAY, name=None
) -> dict:
    return {
        "arrival": arrival,
        "feed": 0,
        "landed_at": NOON + timedelta(microseconds=arrival),
        "local_date": day,
        "id_str": name or content["id_str"],
        "payload": json.dumps(content) if isinstance(content, dict) else content,
    }


def make_fact(
    number, text="beli saham ya", user="ana", at: datetime | None = NOON
) -> tuple:
    return (number, at, user, text, "in")


def write_batches(folder: Path, batches, schema: str) -> None:
    """Append one Parquet file per batch, with increasing modification times."""
    folder.mkdir(exist_ok=True)
    for index, rows in enumerate(batches, start=len(list(folder.iterdir()))):
        temp_path = folder / "_arriving"
        pq.write_table(make_arrow_table(rows, schema), temp_path)
        os.utime(temp_path, (1_700_000_000 + index,) * 2)
        temp_path.rename(folder / f"{index:04d}.parquet")


def make_batch_stream(
    spark: SparkSession, folder: Path, batches, schema: str
) -> DataFrame:
    """Return a file stream that emits exactly the given micro-batches."""
    write_batches(folder, batches, schema)
    return stream_files(spark, str(folder), schema, maxFilesPerTrigger=1)


def write_dataset(
    folder: Path, tables: dict[str, list], table_schemas: dict[str, str]
) -> str:
    for name, schema in table_schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
