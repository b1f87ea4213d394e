"""Test loading JSON lakes written by external programs."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from postpulse.plans.loading import load_days
from postpulse.plans.plain_lakes import load_json_lake
from postpulse.schemas import LAKE_RECORD
from postpulse.sources.json_lake import JsonLake
from tests.build import DAY, make_df, make_lake_record, post
from tests.compare import collect_rows
from tests.damage import unreadable

EARLIER_DAY = date(2023, 2, 6)


def write_lake_file(path: Path, *lines: dict | str, time: int = 1_700_000_000) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines)
    )
    os.utime(path, (time, time))
    return path


def read_loaded_ids(stores) -> list[int]:
    """Assert that the search documents match the fact rows, then return their IDs."""
    fact_rows = collect_rows(stores.facts.posts())
    assert collect_rows(stores.index.documents().drop("doc_id")) == fact_rows
    return [row[0] for row in fact_rows]


def test_loads_backdated_files_without_rereading_loaded_files(spark, stores, tmp_path):
    root = tmp_path / "a [lake] 5%"
    lake = JsonLake(spark, str(root))
    partition_dir = root / f"investasi-{DAY}"
    first_file = write_lake_file(partition_dir / "first.json", post(1))
    load_json_lake(lake, stores)
    write_lake_file(partition_dir / "moved é {1}%20+.json", post(2), time=1_000)
    write_lake_file(partition_dir / "hour=07/deeper.json", post(3), time=1_000)
    with unreadable([first_file]):
        assert load_json_lake(lake, stores).loaded == [str(DAY)]
    assert (
        read_loaded_ids(stores) == [1, 2, 3] and stores.quarantine.read().count() == 0
    )
    assert set(collect_rows(stores.facts.read(), "lake_date")) == {(DAY,)}


def test_lakes_with_same_dates_and_filenames_do_not_collide(spark, stores, tmp_path):
    for lake_name, prefix, post_id in [
        ("a", "posts", 1),
        ("b", "posts", 1),
        ("b", "more", 2),
    ]:
        write_lake_file(
            tmp_path / lake_name / f"{prefix}-{DAY}/part.json", post(post_id)
        )
        load_json_lake(JsonLake(spark, str(tmp_path / lake_name), prefix), stores)
    for arrival in (3, 4):
        stores.lake.land(
            make_df(spark, [make_lake_record(arrival, post(arrival))], LAKE_RECORD)
        )
        load_days(stores)
        stores.facts.compact()
    assert read_loaded_ids(stores) == [1, 1, 2, 3, 4]


def test_overwritten_file_replaces_only_its_own_rows(spark, stores, tmp_path):
    lake = JsonLake(spark, str(tmp_path))
    partition_dir = tmp_path / f"investasi-{DAY}"
    write_lake_file(partition_dir / "other.json", post(1))
    for post_ids in ([1, 2, 3], [4], [1, 2, 3]):
        write_lake_file(partition_dir / "changing.json", *map(post, post_ids))
        load_json_lake(lake, stores)
        assert read_loaded_ids(stores) == [1, *post_ids]


def test_line_numbers_are_continuous_across_file_splits(
    spark, stores, tmp_path, configured
):
    write_lake_file(tmp_path / f"investasi-{DAY}/large.json", *map(post, range(1, 41)))
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        load_json_lake(JsonLake(spark, str(tmp_path)), stores)
    id_pairs = collect_rows(stores.index.documents(), "id", "doc_id")
    assert len(id_pairs) == 40 and all(
        doc_id.endswith(f"-{post_id}") for post_id, doc_id in id_pairs
    )
