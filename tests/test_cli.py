"""Tests for the CLI commands, run in-process against the smallest dataset."""

import json

import pytest

from postpulse import cli
from postpulse.cli.batch import EXIT_INCOMPLETE_ERASURE, EXIT_MISSING_DAY
from postpulse.cli.inspection import AUDITS
from postpulse.queries.loading import ERASED_ACCOUNTS
from postpulse.queries.plain_sql import plain_sql
from postpulse.queries.sandbox import create_namespace
from postpulse.schemas import FACT, SEARCH_RESULT
from postpulse.sources.table import open_table
from tests.build import post
from tests.compare import assert_matches_sql

SQL_QUERIES = plain_sql()


@pytest.fixture
def dataset(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--root", str(tmp_path)])


def test_end_to_end_from_search_results_to_marts_and_repairs(
    spark, run, dataset, tmp_path, capsys
):
    source = ["--source", f"{dataset}/raw_posts.parque[t]"]
    topic = ["--topic", tmp_path / "topic"]
    assert run("publish", *source, *topic, "--checkpoint", tmp_path / "producer") == 0
    assert run("land", *topic, "--checkpoint", tmp_path / "consumer") == 0
    assert run("daily", "--as-of", "2023-01-11T01:00+07:00", "--namespace", "cli") == 0
    assert "loaded: 2023-01-10" in capsys.readouterr().out
    single_day_count = spark.table("cli.total_tweet").first().total_tweet

    assert run("curate", "--as-of", "2020-01-01") == EXIT_MISSING_DAY
    repair_commands = [
        "load",
        "backfill",
        "merge-late",
        "dedupe-facts",
        "sync-index",
        "compact",
    ]
    for command in (*repair_commands, "reload-day 2023-01-10", "refresh-marts"):
        assert run(*command.split(), "--namespace", "cli") == 0
    total_count = spark.table("cli.total_tweet").first().total_tweet
    assert 0 < single_day_count < total_count == spark.table("cli.post_facts").count()

    for audit in AUDITS:
        assert run("report", audit) == 0
    assert (
        open_table(spark, f"{tmp_path}/marts/reconcile_index_with_facts").read().count()
        == 0
    )
    capsys.readouterr()
    run("unused", tmp_path / "facts")
    assert "local_date=2023-01-10" in capsys.readouterr().out


def test_import_facts_is_idempotent_and_report_is_exported(
    spark, run, dataset, tmp_path
):
    for _ in range(2):
        run("import-facts", f"{dataset}/post_facts.parquet")
    run("report", "demand_trend")
    run(
        "show",
        tmp_path / "marts/demand_trend",
        "--output",
        tmp_path / "out",
        "--format",
        "orc",
    )
    assert_matches_sql(
        spark.read.orc(str(tmp_path / "out")), SQL_QUERIES["demand_trend"], dataset
    )


@pytest.mark.parametrize(
    "command, table",
    [
        ("live-thinned", "raw_posts"),
        ("live-demand", "raw_posts"),
        ("live-daily-mart", "post_facts"),
        ("live-leaderboard", "post_facts"),
        ("live-sessions", "post_facts"),
    ],
)
def test_live_commands_populate_tables(spark, run, dataset, tmp_path, command, table):
    path_args = ["--table", tmp_path / "table", "--checkpoint", tmp_path / "progress"]
    assert run(command, "--source", f"{dataset}/{table}.parque[t]", *path_args) == 0
    assert open_table(spark, str(tmp_path / "table")).read().count() > 0


def test_live_facts_from_thinned_topic_have_unique_ids(spark, run, dataset, tmp_path):
    source = ["--source", f"{dataset}/raw_posts.parque[t]"]
    topic = ["--topic", tmp_path / "topic"]
    assert (
        run("publish-thinned", *source, *topic, "--checkpoint", tmp_path / "producer")
        == 0
    )
    assert run("live-facts", *topic, "--checkpoint", tmp_path / "curator") == 0
    ids_df = open_table(spark, str(tmp_path / "facts")).read().select("id")
    assert ids_df.count() == ids_df.distinct().count() > 0


def test_json_ingest_preserves_extra_columns(spark, run, tmp_path):
    (tmp_path / "feed").mkdir()
    record = {
        "arrival": 1,
        "feed": 0,
        "fetched_at": "2023-02-07T05:00:00Z",
        **post(1, geo=[1.5]),
    }
    (tmp_path / "feed" / "0.json").write_text(json.dumps(record))
    source = ["--source", tmp_path / "feed", "--source-format", "json"]
    schema = ["--source-schema", f"{SEARCH_RESULT}, geo ARRAY<DOUBLE>"]
    run("ingest", *source, *schema, "--checkpoint", tmp_path / "progress")
    stored_row = open_table(spark, str(tmp_path / "lake")).read().first()
    assert json.loads(stored_row.payload)["geo"] == [1.5]


def test_settings_are_passed_to_jobs(spark, run, dataset, tmp_path):
    source = [
        "--source",
        f"{dataset}/raw_posts.parque[t]",
        "--checkpoint",
        tmp_path / "progress",
    ]
    settings = ["--keywords", "sukuk", "--corrected-cleaning", "--languages", "in,en"]
    run("ingest", *source, *settings)
    run("load", *settings)
    facts_df = open_table(spark, str(tmp_path / "facts")).read()
    assert (
        facts_df.count() > 0
        and facts_df.filter("lower(tweet) LIKE '% suku'").count() == 0
    )


def test_history_replay_routing_and_existing_mart_updates(
    spark, run, dataset, tmp_path
):
    source = ["--source", f"{dataset}/raw_posts.parque[t]"]
    namespace = create_namespace(spark)
    search = ["--search", 'sukuk NOT "rt @"']
    topic = ["--topic", tmp_path / "topic", "--batches", 2]
    assert run("replay", *source, *search, *topic, "--checkpoint", tmp_path / "a") == 0
    assert (
        run(
            "replay",
            *source,
            *search,
            *topic,
            "--checkpoint",
            tmp_path / "a",
            "--growing",
        )
        == 0
    )
    assert run("ingest-history", *source, *search, "--checkpoint", tmp_path / "b") == 0
    routes = ["--route", f"bonds={search[1]}", "--output", tmp_path / "routed"]
    assert run("route", *source, *routes, "--checkpoint", tmp_path / "c") == 0
    landed = open_table(spark, str(tmp_path / "lake")).read().count()
    published = spark.read.parquet(f"{tmp_path}/topic/batch-*").count()
    assert (
        0
        < landed
        <= published
        <= spark.read.parquet(f"{tmp_path}/routed/search=bonds").count()
    )

    spark.sql(
        f"CREATE TABLE {namespace}.posts ({FACT}) USING parquet PARTITIONED BY (day DATE)"
    )
    assert run("repair", f"{namespace}.posts", "--last-load", "2023-01-01") == 0
    assert run("load") == 0
    assert (
        run("update-marts", "--existing-marts", namespace, "--pattern", "sukuk=sukuk?")
        == 0
    )
    total_count = spark.table(f"{namespace}.total_tweet").first().total_tweet
    assert 0 < total_count == spark.table(f"{namespace}.posts").count()

    assert run("account-history", *source) == 0
    accounts_df = open_table(spark, f"{tmp_path}/marts/account_profiles").read()
    assert_matches_sql(accounts_df, SQL_QUERIES["account_profile_history"], dataset)


def test_erase_is_incomplete_when_files_from_earlier_runs_remain(
    run, dataset, tmp_path, capsys
):
    run("import-facts", f"{dataset}/post_facts.parquet")
    assert run("erase", "nobody", "--ledger", tmp_path / "a") == 0
    assert (
        run("erase", *ERASED_ACCOUNTS, "--ledger", tmp_path / "b")
        == EXIT_INCOMPLETE_ERASURE
    )
    captured = capsys.readouterr()
    assert "incomplete" in captured.err and "/facts/local_date=" in captured.out


def test_queries_are_listed_and_run(run, dataset, capsys):
    run("queries")
    run("query", "total_tweet_per_keyword", dataset)
    stdout = capsys.readouterr().out
    assert "reply_threads" in stdout and "|reksadana|" in stdout


def test_missing_store_path_is_a_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        cli.main(["dedupe-facts"])
    assert "give --facts or --root" in capsys.readouterr().err
