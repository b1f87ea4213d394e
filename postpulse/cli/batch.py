"""Commands that load, repair and summarise the stores."""

import sys
from datetime import UTC, date, datetime

from postpulse import schemas
from postpulse.cli.context import AddCommand, Context
from postpulse.operators.landing import RECORD_PREFIX
from postpulse.plans import (
    appending,
    erasure,
    flows,
    loading,
    maintenance,
    marts,
    repairing,
)
from postpulse.plans.plain_lakes import load_json_lake
from postpulse.sources.json_lake import JsonLake
from postpulse.sources.search_index import FolderIndex
from postpulse.sources.table import open_table

EXIT_MISSING_DAY = 3
EXIT_INCOMPLETE_ERASURE = 4


def _get_exit_code(report: loading.LoadReport) -> int:
    for outcome, days in vars(report).items():
        if days:
            print(f"{outcome}: {', '.join(days)}")
    return EXIT_MISSING_DAY if report.missing else 0


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def _days(context: Context) -> list[str] | None:
    return [day.isoformat() for day in context.options.days] or None


def curate(context: Context) -> int:
    """Load yesterday's lake partition into the fact table and the search index."""
    as_of = context.options.as_of
    return _get_exit_code(
        loading.curate_previous_day(context.stores, as_of, context.settings)
    )


def daily(context: Context) -> int:
    """Load yesterday's lake partition, then update the marts."""
    report, _ = flows.run_daily_pipeline(
        context.stores, context.options.as_of, context.settings
    )
    return _get_exit_code(report)


def load(context: Context) -> int:
    """Load the given lake days, or every day that has changed since it was loaded."""
    return _get_exit_code(
        loading.load_days(context.stores, _days(context), context.settings)
    )


def load_json(context: Context) -> int:
    """Load new files from an external JSON lake for the given days (default: all)."""
    lake = JsonLake(context.spark, context.options.path, context.options.prefix)
    return _get_exit_code(
        load_json_lake(lake, context.stores, _days(context), context.settings)
    )


def append(context: Context) -> None:
    """Idempotently append lake days (default: all) to an existing catalog table; rebuild marts."""
    table = context.options.table
    ledger = context.options.ledger
    days, settings = _days(context), context.settings
    appended_days = appending.append_days(
        context.lake, table, ledger, context.quarantine, days, settings
    )
    print(f"appended: {', '.join(appended_days) or 'nothing'}")
    marts.refresh_marts(context.spark.table(table), context.marts, settings)


def repair(context: Context) -> None:
    """Overwrite the date partitions of a catalog table that have new lake records."""
    options = context.options
    repaired_days = repairing.repair_stale_days(
        context.lake,
        options.last_load,
        options.table,
        context.quarantine,
        context.settings,
    )
    print(f"repaired: {', '.join(repaired_days) or 'nothing'}")


def erase(context: Context) -> int:
    """Remove accounts from lake, fact table, index and marts; list the folders left to delete."""
    options = context.options
    paths_to_delete = erasure.erase_accounts(
        context.stores, options.names, options.ledger, context.settings
    )
    if not paths_to_delete:
        return 0
    print("the erasure is incomplete until these folders are deleted:", file=sys.stderr)
    print(*paths_to_delete, sep="\n")
    return EXIT_INCOMPLETE_ERASURE


def backfill(context: Context) -> None:
    """Rebuild the fact table from the whole lake."""
    loading.backfill(context.stores, context.settings, context.options.days_per_step)


def reload_day(context: Context) -> None:
    """Overwrite one day of the fact table from its lake partition."""
    loading.reload_day(context.stores, context.options.day, context.settings)


def merge_late(context: Context) -> None:
    """Upsert the lake's posts into the fact table by post id."""
    loading.merge_late_posts(context.stores, context.settings)


def import_facts(context: Context) -> None:
    """Append historical Parquet data to the fact table, once per path."""
    path = context.options.path
    history = context.spark.read.schema(schemas.FACT).parquet(path)
    context.facts.write(history, stamps={f"import/{path}": 0})


def refresh_marts(context: Context) -> None:
    """Rebuild the five marts from the fact table."""
    marts.refresh_marts(context.facts.posts(), context.marts, context.settings)


def update_marts(context: Context) -> None:
    """Incrementally update the five marts, reading only the changed fact partitions."""
    marts.update_marts(context.facts, context.marts, context.settings)


def dedupe_facts(context: Context) -> None:
    """Rewrite the fact table with one row per post."""
    maintenance.dedupe_facts(context.facts)


def sync_index(context: Context) -> None:
    """Sync the search index with the fact table."""
    actions = maintenance.upsert_search_index(
        context.facts.posts(), context.index, context.quarantine
    )
    for action, post_count in sorted(actions.groupBy("action").count().collect()):
        print(f"{action}: {post_count}")


def compact(context: Context) -> None:
    """Compact small files in all stores, or in the given tables."""
    for path in context.options.tables:
        open_table(context.spark, path).compact()
    if not context.options.tables:
        maintenance.compact_lake(context.lake)
        context.facts.compact()
        context.quarantine.compact()
        if isinstance(context.index, FolderIndex):
            context.index.compact()


def add_commands(add_command: AddCommand) -> None:
    for handler in (curate, daily):
        add_command(handler).add_argument(
            "--as-of",
            type=_parse_run_time,
            default=datetime.now(UTC),
            help="run time; UTC if no offset",
        )
    json_parser = add_command(load_json)
    append_parser = add_command(append)
    erase_parser = add_command(erase)
    json_parser.add_argument("path", metavar="PATH")
    json_parser.add_argument(
        "--prefix", default=RECORD_PREFIX, help="of the day folders' names"
    )
    append_parser.add_argument("table", metavar="TABLE")
    erase_parser.add_argument("names", nargs="+", metavar="ACCOUNT")
    for command in (add_command(load), json_parser, append_parser):
        command.add_argument("days", nargs="*", type=date.fromisoformat, metavar="DAY")
    for command in (append_parser, erase_parser):
        command.add_argument(
            "--ledger", required=True, help="folder for this job's progress"
        )
    add_command(backfill).add_argument(
        "--days-per-step", type=int, default=loading.DAYS_PER_STEP
    )
    add_command(reload_day).add_argument("day", type=date.fromisoformat, metavar="DAY")
    add_command(merge_late)
    add_command(import_facts).add_argument("path", metavar="PATH")
    repair_parser = add_command(repair)
    repair_parser.add_argument("table", metavar="TABLE")
    repair_parser.add_argument(
        "--last-load", type=_parse_run_time, required=True, help="UTC if no offset"
    )
    add_command(refresh_marts)
    add_command(update_marts)
    add_command(dedupe_facts)
    add_command(sync_index)
    add_command(compact).add_argument("tables", nargs="*", metavar="TABLE")
