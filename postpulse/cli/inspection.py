"""Commands that run reports and queries, or inspect and export tables."""

from pyspark.sql import DataFrame

from postpulse.analytics import (
    audience,
    content,
    demand,
    estimates,
    marts,
    quality,
    reconciliation,
)
from postpulse.analytics.schema_drift import infer_lake_schema
from postpulse.cli.context import AddCommand, Context, add_key_value_option
from postpulse.models import classify, segments, topics
from postpulse.plans.summaries import summary_tables
from postpulse.queries.listing import all_queries
from postpulse.sources.locator import PostLocator
from postpulse.sources.table import open_table

# Reports that need only the fact table and the settings.
FACT_REPORTS = {
    report.__name__: report
    for report in (
        marts.dashboard_cube,
        marts.rank_repeat_posters,
        marts.tag_post_keywords,
        demand.daily_people_and_share,
        demand.demand_trend,
        demand.demand_without_promotions,
        demand.keyword_co_mentions,
        audience.author_concentration,
        audience.author_retention,
        audience.instrument_switches,
        audience.top_users_per_keyword,
        content.top_terms_per_keyword,
        estimates.approx_audience_overlap,
        estimates.approx_heavy_posters,
        classify.infer_missing_instrument,
        segments.author_segments,
        topics.discussion_topics,
    )
}

AUDITS = {
    "curation_funnel": lambda c: quality.curation_funnel(c.lake.read(), c.settings),
    "infer_lake_schema": lambda c: infer_lake_schema(c.lake.read()),
    "late_arrival_audit": lambda c: reconciliation.late_arrival_audit(
        c.lake.read(), c.settings
    ),
    "reconcile_lake_with_facts": lambda c: reconciliation.reconcile_lake_with_facts(
        c.lake.read(), c.facts.posts(), c.settings
    ),
    "reconcile_index_with_facts": lambda c: reconciliation.reconcile_index_with_facts(
        c.facts.posts(), c.index.documents()
    ),
    "store_volumes_by_day": lambda c: reconciliation.store_volumes_by_day(
        c.lake.read(), c.facts.posts(), c.index.documents(), c.settings
    ),
}


def _write_or_show(rows: DataFrame, context: Context) -> None:
    """Write the rows in the requested format if a destination is set, otherwise print a preview."""
    options = context.options
    if options.output or options.option:
        rows.write.save(
            options.output, options.format, options.mode, **dict(options.option)
        )
    else:
        rows.show(options.rows, truncate=60)


def report(context: Context) -> None:
    """Run a report or an audit on the stores and save its result as a mart."""
    name = context.options.name
    if name in AUDITS:
        result = AUDITS[name](context)
    else:
        result = FACT_REPORTS[name](context.facts.posts(), context.settings)
    _write_or_show(context.marts.replace(name, result), context)


def query(context: Context) -> None:
    """Run any job or report on a folder of Parquet tables, with the default settings."""
    query_fn = all_queries()[context.options.name]
    _write_or_show(query_fn(context.spark, context.options.dataset), context)


def queries(context: Context) -> None:
    """List the jobs and reports available to the query command."""
    for name, query_fn in all_queries().items():
        print(f"{name:32} {query_fn.__doc__}")


def show(context: Context) -> None:
    """Print a stored table, or export it to files or through a connector."""
    _write_or_show(open_table(context.spark, context.options.table).read(), context)


def unused(context: Context) -> None:
    """List the folders that a stored table no longer references."""
    base_table = open_table(context.spark, context.options.table)
    for table in (base_table, PostLocator(base_table), *summary_tables(base_table)):
        for path in table.unused_paths():
            print(path)


def add_commands(add_command: AddCommand) -> None:
    report_parser = add_command(report)
    query_parser = add_command(query)
    show_parser = add_command(show)
    report_names = [*FACT_REPORTS, *AUDITS]
    report_parser.add_argument(
        "name", choices=report_names, metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("dataset", metavar="DATASET")
    show_parser.add_argument("table", metavar="TABLE")
    for command in (report_parser, query_parser, show_parser):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        command.add_argument(
            "--output", metavar="PATH", help="write the result here instead"
        )
        command.add_argument(
            "--format", default="parquet", help="any Spark format or connector"
        )
        command.add_argument("--mode", choices=["error", "append"], default="error")
        add_key_value_option(command, "--option", "option of the format")
    add_command(queries)
    add_command(unused).add_argument("table", metavar="TABLE")
