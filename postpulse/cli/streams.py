"""Streaming commands. They process all available data and exit, unless ``--every`` is set."""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.analytics import accounts
from postpulse.cli.context import (
    AddCommand,
    Command,
    Context,
    UsageError,
    add_key_value_option,
)
from postpulse.functions.search import SearchError
from postpulse.operators.mentions import route_searches
from postpulse.plans import flows
from postpulse.sources.datasets import StoredFiles, stream_files
from postpulse.sources.topic import FolderTopic, KafkaTopic, Topic
from postpulse.streaming import (
    curation,
    landing,
    marts,
    producer,
    sessions,
    sliding,
    thinning,
)
from postpulse.streaming.replay import replay_to_lake, replay_to_topic

KAFKA_PREFIX = "kafka://"


def _build_topic(context: Context) -> Topic:
    location = context.options.topic
    topic_options = dict(context.options.topic_option)
    if location.startswith(KAFKA_PREFIX):
        servers, _, name = location[len(KAFKA_PREFIX) :].partition("/")
        return KafkaTopic(context.spark, servers, name, topic_options)
    return FolderTopic(context.spark, location, topic_options)


def _read_source_stream(
    context: Context, schema: str = schemas.SEARCH_RESULT
) -> DataFrame:
    options = context.options
    schema = options.source_schema or schema
    source_options = dict(options.source_option)
    return stream_files(
        context.spark, options.source, schema, options.source_format, **source_options
    )


def _build_replay_source(context: Context) -> StoredFiles:
    options = context.options
    schema = options.source_schema or schemas.SEARCH_RESULT
    return StoredFiles(context.spark, options.source, schema, options.source_format)


def _run_streaming_job(
    context: Context, job: Callable[..., StreamingQuery], *args, **extra
) -> None:
    """Start a streaming job with the given source and sinks, and wait for it to terminate."""
    options = context.options
    query = job(
        *args,
        options.checkpoint,
        settings=context.settings,
        every=options.every,
        **extra,
    )
    query.awaitTermination()


def publish(context: Context) -> None:
    """Publish matching search results to the topic, skipping a post that was just sent."""
    _run_streaming_job(
        context,
        producer.publish_search_feed,
        _read_source_stream(context),
        _build_topic(context),
    )


def _run_replay_job(
    context: Context, job: Callable[..., DataFrame], *sinks: object
) -> None:
    options = context.options
    source = _build_replay_source(context)
    job(
        source,
        *sinks,
        options.checkpoint,
        options.batches,
        context.settings,
        options.growing,
    )


def replay(context: Context) -> None:
    """Replay historical search results from unordered files to the topic in batches."""
    _run_replay_job(context, replay_to_topic, _build_topic(context))


def ingest_history(context: Context) -> None:
    """Ingest historical search results from unordered files into the raw lake."""
    _run_replay_job(context, replay_to_lake, context.lake, context.quarantine)


def account_history(context: Context) -> None:
    """Rebuild the account profile history table from stored search results."""
    context.marts.replace(
        accounts.TABLE_NAME,
        accounts.profile_history(_build_replay_source(context).read()),
    )


def route(context: Context) -> None:
    """Write search results to a Parquet partition for each named search they match."""
    options = context.options
    try:
        routed = route_searches(_read_source_stream(context), dict(options.route))
    except SearchError as error:
        raise UsageError(str(error)) from error
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = routed.writeStream.partitionBy("search").trigger(**trigger)
    writer.start(
        options.output, "parquet", checkpointLocation=options.checkpoint
    ).awaitTermination()


def publish_thinned(context: Context) -> None:
    """Publish each feed's latest matching post per six-second window to the topic."""
    wait = context.options.wait
    _run_streaming_job(
        context,
        thinning.thin_to_topic,
        _read_source_stream(context),
        _build_topic(context),
        wait=wait,
    )


def land(context: Context) -> None:
    """Write the topic's messages to the raw lake."""
    _run_streaming_job(
        context,
        landing.land_topic,
        _build_topic(context).subscribe(),
        context.lake,
        context.quarantine,
    )


def ingest(context: Context) -> None:
    """Ingest matching search results directly into the raw lake, without a topic."""
    _run_streaming_job(
        context,
        landing.ingest_feed,
        _read_source_stream(context),
        context.lake,
        context.quarantine,
    )


def topic_to_marts(context: Context) -> None:
    """Ingest the topic into the lake, load every changed day and rebuild the marts."""
    messages = _build_topic(context).subscribe()
    flows.run_topic_to_marts(
        messages, context.stores, context.options.checkpoint, context.settings
    )


def live_facts(context: Context) -> None:
    """Curate the topic's messages directly into the fact table and the search index."""
    _run_streaming_job(
        context,
        curation.curate_topic,
        _build_topic(context).subscribe(),
        context.stores,
    )


def live_thinned(context: Context) -> None:
    """Maintain a table of each feed's latest post per six-second window."""
    table = thinning.downsampled_feed_table(context.spark, context.options.table)
    _run_streaming_job(
        context, thinning.thin_to_table, _read_source_stream(context), table
    )


def live_demand(context: Context) -> None:
    """Maintain distinct post counts per keyword in a sliding one-hour window of search results."""
    table = sliding.sliding_demand_table(context.spark, context.options.table)
    _run_streaming_job(
        context,
        sliding.follow_sliding_demand,
        _read_source_stream(context),
        table,
        context.quarantine,
    )


def live_daily_mart(context: Context) -> None:
    """Maintain a table of post counts per day and keyword from a stream of fact rows."""
    table = marts.daily_mart_table(context.spark, context.options.table)
    _run_streaming_job(
        context,
        marts.follow_daily_mart,
        _read_source_stream(context, schemas.FACT),
        table,
    )


def live_leaderboard(context: Context) -> None:
    """Maintain a table of each day's most active accounts from a stream of fact rows."""
    table = marts.leaderboard_table(context.spark, context.options.table)
    _run_streaming_job(
        context,
        marts.follow_leaderboard,
        _read_source_stream(context, schemas.FACT),
        table,
    )


def live_sessions(context: Context) -> None:
    """Maintain a table of each account's activity sessions from a stream of fact rows."""
    table = sessions.sessions_table(context.spark, context.options.table)
    _run_streaming_job(
        context,
        sessions.follow_sessions,
        _read_source_stream(context, schemas.FACT),
        table,
    )


def _add_file_options(command: ArgumentParser) -> None:
    command.add_argument("--source", required=True, help="folder of the input files")
    command.add_argument(
        "--source-format", choices=["parquet", "json"], default="parquet"
    )
    command.add_argument("--source-schema", help="its columns as DDL, if it has more")


def _add_source_options(command: ArgumentParser) -> None:
    _add_file_options(command)
    add_key_value_option(command, "--source-option", "option of Spark's file source")


def _add_batch_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--batches", type=int, metavar="N", help="by default as the size needs"
    )
    command.add_argument(
        "--growing", action="store_true", help="go on with later arrivals"
    )


def _add_route_options(command: ArgumentParser) -> None:
    add_key_value_option(command, "--route", "a name and its search expression")
    command.add_argument("--output", required=True, help="folder of the routed results")


def _add_topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help=f"folder, or {KAFKA_PREFIX}SERVERS/NAME"
    )
    add_key_value_option(
        command, "--topic-option", "option of Spark's Kafka connector or file source"
    )


def _add_table_option(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="folder of the table to keep")


def _add_wait_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--wait", default="1 minute", help="how long a tick stays open"
    )


def add_commands(add_command: AddCommand) -> None:
    def add_stream_command(
        handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        command = add_command(handler)
        command.add_argument(
            "--checkpoint", required=True, help="folder for this job's progress"
        )
        if handler not in (topic_to_marts, replay, ingest_history):
            command.add_argument(
                "--every", metavar="INTERVAL", help='keep running, as "1 minute"'
            )
        for add_options in option_groups:
            add_options(command)

    add_stream_command(publish, _add_source_options, _add_topic_options)
    add_stream_command(
        publish_thinned, _add_source_options, _add_topic_options, _add_wait_option
    )
    add_stream_command(ingest, _add_source_options)
    add_stream_command(
        replay, _add_file_options, _add_topic_options, _add_batch_options
    )
    add_stream_command(ingest_history, _add_file_options, _add_batch_options)
    add_stream_command(route, _add_source_options, _add_route_options)
    _add_file_options(add_command(account_history))
    for handler in (land, topic_to_marts, live_facts):
        add_stream_command(handler, _add_topic_options)
    for handler in (
        live_thinned,
        live_demand,
        live_daily_mart,
        live_leaderboard,
        live_sessions,
    ):
        add_stream_command(handler, _add_source_options, _add_table_option)
