"""Account erasure across the stores and their derived tables."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    sha2,
    when,
)

from postpulse.operators.joins import fits_broadcast, lookup_join
from postpulse.operators.payloads import decode_json
from postpulse.plans.marts import refresh_marts
from postpulse.plans.summaries import summary_tables
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.locator import PostLocator
from postpulse.sources.scratch import Scratch, stored
from postpulse.sources.stores import Stores
from postpulse.sources.table import WRITE_COLUMN, Table
from postpulse.sources.warehouse import Marts

WithAuthors = Callable[[DataFrame], DataFrame]


def with_lake_authors(writes: DataFrame) -> DataFrame:
    """Add ``author`` and ``post`` (the record key) to lake writes."""
    decoded = decode_json(writes, "user STRUCT<screen_name: STRING>")
    return decoded.withColumns(
        {"author": col("post.user.screen_name"), "post": col("id_str")}
    )


def with_fact_authors(rows: DataFrame) -> DataFrame:
    """Add ``author`` and ``post`` (the id as a string) to fact rows or index documents."""
    return rows.withColumns(
        {"author": col("user_name"), "post": col("id").cast("string")}
    )


def _payload_digest() -> Column:
    return sha2(col("payload").cast("binary"), 256)


def with_rejected_authors(rejected: DataFrame) -> DataFrame:
    """Add ``author`` and ``post`` to quarantined posts and fact rows.

    Unparseable rows have no author or id, so ``post`` falls back to the payload digest.
    """
    fields = (
        "id STRING, id_str STRING, user STRUCT<screen_name: STRING>, user_name STRING"
    )
    return decode_json(rejected, fields).withColumns(
        {
            "author": coalesce("post.user.screen_name", "post.user_name"),
            "post": coalesce("post.id_str", "post.id", _payload_digest()),
        }
    )


def with_counted_authors(counts: DataFrame) -> DataFrame:
    """Add ``author`` and a null ``post`` to summary counts, which have no post id."""
    return counts.withColumns(
        {"author": col("user_name"), "post": lit(None).cast("string")}
    )


def _find_posts_with_other_authors(
    erased_ids: DataFrame, author_dfs: Iterable[DataFrame], is_erased_author: Column
) -> DataFrame:
    """Return the ``erased_ids`` that also occur in a row with a different or null author.

    Only ids are shuffled, and partial aggregation deduplicates them within each task.
    """
    posts = erased_ids.withColumn("other", lit(False))
    for df in author_dfs:
        other_posts = df.filter(~is_erased_author).select(
            "post", lit(True).alias("other")
        )
        posts = posts.unionByName(other_posts, allowMissingColumns=True)
    flags = (bool_or(flag).alias(flag) for flag in ("erased", "other"))
    return posts.groupBy("post").agg(*flags).filter("erased AND other").drop("other")


def _to_tombstones(changes: DataFrame) -> DataFrame:
    """Replace each ``erased`` document with a tombstone so an older version cannot reappear."""
    is_retained = ~col("erased")
    masked_columns = {name: when(is_retained, col(name)) for name in FACT_COLUMNS}
    return changes.withColumns(
        {**masked_columns, "present": is_retained & col("present")}
    )


def erase_accounts(
    stores: Stores,
    names: Collection[str],
    ledger_path: str,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Delete the accounts' posts from all three stores and rebuild the marts.

    Names are compared in lower case. If any row in any store attributes a post to one of the
    accounts, every copy is deleted, including unparseable or overwritten writes and those under
    another name. The post ids are written to a ledger before anything is deleted, so the next run
    completes an interrupted one.

    The names and ids are also removed from the summary counts and the id lookup. The quarantine is
    purged of the same posts, and of unparseable rows whose payload matches an erased lake write.
    The ids alone remain in the ledger and in the index's tombstones.

    Superseded folders may still contain copies. Those written by this run are deleted. The library
    never deletes other runs' folders, so their paths are returned, and the erasure is incomplete
    until their owner has deleted them.
    """
    if not isinstance(stores.index, Table):
        raise TypeError("erasure needs an index in a folder")
    ledger = Table(stores.lake.spark, ledger_path, "post STRING")
    is_erased_author = coalesce(
        lower("author").isin(*(name.lower() for name in names)), lit(False)
    )
    tables = {
        stores.lake: with_lake_authors,
        stores.facts: with_fact_authors,
        stores.index: with_fact_authors,
    }
    snapshots = {table: table.folders() for table in tables}
    author_dfs = {
        table: tables[table](table.read_apart(snapshots[table])) for table in tables
    }
    post_ids, matched_folders = ledger.read(), {}
    with Scratch(ledger.spark) as scratch:
        for table, df in author_dfs.items():
            partition_cols = filter(None, [WRITE_COLUMN, table.day_column])
            matches = scratch.store(
                df.filter(is_erased_author).select("post", *partition_cols)
            )
            matched_folders[table] = table.folders_of(matches, snapshots[table])
            post_ids = post_ids.union(matches.select("post"))
        ledger.replace(post_ids.dropna().distinct())
    erased_ids = ledger.read().withColumn("erased", lit(True))

    def erase_from(table: Table, with_authors: WithAuthors, keys: DataFrame) -> None:
        def flag_erased(df: DataFrame) -> DataFrame:
            joined = lookup_join(with_authors(df), keys, "post")
            return joined.withColumn("erased", is_erased_author | isnotnull("erased"))

        known_folders = matched_folders.get(table, ())
        if affected_folders := table.folders_holding(
            lambda df: flag_erased(df).filter("erased"), known_folders
        ):
            df = flag_erased(table.read(affected_folders))
            retained = (
                _to_tombstones(df)
                if table is stores.index
                else df.filter(~col("erased"))
            )
            table.write(retained, affected_folders)
        table.remove_own_leftovers()

    # Purge the quarantine first, since only the lake can link unparseable rows to an author.
    if stores.quarantine.folders():
        writes = stores.lake.read().withColumn("post", col("id_str"))
        digests = lookup_join(writes, erased_ids, "post", "inner").select(
            _payload_digest(), "erased"
        )
        with stored(erased_ids.union(digests).dropna().distinct()) as keys:
            erase_from(stores.quarantine, with_rejected_authors, keys)

    tables |= dict.fromkeys(summary_tables(stores.facts), with_counted_authors)
    with Scratch(ledger.spark) as scratch:
        # Joining a large ledger shuffles full rows, so skip ids the author filter already covers.
        lookup_ids = erased_ids
        if not fits_broadcast(erased_ids):
            lookup_ids = scratch.store(
                _find_posts_with_other_authors(
                    erased_ids, author_dfs.values(), is_erased_author
                )
            )
        for table, with_authors in tables.items():
            is_unchanged = table.folders() == snapshots.get(table)
            erase_from(table, with_authors, lookup_ids if is_unchanged else erased_ids)
    locator = PostLocator(stores.facts)
    if locator.lists_any(erased_ids.select(col("post").try_cast("long").alias("id"))):
        locator.rebuild()
    refresh_marts(stores.facts.posts(), stores.marts, settings)
    purged_tables = [*tables, stores.quarantine]
    if isinstance(stores.marts, Marts):
        purged_tables.append(stores.marts.written["most_active_user"])
        purged_tables[-1].remove_own_leftovers()
    return [path for table in purged_tables for path in table.unused_paths()]
