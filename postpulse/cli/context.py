"""Common CLI options, and the settings and stores built from them."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession

from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.existing import ExistingMarts
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.search_index import ElasticsearchIndex, FolderIndex, SearchIndex
from postpulse.sources.stores import Stores
from postpulse.sources.warehouse import FactTable, Marts, MartStore

ELASTICSEARCH_PREFIX = "elasticsearch:"

# A handler's name and docstring become the command's name and help. It may return an exit code.
Command = Callable[["Context"], int | None]
AddCommand = Callable[[Command], argparse.ArgumentParser]


class UsageError(ValueError):
    """Raised when command-line options are missing, invalid or incompatible."""


def _parse_list(text: str) -> tuple[str, ...]:
    return tuple(item for item in text.split(",") if item)


def _parse_dates(text: str) -> tuple[date, ...]:
    return tuple(map(date.fromisoformat, _parse_list(text)))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def add_key_value_option(
    parser: argparse._ActionsContainer, flag: str, help_text: str
) -> None:
    """Add a repeatable ``KEY=VALUE`` option."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    stores = parser.add_argument_group("stores")
    stores.add_argument(
        "--root", help="folder of every store that is not placed on its own"
    )
    stores.add_argument("--lake", help="folder of the raw lake")
    stores.add_argument("--facts", help="folder of the fact table")
    stores.add_argument("--marts", help="folder of the marts")
    stores.add_argument(
        "--index", help=f"folder of the search index, or {ELASTICSEARCH_PREFIX}NAME"
    )
    stores.add_argument("--quarantine", help="folder of the rejected rows")
    stores.add_argument(
        "--namespace", help="namespace of facts and marts in Spark's catalog"
    )
    stores.add_argument(
        "--existing-marts",
        metavar="NAMESPACE",
        help="overwrite the ordinary mart tables there",
    )
    add_key_value_option(
        stores, "--index-option", "option of the Elasticsearch connector"
    )

    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--keywords", type=_parse_list, default=DEFAULTS.keywords, metavar="A,B"
    )
    settings.add_argument(
        "--search", metavar="EXPRESSION", help="what to pass on, not by keyword"
    )
    add_key_value_option(
        settings,
        "--pattern",
        "a keyword and a regular expression by which marts count it",
    )
    settings.add_argument(
        "--languages", type=_parse_list, default=DEFAULTS.languages, metavar="A,B"
    )
    settings.add_argument(
        "--lake-zone", default=DEFAULTS.lake_zone, help="zone of day folders"
    )
    settings.add_argument(
        "--mart-zone", default=DEFAULTS.mart_zone, help="zone or offset of marts"
    )
    settings.add_argument(
        "--excluded-dates",
        type=_parse_dates,
        default=DEFAULTS.excluded_dates,
        metavar="DATE,DATE",
    )
    settings.add_argument(
        "--top-users", type=int, default=DEFAULTS.top_users, metavar="N"
    )
    settings.add_argument(
        "--min-posts", type=int, default=DEFAULTS.min_posts, metavar="N"
    )
    settings.add_argument(
        "--corrected-cleaning",
        action="store_true",
        help="keep edge letters and don't join lines",
    )
    return parser


@dataclass
class Context:
    """A command's runtime context. Stores are created lazily, so unused ones need no location."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def settings(self) -> Settings:
        options = self.options
        cleaning_overrides = (
            {"edge_chars": "", "line_feed": " "} if options.corrected_cleaning else {}
        )
        try:
            return Settings(
                keywords=options.keywords,
                languages=options.languages,
                lake_zone=options.lake_zone,
                mart_zone=options.mart_zone,
                excluded_dates=options.excluded_dates,
                top_users=options.top_users,
                min_posts=options.min_posts,
                search=options.search,
                patterns=tuple(options.pattern),
                **cleaning_overrides,
            )
        except ValueError as error:
            raise UsageError(str(error)) from error

    def place(self, store: str) -> str:
        location = getattr(self.options, store)
        if not location and not self.options.root:
            raise UsageError(f"give --{store} or --root")
        return location or f"{self.options.root}/{store}"

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.place("lake"))

    @cached_property
    def facts(self) -> FactTable:
        time_zone = self.settings.lake_zone
        return FactTable(
            self.spark, self.place("facts"), time_zone, self.options.namespace
        )

    @cached_property
    def marts(self) -> MartStore:
        if self.options.existing_marts:
            return ExistingMarts(self.spark, self.options.existing_marts)
        return Marts(self.spark, self.place("marts"), self.options.namespace)

    @cached_property
    def index(self) -> SearchIndex:
        location = self.place("index")
        if location.startswith(ELASTICSEARCH_PREFIX):
            connector_options = dict(self.options.index_option)
            return ElasticsearchIndex(
                self.spark, location[len(ELASTICSEARCH_PREFIX) :], connector_options
            )
        return FolderIndex(self.spark, location)

    @cached_property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.place("quarantine"))

    @cached_property
    def stores(self) -> Stores:
        return Stores(self.lake, self.facts, self.marts, self.index, self.quarantine)
