"""Filter and tag posts by the keywords they mention, and add local dates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    when,
)

from postpulse.functions.keywords import keyword_flags, keyword_mask, mentions_any
from postpulse.functions.patterns import validate_pattern, matches
from postpulse.functions.search import matches_search
from postpulse.functions.times import local_date
from postpulse.settings import Settings


def filter_by_keywords(
    df: DataFrame, keywords: Sequence[str], text_col: str = "full_text"
) -> DataFrame:
    """Keep rows whose text contains any of the keywords."""
    return df.filter(mentions_any(col(text_col), keywords))


def is_wanted(settings: Settings) -> Column:
    """Build a predicate matching the search expression, or any keyword if no search is set."""
    text = col("full_text")
    if settings.search is None:
        return mentions_any(text, settings.keywords)
    return matches_search(text, settings.search)


def _explode_labels(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in ``label_col``."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    # Project the conditions as a separate column to allow common subexpression elimination.
    labelled = df.withColumn(label_col, labels.cast("array<string>"))
    return labelled.withColumn(label_col, explode_outer(label_col)).filter(
        col(label_col).isNotNull()
    )


def route_searches(
    results: DataFrame, searches: Mapping[str, str], text_col: str = "full_text"
) -> DataFrame:
    """Emit each row once per matching search expression, with its name in ``search``.

    Supports batch and streaming input, in one scan and without a shuffle. A malformed expression
    raises ``SearchError`` immediately, before any row is read.
    """
    conditions = {
        name: matches_search(col(text_col), search) for name, search in searches.items()
    }
    return _explode_labels(results, conditions, "search")


def tag_patterns(
    df: DataFrame, patterns: Sequence[tuple[str, str]], text_col: str = "tweet"
) -> DataFrame:
    """Emit each row once per label that has a matching regex, with the label in ``keyword``.

    An invalid pattern raises ``ValueError`` immediately, before any row is read.
    """
    conditions: dict[str, Column] = {}
    for label, pattern in patterns:
        validate_pattern(df.sparkSession, pattern)
        conditions[label] = conditions.get(label, lit(False)) | matches(
            col(text_col), pattern
        )
    return _explode_labels(df, conditions, "keyword")


def with_keyword_mask(
    df: DataFrame, keywords: Sequence[str], text_col: str = "tweet"
) -> DataFrame:
    """Add ``mask``, a bitmask of the keywords in the row's text."""
    return df.withColumn("mask", keyword_mask(col(text_col), keywords))


def explode_keyword_mask(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Emit each row once per ``keyword`` set in its ``mask``."""
    flags = keyword_flags(col("mask"), keywords)
    labels = array(*(when(flag, keyword) for keyword, flag in flags.items()))
    return df.withColumn("keyword", explode(labels)).filter(col("keyword").isNotNull())


def tag_keywords(
    df: DataFrame, keywords: Sequence[str], text_col: str = "tweet"
) -> DataFrame:
    """Emit each row once per ``keyword`` that its text contains, in one scan."""
    return explode_keyword_mask(
        with_keyword_mask(df, keywords, text_col), keywords
    ).drop("mask")


def with_date(facts: DataFrame, settings: Settings) -> DataFrame:
    """Add ``date``, the local date of ``created_at``."""
    return facts.withColumn("date", local_date(col("created_at"), settings.mart_zone))


def exclude_dates(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows whose ``date`` is null or excluded."""
    day = col("date")
    return df.filter(day.isNotNull() & ~day.isin(*settings.excluded_dates))


def dated_facts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Add ``date`` to fact rows for a time series, dropping null and excluded dates."""
    return exclude_dates(with_date(facts, settings), settings)


def dated_mentions(facts: DataFrame, settings: Settings) -> DataFrame:
    """Emit each row of ``dated_facts`` once per ``keyword`` that it mentions."""
    return tag_keywords(dated_facts(facts, settings), settings.keywords)


def create_keywords_df(spark: SparkSession, keywords: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per keyword."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(keywords))).alias("keyword")
    )


def sum_per_keyword(df: DataFrame, keywords: Sequence[str], *columns: str) -> DataFrame:
    """Sum columns by ``keyword``, filling in zeros for keywords with no rows."""
    all_keywords = create_keywords_df(df.sparkSession, keywords)
    padded = df.select("keyword", *columns).unionByName(
        all_keywords, allowMissingColumns=True
    )
    sums = (coalesce(F.sum(column), lit(0)).alias(column) for column in columns)
    return padded.groupBy("keyword").agg(*sums)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source in ``label_col``. Missing columns are null."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
