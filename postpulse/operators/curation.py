"""Filter, validate and clean posts for the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from postpulse.functions.text import clean_text, looks_like_repost
from postpulse.functions.times import parse_post_time
from postpulse.operators.latest import latest_per_key
from postpulse.operators.payloads import decode_json
from postpulse.schemas import FACT_COLUMNS
from postpulse.settings import Settings

CURATION_STATUSES = (
    "unreadable",
    "no_text",
    "reposts",
    "other_language",
    "bad_time",
    "curated",
)

# Statuses that indicate malformed data, as opposed to valid posts that are filtered out.
INVALID_STATUSES = ("unreadable", "bad_time")


def project_posts(posts: DataFrame) -> DataFrame:
    """Select the five fact columns from raw posts, leaving text and timestamp unprocessed."""
    return posts.select(
        "id",
        "created_at",
        col("user.screen_name").alias("user_name"),
        col("full_text").alias("tweet"),
        col("lang").alias("language"),
    )


def drop_reposts(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Drop reposts and posts with null text. Run this before text cleaning, which removes ``@``."""
    return posts.filter(~looks_like_repost(col(text_col)))


def keep_languages(
    posts: DataFrame, languages: Sequence[str], language_col: str = "language"
) -> DataFrame:
    """Keep posts whose language code exactly matches one of ``languages``."""
    return posts.filter(col(language_col).isin(*languages))


def curate_posts(
    posts: DataFrame, settings: Settings, strict: bool = False
) -> DataFrame:
    """Convert original posts in the configured languages to cleaned, timestamped fact rows.

    Supports batch and streaming input. A post with an invalid timestamp is dropped, or fails the
    job if ``strict`` is set.
    """
    filtered = keep_languages(drop_reposts(project_posts(posts)), settings.languages)
    cleaned_cols = {
        "created_at": parse_post_time(col("created_at"), strict),
        "tweet": clean_text(col("tweet"), settings.edge_chars, settings.line_feed),
    }
    return filtered.withColumns(cleaned_cols).filter(col("created_at").isNotNull())


def _curation_status(post: Column, created_at: Column, settings: Settings) -> Column:
    return (
        when(post.isNull(), "unreadable")
        .when(post["full_text"].isNull(), "no_text")
        .when(looks_like_repost(post["full_text"]), "reposts")
        .when(
            post["lang"].isNull() | ~post["lang"].isin(*settings.languages),
            "other_language",
        )
        .when(created_at.isNull(), "bad_time")
        .otherwise("curated")
    )


def classify_payloads(df: DataFrame, settings: Settings) -> DataFrame:
    """Decode ``payload`` into the fact columns and a ``verdict``.

    ``verdict`` is the first matching status in ``CURATION_STATUSES``. To reduce shuffle size, only
    curated rows get a ``tweet`` and only invalid rows keep their ``payload``.
    """
    post, status = col("post"), col("verdict")
    tweet = clean_text(post["full_text"], settings.edge_chars, settings.line_feed)
    parsed = decode_json(df).withColumn(
        "created_at", parse_post_time(post["created_at"])
    )
    classified = parsed.withColumn(
        "verdict", _curation_status(post, col("created_at"), settings)
    )
    return classified.withColumns(
        {
            "id": post["id"],
            "user_name": post["user"]["screen_name"],
            "tweet": when(status == "curated", tweet),
            "language": post["lang"],
            "payload": when(status.isin(*INVALID_STATUSES), col("payload")),
        }
    ).drop("post")


def get_latest_writes(records: DataFrame) -> DataFrame:
    """Return the latest write per lake partition and record id, even if it is unreadable.

    ``writes`` holds the total number of writes for the record.
    """
    if "writes" not in records.columns:
        records = records.withColumn("writes", lit(1))
    return latest_per_key(records, ["local_date", "id_str"], summed=["writes"])


def classify_records(records: DataFrame, settings: Settings) -> DataFrame:
    """Return one classified row per lake record, based on its latest write."""
    return get_latest_writes(classify_payloads(records, settings))


def select_curated_rows(classified: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the fact columns and ``extra_cols`` from the curated rows."""
    return classified.filter(col("verdict") == "curated").select(
        *FACT_COLUMNS, *extra_cols
    )


def select_invalid_rows(classified: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with ``verdict`` renamed to ``reason``."""
    return classified.filter(col("verdict").isin(*INVALID_STATUSES)).withColumnRenamed(
        "verdict", "reason"
    )
