"""Validate topic messages and assign each to its partition in the raw lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, octet_length, when

from postpulse.functions.times import parse_time_ignoring_offset, local_date
from postpulse.operators.payloads import decode_json

# Key prefix for exported records.
RECORD_PREFIX = "investasi"


def record_key(day: Column, id_str: Column, prefix: str = RECORD_PREFIX) -> Column:
    """Build the key that identifies a record outside the lake."""
    return format_string("%s-%s/tweet-%s.json", lit(prefix), day.cast("string"), id_str)


def route_posts(df: DataFrame, post: Column, timezone: str) -> DataFrame:
    """Add ``id_str``, ``local_date`` and ``status`` (``no_id``, ``bad_time`` or ``ok``).

    The date comes from the post's event time, ignoring its UTC offset, not from its arrival time.
    There is no watermark, so late data is never dropped.
    """
    keyed = df.withColumns(
        {
            "id_str": post["id_str"],
            "local_date": local_date(
                parse_time_ignoring_offset(post["created_at"]), timezone
            ),
        }
    )
    status = (
        when(col("id_str").isNull(), "no_id")
        .when(col("local_date").isNull(), "bad_time")
        .otherwise("ok")
    )
    return keyed.withColumn("status", status)


def route_messages(messages: DataFrame, timezone: str) -> DataFrame:
    """Decode messages to ``post`` and route them; ``status`` may also be ``empty`` or ``unreadable``."""
    status = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(col("post").isNull(), "unreadable")
        .otherwise(col("status"))
    )
    return route_posts(decode_json(messages), col("post"), timezone).withColumn(
        "status", status
    )


def select_rejected_messages(routed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with ``status`` renamed to ``reason``."""
    return routed.filter(col("status") != "ok").withColumnRenamed("status", "reason")
