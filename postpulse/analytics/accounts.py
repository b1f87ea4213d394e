"""Account dimension (SCD Type 2): each account's profile versions and their validity intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postpulse.operators.ordering import with_slice
from postpulse.sources.scratch import store

TABLE_NAME = "account_profiles"
SLICE_ROWS = 5_000

_PARTITION_COLS = ["user_id", "slice"]
_ORDER_COLS = ["fetched_at", "arrival"]


def _stretches(results: DataFrame, slice_rows: int) -> DataFrame:
    """Group an account's fetches into runs with an unchanged profile, numbered from 1 per slice."""
    valid = results.filter(
        col("user.id").isNotNull() & col("user.screen_name").isNotNull()
    )
    snapshots = valid.select(
        col("user.id").alias("user_id"),
        struct(col("user.screen_name").alias("user_name"), "user.location").alias(
            "profile"
        ),
        col("user.followers_count").alias("followers"),
        *_ORDER_COLS,
    )
    slice_window = Window.partitionBy(*_PARTITION_COLS).orderBy(*_ORDER_COLS)
    follower_snapshot = when(
        col("followers").isNotNull(), struct(*_ORDER_COLS, "followers")
    )
    return (
        with_slice(snapshots, ["user_id", *_ORDER_COLS], slice_rows)
        .withColumn(
            "changed", ~col("profile").eqNullSafe(lag("profile").over(slice_window))
        )
        .withColumn("stretch", count_if("changed").over(slice_window))
        .groupBy(*_PARTITION_COLS, "stretch", "profile")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            count("*").alias("fetches"),
            F.max(follower_snapshot).alias("last_count"),
        )
    )


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) from run number to version for each account and slice."""
    slices = runs.groupBy(*_PARTITION_COLS).agg(
        min_by("profile", "stretch").alias("first"),
        max_by("profile", "stretch").alias("last"),
        count("*").alias("stretches"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    continues_previous = (
        col("first").eqNullSafe(lag("last").over(user_window)).cast("long")
    )
    offset = F.sum("begun").over(user_window) - col("stretches")
    new_version_counts = slices.withColumn(
        "begun", col("stretches") - continues_previous
    )
    return new_version_counts.select(*_PARTITION_COLS, offset.alias("shift"))


def profile_history(results: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build the profile history, with one row per account and ``version``.

    A version is a maximal run of consecutive fetches with the same name and location. It is valid
    until the next version's first fetch, and ``followers`` is its latest non-null follower count.
    Marts count posts by screen name; this table links all screen names of a ``user_id``.
    High-volume accounts are split into slices, so no window partition holds all of their fetches,
    however often the profile changes.
    """
    runs = store(_stretches(results, slice_rows))
    runs_with_offsets = runs.join(_compute_version_offsets(runs), _PARTITION_COLS)
    # Emit each run for the previous version as well, to supply that version's valid_to.
    lookback = explode(lit([0, 1])).alias("back")
    is_own_version = col("back") == 0
    version = (col("stretch") + col("shift") - col("back")).alias("version")
    versions = (
        runs_with_offsets.select("*", lookback)
        .groupBy("user_id", version)
        .agg(
            F.min(when(is_own_version, col("profile"))).alias("profile"),
            F.min(when(is_own_version, col("valid_from"))).alias("valid_from"),
            F.min(when(~is_own_version, col("valid_from"))).alias("valid_to"),
            F.sum(when(is_own_version, col("fetches"))).alias("fetches"),
            F.max(when(is_own_version, col("last_count")))["followers"].alias(
                "followers"
            ),
        )
    )
    return versions.filter(col("version") > 0).select(
        "user_id",
        "version",
        "profile.*",
        "valid_from",
        "valid_to",
        "fetches",
        "followers",
    )
