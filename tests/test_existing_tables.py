"""Tests for repairing daily partitions and overwriting marts in existing catalog tables."""

from datetime import UTC, date, timedelta

import pytest

from postpulse.analytics.marts import stack_marts
from postpulse.plans.marts import refresh_marts, update_marts
from postpulse.plans.repairing import repair_stale_days
from postpulse.queries.sandbox import create_namespace
from postpulse.schemas import LAKE_RECORD
from postpulse.sources.existing import ExistingMarts
from tests.build import (
    DAY,
    NOON,
    make_fact,
    make_facts_df,
    make_df,
    make_lake_record,
    post,
)
from tests.compare import assert_rows

EARLIER = date(2023, 2, 6)
LATER = date(2023, 2, 8)
YESTERDAY = NOON - timedelta(days=1)
TOMORROW = NOON + timedelta(days=1)

# A test record's ingestion time is noon plus `arrival` microseconds.
LAST_LOAD_TIME = (NOON + timedelta(microseconds=10)).replace(tzinfo=UTC)


@pytest.fixture
def namespace(spark):
    return create_namespace(spark)


def test_repair_rejects_table_not_partitioned_by_date(spark, stores, namespace):
    make_facts_df(spark, [make_fact(1)]).write.saveAsTable(
        table := f"{namespace}.history"
    )
    stores.lake.land(make_df(spark, [make_lake_record(11, post(2))], LAKE_RECORD))
    with pytest.raises(ValueError, match="one date column"):
        repair_stale_days(stores.lake, LAST_LOAD_TIME, table, stores.quarantine)
    assert_rows(spark.table(table), [make_fact(1)])


def test_refresh_preserves_mart_schema_and_removes_stale_rows(
    spark, namespace, configured
):
    daily = f"{namespace}.total_tweet_daily_per_keyword"
    top_users = f"{namespace}.most_active_user"
    stale_df = spark.sql(
        "SELECT 9 AS TOTAL, 'x' AS note, 'emas' AS keyword, DATE '2000-01-01' date"
    )
    stale_df.write.saveAsTable(daily, "orc", partitionBy="date")
    spark.sql("SELECT 1L rank, 'x' user_name, 9L total_tweet").write.saveAsTable(
        top_users, "json"
    )
    assert spark.table(daily).count() == spark.table(top_users).count() == 1

    existing_marts = ExistingMarts(spark, namespace)
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        refresh_marts(
            make_facts_df(spark, [make_fact(1), make_fact(2)]), existing_marts
        )
    assert spark.table(daily).dtypes == stale_df.dtypes
    assert_rows(spark.table(daily), [(2, None, "saham", DAY)])
    assert_rows(spark.newSession().table(top_users), [(1, "ana", 2)])
    refresh_marts(make_facts_df(spark, [make_fact(1, "emas")]), existing_marts)
    assert spark.table(daily).count() == spark.table(top_users).count() == 0
    assert_rows(spark.table(f"{namespace}.total_tweet"), [(1,)])


def test_mart_is_unchanged_after_schema_mismatch_or_query_failure(spark, namespace):
    spark.range(3).write.saveAsTable(f"{namespace}.numbers")
    existing_marts = ExistingMarts(spark, namespace)
    with pytest.raises(ValueError, match="no column total"):
        existing_marts.replace("numbers", spark.range(1).toDF("total"))
    with pytest.raises(Exception, match="lost"):
        existing_marts.replace(
            "numbers", spark.range(1).selectExpr("bigint(raise_error('lost')) AS id")
        )
    assert spark.table(f"{namespace}.numbers").count() == 3
