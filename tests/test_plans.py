"""Test the physical plan properties that the jobs need in order to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from postpulse.analytics import marts
from postpulse.operators.curation import select_curated_rows, classify_payloads
from postpulse.queries.listing import all_queries
from postpulse.settings import DEFAULTS
from postpulse.sources.datasets import read_table

SINGLE_SCAN_QUERIES = [
    "approx_audience_overlap",
    "approx_fetch_delay",
    "approx_heavy_posters",
    "author_concentration",
    "author_retention",
    "cleaning_keyword_loss",
    "collection_gaps",
    "curation_funnel",
    "daily_people_and_share",
    "demand_by_language",
    "demand_by_location",
    "demand_spikes",
    "demand_trend",
    "demand_without_promotions",
    "engagement_per_keyword",
    "forecast_daily_demand",
    "keyword_co_mentions",
    "late_arrival_audit",
    "redelivery_audit",
    "repost_filter_audit",
    "thin_feed",
    "thinning_bias",
    "top_hashtags_daily",
    "top_users_per_keyword",
]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_query_plan(
        all_queries()[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.fixture
def facts(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.001"), "post_facts")


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_once_without_joins_or_python_udfs(plan, name):
    query_plan = plan(name)
    assert query_plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python", query_plan)


@pytest.mark.parametrize(
    "name",
    [
        "clean_post_text",
        "parse_post_times",
        "tag_post_keywords",
        "curate_search_results",
        "route_by_search_expression",
    ],
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_keyword_marts_scan_once_with_column_pruning(facts):
    mentions_df = marts.timed_mentions(facts)
    assert re.findall(
        r"ReadSchema: (.*)", get_query_plan(marts.per_keyword(mentions_df))
    ) == ["struct<tweet:string>"]
    daily_plan = get_query_plan(marts.daily_per_keyword(mentions_df))
    assert re.findall(r"ReadSchema: (.*)", daily_plan) == [
        "struct<created_at:timestamp,tweet:string>"
    ]
    assert daily_plan.count("Exchange") == 1


def test_top_n_queries_apply_limit_before_shuffle(plan, facts):
    assert "TakeOrderedAndProject" in get_query_plan(marts.most_active_user(facts))
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_users_per_keyword"))


def test_language_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(lang,in\)", plan("curate_search_results")
    )


def test_filters_do_not_duplicate_payload_parsing_or_cleaning(spark, data_dir):
    records_df = read_table(spark, str(data_dir / "sf0.001"), "lake_records")
    query_plan = get_query_plan(
        select_curated_rows(classify_payloads(records_df, DEFAULTS))
    )
    assert query_plan.count("StructField(full_text") == 1
    assert query_plan.count("regexp_replace") == 4


def test_curation_funnel_skips_text_cleaning_and_payload_shuffle(plan):
    funnel_plan = plan("curation_funnel")
    assert "regexp_replace" not in funnel_plan and "max_by(payload" not in funnel_plan
