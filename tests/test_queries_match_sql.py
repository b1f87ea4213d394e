"""Compare each query with its reference SQL on typical, edge-case, all-null and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.queries.listing import all_queries
from postpulse.queries.plain_sql import plain_sql
from postpulse.sources.datasets import TABLE_SCHEMAS
from tests.awkward import make_edge_case_tables, make_null_tables
from tests.build import write_dataset
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_QUERIES = plain_sql()
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_QUERIES]


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, tmp_path_factory, request):
    """Return a future with the row count or exception for each selected case in this module.

    Planning dominates the runtime of small queries, so they run concurrently. The edge-case
    tables are read with broadcast joins disabled to exercise the join path for large inputs.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def write_temp_dataset(tables):
        return write_dataset(tmp_path_factory.mktemp("dataset"), tables, TABLE_SCHEMAS)

    inputs = {
        "ordinary": (spark, str(data_dir / "sf0.01")),
        "awkward": (no_broadcast_session, write_temp_dataset(make_edge_case_tables())),
        "null": (spark, write_temp_dataset(make_null_tables())),
        "empty": (spark, write_temp_dataset({})),
    }

    def run_case(name, tables):
        session, dataset_path = inputs[tables]
        result_df = QUERIES[name](session, dataset_path)
        if name in SQL_QUERIES:
            return assert_matches_sql(result_df, SQL_QUERIES[name], dataset_path)
        return result_df.toArrow().num_rows

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "null", "empty"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(outcomes, name, tables):
    row_count = outcomes[name, tables].result()
    assert row_count > 0 or tables in ("null", "empty")
