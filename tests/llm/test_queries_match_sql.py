"""Compare corpus queries with their plain SQL equivalents on a full dataset."""

import duckdb
import pytest

from postpulse.llm import plain_sql, queries


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, plain_sql.EXACT_DEDUP_SQL),
        (queries.substring_dedup, plain_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact copies", "repeated windows"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    dataset = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(dataset / "documents.parquet")).create_view("documents")
    result_df = query(spark, str(dataset))
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
