from random import Random

import numpy as np
import pytest

from postpulse.operators import pagerank
from postpulse.operators.graphs import connected_components, find_roots
from postpulse.operators.joins import repeated_lookup
from postpulse.queries.reports import mention_influence
from postpulse.sources.scratch import Scratch, store
from tests.build import make_df
from tests.compare import assert_rows, open_dataset, collect_rows


def create_stored_edges(spark, pairs):
    return store(
        make_df(spark, [(str(a), str(b)) for a, b in pairs], "a STRING, b STRING")
    )


def assert_exact_page_rank(result_df, edges):
    """Assert that degrees match and scores are within 1% of the exact linear system solution."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[node_index[b], node_index[a]] = 1
    out_degrees = adjacency.sum(axis=0)
    transition = np.where(
        out_degrees > 0, adjacency / out_degrees.clip(min=1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    exact_scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition, teleport)

    rows = sorted(result_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(nodes, adjacency.sum(axis=1), out_degrees)
    )
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=0.01)
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_find_roots_handles_deep_chain_wide_star_and_orphans(spark, no_broadcasts):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    star = [(n, 5) for n in range(1000, 1500)]
    nodes_df = store(
        make_df(
            spark, [*chain, *star, (2000, 1999), (2001, 2000)], "id LONG, parent LONG"
        )
    )
    expected = [(n, 0, n) for n, _ in chain] + [(n, 0, 6) for n, _ in star]
    assert_rows(find_roots(nodes_df), [*expected, (2000, 2000, 0), (2001, 2000, 1)])


def test_connected_components_of_long_chain_star_and_small_cliques(spark):
    groups = [range(1000), range(2000, 2300), range(3000, 3002), range(4000, 4003)]
    chain = [(n, n + 1) for n in range(999)]
    star = [(2150, n) for n in groups[1] if n != 2150]
    edges = [*chain, *star, (3000, 3001), (4000, 4001), (4001, 4002), (4002, 4000)]
    members = {}
    for node, component_id in collect_rows(
        connected_components(create_stored_edges(spark, edges))
    ):
        members.setdefault(component_id, []).append(int(node))
    assert sorted(map(sorted, members.values())) == [list(group) for group in groups]


@pytest.mark.parametrize("hot", [[], [0]])
def test_repeated_lookup_shuffles_only_the_lookup_table(spark, no_broadcasts, hot):
    df = store(spark.range(90).selectExpr("id", "greatest(id - 30, 0) AS key"))
    lookup_df = store(spark.range(50).selectExpr("id AS key", "-id AS amount"))
    with repeated_lookup(df, "key", hot) as join_lookup:
        joined_df = join_lookup(lookup_df)
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert_rows(
            joined_df.select("id", "amount"), [(n, min(30 - n, 0)) for n in range(80)]
        )


@pytest.mark.parametrize("threshold", ["4k", "10m"])
def test_page_rank_does_not_broadcast_node_tables(
    spark, configured, monkeypatch, threshold
):
    """At the lower threshold, node amounts are small enough to broadcast but edges are not."""
    rng = Random(8)
    edges = {
        (str(a), str(b)) for a in range(90) for b in rng.sample(range(90, 180), 60)
    }
    edges_df = create_stored_edges(spark, edges)
    plans, original_store = [], Scratch.store

    def store_spy(scratch, df):
        if {"amount", "score"} & set(df.columns):
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_exact_page_rank(pagerank.page_rank(edges_df), edges)
    assert len(plans) > pagerank.STEPS_PER_EXTRAPOLATION
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_page_rank_with_hub_cycles_chain_and_dangling_nodes(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(pagerank, "LINKS_PER_PART", 20)
    rng = Random(5)
    edges = {(0, n) for n in range(1, 200)} | {(n, 0) for n in range(1, 100)}
    edges |= {(rng.randrange(100), rng.randrange(100, 300)) for _ in range(300)}
    edges |= {
        (7, 400),
        (400, 401),
        (401, 400),
        (8, 500),
        (500, 501),
        (501, 502),
        (502, 500),
    }
    edges |= {(n, n + 1) for n in range(600, 640)}
    result_df = pagerank.page_rank(create_stored_edges(spark, edges))
    assert_exact_page_rank(result_df, [(str(a), str(b)) for a, b in edges])


@pytest.mark.parametrize("links", [[("a", "b")], [("a", "b"), ("b", "a")]])
def test_page_rank_of_two_node_graphs(spark, links):
    assert_exact_page_rank(pagerank.page_rank(create_stored_edges(spark, links)), links)


def test_mention_influence_matches_exact_page_rank(spark, data_dir):
    dataset = str(data_dir / "sf0.01")
    latest_posts_sql = """
        SELECT "user".screen_name, entities.user_mentions FROM raw_posts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1"""
    edges = {
        (author.lower(), mention.lower())
        for author, mentions in open_dataset(dataset).sql(latest_posts_sql).fetchall()
        for mention in mentions or []
        if author and mention and author.lower() != mention.lower()
    }
    assert_exact_page_rank(mention_influence(spark, dataset), edges)
