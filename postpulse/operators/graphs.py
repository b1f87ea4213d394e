"""Iterative graph algorithms built on joins and aggregations.

Each iteration is checkpointed to shared storage. This truncates the lineage, so losing an executor
recomputes only part of one iteration, and gives Spark size statistics for the next joins.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch, store


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _jump_pointers(df: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each row's ``root`` pointer to that ancestor's current ``root``."""
    ancestor_state = struct("root", "depth", "arrived").alias("onward")
    joined = lookup_join(
        df, ancestors.select(col("id").alias("root"), ancestor_state), "root", "inner"
    )
    updates = {
        "root": col("onward.root"),
        "depth": col("depth") + col("onward.depth"),
        "arrived": col("onward.arrived"),
    }
    return joined.withColumns(updates).drop("onward")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Replace ``parent`` with ``root`` and ``depth`` in a stored table with a unique ``id``.

    A node whose parent is null or missing is a root; the graph must be acyclic. Only nodes with
    children take part in pointer jumping, which needs about log2(d) iterations for depth d. Leaf
    nodes are resolved in one final join.
    """
    scratch = Scratch(nodes.sparkSession)
    parent_ids = scratch.store(
        nodes.select(col("parent").alias("id")).dropna().distinct()
    )
    parents = scratch.store(
        lookup_join(nodes.select("id", "parent"), parent_ids, "id", "left_semi")
    )
    parent_lookup = parents.select(
        col("id").alias("parent"), lit(True).alias("has_parent")
    )

    def init_pointers(df: DataFrame) -> DataFrame:
        is_root = col("has_parent").isNull()
        return lookup_join(df, parent_lookup, "parent").select(
            *(column for column in df.columns if column != "parent"),
            when(is_root, col("id")).otherwise(col("parent")).alias("root"),
            when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("arrived"),
        )

    state = scratch.store(init_pointers(parents))
    resolved: list[DataFrame] = []
    while not (unresolved := state.filter(~col("arrived"))).isEmpty():
        ancestors = _union_all([*resolved, state])
        resolved.append(state.filter("arrived"))
        state = scratch.store(_jump_pointers(unresolved, ancestors))
    pointers = scratch.store(init_pointers(nodes))
    children = _jump_pointers(
        pointers.filter(~col("arrived")), _union_all([*resolved, state])
    )
    return pointers.filter("arrived").unionByName(children).drop("arrived")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (``a``, ``b``) into two (``node``, ``neighbour``) rows."""
    directions = (
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    )
    return edges.select(inline(array(*directions)))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup_join(df, lookup, column)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(
    edges: DataFrame,
    edge_threshold: int = 0,
    solve_small_graph: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each ``node`` of the stored edges (``a``, ``b``) with its component's ``leader`` node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration regardless of topology, so even a long chain takes a logarithmic number of iterations.

    The last iterations are dominated by start-up overhead. To skip them, pass ``solve_small_graph``
    to find the leaders once the contracted graph has at most ``edge_threshold`` edges.
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions: list[DataFrame] = []
        while not contractions or (edge_count := edges.count()) > edge_threshold:
            node_key, neighbour_key = (
                struct(
                    xxhash64(endpoint, lit(len(contractions))),
                    col(endpoint).alias("node"),
                )
                for endpoint in ("node", "neighbour")
            )
            leader = F.min(least(node_key, neighbour_key))["node"].alias("leader")
            leaders = scratch.store(symmetrize_edges(edges).groupBy("node").agg(leader))
            contractions.append(leaders)
            contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
            pairs = contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = scratch.store(pairs.filter(col("a") != col("b")).distinct())
        if edge_count:
            contractions.append(scratch.store(solve_small_graph(edges)))

        # Propagate labels from the smallest graph to the largest, so each level is joined once.
        components = contractions.pop()
        while contractions:
            components = _relabel(contractions.pop(), "leader", components)
            if contractions:
                components = scratch.store(components)
        return store(components.select("node", "leader"))
