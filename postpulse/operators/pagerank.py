"""PageRank to a given tolerance, with high-degree nodes split across tasks to handle skew.

Each node starts with a residual, adds it to its score and propagates a damped copy along its
outgoing edges. Plain iteration converges slowly in closed cycles of accounts, so every few steps
the scores are extrapolated using the linear combination of steps that minimises the residual
(restarted GMRES; Saad and Schultz, 1986). This saves up to two thirds of the steps. Only the few
coefficients of that combination are computed on the driver.
"""

import math
from contextlib import ExitStack
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from postpulse.operators.joins import HOT_KEY_FRACTION, lookup_join, repeated_lookup
from postpulse.sources.scratch import Scratch, store

STEPS_PER_EXTRAPOLATION = 10

# Adjacency lists are split into rows of about this many edges, so they can be spread across tasks.
LINKS_PER_PART = 10_000


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = array(
        struct(col("a").alias("node"), lit(True).alias("outgoing")),
        struct(col("b").alias("node"), lit(False).alias("outgoing")),
    )
    is_outgoing = col("outgoing")
    by_node = edges.select(inline(endpoints)).groupBy("node")
    return by_node.agg(
        count_if(~is_outgoing).alias("in_links"),
        count_if(is_outgoing).alias("out_links"),
    )


def _node_key(column: str, seed: int) -> Column:
    """Hash a node name to the 64-bit key used during iteration."""
    return xxhash64(column, lit(seed))


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, seed: int, damping: float
) -> DataFrame:
    """Return rows of a node's ``key``, a chunk of its ``targets`` and the per-target ``share``."""
    out_degree = col("out_links")
    hubs = nodes.filter(out_degree > LINKS_PER_PART).select(
        col("node").alias("a"), "out_links"
    )
    salt = pmod(xxhash64("b"), ceil(out_degree / LINKS_PER_PART)).alias("part")
    edge_weight = damping / coalesce(out_degree, array_size("targets"))
    return (
        lookup_join(edges, hubs, "a")
        .groupBy(_node_key("a", seed).alias("key"), "out_links", salt)
        .agg(collect_list(_node_key("b", seed)).alias("targets"))
        .select("key", "targets", edge_weight.alias("share"))
    )


def _propagate_contributions(joined_df: DataFrame) -> DataFrame:
    contributions = joined_df.selectExpr(
        "explode(targets) AS key", "amount * share AS amount"
    )
    return contributions.groupBy("key").agg(F.sum("amount").alias("amount"))


def _pivot_steps(state: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """Pivot to one row per node, with its current ``score`` and per-step residual ``amounts``."""
    dfs = [state.selectExpr("key", "score AS amount"), *steps]
    indexed_dfs = (df.withColumn("n", lit(n)) for n, df in enumerate(dfs))
    combined = reduce(DataFrame.union, indexed_dfs)
    sum_exprs = [f"sum(if(n = {n}, amount, 0))" for n in range(len(dfs))]
    residuals = expr(f"array({', '.join(sum_exprs[1:])})").alias("amounts")
    return combined.groupBy("key").agg(expr(sum_exprs[0]).alias("score"), residuals)


def _extrapolate_scores(table: DataFrame, base_score: float) -> DataFrame:
    """Compute each node's new ``score`` and residual ``amount`` from the optimal step weights.

    The residual norm is weighted relative to the scores. Every plain step reduces that norm, and
    the weighted combination does at least as well as plain iteration, so the scores converge.
    """
    size = STEPS_PER_EXTRAPOLATION + 1
    plain_score_expr = " + ".join(["score", *(f"amounts[{n}]" for n in range(size))])
    inner_products = (
        table.selectExpr(
            "amounts", f"greatest({plain_score_expr}, {base_score}D) AS scale"
        )
        .selectExpr("amounts", "scale", "posexplode(amounts) AS (step, amount)")
        .groupBy("step")
        .agg(*(expr(f"sum(amount * amounts[{n}] / scale)") for n in range(size)))
    )
    gram = np.array([row[1:] for row in sorted(inner_products.collect())])
    # Adding step n's residual to the score replaces it with the residual of step n + 1.
    diff = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    plain_residual = np.eye(size)[-1]
    delta = np.linalg.lstsq(
        diff.T @ gram @ diff, diff.T @ gram @ plain_residual, rcond=None
    )[0]

    def weighted_sum(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight:.17e}D * amounts[{n}]" for n, weight in enumerate(weights)
        )

    increment = weighted_sum(1 + delta)
    residual = weighted_sum(plain_residual - diff @ delta)
    return table.selectExpr(
        "key", f"score + {increment} AS score", f"{residual} AS amount"
    )


def _residual_threshold(node_count: int, damping: float, tolerance: float) -> float:
    """Return the relative residual below which every score is within ``tolerance``.

    Each of the next k steps can add that fraction to a score again. All later steps combined add
    at most that much once damping^k times the total score is below the minimum score. Half the
    tolerance is reserved for normalising the scores to sum to 1.
    """
    num_steps = math.log(node_count / (1 - damping) ** 2) / -math.log(damping)
    return tolerance / 2 / (num_steps + 2)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank, returning ``node``, ``in_links``, ``out_links`` and ``score``.

    ``edges`` must be materialised and contain distinct edges from ``a`` to ``b``.

    Scores sum to 1, and each is within ``tolerance`` of the exact solution. A dangling node (one
    with no outgoing edges) distributes its score to all nodes, which scales every score equally,
    so that contribution is omitted during iteration and restored by the final normalisation.
    """
    nodes = store(_compute_degrees(edges))
    # Retry with a new seed on a hash collision.
    for seed in count():
        distinct_keys = count_distinct(_node_key("node", seed))
        stats = nodes.agg(
            F.count("*"), distinct_keys, F.sum("out_links"), F.max("out_links")
        )
        node_count, key_count, edge_count, max_out_degree = stats.first()
        if key_count == node_count:
            break
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    base_score = 1 - damping
    keyed = nodes.withColumn("key", _node_key("node", seed))
    hot_threshold = max(HOT_KEY_FRACTION * edge_count, LINKS_PER_PART)
    hot_nodes = keyed.filter(col("out_links") > hot_threshold).select("key")
    hot_keys = (
        [key for (key,) in hot_nodes.collect()]
        if max_out_degree > hot_threshold
        else []
    )
    with Scratch(edges.sparkSession) as scratch, ExitStack() as stack:
        adjacency = scratch.store(_build_adjacency_lists(edges, nodes, seed, damping))
        join_adjacency = stack.enter_context(
            repeated_lookup(adjacency, "key", hot_keys)
        )
        state = keyed.select(
            "key", lit(0.0).alias("score"), lit(base_score).alias("amount")
        )
        max_residual = math.inf
        while max_residual > _residual_threshold(node_count, damping, tolerance):
            steps = [state.select("key", "amount")]
            for _ in range(STEPS_PER_EXTRAPOLATION):
                steps.append(
                    scratch.store(_propagate_contributions(join_adjacency(steps[-1])))
                )
            state = _extrapolate_scores(
                scratch.store(_pivot_steps(state, steps)), base_score
            )
            max_residual_expr = F.max(
                F.abs("amount") / greatest("score", lit(base_score))
            )
            max_residual, total_score = state.agg(
                max_residual_expr, F.sum("score")
            ).first()
        scores = state.select("key", (col("score") / total_score).alias("score"))
        return store(keyed.join(scores.hint("merge"), "key").drop("key"))
