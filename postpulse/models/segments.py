"""Segment the audience with k-means over each account's keyword share vector.

Each step is an aggregation over the distinct vectors. MLlib's k-means is not used because it
initializes from a random sample and may leave a cluster empty, whereas this implementation is
deterministic and never produces an empty segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    struct,
)

from postpulse.functions.keywords import keyword_flags
from postpulse.operators.mentions import with_keyword_mask
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import store, stored

# Iteration stops when no centroid moves further than this along any axis.
CONVERGENCE_TOLERANCE = 0.005

Point = Sequence[float]


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return the squared distance from the row's ``point`` to each centroid."""
    point = col("point")
    return array(
        *(
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        )
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    """Choose up to ``k`` distinct initial centroids by weighted farthest-first traversal."""
    centroids: list[Point] = []
    while len(centroids) < k:
        distance = array_min(_squared_distances(centroids)) if centroids else lit(1)
        cost = col("weight") * distance
        farthest = points.agg(F.max(struct(cost.alias("cost"), "point"))).first()[0]
        if farthest is None or farthest.cost == 0:
            break
        centroids.append(farthest.point)
    return centroids


def _refine_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Run Lloyd's algorithm to convergence, stopping before any step that would empty a segment."""
    weight = col("weight")
    axes = range(len(centroids[0]))
    mean = array(*(F.sum(col("point")[axis] * weight) / F.sum(weight) for axis in axes))
    candidates = centroids
    while True:
        means = dict(points.groupBy(_nearest_centroid(candidates)).agg(mean).collect())
        if len(means) < len(centroids):
            break
        # Round so that the order of a distributed sum cannot affect tie-breaking.
        centroids, candidates = candidates, [
            [round(coord, 9) for coord in means[i]] for i in range(len(centroids))
        ]
        if all(
            abs(a - b) <= CONVERGENCE_TOLERANCE
            for pair in zip(centroids, candidates)
            for a, b in zip(*pair)
        ):
            break
    return centroids


def author_segments(
    facts: DataFrame, settings: Settings = DEFAULTS, segments: int = 4
) -> DataFrame:
    """Return each repeat author's share of posts per keyword and their assigned ``segment``."""
    flags = keyword_flags(col("mask"), settings.keywords)
    shares = {
        f"{name}_share": count_if(flag) / count("*") for name, flag in flags.items()
    }
    authors = store(
        with_keyword_mask(facts.dropna(subset=["user_name"]), settings.keywords)
        .groupBy("user_name")
        .agg(count("*").alias("posts"), array(*shares.values()).alias("point"))
        .filter(col("posts") >= settings.min_posts)
    )
    with stored(authors.groupBy("point").agg(count("*").alias("weight"))) as points:
        centroids = _init_centroids(points, segments)
        segment = (
            _nearest_centroid(_refine_centroids(points, centroids))
            if centroids
            else lit(0)
        )
    share_cols = (col("point")[axis].alias(name) for axis, name in enumerate(shares))
    return authors.select("user_name", "posts", *share_cols, segment.alias("segment"))
