"""Detect near-duplicates using SimHash (Charikar, 2002) with exact tiled comparison.

Distinct fingerprints are sorted by popcount and split into tiles. Hamming distances between two
tiles are computed with XOR and popcount, skipping tile pairs whose popcount ranges are already
further apart than the radius.

Comparing all pairs of tiles would be quadratic in the corpus size. However, fingerprints within
the radius differ in at most that many bit blocks and match on the rest (Manku, Jain and Das Sarma,
2007). Fingerprints are therefore bucketed by every possible set of matching blocks and compared
only within a bucket, with no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from postpulse.llm.documents import (
    DOC_KEY_COLS,
    join_on_doc_key,
    doc_key_columns,
    text_bytes,
)
from postpulse.operators.graphs import connected_components
from postpulse.sources.scratch import Scratch, store

SEED = 42
TILE_ROWS = 256
SHINGLE_BLOCK = 1 << 16

# Switch to single-task union-find once graph contraction leaves at most this many edges (2 MB).
FEW_LINKS = 1 << 17


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the strict bitwise majority of a text's shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    n_shingles = max(len(words) - shingle_words + 1, 1)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLE_BLOCK):
        batch = words[start : start + SHINGLE_BLOCK + shingle_words - 1]
        shingles = zip(*(batch[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.array(
            [xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def fingerprint(shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_bytes())


def build_lsh_masks(radius: int, n_fingerprints: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match on at least one.

    More blocks give more and wider masks. Uses the fewest blocks that leave about ``bucket_size``
    fingerprints per masked value, so the work per fingerprint stays stable as the corpus grows.
    """
    for n_blocks in range(radius + 1, radius + 6):
        if n_fingerprints <= bucket_size << 64 * (n_blocks - radius) // n_blocks:
            break
    block_masks = [
        sum(1 << bit for bit in range(i, 64, n_blocks)) for i in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tile_by_popcount(
    values: np.ndarray, rows: np.ndarray
) -> list[tuple[np.ndarray, int, int]]:
    """Sort row indices by popcount and split them into tiles, each with its min and max count."""
    popcounts = np.bitwise_count(values)
    sorted_rows = rows[np.argsort(popcounts[rows], kind="stable")]
    tiles = (
        sorted_rows[start : start + TILE_ROWS]
        for start in range(0, len(rows), TILE_ROWS)
    )
    return [(tile, int(popcounts[tile[0]]), int(popcounts[tile[-1]])) for tile in tiles]


def find_pairs_within_radius(
    values: np.ndarray, left: np.ndarray, right: np.ndarray | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within the Hamming radius, self-joining ``left`` if ``right`` is None."""
    left_tiles = _tile_by_popcount(values, left)
    right_tiles = left_tiles if right is None else _tile_by_popcount(values, right)
    for i, (left_tile, left_min, left_max) in enumerate(left_tiles):
        for right_tile, right_min, right_max in right_tiles[
            i if right is None else 0 :
        ]:
            if right_min - left_max > radius or left_min - right_max > radius:
                continue
            distances = np.bitwise_count(values[left_tile, None] ^ values[right_tile])
            a, b = np.nonzero(distances <= radius)
            yield left_tile[a], right_tile[b]


def _union_pairs(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union all pairs in place, compressing paths so each row points to its set's lowest index."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != (grandparents := parents[parents])).any():
            parents[:] = grandparents


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    Expects distinct fingerprints. Skewed buckets are salted into sub-buckets, and each pair of
    sub-buckets is compared as a separate group. A group emits at most one edge per fingerprint,
    regardless of how many pairs match.
    """
    n_fingerprints = fingerprints.count()
    masks = posexplode(
        lit(build_lsh_masks(radius, n_fingerprints, bucket_size)).cast("array<long>")
    )
    masked_hash = xxhash64("table", col("value").bitwiseAND(col("mask")))
    bucketed = fingerprints.select("value", masks.alias("table", "mask")).select(
        "value",
        "table",
        pmod(masked_hash, lit(n_fingerprints // bucket_size + 1)).alias("bin"),
    )
    n_salts = ceil(count("*") / (2 * bucket_size)).alias("parts")
    skewed_buckets = scratch.store(
        bucketed.groupBy("table", "bin").agg(n_salts).filter("parts > 1")
    )
    salt = pmod(xxhash64("value"), col("parts"))
    other_salt = col("other")
    candidates = (
        bucketed.join(skewed_buckets, ["table", "bin"], "left")
        .fillna(1, "parts")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64("table", "bin").alias("place"),
            least(salt, other_salt).alias("low"),
            greatest(salt, other_salt).alias("high"),
            (salt <= other_salt).alias("is_left"),
            "value",
        )
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        is_left = group["is_left"].to_numpy()
        is_self_join = group["low"][0] == group["high"][0]
        left = np.flatnonzero(is_left)
        right = None if is_self_join else np.flatnonzero(~is_left)
        parents = np.arange(len(values))
        for a, b in find_pairs_within_radius(
            values.view(np.uint64), left, right, radius
        ):
            _union_pairs(parents, a, b)
        is_non_root = values[parents] != values
        endpoints = values[parents[is_non_root]], values[is_non_root]
        return pa.table({"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)})

    edges = candidates.groupBy("place", "low", "high").applyInArrow(
        find_group_edges, "a long, b long"
    )
    return scratch.store(edges.distinct())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each fingerprint (``node``) in materialized ``edges`` to its component root (``leader``).

    Distributed graph contraction runs at least once, and until at most ``FEW_LINKS`` edges remain.
    """

    def run_union_find(edge_table: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [edge_table["a"].to_numpy(), edge_table["b"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(nodes))
        _union_pairs(parents, *np.split(node_indices, 2))
        return pa.table({"node": nodes, "leader": nodes[parents]})

    def resolve_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.groupBy().applyInArrow(
            run_union_find, "node long, leader long"
        )

    return connected_components(edges, FEW_LINKS, resolve_in_single_task)


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, bucket_size: int = 2_048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. ``leads``
    flags the document with that id; if several texts share the id, only one is flagged. Only A-Z
    are lower-cased. A text shorter than one shingle is treated as a single shingle, and null and
    empty texts have fingerprint 0.
    """
    fingerprint_col = fingerprint(shingle_words).alias("value")
    hashed_docs = store(docs.select("doc_id", *doc_key_columns(), fingerprint_col))
    first_doc = F.min(struct(*DOC_KEY_COLS, "doc_id")).alias("first")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.store(hashed_docs.groupBy("value").agg(first_doc))
        edges = find_spanning_edges(
            fingerprints.select("value"), radius, bucket_size, scratch
        )
        roots = find_connected_components(edges).withColumnRenamed("node", "value")
        connected = scratch.store(fingerprints.join(roots, "value"))
        canonical_docs = scratch.store(
            connected.groupBy("leader").agg(F.min("first").alias("first"))
        )
        components = (
            connected.drop("first")
            .join(canonical_docs, "leader")
            .select("value", "first")
        )
        components = store(
            components.unionByName(fingerprints.join(roots, "value", "anti"))
        )
    is_canonical = struct(*DOC_KEY_COLS) == col("first").dropFields("doc_id")
    return hashed_docs.join(components, "value").select(
        "doc_id",
        col("value").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        is_canonical.alias("leads"),
        *DOC_KEY_COLS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per component from ``simhash_components``, preserving all columns."""
    canonical_keys = (
        simhash_components(docs, shingle_words, radius)
        .filter("leads")
        .select(*DOC_KEY_COLS)
    )
    return (
        join_on_doc_key(docs, canonical_keys, "semi")
        .dropDuplicates(DOC_KEY_COLS)
        .select("document.*")
    )
