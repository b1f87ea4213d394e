"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Documents are hash-partitioned into shards. Within a shard, each source's votes are its prorated
target word count, and blocks (seats) are allocated to the highest quotients
``votes / (2 * seats + 1)``. Every shard therefore reflects the full mix, and no source has to be
processed by a single task. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from postpulse.llm.documents import (
    DOC_KEY_COLS,
    join_on_doc_key,
    count_words,
    doc_key_columns,
    text_or_empty,
)
from postpulse.llm.running import with_exclusive_prefix_sums
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch, store

# Minimum number of blocks in an average document, unless the block size is already one word.
BLOCKS_PER_DOCUMENT = 8


def _source_sort_key() -> Column:
    """Return a non-null string key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = store(
        docs.select("source").distinct().withColumn("key", _source_sort_key())
    )
    indexed = with_exclusive_prefix_sums(sources, ["key"], {"number": lit(1)})
    weight = get(
        lit([float(w) for w in weight_cycle]),
        (col("number") % len(weight_cycle)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


def with_capped_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to a materialized DataFrame of ``source_size`` and ``weight``.

    The budget, ``share`` of the total word count, is allocated by weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed until no cap is exceeded.
    """
    weight = col("weight")
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_estimate


def _seeded_uniform(*seeds: Column | str) -> Column:
    """Return a deterministic uniform value in (0, 1) by hashing the seeds."""
    return (pmod(xxhash64(*seeds), lit(2**32)) + 0.5) / 2**32


def apportion(
    source_votes: DataFrame, block_words: int, seed: int | None = None
) -> DataFrame:
    """Allocate Sainte-Laguë seats by ``votes``, returning ``shard``, ``key`` and ``quota``.

    A shard has one seat per ``block_words`` votes. Rounding changes a source's allocation by at
    most half a seat, which gives lower and upper bounds on the last winning quotient. Most seats
    are thus guaranteed, and only the few quotients between the bounds are enumerated and ranked.
    Ties go to the smaller key.

    A source entitled to less than half a seat would get none in any shard. To avoid this bias,
    passing a ``seed`` first jitters each source's votes by up to half a seat in either direction.
    """
    shard_window = Window.partitionBy("shard")
    total_seats = col("house")
    votes = col("votes")
    seats = F.round(F.sum(votes).over(shard_window) / block_words).cast("long")
    source_votes = source_votes.withColumn("house", seats)
    if seed is not None:
        jittered = (
            votes + (_seeded_uniform("shard", "key", lit(seed)) - 0.5) * block_words
        )
        source_votes = source_votes.withColumn(
            "votes", greatest(when(votes > 0, jittered), lit(0.0))
        )
    vote_share = coalesce(
        try_divide("votes", F.sum("votes").over(shard_window)), lit(0.0)
    )
    rounding_margin = count("*").over(shard_window) / 2
    seat_bounds = source_votes.withColumns(
        {
            "certain": greatest(
                floor(vote_share * (total_seats - rounding_margin) - 0.5), lit(0)
            ),
            "possible": ceil(vote_share * (total_seats + rounding_margin) + 0.5),
        }
    ).withColumn("contested", total_seats - F.sum("certain").over(shard_window))
    quotients = seat_bounds.withColumn("seat", explode(sequence("certain", "possible")))
    rank_window = shard_window.orderBy(
        (col("votes") / (2 * col("seat") + 1)).desc(), "key"
    )
    return (
        quotients.withColumn(
            "won", F.row_number().over(rank_window) <= col("contested")
        )
        .groupBy("shard", "key")
        .agg((F.min("certain") + count_if("won")).alias("quota"))
    )


def _count_sampled_words(block_words: int, max_repeats: int, seed: int) -> Column:
    """Count the words sampled from a document, including repeats, given its source's quota.

    A source's documents within a shard are treated as a circular buffer in seeded order, and
    blocks are read consecutively from a seeded offset. Every word is equally likely to be sampled,
    and none is repeated until all have been sampled once.
    """
    source_window = Window.partitionBy("shard", "key")
    running_window = source_window.orderBy("draw", *DOC_KEY_COLS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    total_words = greatest(F.sum("words").over(source_window), lit(1))
    doc_offset = F.sum("words").over(running_window) - col("words")
    start = pmod(xxhash64(lit(seed), "shard", "key"), total_words)

    def count_words_before(position: Column) -> Column:
        partial_pass = greatest(
            least(position % total_words - doc_offset, "words"), lit(0)
        )
        return (position - position % total_words) / total_words * col(
            "words"
        ) + partial_pass

    end = start + least(col("quota") * block_words, total_words * max_repeats)
    return (count_words_before(end) - count_words_before(start)).cast("long")


def _sample_copy_count() -> Column:
    """Convert ``all_taken`` words to whole document copies using seeded stochastic rounding."""
    copies = floor(try_divide("all_taken", "words") + _seeded_uniform("draw"))
    return coalesce(copies, lit(0)).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    shard_docs: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per row of ``docs``.

    The plan includes ``doc_id``, ``size``, ``source_size`` and ``target``. ``taken`` is the number
    of words sampled from the document, including repeats, and is at most ``max_repeats`` times its
    ``size``. ``copies`` is that amount stochastically rounded to whole documents, and ``shard`` is
    the shard they belong to. The block size is ``block_words``, reduced if the average document
    would span too few blocks.

    ``weights`` must have ``source`` and ``weight``. Null is treated as a regular source, and
    sources without a positive weight are not sampled. Null and empty texts have size 0 and are
    never sampled. Sampled words are split evenly across duplicate rows. The result is
    deterministic for a given input and seed.
    """
    with Scratch(docs.sparkSession) as scratch:
        size = count_words(text_or_empty()).alias("size")
        row_sizes = docs.select(
            "doc_id", *doc_key_columns(), _source_sort_key().alias("key"), size
        )
        doc_sizes = scratch.store(
            row_sizes.groupBy(row_sizes.columns).agg(count("*").alias("rows"))
        )
        doc_sizes = doc_sizes.withColumn("words", col("size") * col("rows"))
        source_weights = weights.groupBy(_source_sort_key().alias("key")).agg(
            F.max("weight").alias("weight")
        )
        source_sizes = doc_sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
        weighted_sources = source_sizes.join(source_weights, "key", "left").withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
        targets = with_capped_targets(
            scratch.store(weighted_sources), share, max_repeats
        ).drop("weight")

        n_docs, mean_size = doc_sizes.agg(count("*"), avg("size")).first()
        n_shards = n_docs // shard_docs + 1
        block_words = max(
            min(block_words, int(mean_size or 0) // BLOCKS_PER_DOCUMENT), 1
        )
        sharded = lookup_join(doc_sizes, targets, "key").withColumns(
            {
                "shard": pmod(xxhash64(lit(seed), *DOC_KEY_COLS), lit(n_shards)),
                "draw": xxhash64(*DOC_KEY_COLS, lit(seed)),
            }
        )
        sharded = scratch.store(sharded)
        votes = F.sum("words") * try_divide(F.min("target"), F.min("source_size"))
        source_votes = sharded.groupBy("shard", "key").agg(
            coalesce(votes, lit(0.0)).alias("votes")
        )
        sampled = sharded.join(
            apportion(source_votes, block_words, seed), ["shard", "key"]
        ).withColumn("all_taken", _count_sampled_words(block_words, max_repeats, seed))
        row_number = col("row")
        n_rows = col("rows")
        total_sampled = col("all_taken")
        sampled_words = floor(total_sampled / n_rows) + (
            row_number <= total_sampled % n_rows
        ).cast("long")
        with_copies = sampled.withColumn("copies", _sample_copy_count())
        exploded = with_copies.withColumn("row", explode(sequence(lit(1), n_rows)))
        output_cols = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "shard",
        ]
        plan = exploded.withColumn("taken", sampled_words)
        return store(plan.select(*output_cols, *DOC_KEY_COLS))


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` from ``plan_mix``.

    Rows with the same id and text use the rounded mean of their copy counts.
    """
    copy_counts = plan.groupBy(*DOC_KEY_COLS).agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    joined = join_on_doc_key(docs, copy_counts.filter("copies > 0"))
    replicated = explode(array_repeat("document", col("copies"))).alias("document")
    return joined.select(replicated).select("document.*")
