"""Topic modelling per keyword, based on word co-occurrence in posts.

A topic is a sparse factor of the document-term matrix. A post's weight is the share of its words
that belong to the topic, and a word's weight is how far its posts exceed the average share. This
normalises for post length and gives no weight to words that occur everywhere.

The fit is initialised with seed words. Each post's words are randomly ordered and linked within a
circular context window to build a co-occurrence graph. Each word is then attached to its nearest
neighbour of higher weighted degree (quick shift; Vedaldi and Soatto, 2008). Seeding and fitting
use joins and aggregations that are linear in post length, regardless of vocabulary size. Both
aggregate by numeric id and map ids back to words only for the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_join,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from postpulse.functions.keywords import sole_keyword
from postpulse.functions.text import digest, words, extract_non_keyword_words
from postpulse.operators.graphs import find_roots
from postpulse.operators.joins import lookup_join
from postpulse.operators.mentions import dated_mentions, with_keyword_mask
from postpulse.operators.ranking import top_per_group
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import Scratch, store

NUM_TOPICS = 12
MIN_WORD_LENGTH = 3

# Counts within this many standard errors of the expected value are treated as noise.
NOISE_THRESHOLD = 4

# Longer posts are down-weighted to the total weight of a post with this many words.
FULL_WEIGHT_WORDS = 64

# Number of neighbours on each side of a word in a post's circular context window.
RING_LINKS = 8

# Target words per task when counting co-occurrences, so the aggregation fits in memory.
WORDS_PER_TASK = 2_000_000

# Minimum weight of a word's link to its parent, as a fraction of the word's strongest link.
FOLLOWED_SHARE = 0.5

# Minimum weight for a word to belong to a topic, relative to the topic's top word.
MIN_MEMBER_WEIGHT = 0.2

# A word's posts must also have this multiple of the average topic share. A very common word
# can be statistically significant and still have low lift.
MIN_LIFT = 1.5

NUM_TOP_WORDS = 10

_SHARE_TYPE = "decimal(8, 7)"


def _tokenize_texts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return each text's ``keyword``, ``text`` hash and distinct ``words`` in seeded random order.

    Only distinct texts with exactly one keyword are used, so that neither duplicated promotions nor
    another keyword's vocabulary form a topic. ``ids`` holds the word ids and ``use`` the weight per
    word, as a decimal so that sums do not depend on row order.
    """
    distinct_texts = with_keyword_mask(
        facts.select("tweet").distinct(), settings.keywords
    )
    texts = distinct_texts.filter(bit_count("mask") == 1).withColumn(
        "text", xxhash64("tweet")
    )
    hashed_words = transform(
        extract_non_keyword_words(col("tweet"), settings.keywords, MIN_WORD_LENGTH),
        lambda word: struct(xxhash64("text", word), word.alias("word")),
    )
    keyword = sole_keyword(col("mask"), settings.keywords).alias("keyword")
    texts = texts.select(
        keyword, "text", sort_array(hashed_words)["word"].alias("words")
    )
    ids = transform("words", lambda word: xxhash64("keyword", word))
    word_weight = FULL_WEIGHT_WORDS / greatest(F.size("words"), lit(FULL_WEIGHT_WORDS))
    return texts.withColumns({"ids": ids, "use": word_weight.cast(_SHARE_TYPE)})


def _context_window_size(words_col: str) -> Column:
    """Return the number of neighbours on each side of a word in a text's circular window."""
    return least(lit(RING_LINKS), shiftright(F.size(words_col), 1))


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return ``keyword``, ``word``, ``id``, weighted word ``count`` and link count (``uses``).

    The number of links per word follows from the text length, so no pairs are generated.
    """
    return (
        texts.select(
            "keyword", "use", "words", _context_window_size("words").alias("steps")
        )
        .filter(col("steps") > 0)
        .withColumn("word", explode("words"))
        .groupBy("keyword", "word", "steps")
        .agg(F.sum("use").alias("count"))
        .groupBy("keyword", "word")
        .agg(F.sum("count").alias("count"), expr("sum(2 * steps * count) AS uses"))
        .withColumn("id", xxhash64("keyword", "word"))
    )


def count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count weighted co-occurrences (``together``) per ``id`` and ``other_id`` in stored texts."""
    size, step = F.size("ids"), col("step")
    (word_count,) = texts.agg(F.sum(size)).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        1 + (word_count or 0) // (parallelism * WORDS_PER_TASK)
    )
    pairs = (
        texts.select("text", "ids", "use")
        .repartition(num_partitions, "text")
        .withColumn("step", explode(lit(list(range(1, RING_LINKS + 1)))))
        .filter(step <= _context_window_size("ids"))
        .select("*", posexplode("ids").alias("place", "a"))
        .select("use", "a", get("ids", (col("place") + step) % size).alias("b"))
    )
    grouped = pairs.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    directions = (
        struct(col(x).alias("id"), col(y).alias("other_id")) for x, y in ("ab", "ba")
    )
    return grouped.agg(F.sum("use").alias("together")).select(
        "together", inline(array(*directions))
    )


def _find_significant_links(
    pairs: DataFrame, vocabulary: DataFrame, min_posts: int, scratch: Scratch
) -> DataFrame:
    """Return significant ``id``, ``other_id`` pairs with their normalised excess as ``weight``."""
    totals = vocabulary.groupBy("keyword").agg(
        F.sum("uses").cast("double").alias("total")
    )
    marginals = vocabulary.select("keyword", "id", col("uses").cast("double"))
    pair_stats = (
        pairs.filter(col("together") >= min_posts)
        .join(marginals, "id")
        .join(marginals.selectExpr("id AS other_id", "uses AS other_uses"), "other_id")
        .join(broadcast(totals), "keyword")
    )
    product = col("uses") * col("other_uses")
    excess = col("together").cast("double") - product / col("total")
    weight = F.round(excess / sqrt(product), 9).cast("decimal(18, 9)").alias("weight")
    significant = pair_stats.filter(
        excess >= NOISE_THRESHOLD * sqrt(product / col("total"))
    )
    return scratch.store(significant.select("keyword", "id", "other_id", weight))


def _select_seed_words(links: DataFrame, count: int, scratch: Scratch) -> DataFrame:
    """Return ``id`` and ``topic`` of the seed words in each keyword's top ``count`` clusters."""
    nodes = scratch.store(
        links.groupBy("keyword", "id").agg(
            F.sum("weight").alias("strength"), F.max("weight").alias("strongest")
        )
    )
    neighbours = nodes.selectExpr("id AS other_id", "strength AS other_strength")
    is_stronger = struct("other_strength", "other_id") > struct("strength", "id")
    parents = (
        links.select("id", "other_id", "weight")
        .join(nodes, "id")
        .join(neighbours, "other_id")
        .filter(is_stronger & (col("weight") >= FOLLOWED_SHARE * col("strongest")))
        .groupBy("id")
        .agg(F.max(struct("weight", "other_id"))["other_id"].alias("parent"))
    )
    members = find_roots(scratch.store(nodes.join(parents, "id", "left")))
    clusters = members.groupBy("keyword", "root").agg(
        F.sum("strength").alias("mass"),
        F.max("strength").alias("peak"),
        F.count("*").alias("size"),
    )
    top_clusters = top_per_group(
        clusters.filter("size > 1"), ["keyword"], [desc("mass"), "root"], count
    )
    return scratch.store(
        members.join(broadcast(top_clusters), ["keyword", "root"])
        .filter(col("strength") >= MIN_MEMBER_WEIGHT * col("peak"))
        .select("id", col("position").alias("topic"))
    )


def _compute_topic_shares(
    texts: DataFrame, seeds: DataFrame, scratch: Scratch
) -> DataFrame:
    """Aggregate seed shares per word ``id`` and ``topic`` as ``total``, ``squares`` and ``posts``.

    Shares are leave-one-out, so a word never contributes to its own score. Each post therefore has
    two shares per topic, one for seed words and one for the rest. Both are computed once per post,
    and the one that applies to each word is selected after aggregation.
    """
    posts = texts.select("text", "ids", "use", F.size("ids").alias("size")).filter(
        "size > 1"
    )
    tokens = posts.withColumn("id", explode("ids")).drop("ids")
    seed_counts = (
        lookup_join(tokens, seeds, "id", "inner")
        .groupBy("text", "use", "size", "topic")
        .count()
    )
    stats = {}
    for kind, other_seeds in (("seed", col("count") - 1), ("rest", col("count"))):
        share = other_seeds / (col("size") - 1)
        word_weight = col("use")
        stats[f"{kind}_total"] = (word_weight * share).cast(_SHARE_TYPE)
        stats[f"{kind}_squares"] = (word_weight * share * share).cast(_SHARE_TYPE)
        stats[f"{kind}_posts"] = (other_seeds > 0).cast("int")
    sums = (
        posts.select("text", "ids")
        .join(
            scratch.store(
                seed_counts.withColumns(stats).select("text", "topic", *stats)
            ),
            "text",
        )
        .withColumn("id", explode("ids"))
        .groupBy("id", "topic")
        .agg(*(F.sum(name).alias(name) for name in stats))
    )
    selected_stats = (
        when(col("is_seed"), col(f"seed_{name}"))
        .otherwise(col(f"rest_{name}"))
        .alias(name)
        for name in ("total", "squares", "posts")
    )
    flagged = sums.join(seeds.withColumn("is_seed", lit(True)), ["id", "topic"], "left")
    return flagged.select("id", "topic", *selected_stats)


def _assign_word_topics(
    shares: DataFrame, vocabulary: DataFrame, min_posts: int, scratch: Scratch
) -> DataFrame:
    """Assign each word its best significant ``topic``, if any, with the z-score as ``excess``."""
    shares = scratch.store(shares.join(vocabulary.drop("uses"), "id").drop("id"))
    totals = vocabulary.groupBy("keyword").agg(F.sum("count").alias("all_uses"))
    mean, mean_square = (
        F.sum(name).cast("double") / F.min("all_uses") for name in ("total", "squares")
    )
    baseline = shares.join(broadcast(totals), "keyword").groupBy("keyword", "topic")
    baseline = baseline.agg(
        mean.alias("mean"), (mean_square - mean * mean).alias("variance")
    )
    std_error = sqrt(col("count") * greatest("variance", lit(0.0)))
    expected = col("count") * col("mean")
    z_score = try_divide(col("total") - expected, std_error).alias("excess")
    return (
        shares.filter(col("posts") >= min_posts)
        .join(broadcast(baseline), ["keyword", "topic"])
        .filter(col("total") >= MIN_LIFT * expected)
        .groupBy("keyword", "word")
        .agg(F.max(struct(z_score, "topic")).alias("best"))
        .select("keyword", "word", "best.*")
        .filter(col("excess") >= NOISE_THRESHOLD)
    )


def fit_topics(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    count: int = NUM_TOPICS,
    min_posts: int = 3,
) -> DataFrame:
    """Fit topics and return ``keyword``, ``topic`` (1 is strongest), ``word`` and ``weight``.

    A word must occur in at least ``min_posts`` texts of its topic. The vocabulary is not capped to
    the most frequent words.
    """
    with Scratch(facts.sparkSession) as scratch:
        texts = scratch.store(_tokenize_texts(facts, settings))
        vocabulary = scratch.store(_build_vocabulary(texts))
        seeds = _select_seed_words(
            _find_significant_links(
                count_cooccurrences(texts), vocabulary, min_posts, scratch
            ),
            count,
            scratch,
        )
        shares = _compute_topic_shares(texts, seeds, scratch)
        assignments = scratch.store(
            _assign_word_topics(shares, vocabulary, min_posts, scratch)
        )
        max_scores = assignments.groupBy("keyword", "topic").agg(
            F.max("excess").alias("peak")
        )
        weight = (col("excess") / col("peak")).alias("weight")
        scored = assignments.join(broadcast(max_scores), ["keyword", "topic"])
        topics = scored.select("keyword", "topic", "word", weight)
        return store(topics.filter(col("weight") >= MIN_MEMBER_WEIGHT))


def discussion_topics(
    facts: DataFrame, settings: Settings = DEFAULTS, count: int = NUM_TOPICS
) -> DataFrame:
    """Return the top words, post count and share of daily posts per date, keyword and ``topic``.

    For each keyword, a post is assigned to the topic in which its words have the highest total
    weight. Topic 0 holds the unassigned posts.
    """
    topics = fit_topics(facts, settings, count)
    top_words = top_per_group(
        topics, ["keyword", "topic"], [desc("weight"), "word"], NUM_TOP_WORDS
    )
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    labels = top_words.groupBy("keyword", "topic").agg(
        array_join(ranked_words, " ").alias("words")
    )

    text_keys = ["date", "keyword", "text"]
    texts = store(
        dated_mentions(facts, settings)
        .groupBy("date", "keyword", digest(col("tweet")).alias("text"))
        .agg(F.count("*").alias("posts"), any_value("tweet").alias("tweet"))
    )
    word = explode_outer(array_distinct(words(col("tweet"), MIN_WORD_LENGTH))).alias(
        "word"
    )
    join_key = xxhash64("keyword", "word").alias("key")
    tokens = texts.select(*text_keys, "posts", word).select(
        *text_keys, "posts", join_key
    )
    weighted_tokens = lookup_join(
        tokens, topics.select(join_key, "topic", "weight"), "key"
    )
    best_topic = F.max(struct("weight", -col("topic"), "topic"))["topic"]
    share = col("posts") / F.sum("posts").over(Window.partitionBy("date", "keyword"))
    return (
        weighted_tokens.groupBy(*text_keys, "posts", "topic")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*text_keys, "posts")
        .agg(coalesce(best_topic, lit(0)).alias("topic"))
        .groupBy("date", "keyword", "topic")
        .agg(F.sum("posts").alias("posts"))
        .join(broadcast(labels), ["keyword", "topic"], "left")
        .fillna("", "words")
        .select("date", "keyword", "topic", "words", "posts", share.alias("share"))
    )
