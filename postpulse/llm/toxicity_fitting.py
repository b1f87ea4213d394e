"""Fit a toxicity lexicon, its exceptions and its score curve from labelled documents.

Terms are the words and stems (word prefixes) that occur far more often in toxic documents than in
clean ones, in any language. Exceptions are the longer words and bigrams in which a term repeatedly
occurs in clean documents. Counting runs in Spark, and only the lexicon, which is bounded in size,
is collected to the driver.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode_outer,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from postpulse.llm.documents import text_bytes
from postpulse.llm.folding import NUMBER_PLACEHOLDER
from postpulse.llm.toxicity import (
    WILDCARD,
    Lexicon,
    LexiconMatcher,
    ToxicityModel,
    compute_match_density,
    normalize_and_pad,
)
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch, stored

STEM_LENGTHS = range(4, 9)
COUNT_COLS = ("clean", "toxic", "toxic_texts")

# Minimum number of toxic texts containing a term, and minimum ratio of its toxic to clean rate.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 10

# Minimum number of clean texts containing an exception.
MIN_CLEAN_TEXTS = 3

# Minimum G statistic for a term (p is about 0.0001). The maximum over n tests reaches about
# 2 ln n by chance, so that threshold is used instead when it is higher.
MIN_G_STATISTIC = 15

# Each example's MinHash sketch consists of the smallest hashes of its word shingles.
SHINGLE_WORDS = 5
SKETCH_HASHES = 16

BINS_PER_DOUBLING = 16
STEEPNESS_GRID = (1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int, scratch: Scratch
) -> DataFrame:
    """Sample normalized, padded texts with their ``toxic`` label and ``stands_for`` weight."""

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_and_pad(text.as_py()) for text in texts], pa.string()
        )

    majority_label = avg(col("toxic").cast("double")) >= 0.5
    doc_labels = labels.groupBy("doc_id").agg(majority_label.alias("toxic")).dropna()
    doc_labels = scratch.store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_counts = Counter(dict(doc_labels.groupBy("toxic").count().collect()))
    toxic_sample, clean_sample = (
        doc_labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("stands_for", lit(max(class_counts[is_toxic] / per_class, 1.0)))
        for is_toxic in (True, False)
    )
    sampled_labels = broadcast(scratch.store(toxic_sample.union(clean_sample)))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return scratch.store(
        texts.select("toxic", "stands_for", normalize_texts(text_bytes()).alias("text"))
    )


def _drop_near_duplicates(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop examples that are near-duplicates of others with the same label.

    Copies of a toxic text are not independent evidence: counting each would turn all of its rare
    words into terms. Examples are ordered by a content hash, ``key``, and an example is dropped if
    more than half of its sketch appears in the sketches of earlier ones.
    """
    keyed = examples.withColumn("key", xxhash64("toxic", "text"))
    tokenized = keyed.select("key", "toxic", split(trim("text"), " ").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - SHINGLE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda n: xxhash64("toxic", F.slice("words", n, SHINGLE_WORDS))
    )
    sketch = F.slice(array_distinct(sort_array(hashes)), 1, SKETCH_HASHES)
    sketch_hashes = scratch.store(
        tokenized.select("key", explode_outer(sketch).alias("mark")).distinct()
    )
    sketch_sizes = sketch_hashes.groupBy("key").agg(F.count("*").alias("marks"))
    first_seen_counts = (
        sketch_hashes.groupBy("mark")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    retained_keys = scratch.store(
        first_seen_counts.join(sketch_sizes, "key")
        .filter("2 * count >= marks")
        .select("key")
    )
    deduplicated = lookup_join(keyed, retained_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return scratch.store(deduplicated.drop("key"))


def _uses(
    examples: DataFrame, extract_entries: Callable[[str], Collection[str]]
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` occurrences and the ``toxic_texts`` of each ``entry``."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic, toxic_texts = Counter(), Counter(), Counter()
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                entries = extract_entries(text.as_py())
                (toxic if is_toxic else clean).update(entries)
                toxic_texts.update(set(entries) if is_toxic else ())
            vocabulary = list(clean.keys() | toxic.keys())
            counts = (
                [counter.get(entry, 0) for entry in vocabulary]
                for counter in (clean, toxic, toxic_texts)
            )
            columns = [
                pa.array(vocabulary, pa.string()),
                *(pa.array(c, pa.int64()) for c in counts),
            ]
            yield pa.record_batch(columns, ["entry", *COUNT_COLS])

    schema = ", ".join(["entry string", *(f"{name} long" for name in COUNT_COLS)])
    partial_counts = examples.mapInArrow(count_entries, schema).groupBy("entry")
    return partial_counts.agg(*(F.sum(name).alias(name) for name in COUNT_COLS))


def _extract_words_and_stems(text: str) -> list[str]:
    """Return each distinct word once, and each stem once per distinct word that starts with it."""
    words = set(text.split()) - {NUMBER_PLACEHOLDER}
    return [
        *words,
        *(w[:n] + WILDCARD for n in STEM_LENGTHS for w in words if len(w) >= n),
    ]


def _g_statistic(
    toxic_count: Column, clean_count: Column, toxic_share: float
) -> Column:
    """Return the G statistic of an entry's counts against the expected toxic share."""

    def log_ratio_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * F.log(count / ((toxic_count + clean_count) * share))
        ).otherwise(0.0)

    return 2 * (
        log_ratio_term(toxic_count, toxic_share)
        + log_ratio_term(clean_count, 1 - toxic_share)
    )


def _find_overbroad_stems(
    counts: Mapping[str, tuple[int, int]], toxic_odds: float
) -> set[str]:
    """Find stems whose (toxic, clean) counts come from one longer entry plus benign words.

    For example, ``lose*`` is dropped in favour of ``loser`` once a clean text contains ``loses``.
    """
    best_extension: dict[str, tuple[int, int]] = {}
    for entry, (toxic, clean) in counts.items():
        literal = entry.removesuffix(WILDCARD)
        for stem in (literal[:n] + WILDCARD for n in STEM_LENGTHS if n < len(literal)):
            best_extension[stem] = max(
                best_extension.get(stem, (0, 0)), (toxic, -clean)
            )

    def is_overbroad(stem: str) -> bool:
        toxic = counts[stem][0] - best_extension[stem][0]
        clean = counts[stem][1] + best_extension[stem][1]
        return toxic < MIN_LIFT * toxic_odds * clean

    return set(filter(is_overbroad, best_extension.keys() & counts.keys()))


def _learn_terms(
    examples: DataFrame, toxic_share: float, max_entries: int
) -> dict[str, float]:
    """Learn terms, weighted by the share of toxic occurrences not explained by the clean rate."""
    toxic = col("toxic")
    clean = col("clean")
    toxic_odds = toxic_share / (1 - toxic_share)
    expected_toxic = (clean + 1) * toxic_odds
    g_statistic = _g_statistic(toxic, clean, toxic_share)
    has_min_support = col("toxic_texts") >= MIN_TOXIC_TEXTS
    with stored(
        _uses(examples, _extract_words_and_stems).filter(has_min_support)
    ) as candidates:
        g_threshold = max(MIN_G_STATISTIC, 2 * log(candidates.count() + 1))
        significant = candidates.filter(
            (toxic >= MIN_LIFT * expected_toxic) & (g_statistic >= g_threshold)
        )
        top_terms = significant.orderBy(g_statistic.desc(), "entry").limit(max_entries)
        rows = top_terms.withColumn("weight", 1 - expected_toxic / toxic).collect()
    overbroad = _find_overbroad_stems(
        {row.entry: (row.toxic, row.clean) for row in rows}, toxic_odds
    )
    return {row.entry: row.weight for row in rows if row.entry not in overbroad}


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, toxic_share: float, max_entries: int
) -> list[str]:
    """Learn the contexts in which a term's toxic rate does not exceed the base rate."""
    matcher = LexiconMatcher(lexicon)

    def extract_contexts(text: str) -> set[str]:
        contexts = set()
        for start, end, _ in matcher.hits(text):
            prev_space = text.rfind(" ", 0, start)
            next_space = text.find(" ", end + 1)
            spans = (
                (start, end),
                (max(prev_space, 0), end),
                (start, max(next_space, end)),
            )
            contexts.update(text[left + 1 : right] for left, right in spans)
        return {
            entry
            for entry in contexts
            if NUMBER_PLACEHOLDER not in entry and entry not in lexicon.terms
        }

    toxic, clean = col("toxic"), col("clean")
    benign_contexts = _uses(examples, extract_contexts).filter(
        (clean >= MIN_CLEAN_TEXTS) & (toxic <= (toxic + clean) * toxic_share)
    )
    top_contexts = benign_contexts.orderBy(clean.desc(), "entry").limit(max_entries)
    return [row.entry for row in top_contexts.collect()]


def _fit_curve(examples: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit the maximum-likelihood score curve to a density histogram of examples with a match."""
    matcher = LexiconMatcher(lexicon)

    @arrow_udf("double")
    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_match_density(t, matcher.hits(t)) for t in texts.to_pylist()],
            pa.float64(),
        )

    level = F.round(log2(compute_densities("text")) * BINS_PER_DOUBLING).alias("level")
    bins = examples.select(level, "toxic", "stands_for").groupBy("level", "toxic")
    rows = sorted(
        row for row in bins.sum("stands_for").collect() if row.level is not None
    )
    if not rows:
        return ToxicityModel(lexicon)
    levels, toxic, weights = np.array(rows, float).T

    # A clean pseudo-observation below all others anchors the curve if no clean example matches.
    levels = np.append(levels, levels.min() - 2 * BINS_PER_DOUBLING)
    signs, weights = np.append(1 - 2 * toxic, 1), np.append(weights, 1)

    def log_loss(params: tuple[float, float]) -> float:
        midpoint, steepness = params
        return weights @ np.logaddexp2(
            0, signs * steepness * (levels - midpoint) / BINS_PER_DOUBLING
        )

    midpoints = np.arange(levels.min(), levels.max() + 2 * BINS_PER_DOUBLING)
    midpoint, steepness = min(product(midpoints, STEEPNESS_GRID), key=log_loss)
    return ToxicityModel(lexicon, float(2 ** (midpoint / BINS_PER_DOUBLING)), steepness)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    per_class: int = 10_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic`` 0 or 1), extending ``seed_lexicon``.

    Reads the full texts of at most ``per_class`` ids per class, sampled by hash, and learns at most
    ``max_entries`` terms and as many exceptions. Seed entries are kept unchanged. Null labels and
    null ids are ignored, an id with tied labels is toxic, and different texts that share an id
    count separately. Duplicates and near-duplicates with the same label count once. If either
    class is missing, returns the seed lexicon with the default curve.
    """
    seed_lexicon = seed_lexicon or Lexicon()
    with Scratch(docs.sparkSession) as scratch:
        examples = _drop_near_duplicates(
            _sample_examples(docs, labels, per_class, scratch), scratch
        )
        toxic_share = examples.agg(avg(col("toxic").cast("double"))).first()[0]
        if toxic_share in (None, 0, 1):
            return ToxicityModel(seed_lexicon)
        terms = {
            **_learn_terms(examples, toxic_share, max_entries),
            **seed_lexicon.terms,
        }
        term_lexicon = Lexicon(terms, seed_lexicon.exceptions)
        exceptions = _learn_exceptions(examples, term_lexicon, toxic_share, max_entries)
        return _fit_curve(
            examples, Lexicon(terms, [*seed_lexicon.exceptions, *exceptions])
        )
