"""Classify posts by their words, using a naive Bayes model stored as a table of words and labels.

Training is one aggregation and prediction is one join, so there is no limit on vocabulary size or
label count. Labelled posts whose id is divisible by five are held out to measure accuracy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    struct,
    when,
)

from postpulse.functions.keywords import sole_keyword
from postpulse.functions.text import words, extract_non_keyword_words
from postpulse.operators.joins import lookup_join
from postpulse.operators.mentions import dated_mentions, with_keyword_mask
from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.scratch import Scratch, store

HOLDOUT_MODULUS = 5


def _log(value: Column) -> Column:
    """Return the log in fixed point (scaled by 1e6), so sums do not depend on row order."""
    return F.round(log(value) * 1e6).cast("long")


def _deduplicate_posts(facts: DataFrame) -> DataFrame:
    """Return one text per post id."""
    return (
        facts.dropna(subset=["id", "tweet"])
        .groupBy("id")
        .agg(F.max("tweet").alias("tweet"))
    )


def predict_labels(
    posts: DataFrame, features: Column, min_doc_freq: int = 3
) -> DataFrame:
    """Return ``id``, ``split``, ``label`` and ``predicted`` for posts with a nullable ``label``.

    ``features`` gives a post's distinct words. Words in fewer than ``min_doc_freq`` training posts
    are dropped as noise. The prediction is the highest-scoring label among those seen with any of
    the post's words. A post with no in-vocabulary words gets the most frequent training label.
    """
    scratch = Scratch(posts.sparkSession)
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = posts.select(
        "id", split.alias("split"), "label", features.alias("words")
    )
    examples = scratch.store(examples)
    training = examples.filter(col("split") == "train")
    word = explode("words").alias("word")
    word_counts = scratch.store(
        training.select("label", word)
        .groupBy("word", "label")
        .count()
        .withColumn("posts", F.sum("count").over(Window.partitionBy("word")))
        .filter(col("posts") >= min_doc_freq)
    )
    # With Laplace smoothing, each in-vocabulary word adds log(count + 1) to a label's score and
    # subtracts a per-label normalizer. A null-label entry counts the in-vocabulary words.
    gain = struct("label", _log(col("count") + 1).alias("gain"))
    counter_entry = struct(
        lit(None).cast("string").alias("label"), lit(1).cast("long").alias("gain")
    )
    gains = array_append(collect_list(gain), counter_entry).alias("gains")
    model = scratch.store(word_counts.groupBy("word").agg(gains))
    log_normalizer = _log(F.sum("count") + model.count()).alias("cost")
    priors = training.groupBy("label").agg(_log(count("*")).alias("prior"))
    label_stats = scratch.store(
        priors.join(word_counts.groupBy("label").agg(log_normalizer), "label", "left")
    )
    majority_label = label_stats.agg(
        F.min(struct(-col("prior"), "label"))["label"]
    ).first()[0]

    known_word_count = F.max(when(col("label").isNull(), col("gain"))).over(
        Window.partitionBy("id")
    )
    score = col("prior") + col("gain") - col("known") * col("cost")
    best_labels = (
        lookup_join(examples.select("id", word), model, "word", "inner")
        .select("id", inline("gains"))
        .groupBy("id", "label")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("known", known_word_count)
        .join(label_stats, "label")
        .groupBy("id")
        .agg(F.min(struct(-score, "label"))["label"].alias("best"))
    )
    predicted = coalesce("best", lit(majority_label).cast("string")).alias("predicted")
    return examples.join(best_labels, "id", "left").select(
        "id", "split", "label", predicted
    )


def classify_post_intent(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict every post's intent from manual labels, resolving conflicts by majority vote."""
    votes = labels.dropna(subset=["intent"]).groupBy("id", "intent").count()
    majority_label = F.min(struct(-col("count"), "intent"))["intent"].alias("label")
    labelled = _deduplicate_posts(facts).join(
        votes.groupBy("id").agg(majority_label), "id", "left"
    )
    return predict_labels(labelled, array_distinct(words(col("tweet"))))


def demand_by_intent(
    facts: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the daily mart by intent, using a post's manual label or else its predicted one.

    Rows without an id get a null intent, so the totals still reconcile with the mart.
    """
    intent = coalesce("label", "predicted").alias("intent")
    intents = store(classify_post_intent(facts, labels).select("id", intent))
    mentions = dated_mentions(facts, settings).select("id", "date", "keyword")
    daily_groups = lookup_join(mentions, intents, "id").groupBy(
        "date", "keyword", "intent"
    )
    return daily_groups.agg(count("*").alias("total"))


def infer_missing_instrument(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each post's keyword from its other words, including posts that mention no keyword.

    Posts that mention exactly one keyword are the labelled examples; posts that mention several
    are excluded.
    """
    posts = with_keyword_mask(_deduplicate_posts(facts), settings.keywords).filter(
        bit_count("mask") <= 1
    )
    labelled = posts.withColumn("label", sole_keyword(col("mask"), settings.keywords))
    return predict_labels(
        labelled, extract_non_keyword_words(col("tweet"), settings.keywords)
    )
