"""Match posts against a manually maintained watchlist of aliases, tickers and product names."""

from itertools import accumulate, groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    asc,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    left,
    length,
    lit,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    trim,
)

from postpulse.functions.text import words
from postpulse.operators.joins import lookup_join
from postpulse.operators.ranking import top_per_group
from postpulse.sources.scratch import Scratch, store

# Approximate total length of the watchlist terms compiled into each regex.
MAX_PATTERN_CHARS = 50_000

# BM25 term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75


def _escape_regex(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )


def _build_longest_match_pattern(terms: list[str]) -> str:
    """Build a longest-match regex from sorted terms. Common prefixes are tested only once."""
    branches = []
    for _, group in groupby(filter(None, terms), key=lambda term: term[0]):
        group = list(group)
        prefix = commonprefix(group)
        branches.append(
            _escape_regex(prefix)
            + _build_longest_match_pattern([term[len(prefix) :] for term in group])
        )
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)}){'?' if '' in terms else ''}"


def _extract_longest_matches(text: Column, terms: list[str]) -> Column:
    first_chars = _escape_regex("".join(sorted({term[0] for term in terms})))
    return regexp_extract_all(
        text, lit(f"(?=[{first_chars}])(?=({_build_longest_match_pattern(terms)}))"), 1
    )


def _aggregate_longest_matches(
    texts: DataFrame, terms: list[str], pattern_chars: int
) -> DataFrame:
    """Find each pattern's longest match at each position, and count texts per set of matches."""
    terms_with_offsets = zip(accumulate(map(len, terms)), terms)
    chunks = groupby(terms_with_offsets, lambda entry: entry[0] // pattern_chars)
    matches = (
        _extract_longest_matches(col("text"), [t for _, t in chunk])
        for _, chunk in chunks
    )
    match_counts = texts.groupBy(
        sort_array(array_distinct(concat(*matches))).alias("alike")
    ).count()
    # A plain explode would make Spark infer a filter on the array and run the patterns three times.
    return match_counts.withColumn("start", explode_outer("alike"))


def watchlist_demand(
    facts: DataFrame, watch_terms: DataFrame, pattern_chars: int = MAX_PATTERN_CHARS
) -> DataFrame:
    """Count posts per keyword and term, and per keyword overall. Terms are matched literally.

    The watchlist is embedded in the query plan and matched in one scan, without shuffling text.
    """
    watchlist = watch_terms.select("keyword", trim(lower("term")).alias("term"))
    watchlist = watchlist.filter(col("keyword").isNotNull() & (col("term") != ""))
    terms = store(
        watchlist.groupBy("term").agg(collect_set("keyword").alias("keywords"))
    )
    sorted_terms = sorted(term for (term,) in terms.select("term").collect())
    term_lengths = sorted(set(map(len, sorted_terms)))
    zero_counts = terms.select(
        explode("keywords").alias("keyword"), "term", lit(0).alias("count")
    )
    if not term_lengths:
        zero = lit(0).cast("long")
        return zero_counts.select(
            "keyword", "term", zero.alias("total"), zero.alias("keyword_total")
        )

    longest_matches = _aggregate_longest_matches(
        facts.select(lower("tweet").alias("text")), sorted_terms, pattern_chars
    )
    candidates = (
        longest_matches.withColumn("length", explode(lit(term_lengths)))
        .filter(col("length") <= length("start"))
        .select("alike", "count", left("start", "length").alias("term"))
    )
    # A null term marks the rollup row, which counts posts matching any of the keyword's terms.
    match_counts = (
        lookup_join(candidates, terms, "term", "inner")
        .withColumn("keyword", explode("keywords"))
        .groupBy("alike", "count", "keyword")
        .agg(array_append(collect_set("term"), lit(None).cast("string")).alias("terms"))
        .select("keyword", explode("terms").alias("term"), "count")
    )
    keyword_total = F.max("total").over(Window.partitionBy("keyword"))
    return (
        match_counts.unionByName(zero_counts)
        .groupBy("keyword", "term")
        .agg(F.sum("count").alias("total"))
        .withColumn("keyword_total", keyword_total)
        .dropna(subset=["term"])
    )


def search_watchlist(
    documents: DataFrame, watch_terms: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each term's top documents by BM25 score, running all searches in one pass.

    Only occurrences of query words are kept and shuffled.
    """
    scratch = Scratch(documents.sparkSession)
    query_word = explode(array_distinct(words(col("term")))).alias("word")
    terms_by_word = scratch.store(
        watch_terms.select("term_id", query_word)
        .groupBy("word")
        .agg(collect_list("term_id").alias("term_ids"))
    )
    tokenised = documents.select("doc_id", "id", words(col("tweet")).alias("words"))
    doc_length = nullif(array_size("words"), lit(0))
    doc_count, avg_doc_length = (
        tokenised.select(doc_length.alias("n")).agg(count("n"), avg("n")).first()
    )

    occurrences = tokenised.withColumn("length", doc_length).select(
        "doc_id", "id", "length", explode_outer("words").alias("word")
    )
    postings = scratch.store(
        lookup_join(occurrences, terms_by_word.select("word"), "word", "left_semi")
        .groupBy("doc_id", "id", "length", "word")
        .agg(count("*").alias("frequency"))
    )
    doc_freq = count("*")
    idf = log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    weights = scratch.store(
        postings.groupBy("word").agg(idf).join(terms_by_word, "word")
    )

    term_freq = col("frequency")
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / lit(avg_doc_length).cast("double")
    )
    scores = (
        lookup_join(postings, weights, "word", "inner")
        .withColumn("term_id", explode("term_ids"))
        .groupBy("term_id", "doc_id", "id")
        .agg(
            F.sum(col("rarity") * term_freq / (term_freq + length_norm)).alias("score")
        )
    )
    top_docs = top_per_group(
        scores, ["term_id"], [F.round("score", 6).desc(), asc("doc_id")], top_k
    )
    return top_docs.select("term_id", "position", "doc_id", "id", "score")
