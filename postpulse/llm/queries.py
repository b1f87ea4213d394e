"""Queries that apply each operator to a dataset's ``documents`` with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from postpulse.llm.decision_lists import apply_decision_list, learn_decision_list
from postpulse.llm.documents import DOC_KEY_COLS
from postpulse.llm.exact_dedup import mark_exact_copies
from postpulse.llm.kernel_quality import fit_quality_model, score_quality
from postpulse.llm.language_id import fit_language_model, identify_language
from postpulse.llm.line_dedup import delete_repeated_lines
from postpulse.llm.mixing import assign_cyclic_weights, plan_mix
from postpulse.llm.packing import pack_pieces
from postpulse.llm.simhash import simhash_components
from postpulse.llm.substring_dedup import remove_repeated_windows
from postpulse.llm.suffix_dedup import remove_repeated_bytes
from postpulse.llm.text_statistics import with_text_statistics
from postpulse.llm.tokenizing import tokenize_and_split, resolve_tokenizer_path
from postpulse.llm.toxicity import score_toxicity
from postpulse.llm.toxicity_fitting import fit_toxicity_model
from postpulse.sources.scratch import store

SOURCE_WEIGHTS = [5, 2, 1]
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/documents.parquet")


def read_labels(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/labels.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_rules(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute text statistics and classify each document with rules learned from the labels."""
    statistics = store(
        with_text_statistics(read_documents(spark, dataset), carry=["doc_id"])
    )
    rules = learn_decision_list(statistics, read_labels(spark, dataset))
    return apply_decision_list(statistics, rules)


def exact_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return mark_exact_copies(read_documents(spark, dataset), carry=["doc_id"])


def quality_classifier(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, dataset)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs.filter(~held_out), read_labels(spark, dataset).filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, dataset)
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, dataset: str) -> DataFrame:
    """Score toxicity with a learned lexicon, holding out a quarter of the labels from training."""
    docs = read_documents(spark, dataset)
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(docs, read_labels(spark, dataset).filter(~held_out))
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "hits"
    )


def source_mix(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    docs = read_documents(spark, dataset)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop(
        *DOC_KEY_COLS
    )


def simhash_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(
        read_documents(spark, dataset), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def line_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove previously seen runs of lines, returning the cleaned text and the runs' positions."""
    deduped = delete_repeated_lines(
        read_documents(spark, dataset).select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_removed", "runs", "text")


def best_fit_packing(spark: SparkSession, dataset: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token checksum, sequence and offset."""
    docs = read_documents(spark, dataset)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning counts and a text hash."""
    deduped = remove_repeated_windows(read_documents(spark, dataset), window=13)
    return deduped.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def suffix_array_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning counts and a text hash."""
    return remove_repeated_bytes(read_documents(spark, dataset), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
