"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
See each operator's documentation for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from postpulse.llm import queries
from postpulse.llm.documents import WORD_PATTERN
from postpulse.llm.kernel_quality import fit_quality_model, quality_score
from postpulse.llm.line_dedup import delete_repeated_lines
from postpulse.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from postpulse.llm.packing import pack_pieces
from postpulse.llm.simhash import drop_near_duplicates
from postpulse.llm.tokenizing import tokenize_and_split, resolve_tokenizer_path
from postpulse.sources.scratch import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the dataset's labels; drop low-scoring and wordless documents."""
    model = fit_quality_model(docs, queries.read_labels(spark, sf_dir))
    return docs.filter(quality_score(model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents this leaves with no words.

    ``n_chars`` is set to the length of the remaining text, and is added if the column is missing.
    """
    metadata = struct("*").withField("text", lit("")).alias("others")
    deduplicated = delete_repeated_lines(docs.select("doc_id", "text", metadata))
    filtered = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    restored = filtered.select(
        col("others").withField("text", col("text")).alias("document")
    )
    return restored.select("document.*").withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, collapsing duplicate rows to one."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source matches its target weight."""
    return mix_documents(
        docs, plan_mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and positions in the training sequences."""
    tokenizer = resolve_tokenizer_path(queries.TOKENIZER)
    seq_len = queries.SEQUENCE_TOKENS
    return pack_pieces(
        tokenize_and_split(docs, tokenizer, seq_len, queries.END_OF_DOCUMENT), seq_len
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
