"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it
was observed, after an escape from each longer one (method C, with exclusion). The statistics are
frozen after training, so a byte's code length depends only on the few preceding bytes. A text is
assigned the language that encodes it in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    sequence,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from postpulse.llm.arrays import flag_run_starts, find, from_binary
from postpulse.llm.documents import text_or_empty, with_struct_fields
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch

UNDETERMINED = "und"
PASSAGE_CHARS = 1 << 14
BLOCK_BYTES = 1 << 20

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
PADDING = 0xFF
BYTE = np.uint64(8)


def _low_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * num_bytes) - 1)


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length in a tree. Each n-gram is a context plus the next byte."""

    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the tree levels, empty context first, from counts of n-grams of ``order + 1`` bytes.

    A context's ``excluded`` is the total count of its successor bytes in the next shorter context,
    where they can be excluded after an escape.
    """
    levels: list[ContextLevel] = []
    for length in range(order + 1):
        unique_ngrams, inverse = np.unique(
            _low_bytes(ngrams, length + 1), return_inverse=True
        )
        ngram_counts = np.bincount(inverse, counts)
        starts = np.flatnonzero(flag_run_starts(unique_ngrams >> BYTE))
        escapes = np.diff(starts, append=len(unique_ngrams))
        excluded = escapes
        if levels:
            backoff_indices = np.searchsorted(
                levels[-1].grams, _low_bytes(unique_ngrams, length)
            )
            excluded = np.add.reduceat(levels[-1].counts[backoff_indices], starts)
        totals = np.add.reduceat(ngram_counts, starts)
        levels.append(
            ContextLevel(
                unique_ngrams[starts] >> BYTE,
                totals,
                escapes,
                excluded,
                unique_ngrams,
                ngram_counts,
            )
        )
    return levels


def code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    probabilities = np.ones(len(ngrams))
    excluded_counts = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length, level in reversed(list(enumerate(tree))):
        suffixes = _low_bytes(ngrams[pending], length + 1)
        has_context, context_idx = find(level.contexts, suffixes >> BYTE)
        has_ngram, ngram_idx = find(level.grams, suffixes)
        matched = pending[has_context]
        context_idx = context_idx[has_context]
        counts = np.where(
            has_ngram[has_context],
            level.counts[ngram_idx[has_context]],
            level.escapes[context_idx],
        )
        probabilities[matched] *= counts / (
            level.totals[context_idx]
            - excluded_counts[matched]
            + level.escapes[context_idx]
        )
        excluded_counts[matched] = level.excluded[context_idx]
        pending = pending[~has_ngram]
    probabilities[pending] /= 256 - excluded_counts[pending]
    return -np.log2(probabilities)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the index of its text, one block at a time."""
    data, offsets = from_binary(texts, np.uint8)
    for start in range(0, len(data), BLOCK_BYTES):
        end = min(start + BLOCK_BYTES, len(data))
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, end))
        )
        overlap = min(start, order)
        padded = np.concatenate(
            [np.zeros(order - overlap, np.uint8), data[start - overlap : end]]
        )
        ngrams = np.zeros(end - start, np.uint64)
        for lag in range(order, -1, -1):
            lagged_bytes = padded[order - lag : len(padded) - lag].copy()
            for position in range(lag):
                pad_indices = offsets[:-1] + position - start
                lagged_bytes[
                    pad_indices[(pad_indices >= 0) & (pad_indices < len(lagged_bytes))]
                ] = PADDING
            ngrams <<= BYTE
            ngrams |= lagged_bytes
        yield ngrams, text_indices


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, list[ContextLevel]]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length of each full text (rows) in each language (columns)."""
        total_bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_indices in _iter_ngram_blocks(texts, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams)
            starts = np.flatnonzero(flag_run_starts(text_indices))
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = code_lengths(tree, unique_ngrams)[inverse]
                total_bits[text_indices[starts], column] += np.add.reduceat(
                    bits_per_byte, starts
                )
        return total_bits


def _sample_training_passages(
    docs: DataFrame, sample_bytes: int, scratch: Scratch
) -> DataFrame:
    """Sample passages by hash: about ``sample_bytes`` in total and at least one per language.

    Most texts are a single passage. Long texts are split so that they can't dominate the sample.
    """
    labeled_df = docs.select("lang", "text").where(col("lang").isNotNull())
    bytes_per_language = sample_bytes // max(
        labeled_df.select("lang").distinct().count(), 1
    )
    passage_chars = max(min(PASSAGE_CHARS, bytes_per_language), 1)
    starts = sequence(lit(1), F.length("text"), lit(passage_chars))
    passages_df = (
        labeled_df.where(col("text") != "")
        .withColumn("hash", xxhash64("text"))
        .withColumn("start", explode(starts))
        .withColumn("draw", shiftrightunsigned(xxhash64("hash", "start"), 11) / 2**53)
    )
    total_bytes = F.sum(when(col("start") == 1, octet_length("text")))
    rates_df = passages_df.groupBy("lang").agg(
        greatest(bytes_per_language / total_bytes, F.min("draw")).alias("rate")
    )
    sampled_df = lookup_join(
        passages_df, scratch.store(rates_df), "lang", "inner"
    ).where("draw <= rate")
    return sampled_df.select(
        "lang", substr("text", "start", lit(passage_chars)).alias("text")
    )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 << 20,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Fit a tree of contexts of up to ``order`` bytes for each non-null ``lang`` that has text.

    Training is case-insensitive and uses a deterministic sample of ``sample_bytes``, split evenly
    across languages. The model is sent to every task, so its size is checked before collecting it.
    High-entropy text such as random bytes can produce more than ``max_grams`` n-grams, in which
    case training retries with a smaller sample.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for language_idx, language in enumerate(languages.dictionary):
                texts = batch["text"].filter(
                    languages.indices.to_numpy() == language_idx
                )
                for ngrams, _ in _iter_ngram_blocks(texts, order):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    lang_column = pa.repeat(language, len(unique_ngrams))
                    yield pa.record_batch(
                        {"lang": lang_column, "gram": unique_ngrams, "count": counts}
                    )

    with Scratch(docs.sparkSession) as scratch:
        while True:
            counts_df = scratch.store(
                _sample_training_passages(docs, sample_bytes, scratch)
                .select("lang", lower("text").cast("binary").alias("text"))
                .mapInArrow(count_ngrams, "lang string, gram long, count long")
                .groupBy("lang", "gram")
                .agg(F.sum("count").alias("count"))
            )
            num_ngrams = counts_df.count()
            if num_ngrams <= max_grams or not sample_bytes:
                break
            sample_bytes = sample_bytes * max_grams // (2 * num_ngrams)
        counts_pdf = counts_df.toArrow().to_pandas(strings_to_categorical=True)
    trees = {
        language: build_context_tree(
            rows["gram"].to_numpy(np.uint64), rows["count"].to_numpy(), order
        )
        for language, rows in counts_pdf.groupby("lang", observed=True)
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` without a shuffle.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the first language in code point order.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages = np.array([*model.trees, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if model.trees:
            bits = model.bits(texts)
            has_letter_mask = has_letter.to_numpy(zero_copy_only=False)
            best_idx[has_letter_mask] = bits.argmin(axis=1)[has_letter_mask]
            score = has_letter_mask / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        fields = [pa.array(languages[best_idx], pa.string()), pa.array(score)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    prediction = predict(
        lower(text_or_empty()).cast("binary"), text_or_empty().rlike(r"\p{L}")
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])
