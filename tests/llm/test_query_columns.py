"""Tests for the queries' derived columns and held-out folds."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from postpulse.llm import queries
from postpulse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import documents, make_random_text, make_overlapping_rows

ROWS = sorted(
    [
        *make_overlapping_rows(30),
        (-1, None),
        (-2, "One <|endoftext|> é"),
        (-3, make_random_text(9, 900)),
    ]
)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_fingerprints_are_unsigned_hex(spark, dataset):
    def reference_simhash(text: str | None) -> str:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 3, 1)) if words else ()
        hashes = [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in starts]
        bits = (
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        )
        return f"{sum(is_set << bit for bit, is_set in enumerate(bits)):016x}"

    result_df = queries.simhash_dedup(spark, dataset).select("doc_id", "fingerprint")
    assert dict(result_df.collect()) == {
        doc_id: reference_simhash(text) for doc_id, text in ROWS
    }


def test_suffix_array_dedup_counts_removed_bytes_and_hashes_remainder(spark, dataset):
    seen, expected = set(), []
    for doc_id, text in ROWS:
        data = (text or "").encode()
        windows = [data[n : n + 50] for n in range(len(data) - 49)]
        removed = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        retained = bytes(byte for n, byte in enumerate(data) if n not in removed)
        span_count = sum(n - 1 not in removed for n in removed)
        expected.append(
            (doc_id, len(data), len(removed), span_count, sha256(retained).hexdigest())
        )
        seen.update(windows)
    assert sorted(queries.suffix_array_dedup(spark, dataset).collect()) == expected


def test_piece_checksums_match_tokenizer_ids(spark, dataset):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    checksums = defaultdict(list)
    for row in queries.best_fit_packing(spark, dataset).orderBy("piece").collect():
        checksums[row.doc_id].append(row.ids_crc32)
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        pieces = np.split(ids, range(len(ids) % 1_024, len(ids), 1_024))
        assert checksums[doc_id] == [crc32(piece) for piece in pieces]


@pytest.mark.parametrize(
    "query, fold, folds",
    [
        (queries.quality_classifier, 1, 3),
        (queries.language_id, 2, 4),
        (queries.toxicity, 2, 4),
    ],
    ids=["quality", "language", "toxicity"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, fold, folds
):
    original_dataset = str(data_dir / "sf0.001")
    before = sorted(query(spark, original_dataset).collect())
    held_out_ids = [
        row.doc_id for row in before if crc32(str(row.doc_id).encode()) % folds == fold
    ]
    assert held_out_ids == [row.doc_id for row in before if row.held_out]

    is_held_out = col("doc_id").isin(held_out_ids)
    flipped_columns = {
        name: F.abs(is_held_out.cast("int") - col(name))
        for name in ("quality", "toxic")
    }
    labels_df = queries.read_labels(spark, original_dataset).withColumns(
        flipped_columns
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_documents(spark, original_dataset)
    docs = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    after = sorted(query(spark, str(tmp_path)).collect())
    assert list(map(tuple, after)) == [pytest.approx(tuple(row)) for row in before]
