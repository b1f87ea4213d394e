"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postpulse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from postpulse.llm.documents import text_bytes

TOKEN_DTYPE = np.dtype("<u4")
ENCODE_BATCH_SIZE = 512
BLOCK_BYTES = 8 << 20
MEMORY_STRETCHES = 800_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# A run of Latin or Cyrillic letters, which the byte-level pre-tokenizer does not split.
PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without normalizer or prefix space"
        )
    for token in definition["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or token["content"].split() != [token["content"]]:
            raise ValueError(
                f"the added token {token['content']!r} depends on white space"
            )


def _build_byte_alphabet() -> np.ndarray:
    """Map each byte to a code point: itself if visible, otherwise the next one from U+0100."""
    needs_remap = np.array(
        [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
    )
    return np.where(needs_remap, 255 + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _encode_to_binary(
    encode: Callable[[list[str]], list[list[int]]], texts: list[str]
) -> pa.Array:
    """Encode texts in batches and pack each text's token ids into one binary value."""
    lengths, flat_ids = [], []
    for start in range(0, len(texts), ENCODE_BATCH_SIZE):
        ids = encode(texts[start : start + ENCODE_BATCH_SIZE])
        lengths += map(len, ids)
        flat_ids += chain.from_iterable(ids)
    return to_binary(np.array(flat_ids, TOKEN_DTYPE), lengths_to_offsets(lengths))


class Encoder:
    """Caching tokenizer wrapper that produces the same ids without re-encoding repeated words.

    Texts are split into segments at boundaries that no byte-level BPE token can span, and the
    token ids of the most frequently used segments are cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._stretches = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split points: before a word's leading space, after a lone newline or a letter run."""
        byte = np.arange(256)
        is_printable = (byte > 0x20) & (byte < 0x7F)
        is_letter = (byte | 0x20 >= ord("a")) & (byte | 0x20 <= ord("z"))
        # No two-byte character at or above U+00C0 is whitespace.
        can_start_word = is_printable | ((byte >= 0xC3) & (byte <= 0xDF))
        can_start_word[[token[0] for token in self._added]] = False
        is_delimiter = (byte < 0x80) & ~is_letter
        is_delimiter[list(b"".join(self._added))] = False

        is_boundary = np.zeros(len(data) + 1, bool)
        is_word_start = can_start_word[data]
        is_boundary[:-2] = (data[:-1] == 0x20) & is_word_start[1:]
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[1:-1] |= is_letter[data[:-1]] & is_delimiter[data[1:]]
        newlines = np.flatnonzero(data[1:-1] == 0x0A) + 1
        is_boundary[
            newlines[is_printable[data[newlines - 1]] & is_word_start[newlines + 1]] + 1
        ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments. Plain words skip pre-tokenization and use the model directly."""
        tokenize = self._tokenizer.model.tokenize

        def encode_with_model(words: list[str]) -> list[list[int]]:
            return [[token.id for token in tokenize(word)] for word in words]

        def encode_with_tokenizer(texts: list[str]) -> list[list[int]]:
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [encoding.ids for encoding in encoded]

        is_plain = pc.match_substring_regex(
            segments.view(pa.string()), PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        data, offsets = from_binary(segments.filter(is_plain), np.uint8)
        code_points = np.insert(_build_byte_alphabet()[data], offsets[1:], ord(" "))
        words = code_points.tobytes().decode("utf-16-le").split()
        other_segments = [
            text.decode(errors="replace")
            for text in segments.filter(~is_plain).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                _encode_to_binary(encode_with_model, words),
                _encode_to_binary(encode_with_tokenizer, other_segments),
            ]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()
        )
        return ids.take(positions - 1)

    def _forget_rare(self) -> None:
        retained_idx = np.argsort(self._uses)[-MEMORY_STRETCHES // 2 :]
        self._stretches, self._ids = self._stretches.take(retained_idx), self._ids.take(
            retained_idx
        )
        self._uses = self._uses[retained_idx] // 2

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated UTF-8 texts and return the token ids and each text's token offset."""
        if len(self._uses) > MEMORY_STRETCHES:
            self._forget_rare()
        bounds = self._cuts(data, offsets)
        n_cached = len(self._uses)
        dict_array = pa.concat_arrays(
            [self._stretches, to_binary(data, bounds)]
        ).dictionary_encode()
        segment_idx = dict_array.indices[n_cached:]
        self._ids = pa.concat_arrays(
            [self._ids, self._ask(dict_array.dictionary[n_cached:])]
        )
        use_counts = np.bincount(segment_idx, minlength=len(self._ids))
        use_counts[:n_cached] += self._uses
        self._stretches, self._uses = dict_array.dictionary, use_counts
        ids, token_offsets = from_binary(self._ids.take(segment_idx), TOKEN_DTYPE)
        return ids, token_offsets[np.searchsorted(bounds, offsets)]


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, size: int
) -> pa.RecordBatch:
    lengths = np.diff(offsets)
    piece_counts = -(-lengths // size)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * size
    start = np.maximum(end - size, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_ids": to_binary(ids, lengths_to_offsets(end - start)),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` per document piece.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only
    documents longer than ``max_tokens`` are split, and only their first piece may be shorter than
    that. ``token_ids`` holds little-endian 32-bit ids. Special tokens that appear literally in the
    text map to their ids, as in the tokenizer itself. The tokenizer file is read on the driver and
    broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(definition))
    # Python workers reuse broadcast values across tasks, so the encoder is cached there too.
    worker_cache = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = Encoder(worker_cache.value["definition"])
        return worker_cache.value["encoder"]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            data, offsets = from_binary(batch["text"], np.uint8)
            block_starts = np.unique(offsets[:-1] // BLOCK_BYTES, return_index=True)[1]
            for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
                byte_offsets = offsets[start : end + 1]
                ids, token_offsets = get_encoder().encode(
                    data[byte_offsets[0] : byte_offsets[-1]],
                    byte_offsets - byte_offsets[0],
                )
                with_eos = np.insert(
                    ids, token_offsets[1:], eos_token_id
                ), token_offsets + np.arange(len(token_offsets))
                yield _build_piece_batch(
                    batch["doc_id"][start:end], *with_eos, max_tokens
                )

    texts_df = docs.select(docs["doc_id"].cast("long"), text_bytes().alias("text"))
    return texts_df.mapInArrow(tokenize, PIECE_SCHEMA)
