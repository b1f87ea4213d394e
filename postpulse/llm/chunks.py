"""Key lookups for every position in a corpus, without shuffling one row per position.

Texts are hash-partitioned once into chunks of a few megabytes. Each chunk deduplicates its keys
and sends them as packed arrays to buckets of bounded size, which respond in the same format. A hot
key adds only one entry per chunk to its bucket. Chunk assignment depends only on the document, so
a retried task sends the same requests and receives the same responses.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from postpulse.llm.arrays import flag_run_starts, find, from_binary, to_binary
from postpulse.llm.documents import doc_key_columns, rank, text_bytes

CHUNKS_PER_TASK = 4
CHUNKS_PER_BUCKET = 4
HALF_BITS = np.uint64(32)


def message_schema(*fields: str) -> str:
    return ", ".join(
        ["bucket long, chunk long", *(f"{name} binary" for name in fields)]
    )


def pack_messages(bucket, chunk, **fields: np.ndarray) -> pa.Table:
    """Pack entries into one row per ``bucket`` and ``chunk``, one of which is a sorted array."""
    bucket, chunk = np.broadcast_arrays(
        np.asarray(bucket, np.int64), np.asarray(chunk, np.int64)
    )
    starts = np.flatnonzero(flag_run_starts(bucket, chunk))
    offsets = np.append(starts, len(bucket))
    packed = {name: to_binary(values, offsets) for name, values in fields.items()}
    return pa.table({"bucket": bucket[starts], "chunk": chunk[starts], **packed})


def unpack_messages(table: pa.Table, **dtypes) -> tuple[np.ndarray, ...]:
    """Return each entry's bucket, chunk and named fields. Inverse of ``pack_messages``."""
    fields = [from_binary(table[name], dtype) for name, dtype in dtypes.items()]
    counts = np.diff(fields[0][1])
    routing_keys = (
        np.repeat(table[name].to_numpy(), counts) for name in ("bucket", "chunk")
    )
    return *routing_keys, *(values for values, _ in fields)


def compress(values: pa.Array) -> pa.Array:
    """Compress each value with Zstandard. Text is a third smaller than with the shuffle codec."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(value.as_py()) for value in values], pa.binary()
    )


def decompress(values: pa.ChunkedArray) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        [decompressor.decompress(value.as_py()) for value in values], pa.binary()
    )


def _decompress_chunk(chunk: pa.Table) -> pa.Table:
    return chunk.drop_columns("text").append_column("text", decompress(chunk["text"]))


def get_chunk_id(chunk: pa.Table) -> int:
    return chunk["chunk"][0].as_py()


@dataclass(frozen=True)
class Buckets:
    count: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id of each 64-bit hash. The mapping preserves sort order."""
        return (keys >> HALF_BITS) * np.uint64(self.count) >> HALF_BITS

    def shorten(self, keys: np.ndarray) -> np.ndarray:
        """Reduce each hash to its bucket id and low 32 bits, all that a filter needs to send."""
        return self.of(keys) << HALF_BITS | keys & np.uint64(0xFFFFFFFF)

    def are_shared(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Flag keys that repeat within the chunk or appear in the ``shared_keys`` responses.

        May produce a few false positives, but no false negatives.
        """
        buckets, _, low_bits = unpack_messages(responses, keys=np.uint32)
        remote_keys = np.sort(buckets.astype(np.uint64) << HALF_BITS | low_bits)
        unique_keys, inverse, counts = np.unique(self.shorten(keys), False, True, True)
        return ((counts > 1) | find(remote_keys, unique_keys)[0])[inverse]


class ChunkedCorpus:
    """Documents as Arrow tables of ``chunk``, ``doc_id``, ``rank`` and ``text`` (UTF-8 bytes).

    All passes that feed a single result reuse the same shuffle of the texts. Task memory is
    proportional to ``chunk_bytes`` plus the longest text.
    """

    def __init__(self, docs: DataFrame, chunk_bytes: int):
        row_bytes = octet_length(text_bytes()) + 64
        num_chunks = (docs.agg(F.sum(row_bytes)).first()[0] or 0) // chunk_bytes + 1
        self.buckets = Buckets(-(-num_chunks // CHUNKS_PER_BUCKET))
        self._chunks = docs.select(
            pmod(xxhash64(*doc_key_columns()), lit(num_chunks)).alias("chunk"),
            col("doc_id").cast("long"),
            rank().alias("rank"),
            arrow_udf(compress, "binary")(text_bytes()).alias("text"),
        ).repartition(-(-num_chunks // CHUNKS_PER_TASK), "chunk")

    def each_chunk(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk."""
        chunks = self._chunks.groupBy("chunk")
        return chunks.applyInArrow(lambda chunk: func(_decompress_chunk(chunk)), schema)

    def with_answers(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each chunk with its response messages and apply ``func`` to the pair."""
        chunks = self._chunks.toDF(*self._chunks.columns).groupBy("chunk")
        cogrouped = chunks.cogroup(responses.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, messages: func(_decompress_chunk(chunk), messages), schema
        )

    def shared_keys(self, key_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return messages listing each chunk's 64-bit hashes that also occur in other chunks."""
        buckets = self.buckets

        def build_requests(chunk: pa.Table) -> pa.Table:
            short_keys = np.sort(buckets.shorten(key_func(_decompress_chunk(chunk))))
            short_keys = short_keys[flag_run_starts(short_keys)]
            return pack_messages(
                short_keys >> HALF_BITS,
                get_chunk_id(chunk),
                keys=short_keys.astype(np.uint32),
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            bucket, chunk, keys = unpack_messages(requests, keys=np.uint32)
            sorted_keys = np.sort(keys)
            is_shared, _ = find(sorted_keys[~flag_run_starts(sorted_keys)], keys)
            return pack_messages(
                bucket[is_shared], chunk[is_shared], keys=keys[is_shared]
            )

        schema = message_schema("keys")
        requests = self._chunks.groupBy("chunk").applyInArrow(build_requests, schema)
        return requests.groupBy("bucket").applyInArrow(build_responses, schema)


def find_first_occurrences(
    keys: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's lowest-rank index and whether it has a higher rank, by key."""
    order = np.lexsort((ranks, keys))
    starts = np.flatnonzero(flag_run_starts(keys[order]))
    first = order[starts]
    last = order[np.append(starts, len(order))[1:] - 1]
    return first, ranks[last] > ranks[first]
