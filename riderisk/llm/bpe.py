"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenised independently. A chunk may start
inside a pre-token, but the pattern has no lookbehind, so adjacent chunks agree from their first
shared boundary onwards. The segments between these boundaries are then encoded.

A split point depends only on the edges of two chunks, so the task that reads a text computes its
split points. It also encodes the segments, unless there are enough of them to justify a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm.arrays import flatten_strings, list_array, split_batches_by_size
from riderisk.llm.vocabulary import (
    SPLIT_PATTERN,
    PieceEncoder,
    Vocabulary,
    decode_tokens,
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

# BPE merges run once per distinct pre-token in a batch of this size.
_BATCH_BYTES = 4 << 20

# A text of up to this many chunks is small relative to a batch and is encoded without a shuffle.
_LOCAL_CHUNKS = 16

_SPLIT = regex.compile(SPLIT_PATTERN)

# Grouping key for a text's chunks; ``copies`` counts the rows with the same id and text hash.
_TEXT_KEY = ["doc_id", "text_hash", "copies"]

# Builds output columns from each text's token ids, packed as little-endian uint32 values.
_Finalizer = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]


class _TextSegment(NamedTuple):
    """The ``length`` characters between two split points; ``chunk`` adds the trailing overlap."""

    start: int
    length: int
    chunk: str


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each row's full text without special tokens into ``doc_id, n_tokens, token_ids``.

    Token ids are independent of chunk size. Null or empty text yields no tokens. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """

    def build_columns(packed: pa.Array) -> dict:
        token_counts, token_ids = _unpack_token_ids(packed)
        return {"n_tokens": token_counts, "token_ids": token_ids}

    columns_ddl = "n_tokens long, token_ids array<int>"
    return _encode(
        docs, vocabulary, chunk_chars, overlap_chars, build_columns, columns_ddl
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id, decoded``.

    ``decoded`` is binary because the tokens may end inside a multi-byte character. It is null if
    the list is null or contains a null or unknown id.
    """
    token_bytes = vocabulary.spellings()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = decode_tokens(batch["token_ids"], token_bytes)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return tokens.mapInArrow(decode_batches, "doc_id long, decoded binary")


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode and decode in the same task, returning ``doc_id, n_tokens, packed_ids, decoded``.

    ``packed_ids`` contains the token ids as little-endian unsigned 32-bit integers.
    """
    token_bytes = vocabulary.spellings()

    def build_columns(packed: pa.Array) -> dict:
        token_counts, token_ids = _unpack_token_ids(packed)
        return {
            "n_tokens": token_counts,
            "packed_ids": packed,
            "decoded": decode_tokens(token_ids, token_bytes),
        }

    columns_ddl = "n_tokens long, packed_ids binary, decoded binary"
    return _encode(
        docs, vocabulary, chunk_chars, overlap_chars, build_columns, columns_ddl
    )


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int,
    overlap: int,
    finalize: _Finalizer,
    columns_ddl: str,
) -> DataFrame:
    if not 8 <= overlap <= chunk_size:
        raise ValueError(
            "Chunks must overlap by at least 8 characters and at most their size."
        )
    encoder = PieceEncoder(vocabulary)
    max_local_bytes = _LOCAL_CHUNKS * chunk_size

    def encode_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Leave headroom because a batch can exceed its budget by up to one text.
        for batch in split_batches_by_size(
            batches, budget=max(_BATCH_BYTES - max_local_bytes, chunk_size)
        ):
            segments_by_text = [
                _split_aligned_segments(text, chunk_size, overlap)
                for text in batch["text"].to_pylist()
            ]
            pre_tokens = (
                _pre_tokenise(segment.chunk, segment.length)
                for segment in chain(*segments_by_text)
            )
            parts = iter(encoder.pack(pre_tokens))
            yield build_batch(
                batch,
                [
                    b"".join(islice(parts, len(segments)))
                    for segments in segments_by_text
                ],
            )

    def concat_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, parts in enumerate(batch["parts"]):
                yield build_batch(batch.slice(row, 1), [b"".join(parts.as_py())])

    def build_batch(batch: pa.RecordBatch, packed: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], **finalize(pa.array(packed, pa.binary()))}
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_local = F.octet_length("text") <= max_local_bytes
    encoded_segments = _encode_segments(
        _distribute_chunks(texts.filter(~is_local), chunk_size, overlap), encoder
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "packed")))["packed"]
    grouped = encoded_segments.groupBy(*_TEXT_KEY).agg(sorted_parts.alias("parts"))
    with_duplicates = grouped.select(
        "doc_id", "parts", F.explode(F.sequence(F.lit(1), "copies"))
    )

    schema = f"doc_id long, {columns_ddl}"
    locally_encoded = texts.filter(is_local).mapInArrow(encode_locally, schema)
    return locally_encoded.unionByName(
        with_duplicates.mapInArrow(concat_segments, schema)
    )


def _distribute_chunks(texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Shuffle aligned chunks across the cluster as ``_TEXT_KEY`` plus ``start, length, chunk``."""

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(
                map(pa.StringScalar.as_py, batch["text"].cast("string"))
            ):
                starts, lengths, chunks = zip(
                    *_split_aligned_segments(text, chunk_size, overlap), strict=True
                )
                keys = batch.drop_columns("text").take([row] * len(starts))
                yield pa.record_batch(
                    [
                        *keys.columns,
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(chunks),
                    ],
                    [*keys.column_names, "start", "length", "chunk"],
                )

    schema = "doc_id long, text_hash long, start long, length long, chunk string"
    chunks = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        split_texts, schema
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))


def _split_aligned_segments(
    text: str, chunk_size: int, overlap: int
) -> list[_TextSegment]:
    """Split text into segments at the first pre-token boundary shared by adjacent chunks.

    The pattern resynchronises within four characters of any start, so a chunk's tail is enough to
    find its last boundaries. Chunks with no shared boundary overlap inside one long pre-token and
    stay in the same segment.
    """
    split_points = [0]
    for offset in range(chunk_size, len(text), chunk_size):
        tail = _find_pre_token_boundaries(text, offset - overlap, offset + overlap)
        head = _find_pre_token_boundaries(text, offset, offset + overlap)
        if shared := tail & head:
            split_points.append(min(shared))
    return [
        _TextSegment(start, end - start, text[start : end + overlap])
        for start, end in pairwise([*split_points, len(text)])
    ]


def _find_pre_token_boundaries(text: str, start: int, end: int) -> set[int]:
    """Return absolute pre-token start offsets when ``text[start:end]`` is split in isolation."""
    # Truncating a contraction such as 'll creates a false boundary before the last letter.
    return {match.start() for match in _SPLIT.finditer(text, start, end)} - {end - 1}


def _pre_tokenise(chunk: str, length: int) -> list[str]:
    """Pre-tokenise the first ``length`` characters, using the rest of the chunk as lookahead."""
    pre_tokens = _SPLIT.findall(chunk)
    excess_chars = len(chunk) - length
    while excess_chars > 0:
        excess_chars -= len(pre_tokens.pop())
    return pre_tokens


def _encode_segments(segments: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """Encode text segments in parallel, returning ``_TEXT_KEY`` plus ``start, packed``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "chunk", _BATCH_BYTES):
            pre_tokens = map(
                _pre_tokenise, batch["chunk"].to_pylist(), batch["length"].to_pylist()
            )
            keys = batch.select([*_TEXT_KEY, "start"])
            yield keys.append_column(
                "packed", pa.array(encoder.pack(pre_tokens), pa.binary())
            )

    schema = "doc_id long, text_hash long, copies long, start long, packed binary"
    return segments.mapInArrow(encode_batches, schema)


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    data, offsets = flatten_strings(packed)
    return np.diff(offsets) // 4, list_array(
        offsets // 4, data[: offsets[-1]].view("<i4")
    )
