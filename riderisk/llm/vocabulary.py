"""A byte-level BPE vocabulary for encoding pre-tokens as token ids and decoding ids to bytes."""

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riderisk.llm.arrays import expand_ranges, flatten_strings, lengths_to_offsets

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes use the vectorized merge. Longer ones, which are rare, use a heap.
_SHORT_PIECE_BYTES = 48


class Vocabulary(NamedTuple):
    """A mapping from token bytes to rank. A rank is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def spellings(self) -> pa.Array:
        """Return the token bytes indexed by id, with nulls for unused ids."""
        tokens: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

    The ranks are serialized with the job, so executors do not need the file.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as file:
        entries = [line.split() for line in file if line.strip()]
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def decode_tokens(token_ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each id list to bytes, or to null if the list is null or has a null or unknown id."""
    ids = token_ids.values
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_range, ids, None))
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(np.asarray(token_ids.offsets), tokens), b""
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)


class PieceEncoder:
    """BPE encoder that repeatedly merges a piece's lowest-rank adjacent pair, leftmost on ties."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = ranks = vocabulary.ranks
        self._spellings = vocabulary.spellings()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] * len(self._spellings)
            + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    def pack(self, texts: Iterable[list[str]]) -> list[bytes]:
        """Encode each pre-tokenized text and pack its token ids as little-endian uint32."""
        pieces = [pa.array(text, pa.string()) for text in texts]
        dict_encoded = pa.concat_arrays(pieces).cast(pa.binary()).dictionary_encode()
        ids, starts, token_counts = self._encode(dict_encoded.dictionary)
        piece_indices = dict_encoded.indices.to_numpy()
        ids = ids[expand_ranges(starts[piece_indices], token_counts[piece_indices])]
        ends = lengths_to_offsets(token_counts[piece_indices])[
            np.cumsum([len(text) for text in pieces])
        ]
        return [part.tobytes() for part in np.split(ids, ends[:-1])]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pieces, returning token ids and each piece's offset and token count."""
        data, offsets = flatten_strings(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.zeros(len(data), "<u4")
        token_counts = np.ones(len(pieces), np.int64)
        exact_match_ids = pc.index_in(pieces, self._spellings).fill_null(-1).to_numpy()
        ids[starts], lengths[exact_match_ids >= 0] = exact_match_ids, 0
        for piece_index in np.flatnonzero(lengths > _SHORT_PIECE_BYTES):
            tokens = _merge_by_heap(pieces[piece_index].as_py(), self._ranks)
            token_counts[piece_index] = len(tokens)
            ids[starts[piece_index] :][: len(tokens)] = [
                self._ranks[token] for token in tokens
            ]
        for piece_indices, merged_ids in self._merge_side_by_side(
            data, starts, lengths
        ):
            token_counts[piece_indices] = merged_ids.shape[1]
            ids[starts[piece_indices, None] + np.arange(merged_ids.shape[1])] = (
                merged_ids
            )
        return ids, starts, token_counts

    def _merge_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized BPE merges, yielding the indices and token ids of fully merged pieces.

        Equal-length pieces form the rows of a matrix. Each pass applies one merge per row, after
        which pieces of the next shorter length are appended.
        """
        piece_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, _SHORT_PIECE_BYTES), np.int32)
        ranks = np.zeros((0, _SHORT_PIECE_BYTES - 1), np.int32)
        for width in range(_SHORT_PIECE_BYTES, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids[data[starts[new_indices, None] + np.arange(width)]]
            piece_indices = np.append(piece_indices, new_indices)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_MERGE
            yield piece_indices[~can_merge], ids[~can_merge]

            prefix_mask = np.arange(width - 1) < merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:]).compress(
                can_merge, axis=0
            )
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:]).compress(
                can_merge, axis=0
            )
            piece_indices = piece_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            ids[np.arange(len(merge_pos)), merge_pos] = merged_ids[can_merge]
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[row]
                ranks[row, left] = self._rank_of(ids[row, left], ids[row, left + 1])
        yield piece_indices, ids

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self._spellings) + right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokenize one piece in O(n log n) using a min-heap and a linked list of token boundaries."""
    size = len(piece)
    next_boundary = list(range(1, size + 2))
    prev_boundary = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        start = prev_boundary[boundary]
        end = next_boundary[boundary]
        if 0 < boundary < size and (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(size):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if next_boundary[start] == boundary and next_boundary[boundary] == end:
            next_boundary[start], prev_boundary[end], next_boundary[boundary] = (
                end,
                start,
                0,
            )
            push_candidate(start)
            push_candidate(end)
    return [piece[start:end] for start, end in enumerate(next_boundary[:size]) if end]
