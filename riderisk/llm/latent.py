"""Latent semantic analysis of passages using a distributed randomised SVD.

The TF-IDF matrix has one row per corpus or query passage. Its columns are limited to the query
vocabulary, since no other word can contribute to a match. The first pass over the corpus counts
words and applies a sparse random projection, giving a basis for the leading right singular
vectors. The second pass accumulates the Gram matrix in that basis, whose eigenvectors rotate the
basis onto the singular vectors. Only these fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm import arrays
from riderisk.llm.counters import aggregate_counters
from riderisk.llm.words import split_words

PASSAGE_WORDS = 24

_SLOT_BITS = 20
# Query words share columns if the vocabulary exceeds this size.
_MAX_COLUMNS = 1 << 14
# Extra dimensions beyond the target rank, for the sketch and for the basis derived from it.
_SKETCH_OVERSAMPLING = 160
_BASIS_OVERSAMPLING = 16
# Total squared norm of the corpus rows relative to the query rows, regardless of corpus size.
_CORPUS_WEIGHT = 0.25
# Scale factor for aggregating the Gram matrix as fixed-point integers.
_FIXED_POINT_SCALE = 256


class Passages(NamedTuple):
    """Word hashes by passage: passage ``p`` is ``hashes[bounds[p]:bounds[p + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class LatentSpace(NamedTuple):
    """Maps hashed words to columns (-1 if unknown) and columns to IDF-weighted latent vectors."""

    column_of: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Sum each passage's word vectors, vectorised across passages one position at a time."""
        columns, offsets = _map_words_to_columns(self.column_of, passages)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        sums = np.zeros((len(lengths), self.vectors.shape[1]), np.float32)
        for step, num_active in enumerate(active_counts.tolist()):
            sums[:num_active] += self.vectors.take(
                columns[starts[:num_active] + step], axis=0
            )
        return sums.take(np.argsort(longest_first), axis=0)


def split_passages(texts: pa.Array) -> tuple[Passages, np.ndarray]:
    """Split full texts into consecutive passages; also return each text's first-passage offset."""
    words = split_words(texts)
    passage_offsets = arrays.lengths_to_offsets(
        -(-np.diff(words.first) // PASSAGE_WORDS)
    )
    text_idx = arrays.offsets_to_parent_indices(passage_offsets)
    starts = (
        words.first[text_idx]
        + (np.arange(len(text_idx)) - passage_offsets[text_idx]) * PASSAGE_WORDS
    )
    return Passages(words.hashes(), np.append(starts, words.first[-1])), passage_offsets


def fit_latent_space(docs: DataFrame, queries: Passages, rank: int) -> LatentSpace:
    """Fit the top ``rank`` latent components on all passages from ``docs`` and ``queries``."""
    slots = np.unique(_hash_to_slot(queries.hashes))
    num_terms = min(len(slots), _MAX_COLUMNS)
    slot_to_column = np.full(1 << _SLOT_BITS, -1, np.int16)
    slot_to_column[slots] = np.arange(len(slots)) % num_terms
    sketch_width = rank + _SKETCH_OVERSAMPLING
    idf, sketch = _sketch_corpus(docs, slot_to_column, num_terms, sketch_width)

    # Scale query rows to roughly unit norm and apply a Gaussian random projection.
    columns, offsets = _map_words_to_columns(slot_to_column, queries)
    row_idx = arrays.offsets_to_parent_indices(offsets)
    query_norms = np.sqrt(np.bincount(row_idx, idf[columns, 0] ** 2))[:, None]
    corpus_scale = np.sqrt(
        _CORPUS_WEIGHT * len(query_norms) / max(np.square(sketch).sum(), 1)
    )
    sketch *= corpus_scale
    gaussian = (
        np.random.default_rng(0).standard_normal((len(query_norms), sketch_width))
        / query_norms
    )
    for column, passage in zip(columns, row_idx):
        sketch[column] += idf[column] * gaussian[passage]

    singular_vectors = np.linalg.svd(sketch, full_matrices=False).U[
        :, : rank + _BASIS_OVERSAMPLING
    ]
    basis = LatentSpace(slot_to_column, (idf * singular_vectors).astype(np.float32))
    query_rows = basis.project(queries) / query_norms
    gram = (
        corpus_scale**2 * _compute_gram_matrix(docs, basis) + query_rows.T @ query_rows
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # Whiten by the singular values so that shared components do not make all passages similar.
    # Clamp the divisor to avoid amplifying components weaker than a single query row.
    components = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1)))[:, ::-1][:, :rank]
    return LatentSpace(slot_to_column, (basis.vectors @ components).astype(np.float32))


def _sketch_corpus(
    docs: DataFrame, slot_to_column: np.ndarray, num_terms: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's IDF and a CountSketch of the TF-IDF rows with ``width`` buckets."""
    doc_freq_offset = num_terms * width
    passage_count_slot = num_terms * (width + 1)

    def sketch_batches(batches: Iterable[pa.RecordBatch]):
        for batch in arrays.split_batches_by_size(batches):
            passages, passage_offsets = split_passages(batch["text"])
            columns, offsets = _map_words_to_columns(slot_to_column, passages)
            text_idx = arrays.offsets_to_parent_indices(passage_offsets)
            row_idx = arrays.offsets_to_parent_indices(offsets)
            passage_seeds = (
                batch["seed"].to_numpy()[text_idx]
                ^ np.arange(len(text_idx)) - passage_offsets[text_idx]
            )
            passage_hashes = arrays.mix64(passage_seeds.view(np.uint64)).view(np.int64)
            yield columns * width + (passage_hashes % width)[row_idx], np.sign(
                passage_hashes
            )[row_idx]
            row_term_keys = np.sort(row_idx << 16 | columns)
            yield doc_freq_offset + (
                row_term_keys[arrays.run_start_mask(row_term_keys)] & 0xFFFF
            ), 1
            yield [passage_count_slot], len(text_idx)

    seeded = docs.select(F.xxhash64("doc_id").alias("seed"), "text")
    counts = aggregate_counters(seeded, passage_count_slot + 1, sketch_batches)
    sums, doc_freqs, num_passages = np.split(
        counts, [doc_freq_offset, passage_count_slot]
    )
    idf = (np.log((num_passages + 1) / (doc_freqs + 1)) + 1)[:, None]
    return idf, idf * sums.reshape(num_terms, width)


def _compute_gram_matrix(docs: DataFrame, basis: LatentSpace) -> np.ndarray:
    width = basis.vectors.shape[1]

    def accumulate_gram(batches: Iterable[pa.RecordBatch]):
        gram = np.zeros((width, width))
        for batch in arrays.split_batches_by_size(batches):
            rows = basis.project(split_passages(batch["text"])[0])
            gram += rows.T @ rows
        yield np.arange(gram.size), np.rint(gram.ravel() * _FIXED_POINT_SCALE).astype(
            np.int64
        )

    sums = aggregate_counters(docs.select("text"), width * width, accumulate_gram)
    return sums.reshape(width, width) / _FIXED_POINT_SCALE


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _map_words_to_columns(
    slot_to_column: np.ndarray, passages: Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Return column indices and per-passage offsets, dropping out-of-vocabulary words."""
    columns = slot_to_column[_hash_to_slot(passages.hashes)]
    in_vocab_idx = np.flatnonzero(columns >= 0)
    return columns[in_vocab_idx].astype(np.int64), in_vocab_idx.searchsorted(
        passages.bounds
    )
