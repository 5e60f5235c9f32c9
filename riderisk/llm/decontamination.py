"""Detection of quoted or paraphrased benchmark items in a corpus.

Each two-passage window is compared with the benchmark passages by cosine similarity in the latent
space from ``latent``. Candidates are verified by aligning the surrounding words with the full item.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riderisk.llm import arrays
from riderisk.llm.documents import DOC_KEY, with_document_key
from riderisk.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
)
from riderisk.llm.words import split_words
from riderisk.storage.scratch import stage

# Maximum paraphrase length, as a multiple of the item's word count.
_MAX_SPAN_RATIO = 1.5
_MAX_CELLS_PER_BATCH = 1 << 19

_LEAK_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate generation and leak verification.

    A window is a candidate if its cosine similarity to an item's passage is at least ``min_cosine``
    and at least ``min_coverage`` times what it would score if it contained that passage verbatim.

    A leak is confirmed if the longest common subsequence covers ``min_share`` of the item's words
    (``min_share_with_answer`` when the answer is present), or if ``quote_words`` consecutive words
    match. Without an ``answer_column``, the answer defaults to the item's last three words.

    The benchmark is processed in blocks of about ``block_bytes``, each costing three corpus scans.
    """

    rank: int = 128
    min_cosine: float = 0.2
    min_coverage: float = 0.35
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    quote_words: int = 13
    answer_column: str | None = None
    block_bytes: int = 256 << 10


DEFAULT_SETTINGS = LeakSettings()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each document's full text against every ``item_id, text`` row of the benchmark.

    Returns ``doc_id`` and ``leaks``, an array of ``item_id, cosine, lcs_share, has_answer`` sorted
    by item id. Texts and items that are null or have no words never match. Ids may be null or
    duplicated: each document row produces one output row, and each item id appears once, with its
    highest ``lcs_share``. Identical items with different ids are all reported. Other columns are
    ignored.
    """
    annotated = _with_leaks(docs, benchmark, settings)
    return annotated.select("row.doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all input columns."""
    return _with_leaks(docs, benchmark, settings).where("leaks IS NULL").select("row.*")


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := row & position_masks.get(word, 0):
            row = (row + matches | row - matches) & full_mask
    return len(first) - row.bit_count()


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    keyed_docs = with_document_key(docs)
    answer = F.col(settings.answer_column) if settings.answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    num_blocks = math.ceil(
        (items.agg(total_bytes).first()[0] or 1) / settings.block_bytes
    )

    block_results = [docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.hash("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        if parsed := _parse_items(
            block_items.sort_by([(key, "ascending") for key in items.columns])
        ):
            block_results.append(
                stage(_search_item_block(keyed_docs, parsed, settings), "leaks").frame
            )

    best_match = F.max(F.struct("lcs_share", "has_answer", "cosine")).alias("best")
    per_item = (
        reduce(DataFrame.union, block_results)
        .groupBy(*DOC_KEY, "item_id")
        .agg(best_match)
    )
    leak = F.struct("item_id", "best.cosine", "best.lcs_share", "best.has_answer")
    leaks = per_item.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    return keyed_docs.join(leaks, DOC_KEY, "left")


def _parse_items(table: pa.Table) -> list[_BenchmarkItem]:
    def hash_words(column: str) -> list[list[int]]:
        words = split_words(table[column].combine_chunks())
        return [
            hashes.tolist() for hashes in np.split(words.hashes(), words.first[1:-1])
        ]

    return [
        _BenchmarkItem(item_id, words, answer or words[-3:])
        for item_id, words, answer in zip(
            table["item_id"].to_pylist(), hash_words("text"), hash_words("answer")
        )
        if words
    ]


def _search_item_block(
    keyed_docs: DataFrame, items: list[_BenchmarkItem], settings: LeakSettings
) -> DataFrame:
    """Search all documents for one block of items, returning rows in ``_LEAK_SCHEMA``."""
    # An item's passages overlap by half, and the last one is aligned to the end of the item.
    item_offsets = [
        (item, offset)
        for item in items
        for last_offset in [max(len(item.words) - PASSAGE_WORDS, 0)]
        for offset in [*range(0, last_offset, PASSAGE_WORDS // 2), last_offset]
    ]
    item_passages = [
        item.words[offset : offset + PASSAGE_WORDS] for item, offset in item_offsets
    ]
    queries = Passages(
        np.array([word for passage in item_passages for word in passage], np.uint64),
        arrays.lengths_to_offsets([len(passage) for passage in item_passages]),
    )
    space = fit_latent_space(
        keyed_docs.selectExpr("doc AS doc_id", "text"), queries, settings.rank
    )
    targets = space.project(queries)

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passages, first_passage = split_passages(batch["text"])
        text_idx = arrays.offsets_to_parent_indices(first_passage)
        text_bounds = passages.bounds[first_passage]
        candidates = _find_candidates(
            _build_windows(space, passages, text_idx), targets, settings
        )
        leaks = {}
        for _, cosine, window, target in sorted(candidates, reverse=True):
            row, (item, offset) = text_idx[window], item_offsets[target]
            if (row, item.item_id) not in leaks:
                start = passages.bounds[window]
                end = (
                    start
                    + PASSAGE_WORDS
                    + int((len(item.words) - offset) * _MAX_SPAN_RATIO)
                )
                start = max(start - int(offset * _MAX_SPAN_RATIO), text_bounds[row])
                end = min(end + len(item.answer), text_bounds[row + 1])
                if evidence := _verify_leak(
                    item, passages.hashes[start:end].tolist(), settings
                ):
                    key = [batch[name][row].as_py() for name in DOC_KEY]
                    leaks[row, item.item_id] = (*key, item.item_id, cosine, *evidence)
        records = [dict(zip(_LEAK_SCHEMA.names, leak)) for leak in leaks.values()]
        return pa.RecordBatch.from_pylist(records, _LEAK_SCHEMA)

    return keyed_docs.drop("row").mapInArrow(
        lambda batches: map(search_batch, arrays.split_batches_by_size(batches)),
        from_arrow_schema(_LEAK_SCHEMA),
    )


def _build_windows(
    space: LatentSpace, passages: Passages, text_idx: np.ndarray
) -> np.ndarray:
    """Sum adjacent passage vectors per text, so any passage-length span fits in one window."""
    vectors = space.project(passages)
    vectors[:-1] += vectors[1:] * (text_idx[1:] == text_idx[:-1])[:, None]
    return vectors


def _find_candidates(
    windows: np.ndarray, targets: np.ndarray, settings: LeakSettings
) -> Iterator[tuple[float, float, int, int]]:
    """Yield ``(coverage, cosine, window, target)`` for each pair that meets both thresholds."""
    norms = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    scaled = np.ascontiguousarray((targets / np.square(norms)[:, None]).T)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(targets))
    for start in range(0, len(windows), batch_size):
        coverage = (windows[start : start + batch_size] @ scaled).ravel()
        hits = np.flatnonzero(coverage >= settings.min_coverage)
        window = start + hits // len(targets)
        target = hits % len(targets)
        cosine = (
            coverage[hits] * norms[target] / np.linalg.norm(windows[window], axis=1)
        )
        is_candidate = cosine >= settings.min_cosine
        columns = coverage[hits], np.minimum(cosine, 1), window, target
        yield from zip(*(column[is_candidate].tolist() for column in columns))


def _verify_leak(
    item: _BenchmarkItem, region: list[int], settings: LeakSettings
) -> tuple[float, bool] | None:
    """Return ``(lcs_share, has_answer)`` if the item leaked into the region, otherwise None."""

    def build_ngrams(words: list[int], n: int) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(n))))

    lcs_words = lcs_length(item.words, region)
    lcs_share = lcs_words / len(item.words)
    has_answer = tuple(item.answer) in build_ngrams(region, len(item.answer))
    threshold = settings.min_share_with_answer if has_answer else settings.min_share
    ngram_size = settings.quote_words
    if lcs_share >= threshold or (
        lcs_words >= ngram_size
        and build_ngrams(item.words, ngram_size) & build_ngrams(region, ngram_size)
    ):
        return lcs_share, has_answer
    return None
