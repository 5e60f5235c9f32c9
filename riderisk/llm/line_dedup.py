"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of lower-case words, ordered from rarest to most common. Similar
lines must share one of their first few words, so only those words are used as join keys (prefix
filter). A candidate pair is pruned if the set sizes differ too much (length filter), if too few
words follow the shared one (positional filter), or if the sets' bitmaps differ too much (bitmap
filter). The remaining pairs are verified.

One earlier match is enough to remove a line, so each line is first compared with a few candidates
and only unresolved lines are retried with more. This avoids generating all pairs within a cluster
of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.llm import arrays
from riderisk.llm.bags import JaccardVerifier, build_bags, threshold_to_fraction
from riderisk.llm.counters import aggregate_counters
from riderisk.llm.documents import DOC_KEY, with_document_key
from riderisk.llm.words import split_words
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import release_shuffles, stage, stage_result
from riderisk.storage.tables import Table

# ``place`` packs the document variant (high 32 bits) and the line number (low 32 bits).
_LINE_KEY = ["doc", "place"]
_LOW_32_MASK = (1 << 32) - 1
# Hash bits for the word frequency counters. Collisions add candidates but never lose matches.
_COUNTER_BITS = 20
# Low bits of ``list_key`` reserved for the block index (salt) within a word's posting list.
_BLOCK_BITS = 24
_INITIAL_QUOTA = 2
_QUOTA_GROWTH = 64
_PAIR_BATCH_SIZE = 1 << 18

_LINE_SET_SCHEMA = (
    "doc long, place long, fingerprint long, size long, bits_low long, bits_high long,"
    " prefix array<long>"
)
_PAIR_SCHEMA = "doc long, place long, other_doc long, other_place long"


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, block_lines: int = 2048
) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Comparisons use the
    original input, so a removed line can still match later ones. Posting lists with more than
    ``block_lines`` lines are split across tasks, which does not affect the result.

    Returns all rows and columns, with ``text`` deduplicated and ``n_lines`` and ``removed_lines``
    (zero-based) added, overwriting any columns with those names. Lines with no words are kept.
    Null text stays null and has no lines. Null ids sort last, rows with the same id are ordered by
    a hash of their text, and rows with the same id and text are treated as one document.
    """
    texts = with_document_key(docs)
    retained = stage_result(
        docs.sparkSession,
        "kept-lines",
        lambda: _find_retained_lines(
            texts.drop("row"), threshold_to_fraction(threshold), block_lines
        ),
    )
    split_docs = texts.join(retained.frame, DOC_KEY, "left").select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
    )
    lines = F.col("lines")
    cleaned_text = F.array_join(
        F.transform("kept", lambda idx: F.get(lines, idx)), "\n"
    )
    line_numbers = F.coalesce(F.transform(lines, lambda _, idx: idx), F.array())
    row = (
        F.col("row")
        .withField("text", F.when(lines.isNotNull(), cleaned_text))
        .withField("n_lines", F.size(line_numbers).cast("long"))
        .withField("removed_lines", F.array_except(line_numbers, "kept"))
    )
    return split_docs.select(row.alias("row")).select("row.*")


def _find_retained_lines(
    texts: DataFrame, threshold: Fraction, block_lines: int
) -> DataFrame:
    """Return each document's key and its retained line numbers, sorted ascending, as ``kept``."""
    spark = texts.sparkSession
    lines = _build_line_sets(texts, _rank_words_by_frequency(texts), threshold)
    first_occurrences = lines.groupBy(
        "fingerprint", "size", "bits_low", "bits_high"
    ).agg(F.min(F.struct(*_LINE_KEY, "prefix")).alias("line"))
    line_sets = stage(
        first_occurrences.select("line.*", "size", "bits_low", "bits_high"), "line-sets"
    ).frame
    skewed_lists = _find_skewed_posting_lists(line_sets, block_lines)

    retained = line_sets.select(*_LINE_KEY)
    unresolved = None
    quota = _INITIAL_QUOTA
    while unresolved is None or unresolved.rows:
        release_shuffles(spark)
        postings = _build_postings(line_sets, unresolved, skewed_lists, quota)
        candidates = stage(
            _generate_candidate_pairs(postings, threshold, quota).distinct(),
            "line-pairs",
        ).frame
        release_shuffles(spark)
        matched = stage(
            _verify_candidates(candidates.dropna(), texts, threshold), "matched-lines"
        ).frame
        retained = retained.join(matched, _LINE_KEY, "left_anti")
        partially_searched = candidates.filter("other_doc IS NULL").select(*_LINE_KEY)
        unresolved = stage(
            partially_searched.join(matched, _LINE_KEY, "left_anti"), "open-lines"
        )
        quota *= _QUOTA_GROWTH
    release_shuffles(spark)
    return _collect_line_numbers(retained, "kept")


def _rank_words_by_frequency(texts: DataFrame) -> np.ndarray:
    """Rank the hashed word counters by corpus frequency, rarest first."""

    def count_words(batches: Iterable[pa.RecordBatch]):
        for batch in arrays.split_batches_by_size(batches):
            yield _hash_to_counter(split_words(batch["text"]).hashes()), 1

    counts = aggregate_counters(texts.select("text"), 1 << _COUNTER_BITS, count_words)
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)


def _hash_to_counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _build_line_sets(
    texts: DataFrame, ranks: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Compute the per-line features used by the candidate filters; see ``_LINE_SET_SCHEMA``."""

    def compute_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        line_ends = np.flatnonzero(words.data == ord("\n"))
        line_offsets = line_ends.searchsorted(words.text_offsets)
        row_idx = arrays.offsets_to_parent_indices(line_offsets)
        doc = batch["doc"].to_numpy()[row_idx]
        line_id = (
            batch["variant"].to_numpy()[row_idx] << 32
            | np.arange(len(row_idx)) - line_offsets[row_idx]
        )

        # Replace each hash's counter index with its frequency rank so that rare words sort first.
        hashes = words.hashes()
        tokens = ranks[_hash_to_counter(hashes)].astype(np.uint64) << np.uint64(
            64 - _COUNTER_BITS
        )
        tokens |= hashes & np.uint64((1 << 64 - _COUNTER_BITS) - 1)
        token_sets = build_bags(
            tokens, np.append(0, words.starts.searchsorted(line_ends))
        )
        size = np.diff(token_sets.first)
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        prefix_size = np.minimum(size, size - min_overlap + 1)
        prefix = token_sets.elements[
            arrays.expand_ranges(token_sets.first[:-1], prefix_size)
        ]

        def build_bitmap(half: int) -> np.ndarray:
            in_half = (
                token_sets.elements >> np.uint64(6) ^ np.uint64(half)
            ) & np.uint64(1)
            cumulative_xor = np.bitwise_xor.accumulate(
                in_half << (token_sets.elements & np.uint64(63))
            )
            boundary_xor = np.append(0, cumulative_xor.view(np.int64))[token_sets.first]
            return boundary_xor[1:] ^ boundary_xor[:-1]

        # Lines with no words are fingerprinted by their line key, so they are never deduplicated.
        fingerprint = token_sets.totals(arrays.mix64(token_sets.elements)).view(
            np.int64
        )
        list_keys = (prefix << np.uint64(_BLOCK_BITS)).view(np.int64)
        return pa.record_batch(
            {
                "doc": doc,
                "place": line_id,
                "fingerprint": np.where(size, fingerprint, doc),
                "size": size,
                "bits_low": np.where(size, build_bitmap(0), line_id),
                "bits_high": build_bitmap(1),
                "prefix": arrays.list_array(
                    arrays.lengths_to_offsets(prefix_size), list_keys
                ),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(compute_features, arrays.split_batches_by_size(batches)),
        _LINE_SET_SCHEMA,
    )


def _find_skewed_posting_lists(line_sets: DataFrame, block_lines: int) -> Table:
    """Estimate how many ``blocks`` each skewed posting list needs.

    A sample is sufficient because the estimate only affects task sizes.
    """
    sample_fraction = min(1.0, 32 / block_lines)
    sampled = line_sets.sample(sample_fraction, seed=0).select(
        F.explode("prefix").alias("list_key")
    )
    num_blocks = F.ceil(F.count("*") / (sample_fraction * block_lines)).alias("blocks")
    return stage(
        sampled.groupBy("list_key").agg(num_blocks).filter("blocks > 1"),
        "crowded-lists",
    )


def _build_postings(
    line_sets: DataFrame, unresolved: Table | None, skewed_lists: Table, quota: int
) -> DataFrame:
    """Build postings for each line and prefix word, salting skewed posting lists into blocks.

    Each line is indexed (``resides``) in one block per list and probes (``seeks``) that block in
    the first round. In later rounds only unresolved lines probe, in up to ``quota`` blocks.
    ``partial`` flags probes that do not cover the entire posting list.
    """

    def explode_prefixes(lines: DataFrame) -> DataFrame:
        postings = lines.select(
            "*", F.posexplode("prefix").alias("position", "list_key")
        )
        with_block_counts = lookup_join(
            postings.drop("prefix"),
            skewed_lists.frame,
            ["list_key"],
            "left",
            lookup_bytes=skewed_lists.bytes,
        )
        return with_block_counts.fillna(1, ["blocks"])

    def assign_blocks(
        postings: DataFrame, block: Column, max_blocks: int, **roles: bool
    ) -> DataFrame:
        flags = {role: F.lit(value) for role, value in roles.items()}
        return (
            postings.withColumn("block", block)
            .withColumn("list_key", F.col("list_key") + F.col("block"))
            .withColumns({**flags, "partial": F.col("blocks") > max_blocks})
            .drop("block", "blocks")
        )

    index_block = F.pmod(F.xxhash64("list_key", *_LINE_KEY), F.col("blocks"))
    if unresolved is None:
        return assign_blocks(
            explode_prefixes(line_sets), index_block, 1, resides=True, seeks=True
        )

    probe_lines = lookup_join(
        line_sets, unresolved.frame, _LINE_KEY, "semi", lookup_bytes=unresolved.bytes
    )
    probes = stage(explode_prefixes(probe_lines), "seekers")
    probe_keys = probes.frame.select("list_key").distinct()
    indexed = lookup_join(
        explode_prefixes(line_sets),
        probe_keys,
        ["list_key"],
        "semi",
        lookup_bytes=16 * probes.rows,
    )
    probe_blocks = F.explode(F.sequence(F.lit(0), F.least("blocks", F.lit(quota)) - 1))
    return assign_blocks(
        indexed, index_block, quota, resides=True, seeks=False
    ).unionByName(
        assign_blocks(probes.frame, probe_blocks, quota, resides=False, seeks=True)
    )


def _generate_candidate_pairs(
    postings: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Pair each probe with its earliest ``quota`` candidates per block.

    An extra row with a null candidate indicates that more candidates may exist.
    """

    def probe_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "list_key", rows=1 << 15):
            doc, line_id = (batch[name].to_numpy() for name in _LINE_KEY)
            key_order = np.lexsort([line_id, doc])
            line_rank = np.empty(len(batch), np.int64)
            line_rank[key_order] = np.cumsum(
                arrays.run_start_mask(doc[key_order], line_id[key_order])
            )

            def build_pairs(
                left_idx: np.ndarray, right_idx: np.ndarray | None = None
            ) -> pa.RecordBatch:
                right_idx = (
                    pa.nulls(len(left_idx), "int64") if right_idx is None else right_idx
                )
                right_keys = {
                    f"other_{name}": batch[name].take(right_idx) for name in _LINE_KEY
                }
                return pa.record_batch(
                    {"doc": doc[left_idx], "place": line_id[left_idx], **right_keys}
                )

            yield build_pairs(
                np.flatnonzero(
                    _get_bool_column(batch, "seeks")
                    & _get_bool_column(batch, "partial")
                )
            )
            for left, right in _iter_candidate_pairs(batch, line_rank, threshold):
                pair_order = np.argsort(left << 32 | line_rank[right])
                left, right = left[pair_order], right[pair_order]
                candidate_rank = arrays.index_within_run(arrays.run_start_mask(left))
                yield build_pairs(
                    left[candidate_rank < quota], right[candidate_rank < quota]
                )
                yield build_pairs(left[candidate_rank == quota])

    sorted_postings = postings.repartition("list_key").sortWithinPartitions("list_key")
    return sorted_postings.mapInArrow(probe_postings, _PAIR_SCHEMA)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, line_rank: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of same-block (probe, earlier indexed line) pairs that pass all filters.

    Similar sets overlap by at least ``overlap_num / overlap_den`` of the sum of their sizes.
    """
    overlap_num = threshold.numerator
    overlap_den = threshold.numerator + threshold.denominator
    size = batch["size"].to_numpy()
    bits_low, bits_high = (
        batch[name].to_numpy().view(np.uint64) for name in ("bits_low", "bits_high")
    )
    min_size = -(-size * overlap_num // threshold.denominator)
    max_size = (size - batch["position"].to_numpy()) * overlap_den // overlap_num - size

    block = np.cumsum(arrays.run_start_mask(batch["list_key"].to_numpy())) << 32
    indexed, probes = (
        np.flatnonzero(_get_bool_column(batch, role)) for role in ("resides", "seeks")
    )
    indexed = indexed[np.argsort((block + size)[indexed])]
    sorted_keys = (block + size)[indexed]
    starts = sorted_keys.searchsorted((block + min_size)[probes])
    ends = sorted_keys.searchsorted(
        (block + np.minimum(max_size, _LOW_32_MASK))[probes], "right"
    )
    counts = np.maximum(ends - starts, 0)
    for lo, hi in arrays.split_by_budget(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[lo:hi], counts[lo:hi])
        right = indexed[arrays.expand_ranges(starts[lo:hi], counts[lo:hi])]
        valid_idx = np.flatnonzero(
            (line_rank[right] < line_rank[left]) & (size[left] <= max_size[right])
        )
        left, right = left[valid_idx], right[valid_idx]
        # Each word in the symmetric difference flips at most one bit.
        hamming_distance = sum(
            np.bitwise_count(bits[left] ^ bits[right]) for bits in (bits_low, bits_high)
        )
        within_bound = (
            hamming_distance
            <= (size[left] + size[right])
            * (overlap_den - 2 * overlap_num)
            // overlap_den
        )
        yield left[within_bound], right[within_bound]


def _get_bool_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity to a candidate meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "line"):
            words = split_words(pa.concat_arrays([batch["line"], batch["other_line"]]))
            verifier = JaccardVerifier(
                build_bags(words.hashes(), words.first).as_sets(), threshold
            )
            row_idx = np.arange(len(batch))
            yield batch.select(_LINE_KEY).filter(
                verifier.passes(row_idx, row_idx + len(batch))
            )

    line_keys = pairs.selectExpr(
        "stack(2, doc, place, other_doc, other_place) AS (doc, place)"
    )
    candidate_docs = texts.join(
        _collect_line_numbers(line_keys, "numbers"), DOC_KEY
    ).dropDuplicates(DOC_KEY)
    split_docs = candidate_docs.select(
        *DOC_KEY, "numbers", F.split("text", "\n").alias("lines")
    )
    candidate_lines = split_docs.select(
        "*", F.explode("numbers").alias("number")
    ).selectExpr(
        "doc", "shiftleft(variant, 32) + number AS place", "get(lines, number) AS line"
    )
    lines = stage(candidate_lines, "candidate-lines").frame
    release_shuffles(texts.sparkSession)
    other_lines = lines.toDF("other_doc", "other_place", "other_line")
    line_pairs = pairs.join(other_lines, ["other_doc", "other_place"]).join(
        lines, _LINE_KEY
    )
    return line_pairs.select(*_LINE_KEY, "line", "other_line").mapInArrow(
        verify_batches, "doc long, place long"
    )


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    line_numbers = F.collect_set(F.col("place").bitwiseAND(_LOW_32_MASK).cast("int"))
    by_document = lines.groupBy("doc", F.shiftright("place", 32).alias("variant"))
    return by_document.agg(F.sort_array(line_numbers).alias(output_col))
