"""Exact substring deduplication: remove every byte that is part of a long repeated substring.

A *window* is ``min_bytes`` consecutive bytes of one text. The job finds exactly the windows that
occur more than once in the corpus:

1. Deduplicate identical texts, then use fingerprints at sparse anchors to prune text that cannot
   contain a repeated window, which is most of it. Split the remainder into short segments.
2. Encode each segment as a string of phrases, each running from one anchor to the next. Duplicates
   yield the same phrases, so ``suffix_array`` needs one suffix per phrase rather than per byte.
   Periodic runs of phrases, such as one word repeated many times, are omitted from the string.
3. For adjacent suffixes with a common prefix, compare the bytes forwards and backwards to find the
   repeats and their exact boundaries.
4. When three or more suffixes share a prefix, two non-adjacent ones may match a few bytes further
   to the left. In those cases, and in periodic runs, count occurrences of the unresolved windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.llm import arrays
from riderisk.llm.anchors import GRAM_BYTES, find_anchors
from riderisk.llm.documents import DOC_KEY, with_document_key
from riderisk.llm.suffix_array import rank_suffixes, with_preceding_suffix
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import release_shuffles, stage, stage_result

_SEGMENT_WINDOWS = 2048
_SEGMENT_RANGE_SCHEMA = "string_id long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere.

    Returns ``doc_id, n_bytes, removed, kept``: the UTF-8 length of the text, the maximal removed
    spans as end-exclusive byte offsets, and the remaining bytes, which may be cut mid-character.
    All occurrences are removed, including overlapping ones and those within a single text.
    Substrings never cross document boundaries and are matched against the original input.

    Null text is treated as empty. Each input row is a document and produces one output row, even
    if its id is null or duplicated, so duplicate rows count as repeats of each other. Other
    columns are ignored.
    """
    if min_bytes < 40:
        raise ValueError("Repeats must be at least 40 bytes long.")
    texts = with_document_key(docs).select(
        *DOC_KEY,
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    repeated_windows = stage_result(
        docs.sparkSession,
        "repeats",
        lambda: _find_repeated_windows(texts.drop("doc_id"), min_bytes),
    )
    release_shuffles(docs.sparkSession)

    def remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_strings(batch["bytes"])
        row, start, end = _merge_window_ranges(batch["windows"], min_bytes)
        span_offsets = row.searchsorted(np.arange(len(offsets)))
        retained_bytes = np.delete(
            data, arrays.expand_ranges(offsets[row] + start, end - start)
        )
        retained_offsets = (
            offsets - arrays.lengths_to_offsets(end - start)[span_offsets]
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.list_array(span_offsets, spans),
                "kept": _slice_bytes(
                    retained_bytes, retained_offsets[:-1], retained_offsets[1:]
                ),
            }
        )

    return texts.join(repeated_windows.frame, DOC_KEY, "left").mapInArrow(
        lambda batches: map(
            remove_spans, arrays.split_batches_by_size(batches, "bytes")
        ),
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )


def _find_repeated_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the start-offset ranges of repeated ``windows`` for each document key."""
    spark = texts.sparkSession
    duplicates = stage_result(
        spark, "copies", lambda: _find_exact_duplicate_windows(texts, window_size)
    )
    redundant_keys = duplicates.frame.filter("is_later").select(*DOC_KEY)
    distinct_texts = lookup_join(
        texts, redundant_keys, DOC_KEY, "anti", lookup_bytes=duplicates.bytes
    )
    segments = stage_result(
        spark, "segments", lambda: _find_candidate_segments(distinct_texts, window_size)
    ).frame
    release_shuffles(spark)
    contents = segments.select("string_id", "bytes")
    phrases = stage(_split_into_phrases(contents, window_size), "phrases").frame
    alignments = stage_result(
        spark, "alignments", lambda: _find_adjacent_alignments(phrases)
    ).frame
    release_shuffles(spark)
    matched_ranges = stage(
        _find_matching_ranges(alignments, contents, window_size).distinct(), "matches"
    ).frame
    release_shuffles(spark)
    fallback_ranges = _find_repeats_in_unresolved_cores(
        phrases, matched_ranges, contents, window_size
    )
    return (
        matched_ranges.unionByName(fallback_ranges)
        .join(segments.drop("bytes"), "string_id")
        .selectExpr(*DOC_KEY, "offset + start AS start", "offset + end AS end")
        .unionByName(duplicates.frame.drop("is_later"))
        .groupBy(*DOC_KEY)
        .agg(_collect_ranges("windows"))
    )


def _find_exact_duplicate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each duplicated text's full window range, with ``is_later`` set on all but one copy."""
    end = F.length("bytes") - window_size + 1
    digest = F.unhex(F.sha2("bytes", 256))
    full_ranges = texts.filter(end > 0).select(
        *DOC_KEY, end.alias("end"), digest.alias("digest")
    )
    digests = stage(full_ranges, "digests").frame
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("size")
    )
    shared_digests = stage(groups.filter("size > 1"), "shared-digests")
    duplicates = lookup_join(
        digests,
        shared_digests.frame,
        ["digest"],
        "inner",
        lookup_bytes=shared_digests.bytes,
    )
    return duplicates.selectExpr(
        *DOC_KEY, "0 AS start", "end", "doc > first AS is_later"
    )


def _collect_ranges(alias: str) -> Column:
    return F.sort_array(F.collect_set(F.struct("start", "end"))).alias(alias)


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return row, *(field.to_numpy() for field in lists.flatten().flatten())


def _merge_window_ranges(
    windows: pa.ListArray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted window ranges into maximal byte spans, returned as row, start and end arrays."""
    row, start, end = _flatten_struct_lists(windows)
    running_end = np.maximum.accumulate(row << 32 | end + window_size - 1)
    is_span_start = (row << 32 | start) > np.append(-1, running_end)[:-1]
    return (
        row[is_span_start],
        start[is_span_start],
        running_end[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )


def _find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return segments that cover every potentially repeated window.

    Each row has a ``string_id``, the document key, ``offset`` and ``bytes``.
    """
    anchor_reach = 2 * window_size // 5

    def fingerprint_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_strings(batch["bytes"])
        anchors = find_anchors(data, offsets, anchor_reach, window_size)
        has_windows = anchors.first_window <= anchors.last_window
        anchor_pos, row, first_window, last_window = (
            field[has_windows] for field in anchors
        )
        # Hash the bytes common to every window assigned to the anchor.
        hashes = arrays.hash_slices(
            data, anchor_pos, anchor_pos + window_size - anchor_reach + 1
        ).view(np.int64)
        keys = {name: batch[name].take(row) for name in DOC_KEY}
        window_ranges = {
            "start": first_window - offsets[row],
            "end": last_window + 1 - offsets[row],
        }
        return pa.record_batch({**keys, **window_ranges, "mark": hashes})

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_strings(batch["bytes"])
        row, start, end = _merge_window_ranges(batch["windows"], window_size)
        n_segments = (end - start - window_size) // _SEGMENT_WINDOWS + 1
        row, start, end = (
            np.repeat(values, n_segments) for values in (row, start, end)
        )
        start += _SEGMENT_WINDOWS * arrays.expand_ranges(
            np.zeros_like(n_segments), n_segments
        )
        end = np.minimum(start + _SEGMENT_WINDOWS + window_size - 1, end)
        keys = {name: batch[name].take(row) for name in DOC_KEY}
        contents = _slice_bytes(data, offsets[row] + start, offsets[row] + end)
        return pa.record_batch({**keys, "offset": start, "bytes": contents})

    fingerprints = stage(
        texts.mapInArrow(
            lambda batches: map(
                fingerprint_anchors, arrays.split_batches_by_size(batches, "bytes")
            ),
            "doc long, variant long, start long, end long, mark long",
        ),
        "marks",
    ).frame
    shared_hashes = stage(
        fingerprints.groupBy("mark").count().filter("count > 1").drop("count"),
        "shared-marks",
    )
    release_shuffles(texts.sparkSession)
    candidates = lookup_join(
        fingerprints,
        shared_hashes.frame,
        ["mark"],
        "semi",
        lookup_bytes=shared_hashes.bytes,
    )
    segments = texts.join(
        candidates.groupBy(*DOC_KEY).agg(_collect_ranges("windows")), DOC_KEY
    ).mapInArrow(
        lambda batches: map(
            extract_segments, arrays.split_batches_by_size(batches, "bytes")
        ),
        "doc long, variant long, offset long, bytes binary",
    )
    return segments.withColumn("string_id", F.monotonically_increasing_id())


def _split_into_phrases(segments: DataFrame, window_size: int) -> DataFrame:
    """Return one row per anchor, with byte offset ``at`` and assigned windows ``start`` to ``end``.

    ``symbol`` hashes the bytes up to and including those that determine the next anchor. ``core``
    hashes the complete phrases guaranteed to be in every assigned window, and is null if the
    segment ends first. Suffixes with equal cores are therefore adjacent in the suffix array, unless
    the core contains a periodic run (``has_run``). Phrases outside every run-free core have no
    ``position`` in the string and are replaced by the placeholder symbol 0. ``context`` hashes the
    bytes spanned by all the assigned windows.
    """
    anchor_reach = window_size // 4
    lookahead = anchor_reach + GRAM_BYTES

    def extract_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_strings(batch["bytes"])
        anchor_pos, row, first_window, last_window = find_anchors(
            data, offsets, anchor_reach, window_size
        )
        segment_start = offsets[row]
        segment_end = offsets[row + 1]
        anchor_ends = np.append(anchor_pos, len(data)) + lookahead
        after_core = anchor_pos.searchsorted(
            anchor_pos + window_size - 2 * anchor_reach - lookahead + 2
        )
        core_ends = anchor_ends[after_core]

        def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            hashes = arrays.hash_slices(data, starts, np.minimum(ends, segment_end))
            return (hashes >> np.uint64(1)).view(np.int64)

        symbol = hash_ranges(anchor_pos, anchor_ends[1:])
        # Periodic text has one or two anchors per period.
        cumulative_repeats = arrays.lengths_to_offsets(symbol == np.roll(symbol, -2))
        has_run = (
            cumulative_repeats[np.maximum(after_core - 2, 0)] > cumulative_repeats[:-1]
        )
        needed_until = np.maximum.accumulate(
            np.where(has_run | (core_ends > segment_end), 0, after_core)
        )
        is_needed = np.arange(len(anchor_pos)) < needed_until
        is_retained = is_needed | arrays.run_start_mask(is_needed)
        retained_offsets = arrays.lengths_to_offsets(is_retained)
        position = retained_offsets[:-1] - retained_offsets[row.searchsorted(row)]
        return pa.record_batch(
            {
                "string_id": batch["string_id"].take(row),
                "position": pa.array(position, mask=~is_retained),
                "symbol": symbol * is_needed,
                "has_run": has_run,
                "at": anchor_pos - segment_start,
                "core": pa.array(
                    hash_ranges(anchor_pos, core_ends), mask=core_ends > segment_end
                ),
                "start": first_window - segment_start,
                "end": last_window + 1 - segment_start,
                "context": hash_ranges(first_window, last_window + window_size),
            }
        )

    return segments.mapInArrow(
        lambda batches: map(
            extract_phrases, arrays.split_batches_by_size(batches, "bytes")
        ),
        "string_id long, position long, symbol long, has_run boolean, at long, core long,"
        " start long, end long, context long",
    )


def _find_adjacent_alignments(phrases: DataFrame) -> DataFrame:
    """Return segment pairs whose adjacent suffixes share a prefix, with their byte ``shifts``."""
    # Sixteen bits of the core hash are enough to select neighbours for byte-level comparison.
    symbols = phrases.filter("position IS NOT NULL").selectExpr(
        "string_id", "position", "symbol", "at", "core & 65535 AS tag"
    )
    ranked = with_preceding_suffix(rank_suffixes(symbols), ["string_id", "at", "tag"])
    neighbours = ranked.filter("tag = preceding.tag")
    pair = F.sort_array(F.array(F.struct("string_id", "at", "tag"), "preceding"))
    return (
        neighbours.select(pair[0].alias("one"), pair[1].alias("other"))
        .groupBy("one.string_id", F.col("other.string_id").alias("other_id"))
        .agg(F.collect_set(F.col("other.at") - F.col("one.at")).alias("shifts"))
    )


def _find_matching_ranges(
    alignments: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Return the window ranges where aligned segments match: ``string_id, start, end``."""

    def iter_matches(pair: dict) -> Iterator[tuple[int, int, int]]:
        left, right = (
            np.frombuffer(pair[column], np.uint8) for column in ("bytes", "other_bytes")
        )
        for shift in pair["shifts"]:
            overlap_start = max(0, -shift)
            overlap_end = min(len(left), len(right) - shift)
            is_equal = (
                left[overlap_start:overlap_end]
                == right[overlap_start + shift : overlap_end + shift]
            )
            starts, ends = arrays.find_true_runs(is_equal)
            for run in np.flatnonzero(ends - starts >= window_size).tolist():
                start = overlap_start + starts[run]
                end = overlap_start + ends[run] - window_size + 1
                yield pair["string_id"], start, end
                yield pair["other_id"], start + shift, end + shift

    def compare_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = [match for pair in batch.to_pylist() for match in iter_matches(pair)]
        return _to_range_batch(*np.array(matches, np.int64).reshape(-1, 3).T)

    pairs = alignments.join(segments, "string_id").join(
        segments.toDF("other_id", "other_bytes"), "other_id"
    )
    return pairs.mapInArrow(
        lambda batches: map(
            compare_pairs, arrays.split_batches_by_size(batches, "bytes")
        ),
        _SEGMENT_RANGE_SCHEMA,
    )


def _to_range_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["string_id", "start", "end"])


def _find_repeats_in_unresolved_cores(
    phrases: DataFrame, matched_ranges: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Find repeated windows for cores that have an unmatched window and uncompared suffixes."""
    is_matched = F.exists(
        "matches",
        lambda match: (match.start <= F.col("start")) & (match.end >= F.col("end")),
    )
    is_unresolved = (F.col("start") < F.col("end")) & ~F.coalesce(
        is_matched, F.lit(False)
    )
    cores = (
        phrases.filter("core IS NOT NULL")
        .join(
            matched_ranges.groupBy("string_id").agg(_collect_ranges("matches")),
            "string_id",
            "left",
        )
        .groupBy("core")
        .agg(
            (
                F.expr("count(*) > IF(any(has_run), 1, 2)") & F.bool_or(is_unresolved)
            ).alias("in_doubt")
        )
    )
    unresolved = stage(cores.filter("in_doubt").select("core"), "doubtful-cores")
    release_shuffles(phrases.sparkSession)
    anchors = lookup_join(
        phrases.filter("start < end"),
        unresolved.frame,
        ["core"],
        "semi",
        lookup_bytes=unresolved.bytes,
    )

    def drop_unique_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stride = _SEGMENT_WINDOWS + 1
        for batch in (
            source.slice(i, 256)
            for source in batches
            for i in range(0, len(source), 256)
        ):
            is_repeated = np.zeros(len(batch) * stride, bool)
            row, start, end = _flatten_struct_lists(batch["windows"])
            is_repeated[arrays.expand_ranges(row * stride + start, end - start)] = True
            row, start = _flatten_struct_lists(batch["lone"])
            is_repeated[row * stride + start] = False
            start, end = arrays.find_true_runs(is_repeated)
            yield _to_range_batch(
                batch["string_id"].take(start // stride), start % stride, end % stride
            )

    return (
        anchors.groupBy("string_id")
        .agg(_collect_ranges("windows"))
        .join(_find_unique_windows(anchors, segments, window_size), "string_id", "left")
        .mapInArrow(drop_unique_windows, _SEGMENT_RANGE_SCHEMA)
    )


def _find_unique_windows(
    anchors: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Return the start offsets of the anchors' windows that occur once, per segment, as ``lone``.

    Identical contexts are deduplicated first. A unique window's group has only one location, so
    the aggregates do not need to be joined back to the individual windows.
    """

    def explode_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_strings(batch["bytes"])
        row, range_start, range_end, core, counts = _flatten_struct_lists(
            batch["contexts"]
        )
        row = np.repeat(row, range_end - range_start)
        start = arrays.expand_ranges(range_start, range_end - range_start)
        byte_offset = offsets[row] + start
        return pa.record_batch(
            {
                "core": np.repeat(core, range_end - range_start),
                "window": arrays.hash_slices(
                    data, byte_offset, byte_offset + window_size
                ).view(np.int64),
                "copies": np.repeat(counts, range_end - range_start),
                "string_id": batch["string_id"].take(row),
                "start": start,
            }
        )

    distinct_contexts = anchors.groupBy("core", "context").agg(
        F.min(F.struct("string_id", "start", "end")).alias("owner"),
        F.count("*").alias("copies"),
    )
    context = F.struct("owner.start", "owner.end", "core", "copies")
    windows = (
        distinct_contexts.groupBy("owner.string_id")
        .agg(F.collect_list(context).alias("contexts"))
        .join(segments, "string_id")
        .mapInArrow(
            lambda batches: map(
                explode_windows, arrays.split_batches_by_size(batches, "bytes")
            ),
            "core long, window long, copies long, string_id long, start long",
        )
    )
    location_aggs = [F.min(name).alias(name) for name in ("string_id", "start")]
    window_counts = windows.groupBy("core", "window").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    unique_windows = window_counts.filter("copies = 1")
    return unique_windows.groupBy("string_id").agg(
        F.collect_list(F.struct("start")).alias("lone")
    )
