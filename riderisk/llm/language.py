"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages, which are scored by the word's byte n-grams.
Viterbi decoding then finds the best label sequence over all words, with a penalty for each
language switch.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.llm import arrays
from riderisk.llm.counters import aggregate_counters
from riderisk.llm.words import Words, decode_code_points, category_mask, split_words

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MAX_LANGUAGES = 256

# Inclusive Unicode ranges of the major scripts. All other code points share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_NGRAM_SIZES = (1, 2, 3, 5)
_NGRAM_HASH_BITS = 17
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# A script is associated with a language if it covers at least this fraction of its words.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the cross-language average in each n-gram probability.
_SMOOTHING = 0.05
# Caps one word's penalty against a language, so that a proper name does not start a new span.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """N-gram and script tables with one column per language, independent of corpus size."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of ``text`` for each ``lang``.

    Rows with a null in either column and languages with no words are ignored. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = labelled.select("text", "lang").dropna()
    labels = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    languages = sorted(row.lang for row in labels)
    num_features = _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS

    def count_features(batches: Iterable[pa.RecordBatch]):
        for batch in arrays.split_batches_by_size(batches, budget=1 << 22):
            for language in batch["lang"].unique().to_pylist():
                words = _extract_letter_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                starts, ends, word_ids = _deduplicate_words(words)
                word_counts = np.bincount(word_ids)
                offset = languages.index(language) * num_features
                yield offset + _NUM_NGRAM_BUCKETS + _detect_scripts(
                    words.data, starts
                ), word_counts
                for ngrams in _hash_ngrams(words.data, starts, ends):
                    yield offset + ngrams, np.repeat(word_counts, ends - starts)

    counts = aggregate_counters(
        labelled, len(languages) * num_features, count_features
    ).reshape(-1, num_features)
    trained_ids = np.flatnonzero(counts.any(axis=1))
    ngram_probs, script_shares = (
        part / part.sum(axis=0)
        for part in np.split(counts[trained_ids].T, [_NUM_NGRAM_BUCKETS], axis=0)
    )
    background = (
        ngram_probs.sum(axis=1, keepdims=True) / max(len(trained_ids), 1) + 1e-9
    )
    smoothed = (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background
    return LanguageModel(
        [languages[lang_id] for lang_id in trained_ids],
        np.ascontiguousarray(np.log(smoothed), np.float32),
        script_shares >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Identify the languages in each row's full text; return ``doc_id, lang_pred, score, spans``.

    ``spans`` are monolingual segments, as code point offsets with exclusive ends. ``lang_pred``
    is the language whose spans contain the most words, with ties broken by sort order. ``score`` is
    its fraction of the words times its probability given those words. Words in a script that no
    trained language uses count towards no language, so a text with only such words scores 0.

    The result is ``und`` with score 0 and no spans if the text is null, the text has no letters or
    the model has no languages. Rows are processed independently regardless of id, so duplicates
    are preserved. Other columns are ignored.
    """

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_for_model(model, batches):
            labels = _label_texts(batch["text"], model, switch_penalty)
            yield pa.record_batch({"doc_id": batch["doc_id"], **labels})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(label_batches, f"doc_id long, {_RESULT_SCHEMA}")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score is positive and at least ``min_score``.

    All columns are preserved. By default this drops texts with no letters and texts in which no
    trained language has a majority, such as those in an unsupported script.
    """

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_for_model(model, batches):
            score = _label_texts(batch["text"], model, SWITCH_PENALTY)["score"]
            yield batch.filter((score > 0) & (score >= min_score))

    return docs.mapInArrow(filter_batches, docs.schema)


def viterbi_spans(
    scores: np.ndarray, word_offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and language of every span on each text's Viterbi path.

    ``scores`` has one row per word. Decoding is vectorised across texts, one word per step.
    """
    lengths = np.diff(word_offsets)
    longest_first = np.argsort(-lengths)
    text_starts = word_offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    trellis = np.empty_like(scores)
    state = np.zeros((len(text_starts), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts.tolist()):
        active_words = text_starts[:num_active] + step
        state = np.maximum(state[:num_active], -switch_penalty) + scores.take(
            active_words, axis=0
        )
        state -= state.max(axis=1, keepdims=True)
        trellis[active_words] = state

    # Backtrack: keep a language until it trails the best score by more than the switch penalty.
    word_indices = np.arange(len(scores), dtype=np.int32)[:, None]
    backpointers = np.maximum.accumulate(
        np.where(trellis < -switch_penalty, word_indices, -1)
    )
    span_languages = np.full(len(scores), -1)
    lower_bound = word_offsets[:-1]
    cursor = word_offsets[1:] - 1
    while (is_active := cursor >= lower_bound).any():
        lower_bound = lower_bound[is_active]
        cursor = cursor[is_active]
        lang_ids = trellis[cursor].argmax(axis=1)
        cursor = backpointers[cursor, lang_ids]
        span_languages[np.maximum(cursor + 1, lower_bound)] = lang_ids
    span_starts = np.flatnonzero(span_languages >= 0)
    return span_starts, span_languages[span_starts]


def _split_batches_for_model(model: LanguageModel, batches: Iterable[pa.RecordBatch]):
    return arrays.split_batches_by_size(
        batches, budget=(12 << 20) // max(len(model.languages), 4)
    )


def _label_texts(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> dict:
    words = _extract_letter_words(texts if model.languages else pa.nulls(len(texts)))
    scores, has_candidate = _score_words(words, model)
    span_starts, span_languages = viterbi_spans(scores, words.first, switch_penalty)
    span_lengths = np.diff(span_starts, append=len(scores))
    span_offsets = np.searchsorted(span_starts, words.first)
    text_idx = arrays.offsets_to_parent_indices(span_offsets)

    labels = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.zeros((len(texts), len(labels)))
    np.add.at(
        word_counts,
        (text_idx, span_languages),
        np.add.reduceat(has_candidate, span_starts, dtype=np.int64),
    )
    lengths = np.diff(words.first)
    predicted = np.where(lengths > 0, word_counts.argmax(axis=1), len(model.languages))
    log_scores = np.zeros((len(texts), len(model.languages)))
    is_predicted = span_languages == predicted[text_idx]
    np.add.at(
        log_scores,
        text_idx[is_predicted],
        np.add.reduceat(scores, span_starts, dtype=np.float64)[is_predicted],
    )
    normaliser = np.exp(
        log_scores - log_scores.max(axis=1, keepdims=True, initial=-np.inf)
    ).sum(axis=1)

    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offset - np.searchsorted(continuation_offsets, byte_offset)
        for byte_offset in (
            words.text_offsets[text_idx],
            words.starts[span_starts],
            words.ends[span_starts + span_lengths - 1],
        )
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, labels.take(span_languages)],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": labels.take(predicted),
        # Round so that a language with exactly half of the words does not score just below 0.5.
        "score": np.round(
            word_counts.max(axis=1) / np.maximum(lengths * normaliser, 1), 6
        ),
        "spans": arrays.list_array(span_offsets, spans),
    }


def _score_words(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihoods relative to its best candidate, and whether it has one."""
    starts, ends, word_ids = _deduplicate_words(words)
    byte_scores = sum(
        model.log_probabilities.take(ngrams, axis=0)
        for ngrams in _hash_ngrams(words.data, starts, ends)
    )
    scores = np.add.reduceat(
        byte_scores, arrays.lengths_to_offsets(ends - starts)[:-1]
    ) / len(_NGRAM_SIZES)
    candidates = model.written_in[_detect_scripts(words.data, starts)]
    best_scores = scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    scores = np.where(
        candidates,
        np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE,
    )
    has_candidate = candidates.any(axis=1)
    scores[~has_candidate] = 0
    return scores.take(word_ids, axis=0), has_candidate[word_ids]


def _extract_letter_words(texts: pa.Array) -> Words:
    """Tokenise into runs of letters and combining marks, dropping tokens with no letters."""
    words = split_words(texts, "LM")
    has_letter = np.logical_or.reduceat(category_mask(words.data, "L"), words.starts)
    starts = words.starts[has_letter]
    ends = words.ends[has_letter]
    return words._replace(
        starts=starts, ends=ends, first=starts.searchsorted(words.text_offsets)
    )


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of one occurrence per distinct word, and the inverse indices."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[word_ids] = np.arange(len(word_ids))
    return words.starts[unique_idx], words.ends[unique_idx], word_ids


def _detect_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    code_points = decode_code_points(data, starts)
    scripts = np.full(len(code_points), _NUM_SCRIPTS - 1)
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        for low, high in ranges:
            scripts[(code_points >= low) & (code_points <= high)] = script
    return scripts


def _hash_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield a hash per word byte that also encodes word boundaries."""
    lengths = ends - starts
    positions = arrays.expand_ranges(starts, lengths)
    windows = arrays.sliding_uint64_view(data)[positions]
    bytes_left = np.repeat(ends, lengths) - positions
    is_word_start = positions == np.repeat(starts, lengths)
    for size in _NGRAM_SIZES:
        flags = (size * 4 + is_word_start * 2 + (bytes_left <= size)).astype(
            np.uint64
        ) << np.uint64(56)
        hashed = arrays.mix64(
            windows & arrays.LOW_BYTE_MASKS[np.minimum(bytes_left, size)] | flags
        )
        yield (hashed >> np.uint64(64 - _NGRAM_HASH_BITS)).view(np.int64)
