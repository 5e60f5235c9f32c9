"""Detect credentials in text using regex rules and a randomness model.

Two character-level Markov models are trained on labelled samples: one on random keys and one on
ordinary words and identifiers. A long token is flagged when it is much more likely under the first.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.llm.arrays import lengths_to_offsets, split_batches_by_size
from riderisk.llm.counters import aggregate_counters


class Rule(NamedTuple):
    """A regex rule. The secret is the last capture group, or the full match if there is none."""

    kind: str
    pattern: re.Pattern
    min_length: int


# Patterns for credential assignments, cloud access keys and hexadecimal keys.
RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 16),
    Rule("hex", re.compile(r"[0-9a-f]{32,}"), 32),
)
RANDOM_KIND = "random"

# Token characters grouped by class. The first class marks the token boundary.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_ALPHABET_SIZE = len(_ALPHABET)
_BYTE_TO_SYMBOL = bytes(max(_ALPHABET.find(chr(byte)), 0) for byte in range(256))
# Number of observations at which a context has the same weight as its backoff model.
_BACKOFF_WEIGHT = 20.0

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
        "match_start": pa.int64(),
    }
)
_RESULT_SCHEMA = (
    "doc_id long,"
    " spans array<struct<kind string, start long, end long, log_ratio double, match_start long>>"
)


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each character given the previous two.

    There is one row per model of ordinary text: character-level and character-class-level. The
    latter keeps words in an unseen language from being scored as random.
    """

    step_ratios: np.ndarray

    def log_ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Score each token against its best-fitting ordinary model, in nats; positive is random."""
        trigram_ids, offsets = _encode_trigrams(tokens)
        return np.add.reduceat(
            self.step_ratios[:, trigram_ids], offsets[:-1], axis=1
        ).min(axis=0)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the second-order Markov models on rows of ``token`` and ``is_random``.

    Rows with a null are skipped. If either label has no samples, every log ratio is 0.
    """
    num_trigrams = _ALPHABET_SIZE**3

    def emit_increments(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            trigram_ids, offsets = _encode_trigrams(batch["token"].to_pylist())
            labels = batch["is_random"].to_numpy(zero_copy_only=False)
            yield trigram_ids + num_trigrams * np.repeat(labels, np.diff(offsets)), 1

    counts = aggregate_counters(
        samples.select("token", "is_random").dropna(), 2 * num_trigrams, emit_increments
    )
    ordinary_counts, random_counts = counts.reshape(
        2, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE
    )
    if not (ordinary_counts.any() and random_counts.any()):
        return RandomnessModel(np.zeros((2, num_trigrams)))
    ratios = _estimate_char_probs(random_counts) / np.stack(
        [_estimate_char_probs(ordinary_counts), _estimate_class_probs(ordinary_counts)]
    )
    return RandomnessModel(np.log(ratios).reshape(2, num_trigrams))


def build_weakly_labelled_samples(docs: DataFrame, max_docs: int = 500) -> DataFrame:
    """Generate ``token, is_random`` training samples for a corpus with no labelled secrets.

    Ordinary samples are phrases from at most ``max_docs`` hash-sampled documents, both as plain
    words and formatted in common identifier styles. Random samples are hash digests encoded in
    common key alphabets.
    """
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    texts = docs.select(sample_key.alias("draw"), "text").filter("text IS NOT NULL")
    # Pre-filter so that each task does not send a full-size sample to the global limit.
    candidate_docs = texts.filter(F.col("draw") * docs.count() <= 2 * max_docs)
    sampled_docs = candidate_docs.orderBy("draw").limit(max_docs).repartition("draw")
    phrase_pattern = F.lit(r"\b[a-z]{2,24} [a-z]{2,24} [a-z]{2,24}\b")
    phrases = sampled_docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), phrase_pattern, 0)).alias("p")
    )

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    words = F.col("p")
    numeric_suffix = F.pmod(F.hash("p"), F.lit(3000)).cast("string")
    ordinary_tokens = [
        words,
        join_words(F.initcap(words), ""),
        join_words(F.upper(words), "_"),
        join_words(words, "/"),
        F.concat(F.lit("--"), join_words(words, "__"), F.lit("----")),
        F.concat(join_words(words, "_"), numeric_suffix),
        F.concat_ws(
            "-", join_words(words, "-"), numeric_suffix, F.reverse(numeric_suffix)
        ),
    ]
    digest = F.sha1(words)
    base64 = F.substring(F.base64(F.unhex(F.sha2(words, 512))), 1, 72)
    alphanumeric = F.translate(base64, "+/", "")
    random_tokens = [
        digest,
        F.upper(digest),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
    ]
    random_tokens += [
        F.upper(F.substring(alphanumeric, 1, 32)),
        F.lower(F.substring(alphanumeric, 33, 16)),
    ]
    samples = [
        F.struct(token.alias("token"), F.lit(label).alias("is_random"))
        for label, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    return phrases.select(F.inline(F.array(*samples)))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_ratio: float = 0.6,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind, start, end, log_ratio, match_start``).

    Every match of ``RULES`` in the full text is reported. Other tokens of at least ``min_length``
    characters are reported as ``random`` if their log-likelihood ratio per character is at least
    ``min_ratio``. ``start`` is the offset of the secret; ``match_start`` is the offset of the full
    match, including any assignment keyword. Offsets are in code points and ``end`` is exclusive.
    Spans are sorted by ``match_start``, with ties in ``RULES`` order.

    Null or empty text produces no spans. Rows are scanned independently and are not deduplicated
    by id. Other columns are ignored.
    """
    token_pattern = re.compile(f"[{re.escape(_ALPHABET[1:])}]{{{min_length},}}")
    rules = (*RULES, Rule(RANDOM_KIND, token_pattern, min_length))

    def find_spans(text: str) -> list[tuple[str, int, int, float, int]]:
        candidates = [
            (rule.kind, *span) for rule in rules for span in _find_matches(rule, text)
        ]
        if not candidates:
            return []
        rule_spans = {
            (start, end) for kind, start, end, _ in candidates if kind != RANDOM_KIND
        }
        ratios = model.log_ratios(
            [text[start:end] for _, start, end, _ in candidates]
        ).tolist()
        spans = [
            (kind, start, end, ratio, match_start)
            for (kind, start, end, match_start), ratio in zip(candidates, ratios)
            if kind != RANDOM_KIND
            or (ratio >= min_ratio * (end - start) and (start, end) not in rule_spans)
        ]
        return sorted(spans, key=lambda span: span[-1])

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            spans = [find_spans(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_partition, _RESULT_SCHEMA
    )


def _find_matches(rule: Rule, text: str) -> Iterator[tuple[int, int, int]]:
    for match in rule.pattern.finditer(text):
        start, end = match.span(rule.pattern.groups)
        if end - start >= rule.min_length:
            yield start, end, match.start()


def _encode_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram id per character and end-of-token marker, plus each token's offset."""
    padded = "".join(f"  {token} " for token in tokens).encode("ascii", "replace")
    symbols = np.frombuffer(padded.translate(_BYTE_TO_SYMBOL), np.uint8).astype(
        np.int64
    )
    trigram_ids = (
        symbols[:-2] * _ALPHABET_SIZE + symbols[1:-1]
    ) * _ALPHABET_SIZE + symbols[2:]
    lengths = np.array([len(token) + 1 for token in tokens], np.int64)
    offsets = lengths_to_offsets(lengths)
    return (
        trigram_ids[
            np.arange(offsets[-1]) + 2 * np.repeat(np.arange(len(lengths)), lengths)
        ],
        offsets,
    )


def _estimate_char_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two), backing off to character classes for rare contexts."""
    return _smooth_with_prior(trigram_counts, _estimate_class_probs(trigram_counts))


def _estimate_class_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(class | previous two classes), spread uniformly over the class's characters."""
    class_sizes = np.array([len(chars) for chars in _CHAR_CLASSES])
    class_indices = np.ix_(*[np.repeat(np.arange(len(class_sizes)), class_sizes)] * 3)
    class_counts = np.zeros([len(class_sizes)] * 3)
    np.add.at(class_counts, class_indices, trigram_counts)
    return (_smooth_with_prior(class_counts, 1 / len(class_sizes)) / class_sizes)[
        class_indices
    ]


def _smooth_with_prior(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    return (counts + _BACKOFF_WEIGHT * prior) / (
        counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
    )
