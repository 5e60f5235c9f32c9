from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riderisk.llm import arrays
from riderisk.llm.bags import JaccardVerifier, build_bags, threshold_to_fraction
from riderisk.llm.words import split_words
from tests.llm.corpus import tokenize

texts = st.lists(st.none() | st.text("aZ9é́ЖÉ漢😀 \n.-—\0", max_size=80), max_size=6)


@given(texts)
def test_words_match_reference_tokenizer_and_hash_uniquely(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.first, words.first[1:])
    ]
    assert tokens_by_text == [tokenize(text) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(*[st.lists(st.integers(0, 4), min_size=1, max_size=12)] * 2)
def test_jaccard_verifier_uses_multiset_counts(left, right):
    bags = build_bags(
        np.array(left + right, np.uint64),
        arrays.lengths_to_offsets([len(left), len(right)]),
    )
    passes = JaccardVerifier(bags, threshold_to_fraction(0.6)).passes(
        np.array([0, 1]), np.array([1, 0])
    )
    intersection = Counter(left) & Counter(right)
    union = Counter(left) | Counter(right)
    assert passes.tolist() == [5 * intersection.total() >= 3 * union.total()] * 2


@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size, target_rows):
    table = pa.table({"key": pa.array(sorted(keys), "int64")})
    batches = [
        b["key"].to_pylist()
        for b in arrays.rebatch_by_key(table.to_batches(batch_size), "key", target_rows)
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
