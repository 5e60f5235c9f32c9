import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riderisk.llm.bagminhash import signatures
from riderisk.llm.bags import Bags
from riderisk.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests import brute_force
from tests.llm.corpus import documents, apply_random_edits, generate_words, tokenize
from tests.support import assert_rows, collect_sorted_rows


def make_bags(*weights: list[int]) -> Bags:
    elements = np.random.default_rng(0).integers(1 << 63, size=max(map(len, weights)))
    return Bags(
        np.concatenate(
            [elements[: len(bag_weights)] for bag_weights in weights]
        ).astype(np.uint64),
        np.concatenate(weights),
        np.cumsum([0, *map(len, weights)]),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5, 7], [6, 2]),
        ([1] * 300, [1] * 200),
        ([100_000, 1, 37], [70_001, 900, 37]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    left_signature, right_signature = signatures(make_bags(one, other), 8192)
    overlap = sum(map(min, one, other))
    assert (left_signature == right_signature).mean() == pytest.approx(
        overlap / (sum(one + other) - overlap), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    weights = [[1], [2, 9, 1], [1] * 5000]
    batch_signatures = signatures(make_bags(*weights), 192)
    assert all(
        (signatures(make_bags(bag), 192) == row).all()
        for bag, row in zip(weights, batch_signatures)
    )


@pytest.mark.parametrize(
    "settings",
    [NearDuplicateSettings(), NearDuplicateSettings(0.8, 5, 12, 1, tile_documents=8)],
)
def test_near_duplicate_classes_match_brute_force(spark, settings):
    rng, texts = random.Random(2), []
    for size in (30, 100, 100, 300):
        variants = [generate_words(rng, size)]
        for _ in range(35):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, size // 20)
                )
            )
        texts += variants
    repeated_words = generate_words(rng, 20)
    texts += [repeated_words * repeats for repeats in (2, 3, 9, 10)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))

    bags = [
        Counter(zip(*(tokenize(text)[offset:] for offset in range(5))))
        for _, text in rows
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    components = brute_force.weakly_connected_components(
        edges + [(doc_id, doc_id) for doc_id, _ in rows]
    )
    assert 10 < len(components) < 100
    expected = [
        (doc_id, min(component), len(component))
        for component in components
        for doc_id in component
    ]
    assert_rows(near_duplicate_classes(documents(spark, rows), settings), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(3), 150_000))
    rows = [
        *enumerate([None, "", "!!!", "???", "Two words", "two, WORDS"]),
        *[(6, long_text), (7, long_text + " x")],
        *[
            (8, "a repeated row"),
            (8, "a repeated row"),
            (9, "one text"),
            (9, "or another"),
        ],
        *[(None, "two words"), (None, None)],
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        0,
        2,
        3,
        4,
        6,
        8,
        9,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
