import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riderisk.llm.decontamination import (
    LeakSettings,
    lcs_length,
    decontaminate,
    find_leaks,
)
from riderisk.llm.latent import split_passages, fit_latent_space
from tests.llm.corpus import documents, apply_random_edits, generate_words
from tests.support import assert_rows, frame, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string, answer string"


@given(*[st.lists(st.integers(0, 3), max_size=20)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(first) + 1)
    for second_token in second:
        prev_row = list(row)
        for i, first_token in enumerate(first):
            row[i + 1] = (
                prev_row[i] + 1
                if first_token == second_token
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(first, second) == row[-1]


def test_latent_space_separates_topics(spark):
    rng = random.Random(7)
    topics = [[f"{prefix}{i}" for i in range(30)] for prefix in "xyz"]
    texts = [" ".join(rng.sample(topics[i % 3], 10)) for i in range(150)]
    space = fit_latent_space(
        documents(spark, enumerate(texts)), split_passages(pa.array(texts[:60]))[0], 3
    )
    queries, _ = split_passages(pa.array(["x1 x2 x3 x4", "x5 x6 x7 x8", "y1 y2 y3 y4"]))
    vectors = space.project(queries)
    anchor, same_topic, other_topic = vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    assert anchor @ same_topic > 0.9 and abs(anchor @ other_topic) < 0.2


def test_flags_quotes_and_paraphrases_but_not_clean_texts(spark):
    rng = random.Random(8)
    items = [generate_words(rng, rng.randint(10, 90)) for _ in range(400)]
    leaked = [
        apply_random_edits(rng, item, n % 2 * len(item) // 5)
        for n, item in enumerate(items)
    ]
    shuffled = [rng.sample(item, len(item)) for item in items if len(item) > 40]
    texts = [
        " ".join(
            generate_words(rng, rng.randint(0, 200))
            + passage
            + generate_words(rng, rng.randint(0, 50))
        )
        for passage in leaked + shuffled + [[]] * 100
    ]
    benchmark = frame(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(item).title()) for n, item in enumerate(items)],
    )
    two_block_settings = LeakSettings(block_bytes=90_000)
    result = find_leaks(
        documents(spark, enumerate(texts)), benchmark, two_block_settings
    )
    expected = [
        (doc_id, [doc_id] * (doc_id < len(items))) for doc_id in range(len(texts))
    ]
    assert_rows(result.select("doc_id", "leaks.item_id"), expected)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = (
        "which river runs through both old capitals before it meets the northern sea"
    )
    paraphrase = "what river flows through both old capitals until it joins the sea"
    benchmark = frame(spark, ITEMS_SCHEMA, [(1, question, "Upper Quill")])
    texts = [
        f"{paraphrase}? The Upper Quill.",
        f"{paraphrase}? Nobody knows.",
        "the rest of it " * 9000,
    ]
    settings = LeakSettings(answer_column="answer")
    result = find_leaks(documents(spark, enumerate(texts)), benchmark, settings)
    assert_rows(
        result.select("doc_id", "leaks.has_answer"), enumerate([[True], [], []])
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(9)
    item, long_text = (" ".join(generate_words(rng, size)) for size in (80, 150_000))
    excerpt = " ".join(item.split()[30:52])
    benchmark = frame(
        spark, ITEMS_SCHEMA, [(1, item), (1, item), (None, item), (2, None), (3, "?")]
    )
    rows = [
        *enumerate([None, "", long_text, f"{long_text} {item}", excerpt]),
        (5, "ok"),
        (5, "ok"),
    ]
    docs = documents(
        spark, [*rows, (6, item), (6, "clean"), (None, item), (None, "clean")]
    )
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(clean_docs, "doc_id")] == [
        None,
        0,
        1,
        2,
        5,
        5,
        6,
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert find_leaks(documents(spark, []), benchmark).isEmpty()
