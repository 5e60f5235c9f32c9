import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riderisk.llm.arrays import lengths_to_offsets
from riderisk.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    viterbi_spans,
)
from tests.llm.corpus import SYLLABLES, documents, generate_words
from tests.support import assert_rows, frame, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, language))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 2000, seed=99), language) for language in SYLLABLES
    ]
    invalid_rows = [(None, "aa"), ("unlabelled", None), ("123", "digits")]
    return train_language_model(frame(spark, LABELLED_SCHEMA, rows + invalid_rows))


@given(st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5), max_size=3))
def test_viterbi_finds_optimal_path(texts):
    scores = np.array(
        [word_scores for text in texts for word_scores in text], np.float32
    ).reshape(-1, 3)
    offsets = lengths_to_offsets([len(text) for text in texts])
    span_starts, languages = viterbi_spans(scores, offsets, 3)
    labels = np.repeat(languages, np.diff(span_starts, append=len(scores)))

    def score_path(text, path) -> int:
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(
                word_scores[label]
                for word_scores, label in zip(text, path, strict=True)
            )
            - 3 * switches
        )

    for text, path in zip(texts, np.split(labels, offsets[1:])):
        best_score = max(
            score_path(text, candidate)
            for candidate in product(range(3), repeat=len(text))
        )
        assert score_path(text, path) == best_score


def test_multilingual_text_is_split_at_language_boundaries(spark, model):
    parts = [
        generate_text("bb", 50),
        generate_text("cc", 15).title(),
        "ми",
        generate_text("bb", 20) + " sch ment",
    ]
    text = ". ".join(parts)
    result = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in result.spans] == parts
    assert [span.lang for span in result.spans] == ["bb", "cc", "dd", "bb"]
    assert (result.lang_pred, result.score) == ("bb", pytest.approx(72 / 88))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    tied_text = f"{generate_text('cc', 9)} {generate_text('bb', 9)}"
    texts = [None, "", "12 ́ …", "漢字", generate_text("cc", 60_000), tied_text]
    docs = documents(spark, [*enumerate(texts), (None, "да"), (None, "да")])
    assert_rows(
        identify_languages(docs, model).drop("spans"),
        [(n, "und", 0) for n in range(3)]
        + [
            (3, "aa", 0),
            (4, "cc", 1),
            (5, "bb", 0.5),
            (None, "dd", 1),
            (None, "dd", 1),
        ],
    )
    filtered_docs = filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id") == [
        (None,),
        (None,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("languages", [["bb"], ["bb", "cc"]])
def test_unseen_script_is_rejected_even_with_few_training_languages(spark, languages):
    rows = [
        (generate_text(language, 2000, seed=99), language) for language in languages
    ]
    small_model = train_language_model(frame(spark, LABELLED_SCHEMA, rows))
    greek = "αλφα βητα γαμμα "
    texts = [
        greek * 10,
        greek * 10 + generate_text("bb", 10),
        greek + generate_text("bb", 27),
    ]
    docs = documents(spark, list(enumerate(texts)))
    scores = identify_languages(docs, small_model).select("doc_id", "score")
    assert_rows(scores, [(0, 0), (1, 0.25), (2, 0.9)])
    assert collect_sorted_rows(
        filter_by_language_score(docs, small_model), "doc_id"
    ) == [(2,)]


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained = train_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained),
        [(1, "und", 0, [])],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
