"""All credentials in this file are synthetic test data."""

import random
import string

import pytest

from riderisk.llm.secret_scan import (
    scan_secrets,
    train_randomness_model,
    build_weakly_labelled_samples,
)
from tests.llm.corpus import documents, generate_words

IDENTIFIERS = [
    "getUserAccountBalanceById",
    "AbstractSingletonProxyFactoryBean",
    "DEFAULT_CONNECTION_TIMEOUT_MS",
    "usr/local/lib/python3/site-packages",
    "quarterly-report-2021-final",
    "donaudampfschifffahrtsgesellschaft",
    "------------------------------",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    docs_df = documents(
        spark,
        [(doc_id, " ".join(generate_words(rng, 300))) for doc_id in range(40)]
        + [(40, None)],
    )
    return train_randomness_model(build_weakly_labelled_samples(docs_df))


def detect_secrets(spark, model, text: str) -> list[tuple[str, str]]:
    spans = scan_secrets(documents(spark, [(1, text)]), model).first().spans
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_detects_known_secret_patterns(spark, model):
    hex_key = "0123456789abcdef" * 2
    access_key = "AKIA" + "TEST" * 3
    text = (
        f'😀 API_Key\': "{hex_key}" passwd=short {access_key[:-1]} {access_key} ſecret=12345678'
        f" token =  a.b=c-d_e {'0' * 31}é"
    )
    assert [
        span for span in detect_secrets(spark, model, text) if span[0] != "random"
    ] == [
        ("assign", hex_key),
        ("hex", hex_key),
        ("access", access_key),
        ("assign", "a.b=c-d_e"),
    ]


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(11)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
    ]
    alphabets.append("0123456789ABCDEF")
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 60)))
        for alphabet in alphabets * 100
    ]
    detected = {
        token for _, token in detect_secrets(spark, model, " ".join(keys + IDENTIFIERS))
    }
    assert len(detected & set(keys)) >= 0.95 * len(keys)
    assert not detected & set(IDENTIFIERS)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "word " * 300_000 + "secret=abcdefgh")]
    rows += [(None, "f" * 50_000)] * 2
    actual = scan_secrets(documents(spark, rows), model).collect()
    assert [(row.doc_id, [span[:3] for span in row.spans]) for row in actual] == [
        (1, []),
        (2, []),
        (3, [("assign", 1_500_007, 1_500_015)]),
        *[(None, [("hex", 0, 50_000)])] * 2,
    ]


def test_untrained_model_detects_only_known_patterns(spark):
    empty_df = documents(spark, [])
    untrained_model = train_randomness_model(build_weakly_labelled_samples(empty_df))
    assert scan_secrets(empty_df, untrained_model).isEmpty()
    text = "token=abcdefgh q7Zx9LmP2vR8tYw4KbN6sJd3"
    assert detect_secrets(spark, untrained_model, text) == [("assign", "abcdefgh")]
