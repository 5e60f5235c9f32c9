import random
import re
import struct

import pytest
import tiktoken

from riderisk.llm.bpe import CHUNK_CHARS, decode, encode, round_trip
from riderisk.llm.vocabulary import SPLIT_PATTERN, load_vocabulary
from tests.llm.corpus import documents, generate_words
from tests.support import assert_rows, frame

FRAGMENTS = [
    "'ll",
    "'s",
    "'",
    "l",
    " ",
    "   ",
    "\n",
    " \n",
    "\x1c",
    "\xa0",
    "!",
    "42",
    "é",
]
FRAGMENTS += ["😀", "漢", "word", " the", "<|endoftext|>", "a" * 70, " " * 45, "9" * 30]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@pytest.fixture
def shuffled_rows(capsys):
    """Return a function that runs a query and lists the row count of each non-empty shuffle."""

    def get_shuffle_row_counts(df) -> list[int]:
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return [int(count) for count in map(float, row_counts) if count]

    return get_shuffle_row_counts


@pytest.mark.parametrize(("size", "overlap"), [(8, 8), (23, 9), (32_768, 128)])
def test_token_ids_are_independent_of_chunking(
    spark, vocabulary, expected_ids, size, overlap
):
    rng = random.Random(12)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 80))) for _ in range(150)]
    texts += ["".join(rng.choices(FRAGMENTS[:11], k=90)) for _ in range(150)]
    encoded = encode(documents(spark, enumerate(texts)), vocabulary, size, overlap)
    assert_rows(
        encoded, [(n, len(ids), ids) for n, ids in enumerate(map(expected_ids, texts))]
    )


def test_round_trip_handles_edge_case_rows(spark, vocabulary, expected_ids):
    long_text = " ".join(generate_words(random.Random(13), 40_000, "bb"))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, long_text[1:]),
        (4, "\0"),
    ]
    rows += [(None, "ab" * 40_000), (None, "x")]
    docs = documents(spark, rows)
    expected = [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        for doc_id, text in rows
        for ids in [expected_ids(text)]
    ]
    assert_rows(round_trip(docs, vocabulary), expected)
    assert_rows(
        decode(encode(docs, vocabulary), vocabulary), [row[::3] for row in expected]
    )
    assert encode(documents(spark, []), vocabulary).isEmpty()


def test_text_with_few_chunks_is_not_shuffled(spark, vocabulary, shuffled_rows):
    docs = documents(spark, [(1, "word " * CHUNK_CHARS), (2, "word")])
    assert shuffled_rows(round_trip(docs, vocabulary)) == []


def test_text_with_many_chunks_is_repartitioned_and_regrouped_once(
    spark, vocabulary, shuffled_rows
):
    docs = documents(spark, [(1, "word " * (4 * CHUNK_CHARS)), (2, "word")])
    regrouped_count, repartitioned_count = shuffled_rows(round_trip(docs, vocabulary))
    assert regrouped_count <= repartitioned_count == 20


@pytest.mark.parametrize("length", [8, 9, 127, 128, 129, 1000])
def test_edge_case_token_ids_match_with_and_without_shuffle(
    spark, vocabulary, expected_ids, length
):
    patterns = ["a", " ", "a\n\nb", "we'll ", "!'re", "😀 漢"]
    texts = [None, "", *((pattern * length)[:length] for pattern in patterns)]
    rows = [(doc_id, text) for doc_id in (None, None, 1, 1, 2) for text in texts]
    expected = [
        (doc_id, len(expected_ids(text)), expected_ids(text)) for doc_id, text in rows
    ]
    assert_rows(encode(documents(spark, rows), vocabulary, 8, 8), expected)


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    id_lists = [None, [partial_utf8_id], [], [1, None], [-1], [len(vocabulary.ranks)]]
    encoded = frame(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    assert_rows(
        decode(encoded, vocabulary), enumerate([None, b"\xc3", b"", None, None, None])
    )
