"""Tests for the corpus queries and pipeline against the sample tables."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riderisk.llm import queries
from riderisk.llm.bpe import decode
from riderisk.llm.vocabulary import load_vocabulary
from tests.llm.corpus import documents, tokenize
from tests.support import assert_rows, frame, collect_sorted_rows


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in table(data_dir, "documents")}


def test_predicts_language_of_held_out_documents(spark, data_dir, docs):
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(docs) and sum(is_correct) >= 0.97 * len(is_correct)


def test_secret_spans_and_digests_match_regex_reference(spark, data_dir, docs):
    expected = []
    for doc_id, doc in docs.items():
        assignments = re.finditer(r'(?i)token = "([0-9a-z]{8,})', doc["text"])
        spans = [(*match.span(), "assign") for match in assignments]
        spans += [
            (*match.span(), "hex")
            for match in re.finditer("[0-9a-f]{32,}", doc["text"])
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in sorted(spans)
        )
        expected.append((doc_id, sha256(serialized_spans), serialized_spans))
    findings_df = queries.secret_findings(spark, data_dir)
    assert_rows(findings_df.select("doc_id", "base_sha256", "spans"), expected)


def test_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        (None, (0, 0, 0), ""),
        ("password = 1234567", (0, 0, 0), ""),
        ("😀é my_PassWd': '12345678'", (1, 0, 0), "assign:6:24"),
        ("secret=token=abc", (1, 0, 0), "assign:0:16"),
        ("apikey:AKIA" + "TEST" * 3, (1, 1, 0), "assign:0:23,access:7:23"),
        (
            "a" * 31 + "api_key=" + "f" * 32,
            (1, 0, 2),
            "hex:0:32,assign:31:71,hex:39:71",
        ),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows(
        queries.secret_findings(spark, str(tmp_path)).drop("n_random"), expected
    )


def test_detects_all_verbatim_benchmark_leaks(spark, data_dir, docs):
    benchmark = table(data_dir, "benchmark")
    items = {row["item_id"]: " ".join(tokenize(row["text"])) for row in benchmark}
    texts = {doc_id: " ".join(tokenize(doc["text"])) for doc_id, doc in docs.items()}
    expected = [
        (doc_id, sorted(i for i in items if items[i] in text))
        for doc_id, text in texts.items()
    ]
    assert any(leaks for _, leaks in expected)
    assert_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids"), expected
    )


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page in table(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<.*?>", "", block) for block in re.split("<p>|<br>", article)]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)


def test_tokens_decode_to_original_text(spark, data_dir, docs):
    digests_df = queries.token_digests(spark, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df, [(doc_id, sha256(doc["text"])) for doc_id, doc in docs.items()]
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    base_text, benchmark_text, other_text = (
        " ".join(stem + "e" * n for n in range(60)) for stem in "thn"
    )
    rewrapped_text = re.sub(r"((?:\S+ ){19}\S+) ", "\\1\n", base_text)
    rows = [
        (1, f"{base_text}\nthe end", "aa"),
        (2, "12345", "aa"),
        (3, None, None),
        (4, f"The end!\n{other_text}", None),
        (4, f"The end!\n{other_text}", None),
        (5, base_text, "aa"),
        (6, rewrapped_text, "aa"),
        (7, f"then {benchmark_text}", "aa"),
        (None, "nameless", "aa"),
    ]
    docs_df = documents(
        spark, rows, "doc_id long, text string, lang string, n_chars long"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = frame(spark, "item_id long, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    decoded_df = decode(corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary())
    expected = [(None, "nameless"), (1, rows[0][1]), (4, other_text)]
    assert_rows(decoded_df.selectExpr("doc_id", "string(decoded)"), expected)
    deduplicated_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert (
        collect_sorted_rows(deduplicated_df.filter("doc_id = 4"), "n_chars")
        == [(len(other_text),)] * 2
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        empty_df = frame(spark, f"{id_column} long, text string, lang string", [])
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
