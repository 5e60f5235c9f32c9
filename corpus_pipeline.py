"""Corpus pipeline: language filtering, line and document deduplication, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve the columns of
``docs``, including any extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.bpe import encode
from riderisk.llm.decontamination import decontaminate
from riderisk.llm.language import filter_by_language_score, train_language_model
from riderisk.llm.line_dedup import remove_similar_lines
from riderisk.llm.near_dedup import drop_near_duplicates
from riderisk.llm.queries import read_corpus_table
from riderisk.llm.vocabulary import load_vocabulary
from riderisk.storage.scratch import release_shuffles, stage_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on rows labelled with ``lang`` and keep texts in those languages.

    A text is dropped if it is null, contains no letters, or no language covers a majority of its
    words. If no row has a ``lang``, the result is empty. Duplicate rows are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and recompute ``n_chars``.

    Documents left blank by this are dropped. Null texts, empty texts and duplicate rows are kept.
    """
    cleaned = remove_similar_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    remaining = cleaned.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(updated_row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null and empty texts form one cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``doc_id, n_tokens, token_ids``. Null and empty texts have no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmarks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for name, apply_stage in STAGES:
        staged = stage_result(spark, name, partial(apply_stage, spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        release_shuffles(spark)
        docs, previous = staged.frame, staged
    return docs
