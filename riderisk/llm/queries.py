"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm import bpe, language, secret_scan, warc
from riderisk.llm.decontamination import find_leaks
from riderisk.llm.hamming_search import nearest_codes, sign_code
from riderisk.llm.line_dedup import remove_similar_lines
from riderisk.llm.main_text import extract_main_text
from riderisk.llm.near_dedup import near_duplicate_classes
from riderisk.llm.repeats import remove_repeats
from riderisk.llm.vocabulary import load_vocabulary
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import new_scratch_path, stage
from riderisk.storage.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and report the lines removed from each document."""
    cleaned = remove_similar_lines(read_corpus_table(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed, "removed_lines")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as counts by kind and as ``kind:start:end`` lists.

    Spans cover the full match, so an assignment starts at its keyword. ``base_sha256`` is the
    digest of the list excluding spans detected only by the model.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.build_weakly_labelled_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span.kind, span.match_start, span.end)

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(secret_scan.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict language and spans for all documents, holding a third of them out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back record metadata, resolving revisits to their payloads."""
    archive_dir = new_scratch_path(spark, "archive")
    index = warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    with_sizes = warc.read_records(index, archive_dir).withColumn(
        "size", F.length("payload").cast("long")
    )
    records = stage(with_sizes.drop("payload", "url"), "records").frame
    responses = records.selectExpr(
        "record_id AS refers_to", "page_id AS target", "size AS full"
    )
    referenced_ids = records.select("refers_to").distinct()
    targets = stage(
        responses.join(referenced_ids, "refers_to", "left_semi").distinct(), "targets"
    )
    joined = lookup_join(
        records, targets.frame, ["refers_to"], "left", lookup_bytes=targets.bytes
    )
    return joined.select(
        "page_id",
        F.coalesce("size", "full").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("target").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum LCS share."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.lcs_share"), F.lit(0.0)).alias("lcs_share"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 100th embedding's 10 nearest neighbours overall, by sign-bit Hamming distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    encoded = vectors.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    codes = stage(encoded, "codes").frame
    return nearest_codes(codes, codes.filter("id % 100 = 0")).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of 400+ bytes and hash the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate classes and flag all but the smallest id in each as duplicates."""
    classes = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return classes.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
