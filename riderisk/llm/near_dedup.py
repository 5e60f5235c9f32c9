"""Near-duplicate document clustering using BagMinHash LSH and exact weighted Jaccard similarity.

Exact duplicates are collapsed first. The members of each LSH bucket are then verified against its
pivot (smallest id), which usually connects them all. Only buckets that still span multiple classes
are compared further, in bounded-size tiles that emit only the edges that merge two classes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riderisk.llm import arrays
from riderisk.llm.bagminhash import shingle_bags, signatures
from riderisk.llm.bags import JaccardVerifier, threshold_to_fraction
from riderisk.operators.graph.components import find_component_roots
from riderisk.operators.joins import lookup_join, salted_join
from riderisk.storage.scratch import release_shuffles, stage, stage_result
from riderisk.storage.tables import Table

_EDGE_SCHEMA = "src long, dst long"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH settings. The defaults miss 1 in 17,000 pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_documents: int = 128

    def test_of(self, texts: pa.Array) -> JaccardVerifier:
        return JaccardVerifier(
            shingle_bags(texts, self.shingle_words),
            threshold_to_fraction(self.threshold),
        )


DEFAULT_SETTINGS = NearDuplicateSettings()


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster near duplicates and return one row per id: ``doc_id, class_id, class_size``.

    Two documents share an edge if the weighted Jaccard similarity of their shingle counts meets
    the threshold. A class is a connected component, identified by its smallest id.

    A text shorter than one shingle only matches texts with the same words, and a text with no
    words only matches identical texts; null is treated as empty. Rows with the same id count as
    one document, using the text with the smallest hash. Rows with a null id are dropped. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    return stage_result(
        docs.sparkSession, "classes", lambda: _assign_classes(texts, settings)
    ).frame


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate to one row per class, preserving all columns and any rows with a null id."""
    representatives = near_duplicate_classes(docs, settings).filter("doc_id = class_id")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = (
        rows.withColumn("version", row_number).filter("version = 1").select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _assign_classes(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    spark = texts.sparkSession
    doc_signatures = stage(_compute_signatures(texts, settings), "signatures").frame
    exact_duplicates = stage(
        _with_pivots(doc_signatures.drop("buckets"), ["digest", "weight"]), "copies"
    ).frame
    exact_edges = _pivot_pairs(exact_duplicates)
    distinct_docs = doc_signatures.join(
        exact_edges.selectExpr("src AS doc_id"), "doc_id", "left_anti"
    )
    doc_buckets = distinct_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    members = stage(_with_pivots(doc_buckets, ["bucket"]), "bucket-members").frame
    release_shuffles(spark)

    candidate_rows = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    canonical_text = F.min_by("text", F.xxhash64("text")).alias("text")
    candidate_texts = stage(
        candidate_rows.groupBy("doc_id").agg(canonical_text), "suspects"
    ).frame
    release_shuffles(spark)
    pivot_edges = _verify_candidates(_pivot_pairs(members), candidate_texts, settings)
    classes = find_component_roots(exact_edges.union(pivot_edges))

    non_pivots = _with_class(members.filter("doc_id <> pivot").drop("pivot"), classes)
    tiles = _assign_tiles(non_pivots, settings.tile_documents).join(
        candidate_texts, "doc_id"
    )
    classes = find_component_roots(
        classes.frame.toDF("src", "dst").union(_find_edges_in_tiles(tiles, settings))
    )

    class_size = (F.count("*") + 1).alias("class_size")
    sizes = stage(
        classes.frame.groupBy(F.expr("component AS class_id")).agg(class_size),
        "class-sizes",
    )
    labelled = _with_class(doc_signatures.select("doc_id"), classes)
    with_sizes = lookup_join(
        labelled, sizes.frame, ["class_id"], "left", lookup_bytes=sizes.bytes
    )
    return with_sizes.selectExpr(
        "doc_id", "class_id", "coalesce(class_size, 1) AS class_size"
    )


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each id's shingle bag ``digest`` and ``weight``, and one LSH bucket per band."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = shingle_bags(batch["text"], settings.shingle_words)
        minhashes = signatures(bags, settings.bands * settings.band_rows)
        # Cast to float32 to mask last-digit differences in logarithm results across machines.
        values = minhashes.astype(np.float32).view(np.uint32).astype(np.uint64)
        values |= np.arange(minhashes.shape[1], dtype=np.uint64) << np.uint64(32)
        buckets = (
            arrays.mix64(values)
            .reshape(-1, settings.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        digest = bags.totals(bags.elements * bags.weights.view(np.uint64))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": digest.view(np.int64),
                "weight": bags.totals(bags.weights),
                "buckets": arrays.list_array(
                    np.arange(len(batch) + 1) * settings.bands, buckets
                ),
            }
        )

    doc_signatures = texts.withColumn("version", F.xxhash64("text")).mapInArrow(
        lambda batches: map(hash_batch, arrays.split_batches_by_size(batches)),
        "doc_id long, version long, digest long, weight long, buckets array<long>",
    )
    first_version = F.min(F.struct("version", "digest", "weight", "buckets")).alias(
        "first"
    )
    return (
        doc_signatures.groupBy("doc_id")
        .agg(first_version)
        .select("doc_id", "first.*")
        .drop("version")
    )


def _with_pivots(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return rows with a non-unique key, adding the smallest id for that key as ``pivot``."""
    groups = df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    pivots = stage(groups.filter("size > 1").drop("size"), "pivots")
    return lookup_join(df, pivots.frame, key_cols, "inner", lookup_bytes=pivots.bytes)


def _pivot_pairs(members: DataFrame) -> DataFrame:
    return (
        members.selectExpr("doc_id AS src", "pivot AS dst")
        .filter("src <> dst")
        .distinct()
    )


def _with_class(df: DataFrame, classes: Table) -> DataFrame:
    labelled = df.join(classes.frame.toDF("doc_id", "class_id"), "doc_id", "left")
    return labelled.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    The salted join replicates a pivot's text only once for each of its few salts.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches):
            verifier = settings.test_of(
                pa.concat_arrays([batch["text"], batch["other"]])
            )
            indices = np.arange(len(batch))
            yield batch.select(["src", "dst"]).filter(
                verifier.passes(indices, indices + len(batch))
            )

    pivot_texts = texts.toDF("dst", "other")
    with_pivot = salted_join(pairs, pivot_texts, ["dst"], "inner", rows_per_task=1024)
    return with_pivot.join(texts.toDF("src", "text"), "src").mapInArrow(
        verify_batches, _EDGE_SCHEMA
    )


def _assign_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Split buckets that span multiple classes into tiles: ``doc_id, class_id, tile, side``.

    Each bucket is hash-partitioned into outer blocks (documents outside its largest class) followed
    by inner blocks (documents in that class). A tile is a pair of blocks, at least one of them outer.
    """
    class_counts = members.groupBy("bucket", "class_id").count()
    bucket_stats = class_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_documents).alias(
            "outer_blocks"
        ),
        F.ceil(F.max("count") / tile_documents).alias("inner_blocks"),
    )
    layout = stage(bucket_stats.filter("outer_blocks > 0"), "mixed-buckets")
    block_expr = """IF(class_id = largest,
                  outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
                  pmod(xxhash64(doc_id), outer_blocks))"""
    partners_expr = (
        "sequence(0L, outer_blocks + IF(class_id = largest, 0, inner_blocks) - 1)"
    )
    return (
        lookup_join(
            members, layout.frame, ["bucket"], "inner", lookup_bytes=layout.bytes
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .selectExpr(
            "doc_id",
            "class_id",
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(block - partner)) AS side",
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            tile_starts = np.flatnonzero(
                arrays.run_start_mask(batch["tile"].to_numpy())
            )
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), tile_starts
            )
            bounds = np.append(tile_starts, len(batch))
            for start, end in arrays.split_by_budget(tile_bytes, 1 << 19):
                yield _find_spanning_edges(batch[bounds[start] : bounds[end]], settings)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(find_edges, _EDGE_SCHEMA)


def _find_spanning_edges(
    tiles: pa.RecordBatch, settings: NearDuplicateSettings
) -> pa.RecordBatch:
    """Return the edges that merge classes containing similar documents.

    Compares side -1 of each tile with side 1, or side 0 with itself, skipping connected pairs.
    """
    verifier = settings.test_of(tiles["text"])
    tile_ids, sides, class_ids = (
        tiles[name].to_numpy() for name in ("tile", "side", "class_id")
    )
    merged_ids = class_ids.copy()
    tile_ends = tile_ids.searchsorted(tile_ids, "right")
    for row in np.flatnonzero(sides <= 0).tolist():
        later_rows = np.arange(row + 1, tile_ends[row])
        candidates = later_rows[
            (sides[later_rows] == -sides[row])
            & (merged_ids[later_rows] != merged_ids[row])
        ]
        if len(candidates) and len(
            matches := candidates[
                verifier.passes(np.full(len(candidates), row), candidates)
            ]
        ):
            merged_ids[np.isin(merged_ids, merged_ids[matches])] = merged_ids[row]
    return pa.record_batch({"src": class_ids, "dst": merged_ids}).filter(
        class_ids != merged_ids
    )
