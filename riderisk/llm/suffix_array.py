"""Distributed generalized suffix array construction using a difference cover modulo 3.

Implements the DC3 algorithm of Kärkkäinen and Sanders on a table with one row per symbol. Triples
at positions 1 and 2 modulo 3 are sorted and assigned lexicographic names. If the names are not
unique, the reduced strings of names are sorted recursively. The remaining suffixes are then merged
in with a sample sort: any two suffixes align on sampled positions within two steps, so two symbols
and one rank determine their order.

Rows keep their original positions throughout. At each recursion level, a reduced string consists
of the rows of one input string whose positions are congruent modulo ``stride``.
"""

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riderisk.llm.arrays import rebatch_by_key
from riderisk.storage.scratch import release_shuffles, stage, stage_result

_POSITION_KEY = ["string_id", "position"]
_TRIPLE_COLUMNS = ["symbol", "symbol_1", "symbol_2"]
_COMPARISON_COLUMNS = ["phase", "symbol", "symbol_1", "rank_0", "rank_1", "rank_2"]
_ROWS_PER_BUCKET = 20_000
# Caps the sample collected to the driver; larger inputs get larger buckets instead.
_MAX_SPLITTERS = 200_000


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add the ``rank`` of the suffix starting at each ``string_id, position, symbol`` row.

    All three input columns are non-negative integers, and positions start at 0 in each string.
    Ranks follow lexicographic order but are not consecutive. Ties are broken by descending string
    id. Other columns are preserved. Each string is processed by a single task, so split very long
    strings first.
    """
    return _rank_recursively(symbols, stride=1)


def with_preceding_suffix(ranked_suffixes: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``preceding`` struct holding ``columns`` from the previous suffix in rank order."""
    bucket = F.shiftright("rank", 32)
    is_bucket_start = F.col("rank").bitwiseAND((1 << 32) - 1) == 0
    # Copy each bucket's first suffix to the end of the previous bucket so lag sees its predecessor.
    buckets = F.explode(
        F.when(is_bucket_start, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    )
    rank_window = Window.partitionBy("bucket").orderBy("rank")
    return (
        ranked_suffixes.withColumn("bucket", buckets)
        .withColumn("preceding", F.lag(F.struct(*columns)).over(rank_window))
        .filter(~is_bucket_start | (F.col("bucket") != bucket))
        .drop("bucket")
    )


def _rank_recursively(symbols: DataFrame, stride: int) -> DataFrame:
    spark = symbols.sparkSession
    suffixes = stage_result(
        spark, "suffixes", lambda: _with_sample_ranks(symbols, stride)
    )
    release_shuffles(spark)
    return _merge_suffixes(suffixes.frame, suffixes.frame.count(), symbols.columns)


def _with_sample_ranks(symbols: DataFrame, stride: int) -> DataFrame:
    """Add ``_COMPARISON_COLUMNS``: each suffix's phase and its leading symbols and sample ranks."""
    string_window = Window.partitionBy("string_id", F.col("position") % stride).orderBy(
        "position"
    )

    def lead_or_sentinel(column: str, offset: int) -> Column:
        # Each string ends with a unique sentinel that sorts before every symbol and rank.
        return F.coalesce(
            F.lead(column, offset).over(string_window),
            -1 - F.col("string_id").cast("long"),
        )

    triples = stage(
        symbols.withColumns(
            {
                "phase": F.expr(f"position div {stride} % 3"),
                "symbol_1": lead_or_sentinel("symbol", 1),
                "symbol_2": lead_or_sentinel("symbol", 2),
            }
        ),
        "triples",
    )
    sample_triples = triples.frame.filter("phase > 0").select(
        *_POSITION_KEY, *_TRIPLE_COLUMNS
    )
    sorted_triples = (
        sample_triples.select(*_TRIPLE_COLUMNS).distinct().orderBy(*_TRIPLE_COLUMNS)
    )
    triple_names = stage(
        sorted_triples.withColumn("name", F.monotonically_increasing_id()),
        "triple-names",
    )
    release_shuffles(symbols.sparkSession)
    sample_ranks = sample_triples.join(triple_names.frame, _TRIPLE_COLUMNS).select(
        *_POSITION_KEY, "name"
    )
    if triple_names.rows < sample_triples.count():
        sample_ranks = _rank_recursively(
            sample_ranks.toDF(*_POSITION_KEY, "symbol"), 3 * stride
        ).select(*_POSITION_KEY, "rank")

    lead_specs = {
        "symbol_1": ("symbol", 1),
        "rank_1": ("rank_0", 1),
        "rank_2": ("rank_0", 2),
    }
    return (
        triples.frame.drop("symbol_1", "symbol_2")
        .unionByName(
            sample_ranks.toDF(*_POSITION_KEY, "rank_0"), allowMissingColumns=True
        )
        .repartition("string_id")
        .transform(_combine_rows)
        .withColumns(
            {name: lead_or_sentinel(*spec) for name, spec in lead_specs.items()}
        )
        .fillna(0, ["rank_0"])
    )


def _combine_rows(rows: DataFrame) -> DataFrame:
    """Merge each position's symbol and rank rows; unlike a join, this needs no extra shuffle."""
    aggregations = [
        F.first(name, True).alias(name)
        for name in rows.columns
        if name not in _POSITION_KEY
    ]
    return rows.groupBy(*_POSITION_KEY).agg(*aggregations)


def _merge_suffixes(suffixes: DataFrame, rows: int, columns: list[str]) -> DataFrame:
    """Sample-sort suffixes of all three phases. A rank packs the bucket id and offset within it."""
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_splitters = min(
        max(rows // _ROWS_PER_BUCKET, 16 * num_partitions), _MAX_SPLITTERS
    )
    splitter_sample = suffixes.select(*_COMPARISON_COLUMNS).sample(
        min(target_splitters / max(rows, 1), 0.25), seed=0
    )
    splitters = _SortedSuffixes(splitter_sample.toArrow())

    def add_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(splitters.count_up_to(batch)))

    def add_rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            bucket = batch["bucket"].to_numpy()
            local_rank = (
                _SortedSuffixes(batch).count_up_to(batch)
                - 1
                - bucket.searchsorted(bucket)
            )
            yield batch.select(columns).append_column(
                "rank", pa.array(bucket << 32 | local_rank)
            )

    return (
        suffixes.mapInArrow(add_bucket, f"{suffixes.schema.toDDL()}, bucket long")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(add_rank, f"{suffixes.select(*columns).schema.toDDL()}, rank long")
    )


class _SortedSuffixes:
    """A binary-search index over suffixes, with one sorted key array per pair of phases."""

    def __init__(self, suffixes: pa.Table | pa.RecordBatch):
        self._keys = {
            (indexed_phase, query_phase): np.sort(
                _keys(suffixes, indexed_phase, query_phase)
            )
            for indexed_phase, query_phase in product(range(3), repeat=2)
        }

    def count_up_to(self, suffixes: pa.RecordBatch) -> np.ndarray:
        """Count the indexed suffixes that are less than or equal to each given suffix."""
        phases = suffixes["phase"].to_numpy()
        counts = np.zeros(len(suffixes), np.int64)
        for (indexed_phase, query_phase), keys in self._keys.items():
            counts[phases == query_phase] += keys.searchsorted(
                _keys(suffixes, query_phase, indexed_phase), "right"
            )
        return counts


def _keys(
    suffixes: pa.Table | pa.RecordBatch, phase: int, other_phase: int
) -> np.ndarray:
    """Build sort keys for comparing the suffixes in ``phase`` with those in ``other_phase``."""
    phase_mask = suffixes["phase"].to_numpy() == phase
    if phase and other_phase:
        return suffixes["rank_0"].to_numpy()[phase_mask]
    key_columns = (
        ["symbol", "symbol_1", "rank_2"]
        if 2 in (phase, other_phase)
        else ["symbol", "rank_1"]
    )
    key_parts = np.stack(
        [suffixes[name].to_numpy()[phase_mask] for name in key_columns], axis=1
    )
    # Flip the sign bit and encode as big-endian so that bytewise order matches numeric order.
    return (
        (key_parts ^ np.iinfo(np.int64).min)
        .astype(">i8")
        .view(f"S{8 * len(key_columns)}")
        .ravel()
    )
