"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into 16-bit segments, each with its own hash table. A query probes the tables in
turn at radius 0, then 1, and so on. After table ``s`` of ``m`` at radius ``r``, any unseen code
differs in more than ``m * r + s`` bits, so the search stops once the k-th distance is within that
bound.

Codes are hash-partitioned by id into shards, and queries into blocks. Each task searches one shard
for one block, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riderisk.llm import arrays

_SEGMENT_BITS = 16
_BATCH_SIZE = 1 << 18
_NOT_FOUND = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive, zero-padded to whole bytes.

    Null and NaN components map to 0. A null or empty vector yields a null code.
    """

    def encode_byte(byte_idx: Column) -> Column:
        values = [
            F.nanvl(F.get(vector, byte_idx * 8 + bit), F.lit(0.0)) for bit in range(8)
        ]
        packed = sum(
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        )
        return F.lpad(F.hex(packed), 2, "0")

    byte_indices = F.sequence(F.lit(0), F.floor((F.size(vector) - 1) / 8).cast("int"))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indices, encode_byte), "")),
    )


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by Hamming distance.

    Returns ``query_id, rank, id, distance``. Both inputs require an integer ``id`` and a binary
    ``code``; other columns are ignored. Ties go to the smaller id, and a query present in ``codes``
    matches itself. Only codes of the same length are compared, so a query may return fewer than
    ``k`` rows, or none. Rows with a null id or a null or empty code are dropped. Rows are
    deduplicated, and queries with the same id share one result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    codes, queries = (
        df.select(F.col("id").cast("long"), "code").filter(
            "id IS NOT NULL AND length(code) > 0"
        )
        for df in (codes, queries)
    )
    min_buckets = math.ceil(
        math.sqrt(codes.sparkSession.sparkContext.defaultParallelism)
    )
    num_shards = max(min_buckets, math.ceil(codes.count() / shard_rows))
    num_blocks = max(min_buckets, math.ceil(queries.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.withColumn(
            bucket_col, F.pmod(F.hash("id"), F.lit(num_buckets))
        ).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tiled_codes = bucket_and_replicate(
        codes, "shard", num_shards, "block", num_blocks
    ).withColumn("asks", F.lit(False))
    tiled_queries = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", F.lit(True))
    candidates = (
        tiled_codes.unionByName(tiled_queries)
        .withColumn("width", F.length("code"))
        .groupBy("shard", "block", "width")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, id long, distance long"
        )
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates.select("query_id", rank.alias("rank"), "id", "distance").filter(
        F.col("rank") <= k
    )


class SegmentIndex:
    """An index with one hash table per code segment. Each code is a row of 16-bit integers."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=1 << _SEGMENT_BITS) for segment in codes.T
        ]
        self._starts = [arrays.lengths_to_offsets(sizes) for sizes in self._sizes]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and row indices of each query's top ``k``; ties go to the lower row."""
        num_segments = self._codes.shape[1]
        masks = np.arange(1 << _SEGMENT_BITS, dtype=np.uint16)
        top_k = np.full((len(queries), min(k, len(self._codes))), _NOT_FOUND)
        pending = np.arange(len(queries) if top_k.size else 0)
        distance_bound = 0
        while len(pending):
            radius, segment = divmod(distance_bound, num_segments)
            probe_masks = masks[np.bitwise_count(masks) == radius]
            for query, row in self._probe(queries, pending, segment, probe_masks):
                segment_distances = np.bitwise_count(queries[query] ^ self._codes[row])
                key = segment_distances.sum(axis=1, dtype=np.int64) << 32 | row
                # To avoid duplicates, accept a code only from the first table that finds it.
                is_better = (segment_distances.argmin(axis=1) == segment) & (
                    key < top_k[query, -1]
                )
                _update_top_k(top_k, query[is_better], key[is_better])
            pending = pending[top_k[pending, -1] >> 32 > distance_bound]
            distance_bound += 1
        return top_k >> 32, top_k & 0xFFFFFFFF

    def _probe(
        self, queries: np.ndarray, pending: np.ndarray, segment: int, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs whose segments differ by one of ``masks``."""
        for batch in np.array_split(
            pending, math.ceil(len(pending) * len(masks) / _BATCH_SIZE)
        ):
            buckets = (queries[batch, segment][:, None] ^ masks).ravel()
            hits = np.flatnonzero(self._sizes[segment][buckets])
            query = batch[hits // len(masks)]
            buckets = buckets[hits]
            starts = self._starts[segment][buckets]
            sizes = self._sizes[segment][buckets]
            for start, end in arrays.split_by_budget(sizes, _BATCH_SIZE):
                entries = arrays.expand_ranges(starts[start:end], sizes[start:end])
                yield np.repeat(query[start:end], sizes[start:end]), self._rows[
                    segment
                ][entries]


def _update_top_k(top_k: np.ndarray, query: np.ndarray, key: np.ndarray) -> None:
    affected, k = np.unique(query), top_k.shape[1]
    query = np.append(query, np.repeat(affected, k))
    key = np.append(key, top_k[affected])
    order = np.lexsort([key, query])
    in_top_k = arrays.index_within_run(arrays.run_start_mask(query[order])) < k
    top_k[affected] = key[order][in_top_k].reshape(-1, k)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    width = tile["width"][0].as_py()

    def extract_codes(mask: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        rows = (
            tile.filter(mask).group_by(["id", "code"], use_threads=False).aggregate([])
        )
        rows = rows.sort_by("id")
        data = arrays.flatten_strings(rows["code"].combine_chunks())[0][
            : len(rows) * width
        ]
        padded = np.pad(data.reshape(-1, width), [(0, 0), (0, width % 2)])
        return rows["id"].to_numpy(), padded.view(np.uint16)

    (ids, codes), (query_ids, queries) = extract_codes(
        pc.invert(tile["asks"])
    ), extract_codes(tile["asks"])
    # Among identical codes, only the k smallest ids can appear in the top k.
    order = np.lexsort(codes.T)
    candidate_idx = np.sort(
        order[arrays.index_within_run(arrays.run_start_mask(*codes[order].T)) < k]
    )
    distances, rows = SegmentIndex(codes[candidate_idx]).search(queries, k)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, rows.shape[1]),
            "id": ids[candidate_idx][rows.ravel()],
            "distance": distances.ravel(),
        }
    )
