"""Range counting over many bounding boxes without a point-to-box join.

Route boxes overlap heavily, so a join would produce thousands of pairs per crash. Instead, points
are bucketed into a quantile grid, and each box is split into at most five range queries:

* its top and bottom rows, against the points in those rows;
* its left and right columns between those rows, against the points in those columns;
* the remaining interior cells, against the pre-aggregated cell totals.

Each query runs against the weighted points of one *strip* (a row, a column or the cell totals) and
takes logarithmic time. Shuffle size is therefore linear in the number of points plus boxes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riderisk.operators.joins import lookup_join
from riderisk.operators.spatial import aggregate_sites
from riderisk.settings import ROWS_PER_TASK
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table

_BOUNDS = ["min_lat", "max_lat", "min_lng", "max_lng"]
_TASK_KEYS = ["strip", "site_shard", "box_shard"]

# A task scans its points once per rank bit, so its row limit is reduced by this factor.
_STRIP_SHARE = 8

# Maximum number of grid rows and columns. Strips that are still too large are sharded.
_MAX_GRID_LINES = 4096


def count_in_boxes(boxes: Table, points: DataFrame, output_col: str) -> DataFrame:
    """Count the points in each box (bounds inclusive), replacing its bounds with ``output_col``.

    Boxes are distinct rows with ``min_lat``, ``max_lat``, ``min_lng`` and ``max_lng``; a box with
    a null bound gets a count of 0. Points have ``latitude`` and ``longitude``.
    """
    rows_per_task = max(1, ROWS_PER_TASK.get(points.sparkSession) // _STRIP_SHARE)
    sites = stage(aggregate_sites(points), "sites")
    if sites.rows <= rows_per_task:
        box_counts = _count_single_strip(boxes, sites, rows_per_task)
    else:
        box_counts = _count_on_grid(boxes, sites, rows_per_task)
    return box_counts.withColumnRenamed("_points", output_col)


def _count_single_strip(boxes: Table, sites: Table, rows_per_task: int) -> DataFrame:
    """Count without a grid when all sites fit in one task. Boxes are sharded but not split."""
    num_shards = max(1, math.ceil(boxes.rows * _STRIP_SHARE / rows_per_task))
    exprs = ["*", "0 AS strip", "1 AS site_shards", f"{num_shards} AS box_shards"]
    return _count_per_shard(
        boxes.frame.selectExpr(*exprs),
        sites.frame.selectExpr(*exprs),
        groups=num_shards,
    )


def _count_on_grid(boxes: Table, sites: Table, rows_per_task: int) -> DataFrame:
    grid_size = min(math.ceil(2 * sites.rows / rows_per_task), _MAX_GRID_LINES)
    quantiles = sites.frame.approxQuantile(
        ["latitude", "longitude"],
        [i / grid_size for i in range(1, grid_size)],
        0.1 / grid_size,
    )
    lat_splits, lng_splits = (
        [-math.inf, *sorted(set(axis)), math.inf] for axis in quantiles
    )
    bucketed_sites = _bucketize(
        sites.frame,
        ["latitude", "longitude"],
        ["_row", "_col"],
        [lat_splits, lng_splits],
    )
    bucketed_boxes = _bucketize(
        boxes.frame.select(*_BOUNDS).dropna().distinct(),
        _BOUNDS,
        ["bottom", "top", "west", "east"],
        [lat_splits, lat_splits, lng_splits, lng_splits],
    )
    box_parts = stage(_split_boxes(bucketed_boxes), "box-parts")
    strip_sites = _assign_sites_to_strips(bucketed_sites)
    layout = stage(
        _compute_shard_counts(strip_sites, rows_per_task, "site_shards").join(
            _compute_shard_counts(box_parts.frame, rows_per_task, "box_shards"), "strip"
        ),
        "strip-layout",
    )
    partial_counts = _count_per_shard(
        lookup_join(
            box_parts.frame, layout.frame, ["strip"], "inner", lookup_bytes=layout.bytes
        ),
        lookup_join(
            strip_sites, layout.frame, ["strip"], "inner", lookup_bytes=layout.bytes
        ),
        groups=2 * grid_size + math.ceil(box_parts.rows / rows_per_task),
    )
    totals = partial_counts.groupBy("box").agg(F.expr("sum(_points) AS _points"))
    return (
        boxes.frame.join(totals.select("box.*", "_points"), _BOUNDS, "left")
        .drop(*_BOUNDS)
        .fillna(0, ["_points"])
    )


def _bucketize(
    df: DataFrame, columns: list[str], bucket_cols: list[str], splits: list[list[float]]
) -> DataFrame:
    return Bucketizer(
        splitsArray=splits, inputCols=columns, outputCols=bucket_cols
    ).transform(df)


def _assign_sites_to_strips(sites: DataFrame) -> DataFrame:
    """Assign grid row r to strip r + 1, column c to strip -(c + 1), and cell totals to strip 0.

    Grid indices replace the coordinates on axes where queries cover only whole rows or columns.
    """
    row_and_column_strips = sites.selectExpr(
        "stack(2, int(_row) + 1, latitude, -int(_col) - 1, _row) AS (strip, latitude)",
        "longitude",
        "weight",
    )
    cell_totals = sites.groupBy("_row", "_col").agg(F.expr("sum(weight) AS weight"))
    return row_and_column_strips.union(
        cell_totals.selectExpr("0", "_row", "_col", "weight")
    )


def _split_boxes(boxes: DataFrame) -> DataFrame:
    parts_expr = f"""stack(5,
        true,         bottom + 1, min_lat,    max_lat, min_lng,  max_lng,
        top > bottom, top + 1,    min_lat,    max_lat, min_lng,  max_lng,
        true,         -west - 1,  bottom + 1, top - 1, min_lng,  max_lng,
        east > west,  -east - 1,  bottom + 1, top - 1, min_lng,  max_lng,
        true,         0D,         bottom + 1, top - 1, west + 1, east - 1
    ) AS (needed, strip, {", ".join(_BOUNDS)})"""
    return (
        boxes.withColumn("box", F.struct(*_BOUNDS))
        .selectExpr("box", parts_expr)
        .filter("needed AND min_lat <= max_lat AND min_lng <= max_lng")
        .selectExpr("box", "int(strip) AS strip", *_BOUNDS)
    )


def _compute_shard_counts(df: DataFrame, rows_per_task: int, alias: str) -> DataFrame:
    return df.groupBy("strip").agg(
        F.expr(f"int(ceil(count(*) / {rows_per_task})) AS {alias}")
    )


def _count_per_shard(boxes: DataFrame, sites: DataFrame, groups: int) -> DataFrame:
    """Shard large strips on both sides and count points once per (box shard, site shard) pair."""
    sharded_boxes = boxes.selectExpr(
        "*",
        f"pmod(hash({', '.join(boxes.columns)}), box_shards) AS box_shard",
        "explode(sequence(0, site_shards - 1)) AS site_shard",
    ).drop("site_shards", "box_shards")
    sharded_sites = sites.selectExpr(
        "*",
        "pmod(hash(latitude, longitude, weight), site_shards) AS site_shard",
        "explode(sequence(0, box_shards - 1)) AS box_shard",
    ).drop("site_shards", "box_shards")
    box_fields = [
        field
        for field in sharded_boxes.schema
        if field.name not in _BOUNDS + _TASK_KEYS
    ]
    # Over-partition so that two groups rarely hash to the same task.
    num_partitions = 3 * groups - 2
    box_groups = sharded_boxes.repartition(num_partitions, *_TASK_KEYS).groupBy(
        *_TASK_KEYS
    )
    site_groups = sharded_sites.repartition(num_partitions, *_TASK_KEYS).groupBy(
        *_TASK_KEYS
    )
    return box_groups.cogroup(site_groups).applyInArrow(
        _count_shard, StructType([*box_fields, StructField("_points", LongType())])
    )


def _count_shard(boxes: pa.Table, sites: pa.Table) -> pa.Table:
    sites = sites.take(np.argsort(sites["latitude"].to_numpy()))
    latitudes = sites["latitude"].to_numpy()
    weights = sites["weight"].to_numpy()
    longitudes, ranks = np.unique(sites["longitude"].to_numpy(), return_inverse=True)
    south, north, west, east = (boxes[bound].to_numpy() for bound in _BOUNDS)
    west_prefix_sum, east_prefix_sum = _weight_below_rank(
        ranks,
        weights,
        start=np.searchsorted(latitudes, south),
        stop=np.searchsorted(latitudes, north, "right"),
        limit=np.stack(
            [longitudes.searchsorted(west), longitudes.searchsorted(east, "right")]
        ),
    )
    counts = np.where(
        (south <= north) & (west <= east), east_prefix_sum - west_prefix_sum, 0
    )
    return boxes.drop_columns(_BOUNDS + _TASK_KEYS).append_column(
        "_points", pa.array(counts)
    )


def _weight_below_rank(
    ranks: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Sum the weights in ``[start, stop)`` with rank below ``limit``, vectorized over queries.

    Traverses a wavelet matrix from the most significant bit down. Items are stably partitioned by
    that bit of their rank, and each query range is mapped to the half that contains its limit.
    """
    totals = np.zeros(limit.shape, np.int64)
    bounds = np.stack([start, stop])[:, None]
    zero_count_prefix, zero_weight_prefix = np.zeros((2, len(ranks) + 1), np.int64)
    for bit in reversed(range(int(ranks.max(initial=0) + 1).bit_length())):
        is_zero_bit = (ranks & (1 << bit)) == 0
        limit_bit_set = (limit & (1 << bit)) != 0
        np.cumsum(is_zero_bit, out=zero_count_prefix[1:])
        np.cumsum(weights * is_zero_bit, out=zero_weight_prefix[1:])
        totals += limit_bit_set * (
            zero_weight_prefix[bounds[1]] - zero_weight_prefix[bounds[0]]
        )
        zero_bounds = zero_count_prefix[bounds]
        bounds = np.where(
            limit_bit_set, zero_count_prefix[-1] + bounds - zero_bounds, zero_bounds
        )
        order = np.concatenate(
            [np.flatnonzero(is_zero_bit), np.flatnonzero(~is_zero_bit)]
        )
        ranks, weights = ranks[order], weights[order]
    return totals
