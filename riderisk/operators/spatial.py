"""Spatial joins, rewritten as equi-joins on grid cells.

Spark plans a non-equi join as a nested loop join. Here the smaller side is exploded to the few
grid cells it can match in, points are joined on their cell, and the exact predicate runs on those
candidates only. A point lies in exactly one cell of a grid, so there are no duplicate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import EARTH_RADIUS_KM, great_circle_km
from riderisk.operators.joins import lookup_join
from riderisk.storage.tables import Table

# Cell sizes in degrees, finest to coarsest. The last grid is a single cell, so it fits any box.
NESTED_CELL_SIZES = ("0.005D", "0.04D", "0.32D", "double('inf')")
_MAX_CELL_SPAN = 8

_INSIDE_BOX_CONDITION = (
    "latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lng AND max_lng"
)
_AXES = ("x", "y", "z")


def aggregate_sites(points: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinates, each with its point count as ``weight``."""
    geolocated = points.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    return geolocated.groupBy("latitude", "longitude").agg(F.expr("count(*) AS weight"))


def join_nearby_places(
    points: DataFrame, places: Table, half_width: float
) -> DataFrame:
    """Join each point to every place within ``half_width`` degrees on both axes, inclusive.

    Points have ``latitude`` and ``longitude`` and may be a streaming DataFrame; places have ``lat``
    and ``lng``. Null coordinates never match.
    """
    if half_width <= 0:
        raise ValueError("half_width must be positive")
    half_width_sql = f"{half_width!r}D"
    cell_size = f"{2 * half_width!r}D"
    boxes = places.frame.selectExpr(
        "*",
        f"lat - {half_width_sql} AS min_lat",
        f"lat + {half_width_sql} AS max_lat",
        f"lng - {half_width_sql} AS min_lng",
        f"lng + {half_width_sql} AS max_lng",
    )
    candidates = lookup_join(
        _with_grid_cell(points, cell_size),
        _explode_grid_cells(boxes, cell_size),
        ["cell_row", "cell_col"],
        "inner",
        lookup_bytes=_estimate_exploded_bytes(places, cells=9, added_columns=6),
    )
    return candidates.filter(_INSIDE_BOX_CONDITION).drop(
        "cell_row", "cell_col", "min_lat", "max_lat", "min_lng", "max_lng"
    )


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, box_limit: int
) -> DataFrame:
    """Join each point to every bounding box that contains it, boundaries included.

    Expects at most ``box_limit`` boxes, with numeric columns only, including ``min_lat``,
    ``max_lat``, ``min_lng`` and ``max_lng``. Each is indexed in the finest grid where it covers few
    cells, so a box stretched to (0, 0) by a bad coordinate costs no more than any other. To count
    points in many overlapping boxes without generating pairs, use ``box_counts.count_in_boxes``.
    """
    span = "greatest(max_lat - min_lat, max_lng - min_lng)"
    when_clauses = " ".join(
        f"WHEN {span} <= {_MAX_CELL_SPAN} * {size} THEN {size}"
        for size in NESTED_CELL_SIZES
    )
    indexed_boxes = boxes.withColumn("cell_size", F.expr(f"CASE {when_clauses} END"))
    sizes_in_use = indexed_boxes.agg(F.collect_set("cell_size")).first()[0]
    probes = points.withColumn(
        "cell_size", F.explode(F.lit(sizes_in_use).cast("array<double>"))
    )
    candidates = lookup_join(
        _with_grid_cell(probes, "cell_size"),
        _explode_grid_cells(indexed_boxes, "cell_size"),
        ["cell_size", "cell_row", "cell_col"],
        "inner",
        lookup_bytes=box_limit
        * (_MAX_CELL_SPAN + 2) ** 2
        * 8
        * (len(boxes.columns) + 4),
    )
    return candidates.filter(_INSIDE_BOX_CONDITION).drop(
        "cell_size", "cell_row", "cell_col"
    )


def with_nearest_place(
    points: DataFrame, places: Table, key: str, radius_m: float
) -> DataFrame:
    """Add the ``key`` of the nearest place within ``radius_m`` metres (great-circle) to each point.

    Points are distinct rows with ``latitude`` and ``longitude``; places have ``lat`` and ``lng``.
    Ties go to the smallest key, and points with no place in range are dropped. The join uses a 3D
    Cartesian grid, so the poles and the antimeridian need no special handling.
    """
    # A chord is shorter than its arc; the margin only covers floating-point error.
    radius_rad = radius_m / 1000 / EARTH_RADIUS_KM + 1e-12
    cell_size = f"{2 * radius_rad!r}D"
    point_cells = {}
    place_cells = places.frame.select(key, "lat", "lng")
    for axis, point, place in zip(
        _AXES,
        _unit_vector("latitude", "longitude"),
        _unit_vector("lat", "lng"),
        strict=True,
    ):
        point_cells[f"cube_{axis}"] = F.expr(f"floor({point} / {cell_size})")
        cell_range = _cell_range_sql(
            f"{place} - {radius_rad!r}D", f"{place} + {radius_rad!r}D", cell_size
        )
        place_cells = place_cells.withColumn(f"cube_{axis}", F.expr(cell_range))
    candidates = lookup_join(
        points.withColumns(point_cells),
        place_cells,
        list(point_cells),
        "inner",
        lookup_bytes=_estimate_exploded_bytes(places, cells=27, added_columns=3),
    )
    return (
        candidates.withColumn(
            "km", great_circle_km("latitude", "longitude", "lat", "lng")
        )
        .filter(f"km * 1000 <= {radius_m!r}D")
        .groupBy(*points.columns)
        .agg(F.expr(f"min(struct(km, {key})).{key} AS {key}"))
    )


def _unit_vector(lat: str, lng: str) -> tuple[str, str, str]:
    return (
        f"cos(radians({lat})) * cos(radians({lng}))",
        f"cos(radians({lat})) * sin(radians({lng}))",
        f"sin(radians({lat}))",
    )


def _with_grid_cell(points: DataFrame, cell_size: str) -> DataFrame:
    return points.selectExpr(
        "*",
        f"floor(latitude / {cell_size}) AS cell_row",
        f"floor(longitude / {cell_size}) AS cell_col",
    )


def _explode_grid_cells(boxes: DataFrame, cell_size: str) -> DataFrame:
    rows = boxes.withColumn(
        "cell_row", F.expr(_cell_range_sql("min_lat", "max_lat", cell_size))
    )
    return rows.withColumn(
        "cell_col", F.expr(_cell_range_sql("min_lng", "max_lng", cell_size))
    )


def _cell_range_sql(low: str, high: str, cell_size: str) -> str:
    return f"explode(sequence(floor(({low}) / {cell_size}), floor(({high}) / {cell_size})))"


def _estimate_exploded_bytes(places: Table, cells: int, added_columns: int) -> int:
    return cells * (places.bytes + places.rows * 8 * added_columns)
