"""Hexagonal binning of points in the Web Mercator projection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import mercator_x, mercator_y


def hexagon_counts(
    df: DataFrame, lat: str, lng: str, x_bins: int, extent_df: DataFrame | None = None
) -> DataFrame:
    """Count points per hexagon, with ``x_bins`` hexagons spanning the width of their extent.

    Hexagon centres lie on two interleaved rectangular lattices, and each point is assigned to the
    nearest centre. ``hex_col`` and ``hex_row`` are in half steps. Empty hexagons are omitted.
    Passing ``extent_df``, any smaller set of points with the same extent, saves one scan.
    """
    y_bins = int(x_bins / math.sqrt(3))
    min_x, max_x, min_y, max_y = _projected_extent(
        df if extent_df is None else extent_df, lat, lng
    )
    width, height = max_x - min_x, max_y - min_y
    scaled = df.select(
        mercator_x(lng).alias("x"), mercator_y(lat).alias("y")
    ).selectExpr(
        f"coalesce(try_divide(x - ({min_x!r}D), {width!r}D) * {x_bins}, 0) AS u",
        f"coalesce(try_divide(y - ({min_y!r}D), {height!r}D) * {y_bins}, 0) AS v",
    )
    candidates = scaled.selectExpr(
        "*",
        f"least(floor(u), {x_bins - 1}) + 0.5D AS middle_u",
        f"least(floor(v), {y_bins - 1}) + 0.5D AS middle_v",
    )
    corner_is_nearer = (
        "pow(u - rint(u), 2) + 3 * pow(v - rint(v), 2)"
        " < pow(u - middle_u, 2) + 3 * pow(v - middle_v, 2)"
    )
    return (
        candidates.withColumn("at_corner", F.expr(corner_is_nearer))
        .groupBy(
            F.expr("int(2 * IF(at_corner, rint(u), middle_u)) AS hex_col"),
            F.expr("int(2 * IF(at_corner, rint(v), middle_v)) AS hex_row"),
        )
        .agg(
            F.expr(f"{min_x!r}D + hex_col / {2 * x_bins} * {width!r}D AS center_x"),
            F.expr(f"{min_y!r}D + hex_row / {2 * y_bins} * {height!r}D AS center_y"),
            F.expr("count(*) AS points"),
        )
    )


def _projected_extent(df: DataFrame, lat: str, lng: str) -> list[float]:
    """Return the Web Mercator extent as ``[min_x, max_x, min_y, max_y]``.

    The projection is monotonic on both axes, so only the four bounds need to be projected.
    """
    bounds = df.select(
        mercator_x(f"min({lng})"),
        mercator_x(f"max({lng})"),
        mercator_y(f"min({lat})"),
        mercator_y(f"max({lat})"),
    )
    return [bound or 0.0 for bound in bounds.collect()[0]]
