"""Detect contiguous cyclist casualty hotspots, regardless of proximity to a station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.risk import severity
from riderisk.operators.graph.components import connected_components
from riderisk.operators.graph.structure import build_graph
from riderisk.storage.scratch import stage

CELL_DEGREES = 0.0015

# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def casualty_hotspots(
    crashes: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Cluster adjacent grid cells of above-average severity into zones keyed by their minimum cell.

    Crashes without casualties and those at the placeholder coordinates (0, 0) are excluded.
    """
    cells = stage(_severity_per_cell(crashes, cell_degrees), "casualty-cells").frame
    mean_severity = cells.agg(F.avg("severity")).collect()[0][0]
    hotspot_cells = cells.filter(F.col("severity") > mean_severity).withColumn(
        "vertex", F.struct("cell_row", "cell_col")
    )
    neighbours_sql = ", ".join(
        f"struct(try_add(cell_row, {row_offset}) AS cell_row, try_add(cell_col, {col_offset}) AS cell_col)"
        for row_offset, col_offset in _NEIGHBOUR_OFFSETS
    )
    edges = hotspot_cells.selectExpr(
        "vertex AS source", f"explode(array({neighbours_sql})) AS target"
    ).join(hotspot_cells.selectExpr("vertex AS target"), "target", "left_semi")
    return (
        hotspot_cells.join(connected_components(build_graph(edges)), "vertex")
        .groupBy("component")
        .agg(
            F.expr("min(vertex) AS first_cell"),
            F.expr("count(*) AS cells"),
            F.expr("sum(crash_count) AS crash_count"),
            F.expr("sum(severity) AS severity"),
        )
        .select("first_cell.*", "cells", "crash_count", "severity")
    )


def _severity_per_cell(crashes: DataFrame, cell_degrees: float) -> DataFrame:
    return (
        crashes.filter("latitude <> 0 OR longitude <> 0")
        .selectExpr(
            f"floor(latitude / {cell_degrees!r}D) AS cell_row",
            f"floor(longitude / {cell_degrees!r}D) AS cell_col",
            "nvl(cyclist_injured, 0L) AS injuries",
            "nvl(cyclist_killed, 0L) AS deaths",
        )
        .withColumn("severity", severity())
        .filter("severity > 0")
        .groupBy("cell_row", "cell_col")
        .agg(F.expr("count(*) AS crash_count"), F.expr("sum(severity) AS severity"))
    )
