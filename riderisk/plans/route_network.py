"""Persist the route network and export the riskiest routes report."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import routes
from riderisk.storage.tables import export_ranking, overwrite_table, table_path

log = logging.getLogger(__name__)

EDGES_TABLE = "route_risk_graph"
VERTICES_TABLE = "route_graph_vertices"

_COLUMNS_BY_TABLE = {
    EDGES_TABLE: [
        "source",
        "target",
        "volume",
        *routes.ROUTE_ENDPOINT_COLUMNS,
        "path_accidents",
        "dist_deg",
        "risk_ratio",
    ],
    VERTICES_TABLE: ["name", "out_degree", "in_degree", "out_volume", "in_volume"],
}


@dataclass(frozen=True)
class RouteNetwork:
    """Directed graph with stations as vertices and the busiest routes as edges."""

    edges: DataFrame
    vertices: DataFrame


def store_route_network(
    trips: DataFrame,
    crashes: DataFrame,
    output_dir: str,
    reuse: bool = False,
    min_volume: int = 0,
) -> RouteNetwork:
    """Build and write the network of the busiest routes with at least ``min_volume`` trips.

    If ``reuse`` is set and both tables are fully readable, return the existing network instead.
    """
    if reuse and (existing := _read_network(trips.sparkSession, output_dir)):
        return existing
    return write_network(
        routes.route_network(trips, crashes, min_volume=min_volume), output_dir
    )


def write_network(scored_routes: DataFrame, output_dir: str) -> RouteNetwork:
    """Overwrite the edge and vertex tables from the scored routes."""
    edges = overwrite_table(scored_routes, output_dir, EDGES_TABLE).frame
    vertices = overwrite_table(
        routes.route_vertices(edges), output_dir, VERTICES_TABLE
    ).frame
    return RouteNetwork(edges, vertices)


def export_riskiest_routes(
    edges: DataFrame, output_dir: str, top_n: int = 25
) -> DataFrame:
    """Export the ``top_n`` riskiest routes to CSV and return them."""
    ranking = routes.riskiest_routes(edges, top_n)
    export_ranking(ranking, output_dir, "riskiest_routes")
    return ranking


def _read_network(spark: SparkSession, output_dir: str) -> RouteNetwork | None:
    try:
        tables = [
            spark.read.parquet(table_path(output_dir, name)).select(*columns)
            for name, columns in _COLUMNS_BY_TABLE.items()
        ]
        for table in tables:
            table.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError):
        log.warning("No readable route network in %s; building it", output_dir)
        return None
    return RouteNetwork(*tables)
