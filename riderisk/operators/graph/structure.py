"""A materialized graph with integer vertex IDs, so algorithms shuffle integers instead of names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table


@dataclass(frozen=True)
class Graph:
    """``vertices`` maps each ``vertex`` to a ``node`` ID; ``edges`` holds ``src, dst`` ID pairs."""

    vertices: Table
    edges: Table


def build_graph(input_edges: DataFrame) -> Graph:
    """Build a graph by assigning node IDs to ``source`` and ``target``, keeping other edge columns.

    IDs follow the hash order of the values, so they can serve as random priorities.
    """
    staged_edges = stage(input_edges, "links").frame
    vertices = stage(
        staged_edges.selectExpr("explode(array(source, target)) AS vertex")
        .distinct()
        .sortWithinPartitions(F.xxhash64("vertex"), "vertex")
        .withColumn("node", F.monotonically_increasing_id()),
        "vertices",
    )
    edges = staged_edges
    for vertex_col, id_col in (("source", "src"), ("target", "dst")):
        node_ids = vertices.frame.selectExpr(
            f"vertex AS {vertex_col}", f"node AS {id_col}"
        )
        edges = lookup_join(
            edges, node_ids, [vertex_col], "inner", lookup_bytes=vertices.bytes
        )
    return Graph(vertices, stage(spread(edges.drop("source", "target")), "edges"))


def spread(edges: DataFrame) -> DataFrame:
    """Repartition edges across all cores before staging, avoiding skew from high-degree nodes."""
    return edges.repartition(
        edges.sparkSession.sparkContext.defaultParallelism, "src", "dst"
    )


def with_endpoint_values(edges: DataFrame, nodes: Table, column: str) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` from a table with one row per ``node``."""
    for endpoint in ("src", "dst"):
        lookup = nodes.frame.selectExpr(
            f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = lookup_join(
            edges, lookup, [endpoint], "inner", lookup_bytes=nodes.bytes
        )
    return edges
