"""Connected and strongly connected components."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.graph.paths import shortest_path_costs
from riderisk.operators.graph.structure import Graph, spread, with_endpoint_values
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import stage, stage_result, replace_staged
from riderisk.storage.tables import Table, empty_frame


def connected_components(graph: Graph) -> DataFrame:
    """Find connected components, ignoring edge direction, and return ``vertex, component``."""
    return _label_vertices(graph, find_component_roots(graph.edges.frame).frame)


def find_component_roots(input_edges: DataFrame) -> Table:
    """Map each node of the ``src, dst`` edges to its root, the smallest node in its component.

    Returns ``node, component``, omitting the roots themselves. Alternates the large-star and
    small-star operations of Kiveris et al. (2014), which reduce any graph, even a long chain, to a
    star forest in few iterations without increasing the edge count.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    edges = stage(spread(oriented_edges.filter("src > dst").distinct()), "edges")
    while not _is_star_forest(edges.frame):
        large_star = _with_min_neighbour(edges.frame, "dst", edges.bytes).selectExpr(
            "src", "coalesce(lowest, dst) AS dst"
        )
        small_star = _with_min_neighbour(large_star, "src", edges.bytes).selectExpr(
            "IF(dst = lowest, src, dst) AS src", "lowest AS dst"
        )
        edges = replace_staged(edges, spread(small_star.distinct()), "edges")
    return Table(edges.frame.toDF("node", "component"))


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Find strongly connected components and return ``vertex, component``.

    Each node is coloured by the smallest node ID that reaches it and the smallest that it reaches.
    If the two match, that ID is its component. All nodes in an unresolved component still share a
    colour, so edges between colours are dropped and the remaining graph is recoloured.
    """
    spark = graph.edges.frame.sparkSession

    def resolve_components() -> DataFrame:
        edges = stage(
            graph.edges.frame.select("src", "dst").filter("src <> dst"), "edges"
        )
        resolved = [empty_frame(spark, "node long, component long")]
        while edges.rows:
            colours = _propagate_colours(edges.frame)
            resolved.append(
                colours.filter("upstream = downstream").select("node", "upstream")
            )
            unresolved = Table(colours.filter("upstream <> downstream"))
            coloured_edges = with_endpoint_values(edges.frame, unresolved, "colour")
            same_colour_edges = coloured_edges.filter("src_colour = dst_colour").select(
                "src", "dst"
            )
            edges = replace_staged(edges, same_colour_edges, "edges")
        return reduce(DataFrame.union, resolved)

    return _label_vertices(
        graph, stage_result(spark, "components", resolve_components).frame
    )


def _label_vertices(graph: Graph, labels: DataFrame) -> DataFrame:
    vertices = graph.vertices.frame.join(labels, "node", "left")
    return vertices.selectExpr("vertex", "coalesce(component, node) AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    flags = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND bool_or(leaves) AS is_tangled")
    )
    return not flags.filter("is_tangled").count()


def _with_min_neighbour(edges: DataFrame, endpoint: str, edge_bytes: int) -> DataFrame:
    """Add ``lowest``, the smallest out-neighbour of each edge's ``endpoint``, or null if none."""
    min_neighbours = edges.groupBy(F.col("src").alias(endpoint)).agg(
        F.min("dst").alias("lowest")
    )
    return lookup_join(
        edges, min_neighbours, [endpoint], "left", lookup_bytes=edge_bytes
    )


def _propagate_colours(edges: DataFrame) -> DataFrame:
    """Propagate minimum node IDs in both directions and return each node's colour.

    Returns ``node, upstream, downstream, colour``. Node n is encoded as 2n for the forward search
    and 2n + 1 for the backward search.
    """
    encoded_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)",
        "0L AS cost",
    )
    nodes = encoded_edges.selectExpr("explode(array(src, dst)) AS node").distinct()

    def compute_colours() -> DataFrame:
        return (
            shortest_path_costs(
                encoded_edges,
                nodes.selectExpr("0L AS search", "node", "node div 2 AS cost"),
            )
            .selectExpr("node div 2 AS original", "node % 2 = 0 AS forwards", "cost")
            .groupBy(F.expr("original AS node"))
            .agg(
                F.expr("min(IF(forwards, cost, NULL)) AS upstream"),
                F.expr("min(IF(forwards, NULL, cost)) AS downstream"),
            )
            .withColumn("colour", F.concat_ws(":", "upstream", "downstream"))
        )

    return stage_result(edges.sparkSession, "colours", compute_colours).frame
