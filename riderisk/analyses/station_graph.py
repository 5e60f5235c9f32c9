"""Station graph analyses: centrality, connected components, entity resolution and safest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.analyses.demand import count_trips
from riderisk.analyses.routes import route_stats, score_routes, filter_to_map_bounds
from riderisk.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from riderisk.operators.graph.pagerank import pagerank
from riderisk.operators.graph.paths import shortest_path_costs
from riderisk.operators.graph.structure import build_graph
from riderisk.operators.joins import lookup_join
from riderisk.operators.ranking import top_rows
from riderisk.storage.scratch import stage

_HAS_STATION_NAMES = "start_station_name <> '' AND end_station_name <> ''"


def station_centrality(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank, weighting edges by trip count. The values sum to 1."""
    edges = count_trips(
        trips.filter(_HAS_STATION_NAMES),
        F.expr("start_station_name AS source"),
        F.expr("end_station_name AS target"),
        name="weight",
    )
    return pagerank(build_graph(edges), damping).selectExpr(
        "vertex AS name", "rank AS centrality"
    )


def station_components(trips: DataFrame) -> DataFrame:
    """Find the strongly connected components of each region's station graph.

    Each component is labelled with its smallest station name. Disconnected stations and one-way
    depots fall outside the main component.
    """
    edges = trips.filter(_HAS_STATION_NAMES).selectExpr(
        "region", "start_station_name", "end_station_name"
    )
    graph = build_graph(
        edges.distinct().selectExpr(
            "struct(region, start_station_name AS name) AS source",
            "struct(region, end_station_name AS name) AS target",
        )
    )
    members = strongly_connected_components(graph).selectExpr(
        "vertex.*", "component AS number"
    )
    return _with_group_aggregates(
        members, "number", "min(name) component", "count(*) component_size"
    )


def station_identities(trips: DataFrame) -> DataFrame:
    """Group each region's station names that are transitively linked by shared station ids.

    Each name maps to its group's most frequent name, ``canonical_name``. The graph is bipartite
    (names to ids), which avoids generating every pair of names that share an id.
    """
    unpivot_sql = "stack(2, start_station_name, start_station_id, end_station_name, end_station_id)"
    name_id_counts = stage(
        trips.selectExpr("region", f"{unpivot_sql} AS (name, id)")
        .filter("name <> ''")
        .groupBy("region", "name", "id")
        .count(),
        "sightings",
    ).frame
    name_vertex = "struct(region, name AS text, false AS is_id)"
    id_vertex = "struct(region, id AS text, true AS is_id)"
    graph = build_graph(
        name_id_counts.selectExpr(
            f"{name_vertex} AS source",
            f"IF(id <> '', {id_vertex}, {name_vertex}) AS target",
        )
    )
    names = (
        name_id_counts.groupBy("region", "name")
        .agg(F.expr("sum(count) AS sightings"), F.expr(f"{name_vertex} AS vertex"))
        .join(connected_components(graph), "vertex")
    )
    canonical_name_sql = "min(struct(-sightings, name)).name AS canonical_name"
    return _with_group_aggregates(
        names.drop("vertex"), "component", canonical_name_sql, "count(*) group_size"
    )


def safest_paths(
    trips: DataFrame, crashes: DataFrame, origin: str | None = None
) -> DataFrame:
    """Compute shortest paths from ``origin`` to each station, using route crash counts as costs.

    Only routes within the risk map bounds are used. The origin defaults to the station with the
    highest outgoing volume. ``hops`` is the minimum edge count among the lowest-cost paths.
    """
    one_way_trips = trips.filter(
        f"{_HAS_STATION_NAMES} AND start_station_name <> end_station_name"
    )
    routes = score_routes(filter_to_map_bounds(route_stats(one_way_trips)), crashes)
    graph = build_graph(
        routes.selectExpr("source", "target", "volume", "path_accidents AS cost")
    )
    stations = graph.vertices.frame.withColumnRenamed("vertex", "name")
    if origin is None:
        departures = graph.edges.frame.groupBy(F.expr("src AS node")).agg(
            F.expr("sum(volume) AS volume")
        )
        busiest_rows = top_rows(
            stations.join(departures, "node"), 1, "volume", "name"
        ).collect()
        origin = busiest_rows[0]["name"] if busiest_rows else ""
    seeds = stations.filter(F.col("name") == origin).selectExpr(
        "0L AS search", "node", "0L AS cost"
    )
    return (
        shortest_path_costs(graph.edges.frame, seeds)
        .join(stations, "node")
        .withColumn("origin", F.lit(origin))
        .selectExpr("name", "origin", "cost AS total_accidents", "int(hops) AS hops")
    )


def _with_group_aggregates(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Join per-group aggregates onto each row and drop the group key, which may be very skewed."""
    groups = stage(df.groupBy(key).agg(*map(F.expr, aggregates)), "groups")
    return lookup_join(
        df, groups.frame, [key], "inner", lookup_bytes=groups.bytes
    ).drop(key)
