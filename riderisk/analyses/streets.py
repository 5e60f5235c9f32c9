"""Trip routing on the street graph: route distances and risk per street segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.analyses.stations import station_slices
from riderisk.operators.box_counts import count_in_boxes
from riderisk.operators.graph.routing import compute_edge_loads, compute_path_costs
from riderisk.operators.joins import lookup_join
from riderisk.operators.spatial import with_nearest_place
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table

# Stations farther than this from every intersection are excluded from the street graph.
SNAP_METRES = 500


def snap_stations(
    stations: DataFrame, nodes: DataFrame, radius_m: float = SNAP_METRES
) -> DataFrame:
    """Replace each station's ``lat`` and ``lng`` with the nearest intersection's ``node_id``."""
    points = stations.withColumnsRenamed({"lat": "latitude", "lng": "longitude"})
    return with_nearest_place(points, Table(nodes), "node_id", radius_m).drop(
        "latitude", "longitude"
    )


def street_routes(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return routes between snapped stations, with ``volume``, ``source_node``, ``target_node``."""
    pair_counts, stations = station_slices(
        trips.filter("start_station_name <> ''"), F.expr("end_station_name AS target")
    )
    snapped = stage(snap_stations(stations.frame, nodes), "station-nodes")
    routes = pair_counts.selectExpr("name AS source", "target", "trip_count AS volume")
    for endpoint in ("source", "target"):
        node_lookup = snapped.frame.selectExpr(
            f"name AS {endpoint}", f"node_id AS {endpoint}_node"
        )
        routes = lookup_join(
            routes, node_lookup, [endpoint], "inner", lookup_bytes=snapped.bytes
        )
    return routes.select("source", "target", "volume", "source_node", "target_node")


def street_route_lengths(
    trips: DataFrame, nodes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return ``street_routes`` with ``street_m``, the shortest path in metres, if a path exists."""
    lengths = compute_path_costs(
        street_routes(trips, nodes), _build_bidirectional_edges(segments)
    )
    return lengths.withColumnRenamed("cost", "street_m")


def street_segment_risk(
    trips: DataFrame, crashes: DataFrame, nodes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute crashes per 1,000 km ridden on each segment, assuming trips take the shortest path.

    A crash counts for a segment if it is in the bounding box of the segment's two intersections.
    """
    routes = street_routes(trips, nodes).drop("source", "target")
    edge_loads = compute_edge_loads(routes, _build_bidirectional_edges(segments)).toDF(
        "segment_id", "riders"
    )
    boxes = stage(_segment_bounding_boxes(nodes, segments), "segment-boxes")
    return (
        count_in_boxes(boxes, crashes, "crashes")
        .join(edge_loads, "segment_id", "left")
        .selectExpr(
            "segment_id",
            "length_m",
            "coalesce(riders, 0) AS riders",
            "crashes",
            "1e6 * crashes / (double(riders) * length_m) AS risk_per_1000_km",
        )
    )


def street_features(segments: DataFrame) -> DataFrame:
    """Count the incident segments (``streets``) and bike lanes (``lanes``) per ``node_id``."""
    return (
        segments.selectExpr(
            "explode(array_distinct(array(from_node, to_node))) AS node_id", "*"
        )
        .groupBy("node_id")
        .agg(
            F.expr("int(count(*)) AS streets"),
            F.expr("int(count_if(bike_lane)) AS lanes"),
        )
    )


def _build_bidirectional_edges(segments: DataFrame) -> Table:
    return Table(
        segments.filter("length_m > 0").selectExpr(
            "segment_id AS edge_id",
            "stack(2, from_node, to_node, to_node, from_node) AS (src, dst)",
            "bigint(length_m) AS cost",
        )
    )


def _segment_bounding_boxes(nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute segment bounding boxes. ``min_lat`` is null if an endpoint is not in ``nodes``."""
    for endpoint in ("from", "to"):
        coords = nodes.selectExpr(
            f"node_id AS {endpoint}_node",
            f"lat AS {endpoint}_lat",
            f"lng AS {endpoint}_lng",
        )
        segments = segments.join(coords, f"{endpoint}_node", "left")
    return segments.selectExpr(
        "segment_id",
        "length_m",
        "IF(from_lat IS NULL OR to_lat IS NULL, NULL, least(from_lat, to_lat)) AS min_lat",
        "greatest(from_lat, to_lat) AS max_lat",
        "least(from_lng, to_lng) AS min_lng",
        "greatest(from_lng, to_lng) AS max_lng",
    )
