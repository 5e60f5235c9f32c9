"""Route risk: crashes in the bounding box of two stations, normalised by volume and distance.

A route is an ordered pair of station names, including round trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import round_coordinate
from riderisk.operators.box_counts import count_in_boxes
from riderisk.operators.ranking import ranked_top_rows, top_rows
from riderisk.operators.spatial import join_points_to_boxes, aggregate_sites
from riderisk.storage.scratch import stage

NETWORK_SIZE = 500

# Fallback distance in degrees for a route whose endpoints coincide.
ROUND_TRIP_DEGREES = 0.0001

# Bounds of the risk map.
MAP_SOUTH, MAP_NORTH = 40.6, 40.9
MAP_WEST, MAP_EAST = -74.1, -73.8

ROUTE_ENDPOINT_COLUMNS = {
    "s_lat": "start_lat",
    "s_lng": "start_lng",
    "e_lat": "end_lat",
    "e_lng": "end_lng",
}

_HAS_STATION_NAMES = "start_station_name IS NOT NULL AND end_station_name IS NOT NULL"
_HAS_LATITUDES = "start_lat IS NOT NULL AND end_lat IS NOT NULL"


def filter_valid_route_trips(trips: DataFrame) -> DataFrame:
    """Keep trips that count towards route volume: those with both station names and latitudes."""
    return trips.filter(f"{_HAS_STATION_NAMES} AND {_HAS_LATITUDES}")


def route_stats(trips: DataFrame, min_volume: int = 1) -> DataFrame:
    """Compute each route's ``volume`` and its endpoint coordinates averaged over all its trips."""
    return (
        trips.filter(_HAS_STATION_NAMES)
        .groupBy(
            F.expr("start_station_name AS source"), F.expr("end_station_name AS target")
        )
        .agg(
            F.expr(f"count_if({_HAS_LATITUDES}) AS volume"),
            *[
                round_coordinate(f"avg({column})").alias(alias)
                for alias, column in ROUTE_ENDPOINT_COLUMNS.items()
            ],
        )
        .filter(f"volume >= {max(min_volume, 1)}")
    )


def top_routes(
    trips: DataFrame, count: int = NETWORK_SIZE, min_volume: int = 1
) -> DataFrame:
    """Return ``route_stats`` for the top ``count`` routes by volume."""
    return top_rows(route_stats(trips, min_volume), count, "volume", "source", "target")


def route_network(
    trips: DataFrame, crashes: DataFrame, count: int = NETWORK_SIZE, min_volume: int = 1
) -> DataFrame:
    """Return the busiest routes with ``path_accidents``, ``dist_deg`` and ``risk_ratio``.

    Crashes cluster at intersections, so they are pre-aggregated by location and each location is
    matched against the small set of bounding boxes only once.
    """
    ranked_routes = ranked_top_rows(
        route_stats(trips, min_volume), count, "volume", "source", "target"
    )
    routes = stage(ranked_routes, "top-routes").frame
    boxes = _with_bounding_box(routes).drop("source", "target")
    crash_counts = (
        join_points_to_boxes(aggregate_sites(crashes), boxes, box_limit=count)
        .groupBy("position")
        .agg(F.expr("sum(weight) AS path_accidents"))
    )
    return _with_risk(routes.join(crash_counts, "position", "left").drop("position"))


def all_route_risk(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Score all routes with the same metrics as ``route_network``."""
    return score_routes(route_stats(trips), crashes)


def score_routes(routes: DataFrame, crashes: DataFrame) -> DataFrame:
    """Add crash counts and risk metrics to a ``route_stats`` DataFrame of any size."""
    boxes = stage(_with_bounding_box(routes), "route-boxes")
    return _with_risk(count_in_boxes(boxes, crashes, "path_accidents"))


def route_vertices(routes: DataFrame) -> DataFrame:
    """Compute the inbound and outbound degree and trip volume of each station in ``routes``."""
    return (
        routes.selectExpr(
            "stack(2, source, true, target, false) AS (name, leaves)", "volume"
        )
        .groupBy("name")
        .agg(
            F.expr("count_if(leaves) AS out_degree"),
            F.expr("count_if(NOT leaves) AS in_degree"),
            F.expr("sum(IF(leaves, volume, 0)) AS out_volume"),
            F.expr("sum(IF(leaves, 0, volume)) AS in_volume"),
        )
    )


def riskiest_routes(network: DataFrame, count: int = 25) -> DataFrame:
    """Return the top routes by ``risk_ratio``, with their rank in ``position``."""
    return ranked_top_rows(network, count, "risk_ratio", "source", "target")


def format_for_display(ranked_routes: DataFrame) -> DataFrame:
    """Select and round the ``riskiest_routes`` columns shown in the printed report."""
    return ranked_routes.selectExpr(
        "position",
        "source",
        "target",
        "volume",
        "path_accidents",
        "bround(dist_deg, 4) AS dist_deg",
        "bround(risk_ratio, 2) AS risk_ratio",
    )


def network_summary(network: DataFrame) -> DataFrame:
    """Compute network totals and mean risks. Returns no rows for an empty network."""
    return network.selectExpr(
        "count(*) AS edge_count",
        "sum(volume) AS total_volume",
        "sum(path_accidents) AS total_accidents",
        "avg(risk_ratio) AS avg_risk",
        "coalesce(sum(risk_ratio * volume), 0) / sum(volume) AS weighted_risk",
    ).filter("edge_count > 0")


def filter_to_map_bounds(routes: DataFrame) -> DataFrame:
    """Keep routes with both endpoints strictly inside the risk map bounds."""
    conditions = [
        f"{lat} > {MAP_SOUTH} AND {lat} < {MAP_NORTH} AND {lng} > {MAP_WEST} AND {lng} < {MAP_EAST}"
        for lat, lng in (("s_lat", "s_lng"), ("e_lat", "e_lng"))
    ]
    return routes.filter(" AND ".join(conditions))


def risk_map_lines(network: DataFrame, cap_quantile: float = 0.95) -> DataFrame:
    """Return the ``route_network`` routes within the map bounds, with risk scaled to [0, 1].

    Risk is capped at ``cap_quantile`` so that outliers do not dominate the scale.
    """
    return (
        filter_to_map_bounds(network)
        .selectExpr(
            "source",
            "target",
            "volume",
            *ROUTE_ENDPOINT_COLUMNS,
            "risk_ratio",
            f"percentile(risk_ratio, {cap_quantile}) OVER () AS risk_cap",
        )
        .withColumn(
            "risk_scaled", F.expr("try_divide(least(risk_ratio, risk_cap), risk_cap)")
        )
    )


def risk_map_points(routes: DataFrame) -> DataFrame:
    """Return the distinct start points of the routes within the map bounds.

    Coordinates are averaged per route, so a station name can appear more than once.
    """
    return filter_to_map_bounds(routes).select("source", "s_lat", "s_lng").distinct()


def _with_bounding_box(routes: DataFrame) -> DataFrame:
    """Add each route's bounding box.

    On each axis, a null start collapses the bounds to the end, and a null end gives null bounds.
    """
    return routes.selectExpr(
        "*",
        "nvl2(e_lat, least(s_lat, e_lat), NULL) AS min_lat",
        "nvl2(e_lat, greatest(s_lat, e_lat), NULL) AS max_lat",
        "nvl2(e_lng, least(s_lng, e_lng), NULL) AS min_lng",
        "nvl2(e_lng, greatest(s_lng, e_lng), NULL) AS max_lng",
    )


def _with_risk(routes: DataFrame) -> DataFrame:
    distance_sql = "sqrt(pow(s_lat - e_lat, 2) + pow(s_lng - e_lng, 2))"
    return routes.withColumns(
        {
            "path_accidents": F.expr("coalesce(path_accidents, 0)"),
            "dist_deg": F.expr(
                f"IF({distance_sql} = 0, {ROUND_TRIP_DEGREES}D, {distance_sql})"
            ),
        }
    ).withColumn("risk_ratio", F.expr("1000 * path_accidents / (volume * dist_deg)"))
